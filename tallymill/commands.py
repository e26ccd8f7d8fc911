"""CLI command handlers. Each takes the Spark session and the parsed options."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.catalog import discover_queries, parse_parameters
from tallymill.jobs import cases, clubs, exports, order_updates, orders, words, zipcodes
from tallymill.jobs.combined import run_combined
from tallymill.jobs.transactions import run_transactions
from tallymill.operators.profiling import describe_fields
from tallymill.plans.cases.reports import FocusCriteria
from tallymill.plans.orders.sla import ServiceLevels
from tallymill.plans.zipcodes.reports import find_malformed_lines
from tallymill.sources import files, schemas
from tallymill.streaming import jobs as streams
from tallymill.streaming.sinks import await_all, read_stream_output

STREAMS = {
    "daily-revenue": (streams.track_daily_revenue, schemas.RAW_ORDERS),
    "order-status": (streams.track_order_status, schemas.ORDER_UPDATES),
    "sla-alerts": (streams.raise_sla_alerts, schemas.ORDER_UPDATES),
    "transactions": (streams.ingest_transactions, schemas.TRANSACTION_LINES),
    "case-totals": (streams.track_case_totals, schemas.CASE_REPORTS),
    "word-counts": (streams.track_word_counts, schemas.FILE_LINES),
}

# Text formats have no embedded schema, so fail fast on a mismatched header or malformed value.
_STRICT_READ_OPTIONS = {
    "csv": {"header": True, "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


def _read_with_schema(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files, applying `schema` to text formats and validating self-describing formats against it."""
    if file_format in _STRICT_READ_OPTIONS:
        return files.read_files(
            spark, path, file_format, schema, **_STRICT_READ_OPTIONS[file_format]
        )
    return schemas.require_schema(files.read_files(spark, path, file_format), schema)


def _read_without_schema(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.format != "csv":
        return files.read_files(spark, options.path, options.format)
    reader = files.read_csv if options.as_text else files.read_csv_inferred
    csv_options = {
        "header": options.header,
        "delimiter": options.delimiter,
        "width": options.width,
    }
    return reader(spark, options.path, multiLine=options.multiline, **csv_options)


def _read_raw_orders(spark: SparkSession, options: Namespace) -> DataFrame:
    return _read_with_schema(
        spark, options.raw_orders, options.format, schemas.RAW_ORDERS
    )


def _read_updates(spark: SparkSession, options: Namespace) -> DataFrame:
    return _read_with_schema(
        spark, options.updates, options.format, schemas.ORDER_UPDATES
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        files.write_files(
            df, options.output, options.output_format, options.mode, header=True
        )
    else:
        df.printSchema()
        df.show(options.rows, truncate=False)


def report(spark: SparkSession, options: Namespace) -> None:
    """Compute a named report from a directory of <table>.parquet inputs."""
    query = discover_queries()[options.name]
    _write_or_show(
        query(spark, options.data_dir, **parse_parameters(query, options.set)), options
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Register files as a temporary view and run a SQL statement against it."""
    _read_without_schema(spark, options).createOrReplaceTempView(options.view)
    _write_or_show(spark.sql(options.statement), options)


def describe(spark: SparkSession, options: Namespace) -> None:
    """Profile each field in the input files: name, type and missing values."""
    _write_or_show(describe_fields(_read_without_schema(spark, options)), options)


def describe_csv(spark: SparkSession, options: Namespace) -> None:
    """Infer the column types of CSV files, with and without a header."""
    _write_or_show(
        files.describe_csv(spark, options.csv_files, delimiter=options.delimiter),
        options,
    )


def word_count(spark: SparkSession, options: Namespace) -> None:
    """Count the words in UTF-8 text files."""
    _write_or_show(
        words.count_words_in_files(spark, options.text_files, options.per_file), options
    )


def check_zipcodes(spark: SparkSession, options: Namespace) -> None:
    """List the lines in postal code files that don't match the declared schema."""
    _write_or_show(
        find_malformed_lines(files.read_numbered_lines(spark, options.csv_files)),
        options,
    )


def order_analysis(spark: SparkSession, options: Namespace) -> None:
    """Write the order reports and the audit row."""
    service_levels = ServiceLevels(options.ship_days, options.delivery_days)
    raw_orders = _read_raw_orders(spark, options)
    orders.run_order_analysis(
        raw_orders, options.output, options.run_at, service_levels, options.strict
    )


def ingest_orders(spark: SparkSession, options: Namespace) -> None:
    """Write valid orders to a typed table and quarantine invalid ones."""
    orders.ingest_orders(_read_raw_orders(spark, options), options.output)


def update_orders(spark: SparkSession, options: Namespace) -> None:
    """Apply new update batches: append to the history, merge the orders and refresh the trend."""
    raw_orders = _read_raw_orders(spark, options)
    updates = _read_updates(spark, options)
    order_updates.apply_update_batches(raw_orders, updates, options.output)


def merge_orders(spark: SparkSession, options: Namespace) -> None:
    """Merge updates into the current orders table, initializing it from the extract if needed."""
    table = order_updates.OrderTable(spark, options.table)
    table.create(_read_raw_orders(spark, options))
    table.merge(_read_updates(spark, options))
    _write_or_show(table.read(), options)


def append_updates(spark: SparkSession, options: Namespace) -> None:
    """Append new batches of order updates to the history table."""
    history = order_updates.UpdateHistory(spark, options.table)
    history.append(_read_updates(spark, options))
    _write_or_show(history.deliveries(), options)


def refresh_trend(spark: SparkSession, options: Namespace) -> None:
    """Refresh the daily revenue table with new order updates."""
    raw_orders = _read_raw_orders(spark, options)
    trend = order_updates.DailyTrend(spark, options.table)
    trend.create(raw_orders)
    trend.refresh(raw_orders, _read_updates(spark, options))
    _write_or_show(trend.read(), options)


def case_analysis(spark: SparkSession, options: Namespace) -> None:
    """Write the five infection case reports from CSV files with a header."""
    focus = FocusCriteria(options.province, options.above)
    cases.run_case_analysis(
        spark,
        options.csv_files,
        options.output,
        focus,
        options.multiline,
        options.strict,
    )


def transactions(spark: SparkSession, options: Namespace) -> None:
    """Load transaction text files into a typed table and its views, and quarantine malformed lines."""
    run_transactions(files.read_lines(spark, options.text_files), options.output)


def load_clubs(spark: SparkSession, options: Namespace) -> None:
    """Validate and write nested club records."""
    clubs.load_clubs(
        _read_with_schema(spark, options.clubs, options.format, schemas.CLUBS),
        options.output,
    )


def combined(spark: SparkSession, options: Namespace) -> None:
    """Run the transaction, club and case jobs sequentially."""
    transaction_lines = files.read_lines(spark, options.text_files)
    clubs_df = _read_with_schema(spark, options.clubs, options.format, schemas.CLUBS)
    run_combined(
        transaction_lines,
        clubs_df,
        options.csv_files,
        options.output,
        options.multiline,
    ).show()


def export_zipcodes(spark: SparkSession, options: Namespace) -> None:
    """Parse postal code CSV files into typed columns and overwrite the previous export."""
    zipcodes.export_zipcodes(spark, options.csv_files, options.output)


def convert_people(spark: SparkSession, options: Namespace) -> None:
    """Write staff records as Parquet, ORC and JSON Lines."""
    people = _read_with_schema(spark, options.people, options.format, schemas.PEOPLE)
    exports.convert_formats(people, options.output, "people", options.mode)


def export_people(spark: SparkSession, options: Namespace) -> None:
    """Export staff records as delimited text with a header."""
    people = _read_with_schema(spark, options.people, options.format, schemas.PEOPLE)
    exports.export_delimited(people, options.output, options.separator, options.mode)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    start_stream, schema = STREAMS[options.name]
    read_options = {"maxBytesPerTrigger": options.batch} | _STRICT_READ_OPTIONS.get(
        options.format, {}
    )
    if options.format != "text":
        stream_df = files.stream_files(
            spark, options.source, schema, options.format, **read_options
        )
    elif "line" in schema.names:
        stream_df = files.stream_lines(spark, options.source, **read_options)
    else:
        raise ValueError(f"the stream {options.name} takes records, not plain text")
    queries = start_stream(stream_df, options.output, options.every)
    await_all(queries if isinstance(queries, tuple) else [queries])


def stream_result(spark: SparkSession, options: Namespace) -> None:
    """Read the current output of a running or stopped stream."""
    _write_or_show(read_stream_output(spark, options.folder), options)
