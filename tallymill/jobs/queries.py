"""Queries that exercise the jobs against the tables in a data directory.

Each writes to a new staging directory and returns the written data or a summary of it.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import clubs, exports, order_updates, orders, people, transactions
from tallymill.plans.orders.queries import RUN_MOMENT
from tallymill.sources.tables import load_with_file_schema, load_table
from tallymill.storage import new_staging_path


def order_analytics_job(
    spark: SparkSession, data_dir: str, run_at: dt.datetime = RUN_MOMENT
) -> DataFrame:
    """Run the full order analysis; return the row count and revenue of each report."""
    raw_orders = load_table(spark, data_dir, "raw_orders")
    output = new_staging_path(spark, "orders")
    return orders.summarise_revenue(
        orders.run_order_analysis(raw_orders, output, run_at)
    )


def orders_ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw orders; return all written rows, with a reason for each rejected row."""
    raw_orders = load_table(spark, data_dir, "raw_orders")
    output = new_staging_path(spark, "ingest")
    return orders.combine_ingest_results(orders.ingest_orders(raw_orders, output))


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order extract and upsert the updates into it; return the current orders."""
    table = order_updates.OrderTable(spark, new_staging_path(spark, "current-orders"))
    table.create(load_table(spark, data_dir, "raw_orders"))
    table.merge(load_table(spark, data_dir, "order_updates"))
    return table.read()


def daily_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's daily revenue and apply the updates; return original and restated revenue."""
    raw_orders = load_table(spark, data_dir, "raw_orders")
    trend = order_updates.DailyTrend(spark, new_staging_path(spark, "daily-trend"))
    trend.create(raw_orders)
    trend.refresh(raw_orders, load_table(spark, data_dir, "order_updates"))
    return trend.read()


def order_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily incremental load; return the row count and revenue of its three tables."""
    raw_orders = load_table(spark, data_dir, "raw_orders")
    output = new_staging_path(spark, "daily-run")
    updates = load_table(spark, data_dir, "order_updates")
    return orders.summarise_revenue(
        order_updates.apply_update_batches(raw_orders, updates, output)
    )


def transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction job; return the row count and total quantity of each output table."""
    lines = load_table(spark, data_dir, "transaction_lines")
    tables = transactions.run_transactions(
        lines, new_staging_path(spark, "transactions")
    )
    return transactions.summarise_quantities(tables)


def clubs_nested_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the club records against their declared schema, write them and read them back."""
    records = load_with_file_schema(spark, data_dir, "clubs")
    return clubs.load_clubs(records, new_staging_path(spark, "clubs"))["clubs"]


def people_formats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staff records as Parquet, ORC and JSON Lines; return the same metrics for each."""
    staff = load_table(spark, data_dir, "people")
    output = new_staging_path(spark, "people")
    return people.compare_formats(exports.convert_formats(staff, output, "people"))


def people_parquet_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staff records as Parquet and query the output for high earners using SQL."""
    staff = load_table(spark, data_dir, "people")
    path = new_staging_path(spark, "people-parquet")
    exports.write_and_register_view(staff, path, "people_parquet", "parquet")
    statement = "SELECT * FROM people_parquet WHERE salary >= :least"
    return spark.sql(statement, {"least": people.HIGH_SALARY})


def people_orc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staff records as ORC and query high earners' first names and birth dates using SQL."""
    staff = load_table(spark, data_dir, "people")
    path = new_staging_path(spark, "people-orc")
    exports.write_and_register_view(staff, path, "people_orc", "orc")
    statement = "SELECT firstname, dob FROM people_orc WHERE salary >= :least"
    return spark.sql(statement, {"least": people.HIGH_SALARY})


def people_delimited_export(
    spark: SparkSession, data_dir: str, separator: str = "|"
) -> DataFrame:
    """Export the staff records as delimited text with headers and read them back."""
    staff = load_table(spark, data_dir, "people")
    path = new_staging_path(spark, "people-text")
    return exports.export_delimited(staff, path, separator)


def people_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staff records as JSON Lines and read them back with an inferred schema."""
    staff = load_table(spark, data_dir, "people")
    path = new_staging_path(spark, "people-json")
    return exports.export_json(staff, path)


def save_modes(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write staff records twice to the same path with each save mode; return a summary per mode."""
    staff = load_table(spark, data_dir, "people")
    output = new_staging_path(spark, "save-modes")
    return people.compare_save_modes(staff, output, file_format)
