"""File I/O for Parquet, ORC, JSON Lines, CSV and plain text."""

import logging
from collections.abc import Collection
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymill.functions.text import CSV_QUOTING, csv_cell_count, build_string_schema
from tallymill.operators.columns import parse_columns
from tallymill.operators.profiling import infer_column_types
from tallymill.storage import (
    checkpoint_dataframe,
    is_read_from_path,
    require_plain_path,
)

FILE_FORMATS = ("parquet", "orc", "json", "csv")
SAVE_MODES = ("overwrite", "append", "ignore", "error")
# Maximum input size per micro-batch, which also bounds the data reprocessed after a restart.
BATCH_BYTES = 64 * 2**30

_log = logging.getLogger(__name__)


def _format_options(file_format: str, options: dict) -> dict:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {FILE_FORMATS}"
        )
    return {**CSV_QUOTING, **options} if file_format == "csv" else options


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read a file or directory. If omitted, `schema` is inferred, at the cost of a scan for JSON."""
    return spark.read.load(
        str(path), file_format, schema, **_format_options(file_format, options)
    )


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "error",
    **options,
) -> None:
    """Write `rows` to a directory of files.

    `mode` controls what happens if the directory exists: `overwrite` replaces its data, `append`
    adds to it, `ignore` skips the write and `error` raises. Unless overridden by `options`, CSV is
    written without a header and with leading and trailing whitespace trimmed from strings.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; choose from {SAVE_MODES}")
    if mode == "overwrite" and is_read_from_path(rows, path):
        raise ValueError(
            f"cannot overwrite {path}: it holds input that has not been read yet"
        )
    _log.info("writing %s to %s in mode %s", file_format, path, mode)
    rows.write.save(
        str(path), file_format, mode, **_format_options(file_format, options)
    )


def write_and_read_back(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "error",
    **options,
) -> DataFrame:
    """Write `rows` with `write_files`, then read the whole directory back with the same schema."""
    write_files(rows, require_plain_path(path), file_format, mode, **options)
    return read_files(rows.sparkSession, path, file_format, rows.schema, **options)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    header: bool = False,
    delimiter: str = ",",
    width: int | Literal["usual", "widest"] | None = None,
    **options,
) -> DataFrame:
    """Read CSV files as string columns, named from each file's header or `_c0`, `_c1`, ...

    Blank lines are skipped, empty and missing cells are null and cells beyond the last column are
    dropped. Without a header, `width` sets the column count. Unless it is an integer, a full scan
    infers the most common count (`usual`, which warns about longer records) or the maximum (`widest`).
    Pass `multiLine=True` if quoted cells may contain line breaks; this makes files non-splittable.
    """
    if header and width:
        raise ValueError(
            "the header sets the number of columns; give either header or width"
        )
    if header:
        return read_files(spark, path, "csv", header=True, sep=delimiter, **options)
    if not isinstance(width, int):
        width = _infer_column_count(spark, path, width or "usual", delimiter, options)
    schema = build_string_schema([f"_c{position}" for position in range(width)])
    return read_files(spark, path, "csv", schema, sep=delimiter, **options)


def _infer_column_count(
    spark: SparkSession, path: str, strategy: str, delimiter: str, options: dict
) -> int:
    if strategy not in ("usual", "widest"):
        raise ValueError(f"a width is a number, usual or widest, not {strategy!r}")
    # With a single-column schema, Spark puts the raw text of longer records in the corrupt record column.
    probe_options = {
        **options,
        "sep": delimiter,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "record",
    }
    probe_df = read_files(
        spark, path, "csv", build_string_schema(["cell", "record"]), **probe_options
    )
    cell_count = coalesce(csv_cell_count(col("record"), delimiter), lit(1))
    # Spark disallows queries that reference only the corrupt record column, so count `cell` too.
    width_counts = probe_df.groupBy(cell_count).agg(F.count("*"), F.count("cell"))
    histogram = {width: count for width, count, _ in width_counts.collect()}
    width = max(
        histogram,
        key=lambda width: (strategy == "usual" and histogram[width], width),
        default=0,
    )
    if truncated_count := sum(
        count for record_width, count in histogram.items() if record_width > width
    ):
        _log.warning(
            "%d records of %s lose their cells after the first %d",
            truncated_count,
            path,
            width,
        )
    return width


def read_csv_inferred(
    spark: SparkSession, path: str, *, keep_text: Collection[str] = (), **layout
) -> DataFrame:
    """Read CSV files like `read_csv`, inferring the narrowest type that fits each column's values.

    Inference requires an extra scan. Columns in `keep_text` always remain strings, which preserves
    leading zeros in codes.
    """
    raw_df = read_csv(spark, path, **layout)
    return parse_columns(
        raw_df, infer_column_types(raw_df.drop(*keep_text)), padded=False
    )


def describe_csv(spark: SparkSession, path: str, **layout) -> DataFrame:
    """Return the column names and types from `read_csv_inferred`, with and without a header.

    Useful for header detection: a header read as data causes every column to be inferred as string.
    """
    header_df = read_csv(spark, path, header=True, **layout)
    raw_df = read_csv(spark, path, width=len(header_df.columns), **layout)
    header_types = infer_column_types(header_df)
    # Additional rows cannot narrow a string column's type, so the second scan skips those columns.
    string_cols = [
        f"_c{i}"
        for i, name in enumerate(header_df.columns)
        if header_types.get(name) == "string"
    ]
    variants = [
        (True, header_df, header_types),
        (False, raw_df, infer_column_types(raw_df.drop(*string_cols))),
    ]
    columns = [
        {
            "with_header": header,
            "column_no": position,
            "column_name": name,
            "data_type": types.get(name, "string"),
        }
        for header, df, types in variants
        for position, name in enumerate(df.columns)
    ]
    schema = "with_header boolean, column_no int, column_name string, data_type string"
    return spark.createDataFrame(
        pa.Table.from_pylist(columns) if columns else [], schema
    )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = False,
    delimiter: str = ",",
    **options,
) -> DataFrame:
    """Read CSV files in one scan, applying `schema` by position. Invalid cells become null."""
    raw_df = read_files(
        spark,
        path,
        "csv",
        build_string_schema(schema.names),
        header=header,
        sep=delimiter,
        **options,
    )
    return parse_columns(raw_df, schema, padded=False)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files line by line, as `file_name` (the full path) and `line`."""
    return _select_file_lines(spark.read.text(str(path)))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files like `read_lines`, adding a 1-based `line_no` within each file.

    Large files are split into blocks and read in parallel. Each task numbers its own lines, and
    the numbers are then offset by the line count of the preceding blocks.
    """
    lines = checkpoint_dataframe(
        spark.read.text(str(path)).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = block_stats.select(
        "file_name", "block", (last_line_no - col("last_serial")).alias("shift")
    )
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream existing and newly arriving files from a directory, processing each once.

    Micro-batches are limited to `BATCH_BYTES` unless `options` sets `maxBytesPerTrigger` or
    `maxFilesPerTrigger`.
    """
    return _create_stream_reader(spark, _format_options(file_format, options)).load(
        str(path), file_format, schema
    )


def stream_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream text files with the columns of `read_lines` and the semantics of `stream_files`."""
    return _select_file_lines(_create_stream_reader(spark, options).text(str(path)))


def _create_stream_reader(spark: SparkSession, options: dict) -> DataStreamReader:
    # By default, Spark ignores new files with a timestamp over a week older than the latest seen.
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = BATCH_BYTES
    return spark.readStream.options(**defaults | options)


def _select_file_lines(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )
