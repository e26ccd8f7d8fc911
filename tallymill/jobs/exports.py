"""Export tables in the file formats used by downstream systems and read them back for verification."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.functions.names import column_named
from tallymill.jobs.publishing import Tables, run_concurrently
from tallymill.sources.files import (
    read_csv,
    read_files,
    write_and_read_back,
    write_files,
)
from tallymill.storage import join_path

# Pre-aggregate by (column, value) so one scan covers all columns without shuffling a column to one task.
_COLUMN_PROFILE_SQL = """
WITH cells AS (SELECT posexplode(array(*)) AS (column_no, cell) FROM IDENTIFIER(:view)),
counted AS (SELECT column_no, cell, count(*) AS copies FROM cells GROUP BY column_no, cell),
figures AS (
    SELECT column_no, sum(copies) AS total, sum(copies) FILTER (WHERE cell IS NULL) AS missing,
           count(cell) AS different
    FROM counted GROUP BY column_no)
SELECT column_no, column_name, zeroifnull(total) AS row_count, zeroifnull(missing) AS null_rows,
       zeroifnull(different) AS distinct_values
FROM (SELECT posexplode(:names) AS (column_no, column_name)) LEFT JOIN figures USING (column_no)
"""


def convert_formats(
    df: DataFrame, output_dir: str, view_prefix: str, mode: str = "error"
) -> Tables:
    """Write `df` as `parquet`, convert that copy to `orc` and `json`, and read all three back.

    Registers the temporary views `<view_prefix>_parquet` and `<view_prefix>_orc`. By default, the
    write fails if a target directory already exists.
    """
    parquet_df = write_and_read_back(
        df, join_path(output_dir, "parquet"), "parquet", mode
    )

    def convert(file_format: str) -> DataFrame:
        return write_and_read_back(
            parquet_df, join_path(output_dir, file_format), file_format, mode
        )

    tables = {"parquet": parquet_df} | run_concurrently(
        df.sparkSession, convert, ["orc", "json"]
    )
    for file_format in ("parquet", "orc"):
        tables[file_format].createOrReplaceTempView(f"{view_prefix}_{file_format}")
    return tables


def write_and_register_view(
    df: DataFrame,
    path: str,
    view_name: str,
    file_format: str = "parquet",
    mode: str = "error",
) -> None:
    """Write `df` and register the written files as a temporary view."""
    write_and_read_back(df, path, file_format, mode).createOrReplaceTempView(view_name)


def register_csv_view(
    spark: SparkSession, path: str, view_name: str, **csv_options
) -> DataFrame:
    """Register CSV files as a temporary view of string columns. `csv_options` are passed to `read_csv`."""
    df = read_csv(spark, path, **csv_options)
    df.createOrReplaceTempView(view_name)
    return df


def profile_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Profile each column of an all-string view: position, name, and row, null and exact distinct counts."""
    return spark.sql(
        _COLUMN_PROFILE_SQL,
        {"view": view_name, "names": lit(spark.table(view_name).columns)},
    )


def export_delimited(
    df: DataFrame, path: str, separator: str = "|", mode: str = "error"
) -> DataFrame:
    """Write `df` as delimited files, each with a header, and read them back.

    Strings are trimmed and empty strings become null. Separators, quotes and line breaks inside
    values are preserved.
    """
    return write_and_read_back(
        df, path, "csv", mode, sep=separator, header=True, multiLine=True, lineSep="\n"
    )


def export_json(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write `df` as JSON Lines, read it back with schema inference and restore the original schema.

    Schema inference sorts columns by name and omits all-null columns.
    """
    write_files(df, path, "json", mode)
    inferred_df = read_files(df.sparkSession, path, "json")
    columns = {name: column_named(name) for name in inferred_df.columns}
    return inferred_df.select(
        *[
            columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in df.schema
        ]
    )


def try_write(df: DataFrame, path: str, file_format: str, mode: str) -> bool:
    """Write `df`, returning False instead of raising if `mode` rejects an existing path."""
    try:
        write_files(df, path, file_format, mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return False
    return True
