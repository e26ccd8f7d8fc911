"""Compare staff records written with different file formats and save modes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, zeroifnull

from tallymill.jobs.exports import try_write
from tallymill.jobs.publishing import Tables, run_concurrently, summarise
from tallymill.sources.files import SAVE_MODES, read_files, write_files
from tallymill.sources.schemas import PERSON_NAME
from tallymill.storage import join_path

HIGH_SALARY = 4000


def compare_formats(tables_by_format: Tables) -> DataFrame:
    """Compute metrics per file format that reveal lost rows, trimmed text or mishandled nulls."""
    name_lengths = sum(zeroifnull(length(part)) for part in PERSON_NAME.names)
    metrics = [
        F.sum("salary").alias("salary_total"),
        count_if(col("salary") >= HIGH_SALARY).alias("high_earners"),
        count_if(col("middlename") == "").alias("empty_middlenames"),
        count_if(col("middlename").isNull()).alias("null_middlenames"),
        zeroifnull(F.sum(name_lengths)).alias("name_chars"),
    ]
    return summarise(tables_by_format, "file_format", lambda _: metrics)


def compare_save_modes(
    people: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Report how each save mode behaves on this storage when the target directory already has data.

    For each mode, write all records to a new subdirectory of `output`, then write the high earners
    to the same path.
    """

    def write_twice(mode: str) -> bool:
        write_files(people, join_path(output, mode), file_format, mode)
        high_earners = people.filter(col("salary") >= HIGH_SALARY)
        return try_write(high_earners, join_path(output, mode), file_format, mode)

    spark = people.sparkSession
    succeeded = run_concurrently(spark, write_twice, SAVE_MODES)
    tables_by_mode = {
        mode: read_files(spark, join_path(output, mode), file_format, people.schema)
        for mode in SAVE_MODES
    }
    is_refused = col("save_mode").isin(
        [mode for mode in SAVE_MODES if not succeeded[mode]]
    )
    summary = summarise(
        tables_by_mode, "save_mode", lambda _: [F.sum("salary").alias("salary_total")]
    )
    return summary.select(
        "save_mode", is_refused.alias("refused"), "row_count", "salary_total"
    )
