"""Load and export postal code files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import read_csv_with_schema, write_and_read_back
from tallymill.sources.schemas import ZIPCODES
from tallymill.storage import join_path


def export_zipcodes(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Read CSV files with a header using the `ZIPCODES` schema and overwrite the `zipcodes` export.

    The export has no header and its strings are trimmed. It is read back and returned.
    """
    records = read_csv_with_schema(spark, csv_path, ZIPCODES, header=True)
    return write_and_read_back(
        records, join_path(output, "zipcodes"), "csv", mode="overwrite"
    )
