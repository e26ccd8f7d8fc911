"""Postal code queries over the `zipcode_lines` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.zipcodes import reports
from tallymill.sources.tables import load_table


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines that would silently lose values when parsed with the postal code schema."""
    return reports.find_malformed_lines(load_table(spark, data_dir, "zipcode_lines"))


def zipcodes_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postal codes, decommissioned records, population and wages by state."""
    return reports.summarize_by_state(
        reports.parse_records(load_table(spark, data_dir, "zipcode_lines"))
    )


def zipcodes_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postal code's most frequent state and city, with the centroid of those records."""
    return reports.build_zipcode_directory(load_table(spark, data_dir, "zipcode_lines"))
