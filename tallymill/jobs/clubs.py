"""Ingestion job for nested club records."""

from pyspark.sql import DataFrame

from tallymill.jobs.publishing import Tables, publish
from tallymill.sources.schemas import CLUBS, require_schema


def load_clubs(clubs_df: DataFrame, output_dir: str) -> Tables:
    """Write the records unchanged as `clubs`. A schema mismatch fails before anything is written."""
    return publish({"clubs": require_schema(clubs_df, CLUBS)}, output_dir)
