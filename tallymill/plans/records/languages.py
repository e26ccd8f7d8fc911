"""Reported user counts for programming languages, ingested as unnamed string pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tallymill.operators.columns import rename_by_position, parse_columns


def rename_pair_columns(pairs: DataFrame) -> DataFrame:
    """Rename the two columns to `language` and `users_count`, keeping both as strings."""
    return rename_by_position(pairs, ["language", "users_count"])


def summarize_user_counts(pairs: DataFrame) -> DataFrame:
    """Count total and unparseable reports per language, with the min, max and mean of valid user counts."""
    reports = parse_columns(rename_pair_columns(pairs), {"users_count": "bigint"})
    return reports.groupBy("language").agg(
        count("*").alias("reports"),
        count_if(col("users_count").isNull()).alias("unreadable_reports"),
        F.min("users_count").alias("min_users"),
        F.max("users_count").alias("max_users"),
        avg("users_count").alias("mean_users"),
    )
