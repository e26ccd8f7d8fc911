"""Null-safe joins for combining reports on their grouping keys."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    return joined.drop(*right_aliases.values())


def combine_metrics(reports: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine the columns of all `reports` into one row per group, with nulls where a report lacks it.

    Each report must have at most one row per group and its own metric columns. The reports are
    unioned and aggregated in a single shuffle, regardless of how many there are.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    metrics = [
        any_value(name, True).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*metrics)
