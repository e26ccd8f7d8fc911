"""Cumulative sums and exact percentiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tallymill.functions.money import exact_sum
from tallymill.operators.joins import null_safe_join
from tallymill.operators.partitions import SLICE_COLUMN, range_partition


def with_cumulative_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `weight_before`, the sum of `weight_col` over the group's preceding rows, and `group_weight`.

    `order_by` must have no ties. Each range partition computes its own running sum and adds the totals
    of the preceding partitions, so no group has to be sorted in a single task.
    """
    partitioned = range_partition(df, [*group_cols, *order_by], num_partitions)
    group_window = Window.partitionBy(*group_cols)
    preceding_partitions = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(SLICE_COLUMN, *group_cols).agg(
        exact_sum(col(weight_col)).alias("_part")
    )
    offsets = subtotals.select(
        SLICE_COLUMN,
        *group_cols,
        exact_sum(col("_part"), preceding_partitions).alias("_carried"),
        exact_sum(col("_part"), group_window).alias("group_weight"),
    )

    partition_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    weight_before = zeroifnull("_carried") + zeroifnull(
        exact_sum(col(weight_col), preceding_rows)
    )
    return null_safe_join(partitioned, offsets, [SLICE_COLUMN, *group_cols]).select(
        *df.columns, weight_before.alias("weight_before"), "group_weight"
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's non-null `count` and a `p<percent>` column for each of `percents`.

    Uses the nearest-rank method: the smallest value with at least that percentage of values at or
    below it. Values are pre-aggregated into counts, so only distinct values are sorted.
    """
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    scaled_rank = (col("weight_before") + col("count")) * 100
    percentiles = [
        F.min(when(scaled_rank >= col("group_weight") * percent, col(value_col))).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    cumulative = with_cumulative_weight(histogram, group_cols, [value_col], "count")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *percentiles
    )
