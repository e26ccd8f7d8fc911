"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value.

Per-task sketches are merged in two stages, so no single task has to merge them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

# 2**12 registers give distinct counts a relative standard error of 1.6%.
_LOG2_REGISTERS = 12
# A frequent-items sketch that tracks m items overcounts by less than this factor times N / m.
_OVERCOUNT_FACTOR = 3.5
# A quantile sketch of size k has a rank error below this factor times n / k, with very high probability.
_RANK_ERROR_FACTOR = 6
_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Return each date's `rows` and approximate distinct counts `on_day`, `in_window` and `to_date`.

    The window covers the date and the preceding `window_days - 1` calendar days. The input is
    scanned once to build one HLL sketch per date; longer ranges are unions of the daily sketches.
    """
    # Hash the values because sketches ignore empty strings.
    value_hash = when(col(value_col).isNotNull(), xxhash64(value_col))
    partial_sketches = df.groupBy(date_col, _merge_group_id()).agg(
        count("*").alias("rows"),
        hll_sketch_agg(value_hash, _LOG2_REGISTERS).alias("sketch"),
    )
    daily_sketches = partial_sketches.groupBy(date_col).agg(
        F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch")
    )
    running_window = Window.orderBy(unix_date(date_col))
    rolling_window = running_window.rangeBetween(1 - window_days, Window.currentRow)
    return daily_sketches.select(
        date_col,
        "rows",
        hll_sketch_estimate("sketch").alias("on_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "in_window"
        ),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "to_date"
        ),
    )


def percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return each group's `count` and approximate `percentiles` of an integer column at `probabilities`.

    Nulls are ignored, and groups with only nulls are omitted. Each percentile is an observed value
    whose rank is off by at most `rank_error` times the count.
    """
    sketch_size = math.ceil(_RANK_ERROR_FACTOR / rank_error)
    grouped = df.filter(col(value_col).isNotNull()).groupBy(
        group_col, _merge_group_id()
    )
    partial_sketches = grouped.agg(
        kll_sketch_agg_bigint(value_col, sketch_size).alias("sketch")
    )
    merged = partial_sketches.groupBy(group_col).agg(
        kll_merge_agg_bigint("sketch", sketch_size).alias("sketch")
    )
    return merged.select(
        group_col,
        kll_sketch_get_n_bigint("sketch").alias("count"),
        kll_sketch_get_quantile_bigint("sketch", lit(list(probabilities))).alias(
            "percentiles"
        ),
    )


def find_frequent_items(
    df: DataFrame, value_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Return the frequent non-null values with their frequency `estimate` and the exact `total`.

    Every value that makes up at least `min_share` of the total is returned. Estimates never
    undercount, and overcount by less than `max_error` times the total.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("expected 0 < max_error < min_share <= 1")
    max_items_tracked = math.ceil(_OVERCOUNT_FACTOR / max_error)
    k = min(max_items_tracked, math.ceil(1 / (min_share - max_error)))
    items = df.filter(col(value_col).isNotNull()).select(col(value_col).alias("item"))
    partial_sketches = items.groupBy(_merge_group_id()).agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches raises an error.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {k})")), "total"
    )
    return top_items.filter(col("count") / col("total") >= min_share).select(
        col("item").alias(value_col), col("count").alias("estimate"), "total"
    )


def find_hot_keys(
    df: DataFrame, key_col: str, min_share: float = 0.001, min_rows: int = 100_000
) -> list:
    """Return the skewed keys: those estimated to have at least `min_share` of the rows and `min_rows` rows.

    There are no false negatives, and at most 2 / `min_share` keys are returned.
    """
    frequent_items = find_frequent_items(
        df, key_col, min_share, max_error=min_share / 2
    )
    return [
        row[key_col]
        for row in frequent_items.filter(col("estimate") >= min_rows).collect()
    ]
