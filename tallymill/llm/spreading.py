"""Skew-resistant joins, sampling and prefix sums that keep work distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.columns import ROW_COLUMN
from tallymill.operators.joins import null_safe_join
from tallymill.operators.partitions import SLICE_COLUMN, range_partition

# Only keys with at least 1 / _MAX_HOT_KEYS of the frequent-key rows are salted, which caps their number.
_MAX_HOT_KEYS = 2_000
_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join `df` to a `lookup` table that is unique on `key`, salting hot keys.

    Rows with a hot key are distributed across tasks, and the matching `lookup` row is replicated
    for each salt. `counts` holds the row `count` per `key` and must cover at least the frequent
    keys. If it is omitted, the counts are computed with an extra scan of `df`.
    """
    key_hash = xxhash64(key).alias("hash")
    counts = (
        df.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    frequent = counts.filter(col("count") >= 2 * _ROWS_PER_SALT)
    hot_keys = frequent.filter(
        col("count") * _MAX_HOT_KEYS >= frequent.agg(F.sum("count")).scalar()
    ).collect()
    if not hot_keys:
        return null_safe_join(df, lookup, [key], how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(
        num_partitions, max(row["count"] for row in hot_keys) // _ROWS_PER_SALT
    )
    is_hot = expr(
        f"xxhash64({key}) IN ({', '.join(str(row['hash']) + 'L' for row in hot_keys)})"
    )
    salts_per_key = when(is_hot, num_salts).otherwise(1)
    # Hashing the partition id spreads out identical rows and is stable across task retries.
    row_hash = F.hash(
        spark_partition_id(), *(name for name in df.columns if name != ROW_COLUMN)
    )
    salted = df.withColumn("salt", pmod(row_hash, salts_per_key))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), salts_per_key - 1)))
    return null_safe_join(salted, replicated, [key, "salt"], how).drop("salt")


def sample_by_hash(df: DataFrame, key_hash: Column, size: int) -> DataFrame:
    """Return the `size` rows of a materialized table with the smallest `key_hash`.

    `key_hash` must be a 64-bit hash of a unique key. Rows are prefiltered by a hash threshold;
    otherwise every task would send its own top `size` rows to a single task.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63)
        .orderBy(key_hash)
        .limit(size)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a column for each entry in `amounts` with its exclusive prefix sum, ordered by `order_by`.

    Rows are range-partitioned, so only the per-partition totals are gathered and broadcast.
    """
    partitioned = range_partition(df.withColumns(amounts), order_by)
    preceding_partitions = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
            for name in amounts
        )
    )
    joined = partitioned.join(
        broadcast(totals.select(SLICE_COLUMN, offsets.alias("opening"))), SLICE_COLUMN
    )
    prefix_sums = {
        name: col("opening")[name] + zeroifnull(F.sum(name).over(preceding_rows))
        for name in amounts
    }
    return joined.withColumns(prefix_sums).drop(SLICE_COLUMN, "opening")
