"""Deduplication, upserts and sequencing for versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, max_by, struct

from tallymill.operators.membership import anti_join
from tallymill.operators.partitions import SLICE_COLUMN, range_partition


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest `version_cols`, compared from left to right.

    This uses an aggregation, so each task shuffles one row per key however many versions it reads.
    """
    values = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        max_by(values, struct(*version_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target` on `keys`. `updates` must have at most one row per key."""
    return anti_join(target, updates.select(*keys)).unionByName(updates)


def with_next_version(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add `next_version`, a struct of `version_cols` from the key's next row, or null for its last row.

    To avoid sorting a whole key in one task, the rows are range-partitioned into even slices. Each
    slice gets a copy of the next slice's first row, which is all `lead` needs at the boundary.
    """
    sliced = range_partition(df, [*keys, *version_cols], num_slices)
    first_rows = sliced.groupBy(SLICE_COLUMN).agg(
        F.min(struct(*keys, *version_cols)).alias("first")
    )
    boundary_rows = first_rows.select(
        lag(SLICE_COLUMN).over(Window.orderBy(SLICE_COLUMN)).alias(SLICE_COLUMN),
        "first.*",
        lit(True).alias("_borrowed"),
    )
    next_version = lead(struct(*version_cols)).over(
        Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*version_cols)
    )
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("next_version", next_version)
        .filter(col("_borrowed").isNull())
        .drop(SLICE_COLUMN, "_borrowed")
    )
