"""Ranking operators that scale to skewed groups.

A plain ranking window sorts each group in one task. These operators produce the same ranks without
shuffling a whole group, or even all rows of one tie, to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    lag,
    lead,
    nth_value,
    struct,
    when,
)

from tallymill.operators.joins import null_safe_join
from tallymill.operators.membership import join_by_key
from tallymill.operators.partitions import SLICE_COLUMN, range_partition
from tallymill.storage import checkpoint_dataframe


def top_k_by_dense_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the rows with one of their group's `k` highest values, with the dense rank as `rank_col`.

    Nulls rank last and all ties are kept. Only distinct values are ranked, and each task emits at
    most its local top `k` per group. The top values are then broadcast, so large ties are never
    shuffled. `df` is evaluated more than once: checkpoint it first if it is expensive to compute.
    """
    value_desc = desc_nulls_last(value_col)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(value_desc))
    if not group_cols:
        top_values = df.select(value_col).distinct().orderBy(value_desc).limit(k)
        return null_safe_join(
            df, broadcast(top_values.withColumn(rank_col, rank)), [value_col]
        )
    top_values = (
        df.select(*group_cols, value_col)
        .distinct()
        .withColumn(rank_col, rank)
        .filter(col(rank_col) <= k)
    )
    return join_by_key(df, top_values, [*group_cols, value_col])


def rank_counts(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a smaller `count_col` (a positive integer).

    Counts that sum to N have fewer than sqrt(2N) distinct values, so the cumulative sum only runs
    over a small histogram. The ranks are joined back to the rows, which are skewed to a few counts.
    """
    df = checkpoint_dataframe(df)
    histogram = df.groupBy(count_col).agg(count("*").alias("_rows"))
    preceding_rows = F.sum("_rows").over(Window.orderBy(count_col)) - col("_rows")
    return join_by_key(
        df,
        histogram.select(count_col, (preceding_rows + 1).alias(rank_col)),
        [count_col],
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Rank each group's rows by `value_col`, descending with nulls last.

    Adds `rank` and `dense_rank`, which are equal for tied rows; `row_number`, which orders ties by
    `tie_breakers` (ascending, nulls last); `previous_value` and `next_value`, the lag and lead in
    row number order; and the group's `top_value`.

    The rows are range-partitioned into evenly sized slices (Spark chooses how many unless
    `num_slices` is given) and ranked within each slice. The local ranks are then offset by the
    counts from the preceding slices.
    """
    sort_order = [
        desc_nulls_last(value_col),
        *[asc_nulls_last(column) for column in tie_breakers],
    ]
    sliced = range_partition(df, [*group_cols, *sort_order], num_slices)

    num_slices = sliced.rdd.getNumPartitions()
    repartitioned = (
        sliced.repartitionById(num_slices, SLICE_COLUMN)
        if num_slices > 1
        else sliced.coalesce(1)
    )
    rank_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(sort_order[0])
    row_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(*sort_order)
    ranked = repartitioned.withColumns(
        {
            "row_number": F.row_number().over(row_window),
            "rank": F.rank().over(rank_window),
            "dense_rank": dense_rank().over(rank_window),
            "previous_value": lag(value_col).over(row_window),
            "next_value": lead(value_col).over(row_window),
            "top_value": nth_value(value_col, 1).over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    if num_slices > 1:
        ranked = _apply_slice_offsets(
            ranked, _compute_slice_offsets(sliced, group_cols, value_col), group_cols
        )
    return ranked.drop(SLICE_COLUMN)


def _apply_slice_offsets(
    ranked: DataFrame, offsets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Convert slice-local ranks to ranks within the whole group."""
    row_number = col("row_number")
    rank = col("rank")
    group_level_exprs = {
        "row_number": row_number + col("_rows_before"),
        "rank": when(rank == 1, col("_first_rank")).otherwise(
            rank + col("_rows_before")
        ),
        "dense_rank": col("dense_rank") + col("_levels_before"),
        "previous_value": when(row_number == 1, col("_value_before")).otherwise(
            col("previous_value")
        ),
        "next_value": when(row_number == col("_rows"), col("_value_after")).otherwise(
            col("next_value")
        ),
        "top_value": col("_group_top"),
    }
    spans_slices = col("_rows").isNotNull()
    adjusted_cols = {
        name: when(spans_slices, column)
        .otherwise(col(name))
        .cast(ranked.schema[name].dataType)
        for name, column in group_level_exprs.items()
    }
    # Only a slice's first and last group can span slices, so this broadcasts at most two rows per slice.
    joined = null_safe_join(
        ranked, broadcast(offsets), [SLICE_COLUMN, *group_cols], "left"
    )
    return joined.withColumns(adjusted_cols).select(*ranked.columns)


def _compute_slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute per-slice rank offsets and boundary values for groups that span multiple slices."""
    tie_counts = sliced.groupBy(SLICE_COLUMN, *group_cols, value_col).agg(
        count("*").alias("_tied")
    )
    last_tie = F.min(struct(value_col, "_tied"))
    slice_stats = tie_counts.groupBy(SLICE_COLUMN, *group_cols).agg(
        F.sum("_tied").alias("_rows"),
        count("*").alias("_levels"),
        (F.sum("_tied") - last_tie["_tied"] + 1).alias("_last_rank"),
        F.max(value_col).alias("_first_value"),
        last_tie[value_col].alias("_last_value"),
    )
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(SLICE_COLUMN)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_stats = slice_stats.withColumns(
        {
            "_parts": count("*").over(group_window),
            "_group_top": F.max("_first_value").over(group_window),
            "_rows_before": F.sum("_rows").over(running_window) - col("_rows"),
            "_value_before": lag("_last_value").over(running_window),
            "_value_after": lead("_first_value").over(running_window),
        }
    )
    rows_before = col("_rows_before")
    distinct_count = col("_levels")
    continues_tie = (rows_before > 0) & col("_first_value").eqNullSafe(
        col("_value_before")
    )
    new_distinct_count = distinct_count - continues_tie.cast("int")
    last_new_rank = when(new_distinct_count > 0, rows_before + col("_last_rank"))
    first_rank = when(
        continues_tie, F.max(last_new_rank).over(preceding_window)
    ).otherwise(rows_before + 1)
    return slice_stats.filter(col("_parts") > 1).withColumns(
        {
            "_levels_before": F.sum(new_distinct_count).over(running_window)
            - distinct_count,
            "_first_rank": first_rank,
        }
    )
