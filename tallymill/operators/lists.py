"""Collect each group's values into a sorted array.

Values are pre-aggregated per group across all tasks, so the task that builds an array receives each
distinct value once, regardless of group size. An array must fit in a single row and is never
truncated: exceeding `LIST_BYTES` fails the job with an error naming the equivalent row-based report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    format_string,
    octet_length,
    raise_error,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

# Half of Spark's row size limit.
LIST_BYTES = 2**30
# Maximum overhead per array element, excluding its string data.
_ENTRY_BYTES = 16


def require_array_fits(
    entries: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    as_rows: str,
    repeats: Column | int = 1,
) -> DataFrame:
    """Return `entries` with a lazy check that fails if a group's array, including `repeats`, is too large.

    Sizes are summed using a sort that can spill to disk, before any task builds the array in memory.
    """
    entry_bytes = (octet_length(value_col).cast("bigint") + _ENTRY_BYTES) * repeats
    with_sizes = entries.withColumn(
        "_list_bytes", F.sum(entry_bytes).over(Window.partitionBy(*group_cols))
    )
    error_message = format_string(
        f"the list of {value_col} for %s would take %d bytes; {as_rows} gives the same as rows",
        to_json(struct(*group_cols), {"ignoreNullFields": "false"}),
        "_list_bytes",
    )
    size_check = when(
        col("_list_bytes") > LIST_BYTES, raise_error(error_message)
    ).otherwise(True)
    return with_sizes.filter(size_check).drop("_list_bytes")


def distinct_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name: str,
    as_rows: str = "distinct()",
) -> DataFrame:
    """Collect each group's distinct non-null values into an ascending array, empty if there are none."""
    distinct_rows = require_array_fits(
        rows.select(*group_cols, value_col).distinct(), group_cols, value_col, as_rows
    )
    return distinct_rows.groupBy(*group_cols).agg(
        sort_array(collect_list(value_col)).alias(name)
    )


def collect_sorted_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name: str,
    as_rows: str = "count()",
) -> DataFrame:
    """Collect each group's non-null values, with duplicates, into an ascending (possibly empty) array."""
    value_counts = rows.groupBy(*group_cols, value_col).agg(count("*").alias("_copies"))
    value_counts = require_array_fits(
        value_counts, group_cols, value_col, as_rows, col("_copies")
    )
    run = when(col(value_col).isNotNull(), struct(value_col, "_copies"))
    sorted_runs = sort_array(collect_list(run))
    expanded_runs = transform(
        sorted_runs, lambda x: array_repeat(x[value_col], x["_copies"].cast("int"))
    )
    return value_counts.groupBy(*group_cols).agg(flatten(expanded_runs).alias(name))
