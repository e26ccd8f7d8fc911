"""Data quality checks and metrics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    struct,
    to_json,
    trim,
    try_divide,
    when,
)

from tallymill.operators.joins import null_safe_join


class MalformedInputError(ValueError):
    """Raised in strict mode when `bad_rows` rows contain malformed values that would be parsed as null."""

    def __init__(self, bad_rows: int, example: str):
        super().__init__(f"{bad_rows} rows hold an unreadable value, such as {example}")
        self.bad_rows = bad_rows


def require_parseable(
    df: DataFrame,
    is_malformed: Column,
    example_cols: Sequence[str],
    on_checked: Callable[[int], None] | None = None,
) -> None:
    """Validate all rows, raising `MalformedInputError` with the `example_cols` of a malformed row, if any.

    `on_checked` receives the total row count even if validation fails, which saves callers another scan.
    """
    errors = df.select(
        when(is_malformed, to_json(struct(*example_cols))).alias("fault")
    )
    total_rows, bad_rows, example = errors.agg(
        count("*"), count("fault"), F.min("fault")
    ).first()
    if on_checked:
        on_checked(total_rows)
    if bad_rows:
        raise MalformedInputError(bad_rows, example)


def count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return `faulty_rows`, `total_rows` and `faulty_share` for each named violation condition (`fault`).

    All conditions are counted in a single pass, and those that match no rows are still reported.
    """
    counts = [
        struct(lit(name).alias("fault"), count_if(condition).alias("faulty_rows"))
        for name, condition in conditions.items()
    ]
    totals = df.agg(array(*counts).alias("counts"), count("*").alias("total_rows"))
    violation_counts = totals.select(inline("counts"), "total_rows")
    return violation_counts.withColumn(
        "faulty_share", try_divide("faulty_rows", "total_rows")
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find strings that differ from a more frequent one in their column only by case or surrounding spaces.

    Returns `column_name`, the `spelling` with its `spelling_rows`, and the `usual_spelling` with its
    `usual_rows`. The usual spelling is the most frequent one, with ties going to the first by code point.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "spelling")
    spelling_counts = (
        unpivoted.filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("spelling_rows"))
        .withColumn("_name", lower(trim("spelling")))
    )
    most_frequent_first = struct(-col("spelling_rows"), "spelling")
    canonical = spelling_counts.groupBy("column_name", "_name").agg(
        count("*").alias("_spellings"),
        min_by("spelling", most_frequent_first).alias("usual_spelling"),
        F.max("spelling_rows").alias("usual_rows"),
    )
    variants = null_safe_join(
        spelling_counts,
        canonical.filter(col("_spellings") > 1),
        ["column_name", "_name"],
    )
    return variants.filter(col("spelling") != col("usual_spelling")).drop(
        "_name", "_spellings"
    )
