"""Column expressions shared by the corpus operators.

Documents are rows with `doc_id` and `text` columns. Operators that pass their input columns through
wrap them in a single struct to avoid name collisions with temporary columns. An output column
replaces any input column with the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tallymill.functions.names import column_named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "row"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words that `split_words(text)` would return."""
    return regexp_count(text, lit(WORD_PATTERN))


def document_key() -> Column:
    """Return a key that identifies and sorts documents, even with null or duplicate IDs.

    The key is never null and sorts by `doc_id`, nulls last. Rows with the same ID and text share a
    key and are treated as the same document.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise Spark re-evaluates an expression referenced in an array lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def wrap_row(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Wrap all columns of `df` in the `ROW_COLUMN` struct and add `temp_columns` alongside it."""
    row_struct = struct(*map(column_named, df.columns)).alias(ROW_COLUMN)
    return df.select(
        row_struct, *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_row(df: DataFrame, /, **outputs: Column) -> DataFrame:
    """Expand the `ROW_COLUMN` struct. `outputs` replace columns of the same name or are appended."""
    pending, columns = dict(outputs), []
    for name in df.schema[ROW_COLUMN].dataType.names:
        replacement = pending.pop(name.lower(), None)
        original = col(ROW_COLUMN).getField(name).alias(name)
        columns.append(
            original if replacement is None else replacement.alias(name.lower())
        )
    return df.select(
        *columns, *(column.alias(name) for name, column in pending.items())
    )
