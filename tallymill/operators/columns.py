"""Rename, cast and drop columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

from tallymill.functions.cells import parse_cell
from tallymill.functions.names import column_named


def rename_by_position(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Rename columns by position, defaulting to `_1`, `_2`, ... if no names are given."""
    if names is None:
        names = [f"_{position}" for position in range(1, len(df.columns) + 1)]
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, ignoring whitespace around exported header names. Missing columns are skipped."""
    names_to_drop = {name.strip() for name in names}
    return df.drop(*[name for name in df.columns if name.strip() in names_to_drop])


def parse_columns(
    df: DataFrame, types: Mapping[str, str] | StructType, padded: bool = True
) -> DataFrame:
    """Cast the named columns to the given types using `parse_cell`."""
    if isinstance(types, StructType):
        types = {field.name: field.dataType.simpleString() for field in types}
    return df.withColumns(
        {
            name: parse_cell(column_named(name).cast("string"), data_type, padded)
            for name, data_type in types.items()
        }
    )


def prevent_filter_pushdown(df: DataFrame, *names: str) -> DataFrame:
    """Return the same rows, forcing the named columns to be evaluated before downstream filters on them.

    Spark pushes a filter below a projection by inlining the projected expressions into the
    predicate, so a parsed column would be re-parsed for every reference. A filter on a generator's
    output can't be pushed down, and this generator emits exactly one row per input row.
    """
    other_cols = [column_named(name) for name in df.columns if name not in names]
    generator = inline(array(struct(*[column_named(name) for name in names])))
    return df.select(*other_cols, generator).select(
        *[column_named(name) for name in df.columns]
    )
