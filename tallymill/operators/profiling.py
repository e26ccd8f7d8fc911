"""Profile a table's columns in a single pass, without shuffling its rows."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from tallymill.functions.cells import narrowest_type
from tallymill.functions.names import column_named


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values in each string column, skipping all-null columns."""
    names = df.columns
    if not names:
        return {}
    values = df.select(
        posexplode(array(*map(column_named, names))).alias("position", "cell")
    )
    types = values.dropna().groupBy("position").agg(narrowest_type(col("cell")))
    return {names[position]: data_type for position, data_type in types.collect()}


def describe_fields(df: DataFrame) -> DataFrame:
    """Return each column and struct field's path, position in its parent, type, and row and null counts."""
    field_profiles = [
        struct(
            lit(path).alias("field_path"),
            lit(position).alias("field_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("total_rows"),
            count_if(value.isNull()).alias("null_rows"),
        )
        for path, position, data_type, value in _walk_schema(df.schema)
    ]
    return df.agg(array(*field_profiles).alias("fields")).select(inline("fields"))


def _walk_schema(
    schema: StructType, prefix: str = "", parent: Column | None = None
) -> Iterator[tuple[str, int, str, Column]]:
    for position, field in enumerate(schema, start=1):
        value = column_named(field.name) if parent is None else parent[field.name]
        if isinstance(field.dataType, StructType):
            yield prefix + field.name, position, "struct", value
            yield from _walk_schema(field.dataType, f"{prefix}{field.name}.", value)
        else:
            yield prefix + field.name, position, field.dataType.simpleString(), value
