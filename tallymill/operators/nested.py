"""Convert between flat columns, structs and arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tallymill.functions.names import column_named


def nest_columns(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    """Nest `fields` into a non-null struct column at the position of the first field."""
    struct = F.struct(*[column_named(field) for field in fields]).alias(struct_col)
    retained_cols = [column for column in df.columns if column not in fields[1:]]
    return df.select(
        *[
            struct if column == fields[0] else column_named(column)
            for column in retained_cols
        ]
    )


def flatten(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields. A null struct produces null fields."""
    columns = [column_named(column) for column in df.columns]
    index = df.columns.index(struct_col)
    fields = [
        columns[index][field].alias(field)
        for field in df.schema[struct_col].dataType.names
    ]
    return df.select(*columns[:index], *fields, *columns[index + 1 :])


def explode_with_position(
    df: DataFrame, array_col: str, position: str, element: str
) -> DataFrame:
    """Explode an array into rows with 1-based positions. Null or empty arrays produce no rows."""
    exploded = df.select(
        "*", posexplode(column_named(array_col)).alias(position, element)
    )
    return exploded.drop(array_col).withColumn(position, col(position) + 1)
