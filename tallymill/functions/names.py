"""Quoting for column names that come from file headers and may contain any character."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Return the top-level column named exactly `name`, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
