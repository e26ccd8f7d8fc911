"""Helpers for splitting text into lines, words and CSV fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Quotes inside a quoted field are escaped by doubling (RFC 4180). Spark defaults to a backslash.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


def words_of(line: Column) -> Column:
    """Split `line` on single spaces, keeping empty tokens: k spaces produce k + 1 words."""
    return split(line, " ")


def lines_of(text: Column) -> Column:
    """Split `text` into lines, returning null for null or empty text.

    Lines end with CRLF, CR or LF. A trailing line break does not add an empty line.
    """
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    body = when(
        normalized.endswith("\n"), left(normalized, length(normalized) - 1)
    ).otherwise(normalized)
    return when(text != "", split(body, "\n"))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def parse_csv_line(line: Column, column_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of unquoted strings.

    Empty or missing fields become null, and extra fields are dropped.
    """
    return from_csv(line, lit(build_string_schema(column_names).json()), CSV_QUOTING)


def csv_cell_count(record: Column, delimiter: str = ",") -> Column:
    """Count the fields in a CSV record, including empty ones.

    A field is treated as quoted only if it starts with a quote.
    """
    delimiter_pattern = re.escape(delimiter)
    unquoted = regexp_replace(
        record, rf'(?:\A|(?<={delimiter_pattern}))(?:"[^"]*+")++', ""
    )
    return regexp_count(unquoted, lit(delimiter_pattern)) + 1
