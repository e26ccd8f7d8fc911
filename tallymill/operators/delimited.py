"""Parse delimited text with no quoting rules into typed columns.

Fields are matched by position and extra fields are ignored. Numbers may have surrounding whitespace.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallymill.functions.cells import SAFE_CAST_PATTERNS, parse_cell
from tallymill.operators.columns import prevent_filter_pushdown

TOO_FEW_FIELDS = "too_few_fields"


def parse_valid_records(
    lines: DataFrame, schema: StructType, separator: str = ",", strict: bool = False
) -> DataFrame:
    """Parse each `line` into a row of `schema`. Invalid lines are dropped, or fail the job if `strict`."""
    tokens = _split_line(separator)
    reason = _first_error(tokens, schema)
    is_valid = _passes_fast_validation(schema, separator) | reason.isNull()
    if strict:
        message = format_string("invalid line (%s): %s", reason, "line")
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    tokenised = prevent_filter_pushdown(
        lines.filter(is_valid).select(tokens.alias("pieces")), "pieces"
    )
    return tokenised.select(*_cast_fields(col("pieces"), schema))


def find_invalid_lines(
    lines: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Return the original rows that `parse_valid_records` rejects, with `field_count` and `reason` added.

    The reason is `too_few_fields` or the name of the first field that fails to parse.
    """
    candidates = lines.filter(~_passes_fast_validation(schema, separator)).withColumn(
        "_pieces", _split_line(separator)
    )
    checked = prevent_filter_pushdown(candidates, "_pieces").withColumns(
        {"field_count": size("_pieces"), "reason": _first_error(col("_pieces"), schema)}
    )
    return checked.filter(col("reason").isNotNull()).drop("_pieces")


def classified_lines(
    lines: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Validate each row once, returning a `valid` (parsed record) or `invalid` (rejected row) struct."""
    tokens = col("_pieces")
    reason = when(
        ~_passes_fast_validation(schema, separator), _first_error(tokens, schema)
    )
    tokenised = prevent_filter_pushdown(
        lines.withColumn("_pieces", _split_line(separator)), "_pieces"
    )
    invalid_record = struct(*lines.columns, size(tokens).alias("field_count"), "reason")
    return tokenised.withColumn("reason", reason).select(
        when(col("reason").isNull(), struct(*_cast_fields(tokens, schema))).alias(
            "valid"
        ),
        when(col("reason").isNotNull(), invalid_record).alias("invalid"),
    )


def _cast_fields(tokens: Column, schema: StructType) -> list[Column]:
    return [
        get(tokens, position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]


def _line_or_empty() -> Column:
    return coalesce("line", lit(""))


def _split_line(separator: str) -> Column:
    if not re.fullmatch(r"[^\w.+-]", separator):
        raise ValueError(
            "the separator must be one character that can't be part of a number or word"
        )
    return split(_line_or_empty(), re.escape(separator))


def _passes_fast_validation(schema: StructType, separator: str) -> Column:
    """Match typical valid lines with a single regex, so only the rest need per-field validation."""
    escaped_sep = re.escape(separator)
    field_patterns = [
        SAFE_CAST_PATTERNS.get(field.dataType.simpleString(), f"[^{escaped_sep}]*+")
        for field in schema
    ]
    return _line_or_empty().rlike(
        rf"\A{escaped_sep.join(field_patterns)}(?:{escaped_sep}|\z)"
    )


def _first_error(tokens: Column, schema: StructType) -> Column:
    reason = when(size(tokens) < len(schema), TOO_FEW_FIELDS)
    for position, field in enumerate(schema):
        if field.dataType != StringType():
            value = parse_cell(get(tokens, position), field.dataType.simpleString())
            reason = reason.when(value.isNull(), field.name)
    return reason
