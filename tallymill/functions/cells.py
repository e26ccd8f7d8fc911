"""Strict parsing and type inference for string columns.

A plain cast accepts `12f`, `0x1p3` and `NaN` as numbers and `y` as true, and in ANSI mode a single
malformed value fails the job. These parsers accept only standard formats and return null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, octet_length, when

_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
}

# Values matching these patterns are too short to overflow, so they need no trial cast.
SAFE_CAST_PATTERNS = {
    "int": r"[+-]?[01]?\d{1,9}+",
    "bigint": r"[+-]?[0-8]?\d{1,18}+",
    "double": r"[+-]?\d{1,99}+\.?+\d*+",
    "boolean": _TYPE_PATTERNS["boolean"],
}


def parse_cell(text: Column, data_type: str, padded: bool = True) -> Column:
    """Parse `text` as `int`, `bigint`, finite `double`, `boolean` or `string`; return null if invalid.

    `padded` allows whitespace around numbers and booleans. Strings are returned unchanged.
    """
    if data_type == "string":
        return text
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"cannot read text as {data_type}; choose from {[*_TYPE_PATTERNS, 'string']}"
        )
    padding = r"\s*+" if padded else ""
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{padding}{_TYPE_PATTERNS[data_type]}{padding}\z")
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def narrowest_type(text: Column) -> Column:
    """Return an aggregate that infers the narrowest type compatible with every value.

    The order of preference is int, bigint, double, boolean, string. Nulls are ignored, and an empty
    or all-null column is inferred as string.
    """
    int_bit = 1
    bigint_bit = 2
    double_bit = 4
    boolean_bit = 8
    numeric_mask = int_bit | bigint_bit | double_bit
    bigint_value = parse_cell(text, "bigint", padded=False)
    is_boolean = (octet_length(text) <= len("false")) & _is_safe_to_cast(
        text, "boolean"
    )
    type_mask = (
        when(text.isNull(), None)
        # Signs, decimal points and digits all sort before letters.
        .when(text >= "A", is_boolean.cast("int") * boolean_bit)
        .when(_is_safe_to_cast(text, "int"), numeric_mask)
        .when(text.contains(".") & _is_safe_to_cast(text, "double"), double_bit)
        .when(parse_cell(text, "double", padded=False).isNull(), 0)
        .when(bigint_value.isNull(), double_bit)
        .when(bigint_value.between(-(2**31), 2**31 - 1), numeric_mask)
        .otherwise(bigint_bit | double_bit)
    )
    common_mask = bit_and(type_mask)
    return (
        when(common_mask.bitwiseAND(int_bit) > 0, "int")
        .when(common_mask.bitwiseAND(bigint_bit) > 0, "bigint")
        .when(common_mask.bitwiseAND(double_bit) > 0, "double")
        .when(common_mask.bitwiseAND(boolean_bit) > 0, "boolean")
        .otherwise("string")
    )


def _is_safe_to_cast(text: Column, data_type: str) -> Column:
    return text.rlike(rf"\A{SAFE_CAST_PATTERNS[data_type]}\z")
