"""Date and timestamp parsing, formatting and conversion.

Source systems write UTC timestamps without a time zone. Reports process them as `timestamp_ntz`
so that dates and hours do not depend on the session time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    lpad,
    next_day,
    octet_length,
    regexp_replace,
    split,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    unix_timestamp,
    when,
)

# The length of `yyyy-MM-dd HH:mm:ss`, and the separator positions that enforce its field widths.
_TIME_LENGTH = 19
_SEPARATORS = {5: b"-", 11: b" ", 17: b":"}
_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"


def parse_time(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` string as `timestamp_ntz`, returning null if invalid.

    The cast validates the digits and calendar date, but also accepts short fields, a sign, year 0,
    padding, fractional seconds and time zones. Checking a few bytes rejects those at a fraction of
    the cost of a regular expression.
    """
    raw_bytes = text.cast("binary")
    matches_format = (octet_length(text) == _TIME_LENGTH) & (text >= "0001")
    for position, separator in _SEPARATORS.items():
        matches_format &= substring(raw_bytes, position, 1) == separator
    matches_format &= substring(raw_bytes, _TIME_LENGTH, 1).between(b"0", b"9")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` or `yyyyMMdd` string as a date, returning null if invalid."""
    iso_date = regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return when(
        text.rlike(r"\A(?!0000)(\d{4}-\d\d-\d\d|\d{8})\z"), iso_date.try_cast("date")
    )


def date_literal(day: dt.date) -> Column:
    """Return `day` as a date literal that is independent of the JVM time zone."""
    return lit(day.isoformat()).cast("date")


def format_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Format date parts as a string like `Jul-04-2023`.

    This is much cheaper than formatting a date when the parts are already available.
    """
    month_name = element_at(split(lit(_MONTH_NAMES), " "), month)
    return concat(month_name, lpad(day, 3, "-0"), lpad(year, 5, "-000"))


def utc_clock_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a `timestamp` with second precision."""
    return timestamp_seconds(unix_timestamp(utc_time))


def timestamp_to_utc_clock(timestamp: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz` with second precision.

    This is the inverse of `utc_clock_to_timestamp`.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + unix_seconds(timestamp).cast("interval second")


def month_start(time: Column) -> Column:
    """Return the first day of the month for a date or `timestamp_ntz`."""
    return trunc(time.cast("date"), "month")


def next_sunday(time: Column) -> Column:
    """Return the first Sunday strictly after a date or `timestamp_ntz`, which labels the reporting week."""
    return next_day(time.cast("date"), "Sunday")
