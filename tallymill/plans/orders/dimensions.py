"""Order timestamp parsing and calendar dimensions for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, dayofweek, hour, weekofyear

from tallymill.functions.times import (
    format_date_parts,
    parse_time,
    timestamp_to_utc_clock,
    utc_clock_to_timestamp,
)
from tallymill.operators.columns import prevent_filter_pushdown

TIME_COLUMNS = ("order_ts", "ship_ts", "delivered_ts")


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse timestamp strings as `timestamp_ntz` in UTC. Invalid values become null."""
    timestamp_cols = [name for name in TIME_COLUMNS if name in raw_orders.columns]
    return raw_orders.withColumns(
        {name: parse_time(col(name)) for name in timestamp_cols}
    )


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null `order_ts` and add `order_date`."""
    filtered = prevent_filter_pushdown(orders, "order_ts").filter(
        col("order_ts").isNotNull()
    )
    return filtered.withColumn("order_date", col("order_ts").cast("date"))


def with_ltz_timestamps(orders: DataFrame) -> DataFrame:
    """Convert UTC `timestamp_ntz` columns to `timestamp`, the type used in published output."""
    return orders.withColumns(
        {name: utc_clock_to_timestamp(col(name)) for name in TIME_COLUMNS}
    )


def with_ntz_timestamps(published_orders: DataFrame) -> DataFrame:
    """Convert published timestamps back to UTC `timestamp_ntz`, the type that reports expect."""
    return published_orders.withColumns(
        {name: timestamp_to_utc_clock(col(name)) for name in TIME_COLUMNS}
    )


def with_time_dimensions(orders: DataFrame) -> DataFrame:
    """Add the order date, year, month, ISO week, day of week (1 is Sunday), day of month and hour."""
    date = col("order_date")
    year = F.year(date)
    month = F.month(date)
    day = dayofmonth(date)
    dimensions = orders.withColumn(
        "order_date", col("order_ts").cast("date")
    ).withColumns(
        {
            "order_year": year,
            "order_month": month,
            "order_week": weekofyear(date),
            "order_dow": dayofweek(date),
            "order_dom": day,
            "order_hour": hour("order_ts"),
            "order_date_fmt": format_date_parts(year, month, day),
        }
    )
    return with_ltz_timestamps(dimensions)
