"""Shipping and delivery SLA metrics. Durations in days are differences between calendar dates."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    months_between,
    struct,
    when,
)

from tallymill.functions.times import date_literal, month_start, next_sunday
from tallymill.operators.columns import prevent_filter_pushdown
from tallymill.operators.sketches import percentiles
from tallymill.plans.orders.dimensions import TIME_COLUMNS, filter_dated_orders


@dataclass(frozen=True)
class ServiceLevels:
    """Shipping and delivery SLA thresholds, in days after the order date."""

    ship_days: int = 2
    delivery_days: int = 7


DEFAULT_SERVICE_LEVELS = ServiceLevels()


def _days_until(timestamp_col: str) -> Column:
    return datediff(col(timestamp_col).cast("date"), col("order_date"))


def with_sla(
    orders: DataFrame, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Add lead times and SLA breach flags (null for pending stages) and the expected delivery date."""
    dated = orders.withColumn("order_date", col("order_ts").cast("date"))
    return dated.withColumns(
        {
            "days_to_ship": _days_until("ship_ts"),
            "days_to_deliver": _days_until("delivered_ts"),
        }
    ).withColumns(
        {
            "ship_sla_breach": col("days_to_ship") > levels.ship_days,
            "delivery_sla_breach": col("days_to_deliver") > levels.delivery_days,
            "expected_delivery": date_add("order_date", levels.delivery_days),
        }
    )


def sla_report(
    orders: DataFrame, run_date: dt.date, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Return each order's SLA metrics, age in months as of `run_date` and reporting week."""
    age_months = months_between(date_literal(run_date), "order_date")
    return with_sla(orders, levels).select(
        "order_id",
        "order_date",
        "days_to_ship",
        "days_to_deliver",
        "ship_sla_breach",
        "delivery_sla_breach",
        "expected_delivery",
        F.round(age_months, 2).alias("months_since_order"),
        next_sunday(col("order_date")).alias("next_sunday"),
    )


def sla_breaches(
    orders: DataFrame, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Return orders that breached the shipping or delivery SLA."""
    orders_with_sla = with_sla(prevent_filter_pushdown(orders, *TIME_COLUMNS), levels)
    return orders_with_sla.filter("ship_sla_breach OR delivery_sla_breach").select(
        "order_id",
        "rep_name",
        "product",
        "days_to_ship",
        "days_to_deliver",
        "ship_sla_breach",
        "delivery_sla_breach",
        "expected_delivery",
    )


def build_sla_scorecard(
    orders: DataFrame, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Summarize volumes, breaches, mean delivery days and on-time rate by department and order month."""
    orders_with_sla = with_sla(filter_dated_orders(orders), levels)
    month = month_start(col("order_date")).alias("month_start")
    return orders_with_sla.groupBy("department", month).agg(
        count("*").alias("order_rows"),
        count("days_to_ship").alias("shipped"),
        count("days_to_deliver").alias("delivered"),
        count_if("ship_sla_breach").alias("ship_breaches"),
        count_if("delivery_sla_breach").alias("delivery_breaches"),
        avg("days_to_deliver").alias("avg_days_to_deliver"),
        avg((~col("delivery_sla_breach")).cast("int")).alias("on_time_rate"),
    )


def find_overdue_orders(
    orders: DataFrame,
    report_date: dt.date,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Return orders due before `report_date` that have no delivery timestamp in any row.

    The breach report misses these because it only flags a late delivery once it has happened.
    """
    order_status = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_ts").cast("date").alias("order_date"),
            bool_or(col("ship_ts").isNotNull()).alias("shipped"),
            bool_or(col("delivered_ts").isNotNull()).alias("delivered"),
        )
    )
    expected_delivery = date_add("order_date", levels.delivery_days)
    days_overdue = datediff(date_literal(report_date), expected_delivery)
    return order_status.filter(~col("delivered") & (days_overdue > 0)).select(
        "order_id",
        "order_date",
        expected_delivery.alias("expected_delivery"),
        days_overdue.alias("days_overdue"),
        "shipped",
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute order counts by stage and the end-of-day backlog per department and day with activity.

    Rows are deduplicated by `order_id`, using the earliest row's department and the earliest timestamp
    for each stage. As in `find_overdue_orders`, rows with a null ID can't be tracked and are dropped,
    and a stage with an unparseable timestamp is treated as not reached. Delivery implies dispatch on
    or before that date, and no stage is dated earlier than the one before it.
    """
    placement = when(col("order_ts").isNotNull(), struct("order_ts", "department"))
    rows_by_order = orders.filter(col("order_id").isNotNull()).groupBy("order_id")
    deduplicated = rows_by_order.agg(
        F.min(placement)["department"].alias("department"),
        *[F.min(name).alias(name) for name in TIME_COLUMNS],
    )
    order_date, ship_date, delivery_date = (
        col(name).cast("date") for name in TIME_COLUMNS
    )

    def clamp_to_order_date(date: Column) -> Column:
        return when(date.isNotNull(), greatest(date, order_date))

    stage_dates = filter_dated_orders(deduplicated).select(
        "department",
        order_date.alias("placed"),
        clamp_to_order_date(least(ship_date, delivery_date)).alias("dispatched"),
        clamp_to_order_date(delivery_date).alias("delivered"),
    )
    stages = ["placed", "dispatched", "delivered"]
    order_counts = stage_dates.groupBy("department", *stages).count()
    events = order_counts.unpivot(
        ["department", "count"], stages, "step", "day"
    ).dropna(subset="day")
    daily_counts = (
        events.groupBy("department", "day").pivot("step", stages).sum("count").fillna(0)
    )
    cumulative_window = Window.partitionBy("department").orderBy("day")
    return daily_counts.withColumns(
        {
            "awaiting_dispatch": F.sum(col("placed") - col("dispatched")).over(
                cumulative_window
            ),
            "in_transit": F.sum(col("dispatched") - col("delivered")).over(
                cumulative_window
            ),
        }
    )


def delivery_days(orders: DataFrame) -> DataFrame:
    """Compute the delivery count and cumulative share by days to deliver within each department.

    The cumulative share equals the on-time rate under an SLA of that many days.
    """
    grouped = with_sla(orders).groupBy("department", "days_to_deliver")
    delivery_counts = grouped.agg(count("days_to_deliver").alias("delivered")).filter(
        col("delivered") > 0
    )
    department_window = Window.partitionBy("department")
    cumulative_count = F.sum("delivered").over(
        department_window.orderBy("days_to_deliver")
    )
    return delivery_counts.withColumn(
        "share_by_then", cumulative_count / F.sum("delivered").over(department_window)
    )


def estimate_delivery_percentiles(
    orders: DataFrame, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of order-to-delivery time in seconds per department.

    Each estimate is an observed duration whose rank is off by at most `rank_error` times the row count.
    """
    seconds = (col("delivered_ts") - col("order_ts")).cast("bigint")
    probabilities = [percent / 100 for percent in percents]
    durations = orders.withColumn("seconds", seconds)
    estimates = percentiles(
        durations, "department", "seconds", probabilities, rank_error
    )
    return estimates.select(
        "department",
        col("count").alias("delivered"),
        *[
            col("percentiles")[i].alias(f"p{percent}_seconds")
            for i, percent in enumerate(percents)
        ],
    )
