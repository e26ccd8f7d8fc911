"""Revenue trend reports. Orders without a valid order timestamp are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    get,
    grouping_id,
    lit,
    month,
    year,
)

from tallymill.functions.money import exact_sum, money_sum
from tallymill.functions.times import next_sunday
from tallymill.operators.running import with_period_trend
from tallymill.plans.orders.dimensions import filter_dated_orders


def aggregate_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by order date and department. Supports streaming input."""
    by_day = filter_dated_orders(orders).groupBy("order_date", "department")
    return by_day.agg(
        count("order_id").alias("total_orders"),
        money_sum(col("amount")).alias("daily_revenue"),
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue and its running total.

    Despite its legacy name, `wow_change` is the change from the previous day that had orders.
    """
    by_day = filter_dated_orders(orders).groupBy("order_date")
    revenue = by_day.agg(money_sum(col("amount")).alias("daily_revenue"))
    return with_period_trend(
        revenue, [], "order_date", "daily_revenue"
    ).withColumnsRenamed(
        {"previous_amount": "prev_day_revenue", "change": "wow_change"}
    )


def compute_weekly_trend(orders: DataFrame) -> DataFrame:
    """Compute revenue and week-over-week change per department and reporting week."""
    sales = filter_dated_orders(orders.filter(col("amount").isNotNull()))
    by_week = sales.groupBy(
        "department", next_sunday(col("order_date")).alias("next_sunday")
    )
    revenue = by_week.agg(money_sum(col("amount")).alias("weekly_revenue"))
    trend = with_period_trend(
        revenue, ["department"], "next_sunday", "weekly_revenue", step_days=7
    )
    return trend.withColumnsRenamed(
        {"previous_amount": "prev_week_revenue", "change": "weekly_change"}
    )


def roll_up_revenue(orders: DataFrame) -> DataFrame:
    """Roll up order count and revenue by department, year and month, with subtotals and a grand total.

    `level` identifies the rollup level, since a null department may also be a group of its own.
    Totals are rolled up from the monthly aggregates, so the orders are grouped only once.
    """
    period_columns = [
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
    ]
    monthly_totals = (
        filter_dated_orders(orders)
        .groupBy("department", *period_columns)
        .agg(count("*").alias("order_rows"), exact_sum(col("amount")).alias("revenue"))
    )
    level = get(lit(["month", "year", "department", "all"]), bit_count(grouping_id()))
    return monthly_totals.rollup("department", "order_year", "order_month").agg(
        level.alias("level"),
        F.sum("order_rows").alias("order_rows"),
        money_sum(col("revenue")).alias("revenue"),
    )
