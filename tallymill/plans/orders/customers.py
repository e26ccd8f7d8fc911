"""Customer activity over time. Null `customer_id` values and orders without a valid `order_ts` are ignored."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    months_between,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.times import date_literal, month_start, utc_clock_to_timestamp
from tallymill.operators.running import compute_running_history
from tallymill.operators.sketches import find_hot_keys, estimate_rolling_distinct
from tallymill.plans.orders.dimensions import filter_dated_orders


def _filter_customer_orders(orders: DataFrame) -> DataFrame:
    return filter_dated_orders(orders.filter(col("customer_id").isNotNull()))


def running_spend(orders: DataFrame) -> DataFrame:
    """Number each customer's visits chronologically, with running spend and days since the previous visit.

    A visit consists of all orders a customer placed in the same second.
    """
    by_visit = _filter_customer_orders(orders).groupBy("customer_id", "order_ts")
    visit_spend = by_visit.agg(zeroifnull(exact_sum(col("amount"))).alias("spend"))
    gap_days = datediff(col("order_ts").cast("date"), col("previous_time").cast("date"))
    hot_keys = find_hot_keys(orders, "customer_id")
    return compute_running_history(
        visit_spend, "customer_id", "order_ts", "spend", hot_keys
    ).select(
        "customer_id",
        utc_clock_to_timestamp(col("order_ts")).alias("order_ts"),
        col("position").alias("visit_no"),
        round_money(col("spend")).alias("spend"),
        round_money(col("running_total")).alias("running_spend"),
        gap_days.alias("days_since_previous"),
    )


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first order."""
    active_months = (
        _filter_customer_orders(orders)
        .groupBy("customer_id", month_start(col("order_date")).alias("month"))
        .agg(exact_sum(col("amount")).alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), money_sum(col("spend")).alias("revenue")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "revenue",
    )


def count_monthly_customer_movement(orders: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month, from the first order to the last.

    Retained customers also ordered in the previous month; returning customers last ordered before
    that. Lapsed customers ordered in the previous month but not in the current one.
    """
    month = month_start(col("order_date")).alias("month_start")
    last_active = lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    active_months = (
        _filter_customer_orders(orders).select("customer_id", month).distinct()
    )
    previous_active_month = col("previous")
    previous_month = add_months("month_start", -1)
    monthly_counts = (
        active_months.withColumn("previous", last_active)
        .groupBy("month_start")
        .agg(
            count("*").alias("active_customers"),
            count_if(previous_active_month.isNull()).alias("new_customers"),
            count_if(previous_active_month == previous_month).alias(
                "retained_customers"
            ),
            count_if(previous_active_month < previous_month).alias(
                "returning_customers"
            ),
        )
    )
    month_window = Window.orderBy("month_start")
    span_end = coalesce(
        add_months(lead("month_start").over(month_window), -1), "month_start"
    )
    # Fill gaps: each month with orders also generates rows for the empty months that follow it.
    with_spans = monthly_counts.withColumn(
        "span", sequence("month_start", span_end, expr("INTERVAL 1 MONTH"))
    )
    count_cols = [
        when(col("pos") == 0, col(name)).otherwise(0).alias(name)
        for name in monthly_counts.columns[1:]
    ]
    exploded = with_spans.select("*", posexplode("span"))
    gap_filled = exploded.select(col("col").alias("month_start"), *count_cols)
    previous_active_count = zeroifnull(lag("active_customers").over(month_window))
    return gap_filled.withColumn(
        "lapsed_customers", previous_active_count - col("retained_customers")
    )


def estimate_rolling_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers per order date: daily, over the last `window_days` days and to date."""
    estimates = estimate_rolling_distinct(
        filter_dated_orders(orders), "order_date", "customer_id", window_days
    )
    return estimates.withColumnsRenamed(
        {
            "rows": "order_rows",
            "on_day": "day_customers",
            "in_window": f"customers_{window_days}d",
            "to_date": "customers_to_date",
        }
    )


def compute_rfm(orders: DataFrame, report_date: dt.date) -> DataFrame:
    """Compute each customer's recency (days from last order to `report_date`), order count and spend."""
    as_of_date = date_literal(report_date)
    by_customer = _filter_customer_orders(orders).groupBy("customer_id")
    return by_customer.agg(
        datediff(as_of_date, F.max("order_date")).alias("recency_days"),
        count("*").alias("order_rows"),
        zeroifnull(money_sum(col("amount"))).alias("spend"),
    )
