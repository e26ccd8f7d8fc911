"""Order reports built from the `raw_orders` and `order_updates` tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.quality import find_spelling_variants
from tallymill.plans.orders import (
    controls,
    customers,
    departments,
    dimensions,
    rankings,
    sla,
    trends,
    updates,
)
from tallymill.sources.tables import load_table

# Fixed defaults keep the reports reproducible: the extract date and the two subsequent runs.
EXTRACT_DATE = dt.date(2025, 1, 1)
MID_MONTH = dt.date(2025, 1, 15)
RUN_MOMENT = dt.datetime(2025, 1, 31, 6, 30, 45, tzinfo=dt.UTC)


def _load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_orders")


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.parse_orders(_load_raw_orders(spark, data_dir))


def _load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_updates")


def orders_time_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with parsed timestamps and calendar dimensions."""
    return dimensions.with_time_dimensions(_load_orders(spark, data_dir))


def orders_sla(
    spark: SparkSession, data_dir: str, run_at: dt.datetime = RUN_MOMENT
) -> DataFrame:
    """Evaluate each order against the SLAs: 2 days to ship and 7 days to deliver."""
    return sla.sla_report(
        _load_orders(spark, data_dir), controls.resolve_run_timestamp(run_at).date()
    )


def orders_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that breached the shipping or delivery SLA."""
    return sla.sla_breaches(_load_orders(spark, data_dir))


def department_sla_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping and delivery performance by department and month."""
    return sla.build_sla_scorecard(_load_orders(spark, data_dir))


def open_orders_overdue(
    spark: SparkSession, data_dir: str, report_date: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Return undelivered orders that are past their expected delivery date."""
    return sla.find_overdue_orders(_load_orders(spark, data_dir), report_date)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's orders awaiting dispatch or in transit at the end of each day."""
    return sla.compute_daily_backlog(_load_orders(spark, data_dir))


def delivery_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of days to deliver per department."""
    return sla.delivery_days(_load_orders(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per department."""
    return sla.estimate_delivery_percentiles(_load_orders(spark, data_dir))


def department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order, customer, product, revenue and order value KPIs per department."""
    return departments.kpis(_load_raw_orders(spark, data_dir))


def department_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs, approximate customer count, first and last product and catalogue per department."""
    return departments.build_overview(_load_orders(spark, data_dir))


def department_approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per department."""
    return departments.estimate_distinct_customers(_load_raw_orders(spark, data_dir))


def department_product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products sold by each department."""
    return departments.product_catalogue(_load_raw_orders(spark, data_dir))


def department_daily_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products ordered per department and day, including duplicates."""
    return departments.collect_daily_products(_load_orders(spark, data_dir))


def department_daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per department, day and product."""
    return departments.count_daily_products(_load_orders(spark, data_dir))


def department_first_last_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last product sold by each department."""
    return departments.get_first_and_last_product(_load_orders(spark, data_dir))


def order_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of order amounts per department."""
    return departments.compute_amount_quartiles(_load_raw_orders(spark, data_dir))


def order_amount_clipping(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Summarize order amounts per department after removing outliers by iterative sigma clipping."""
    return departments.sigma_clip_amounts(_load_raw_orders(spark, data_dir), deviations)


def rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales reps by revenue within each department."""
    return rankings.rank_reps(_load_raw_orders(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each department."""
    return rankings.rank_products(_load_raw_orders(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each department's products by cumulative revenue share."""
    return rankings.classify_products_abc(_load_raw_orders(spark, data_dir))


def monthly_top_reps(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` reps by dense rank per department and month, with their prior-month rank."""
    return rankings.get_top_reps_by_month(_load_orders(spark, data_dir), k)


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week by order volume."""
    return rankings.build_hourly_profile(_load_orders(spark, data_dir))


def orders_top_amounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty largest orders."""
    return rankings.get_largest_orders(_load_raw_orders(spark, data_dir), k)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, its running total and the change from the previous day with orders."""
    return trends.daily_trend(_load_orders(spark, data_dir))


def weekly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue, its running total and the week-over-week change per department."""
    return trends.compute_weekly_trend(_load_orders(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by department, year and month, with subtotals and a grand total."""
    return trends.roll_up_revenue(_load_orders(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's visits with running spend and days since the previous visit."""
    return customers.running_spend(_load_orders(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first order month."""
    return customers.build_cohorts(_load_orders(spark, data_dir))


def customer_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customers.count_monthly_customer_movement(_load_orders(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct customer counts."""
    return customers.estimate_rolling_customers(_load_orders(spark, data_dir))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each updated order with its validity interval."""
    return updates.build_version_history(_load_updates(spark, data_dir))


def orders_as_known(
    spark: SparkSession, data_dir: str, day: dt.date = MID_MONTH
) -> DataFrame:
    """Return a snapshot of orders as of the update batch for `day`."""
    return updates.known_orders(
        _load_raw_orders(spark, data_dir), _load_updates(spark, data_dir), day
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue for each status transition caused by the updates."""
    return updates.status_transitions(
        _load_raw_orders(spark, data_dir), _load_updates(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the whole extract."""
    return controls.reconciliation(_load_raw_orders(spark, data_dir))


def order_repeats_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders in the extract and how much they inflate revenue."""
    return controls.find_duplicate_orders(_load_raw_orders(spark, data_dir))


def orders_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract rows with missing, unparseable or implausible values, by issue type."""
    return controls.count_quality_issues(_load_raw_orders(spark, data_dir))


def orders_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants that split a customer, rep, department or product in reports."""
    return find_spelling_variants(
        _load_raw_orders(spark, data_dir), controls.NAME_COLUMNS
    )


def run_audit_row(
    spark: SparkSession, data_dir: str, run_at: dt.datetime = RUN_MOMENT
) -> DataFrame:
    """Return an audit row with the run timestamp and input row count."""
    return controls.build_audit_row(_load_raw_orders(spark, data_dir), run_at)
