"""Rankings of sales reps, products, hours and individual orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    hour,
    lag,
    rank,
    when,
)

from tallymill.functions.money import money_sum, round_money
from tallymill.functions.times import month_start
from tallymill.operators.distributions import with_cumulative_weight
from tallymill.operators.ranking import rank_within_groups
from tallymill.plans.orders.dimensions import filter_dated_orders


def _rank_within_department(
    orders: DataFrame, entity_col: str, counts: str | None = None
) -> DataFrame:
    """Rank `entity_col` by revenue within each department, with order counts and the gap to the leader."""
    order_count = F.sum(counts) if counts else count("order_id")
    totals = orders.groupBy("department", entity_col).agg(
        money_sum(col("amount")).alias("revenue"), order_count.alias("orders")
    )
    ranked = rank_within_groups(
        totals, ["department"], "revenue", tie_breakers=[entity_col]
    )
    return ranked.withColumn("rev_gap_to_leader", col("revenue") - col("top_value"))


def rank_reps(orders: DataFrame, counts: str | None = None) -> DataFrame:
    """Rank and sort reps by revenue within each department, with the previous and next rep's revenue.

    For pre-aggregated input, `counts` names the column holding each row's order count.
    """
    ranked = _rank_within_department(orders, "rep_name", counts).select(
        "department",
        "rep_name",
        col("revenue").alias("rep_revenue"),
        col("orders").alias("rep_orders"),
        "row_number",
        "rank",
        "dense_rank",
        col("previous_value").alias("prev_rep_rev"),
        col("next_value").alias("next_rep_rev"),
        "rev_gap_to_leader",
    )
    return ranked.orderBy("department", "row_number")


def rank_products(orders: DataFrame) -> DataFrame:
    """Rank products by revenue within each department, with the gap to the best seller."""
    return _rank_within_department(orders, "product").select(
        "department",
        "product",
        col("revenue").alias("product_revenue"),
        col("orders").alias("product_orders"),
        "rank",
        "dense_rank",
        "rev_gap_to_leader",
    )


def classify_products_abc(
    orders: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue within each department.

    Class A is the smallest set of top products that reaches `a_share` of that revenue, B extends the
    cumulative share to `b_share`, and C is the long tail. Ties are broken by product name.
    """
    totals = orders.groupBy("department", "product").agg(
        money_sum(col("amount")).alias("revenue")
    )
    sort_order = [desc("revenue"), asc_nulls_last("product")]
    cumulative = with_cumulative_weight(
        totals.filter(col("revenue") > 0), ["department"], sort_order, "revenue"
    )
    preceding_revenue = col("weight_before")
    total_revenue = round_money(col("group_weight"))
    preceding_share = round_money(preceding_revenue) / total_revenue
    revenue_class = (
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
    )
    return cumulative.select(
        "department",
        "product",
        col("revenue").alias("product_revenue"),
        (round_money(preceding_revenue + col("revenue")) / total_revenue).alias(
            "cumulative_share"
        ),
        revenue_class.alias("revenue_class"),
    )


def get_top_reps_by_month(orders: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` reps by dense rank per department and month, with their prior-month rank."""
    sales = filter_dated_orders(orders.dropna(subset=["rep_name", "amount"]))
    month = month_start(col("order_date")).alias("month_start")
    totals = sales.groupBy("department", month, "rep_name").agg(
        money_sum(col("amount")).alias("rep_revenue")
    )
    ranked = rank_within_groups(
        totals, ["department", "month_start"], "rep_revenue", ["rep_name"]
    )
    rep_window = Window.partitionBy("department", "rep_name").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(rep_window) == add_months(
        "month_start", -1
    )
    rank_history = ranked.select(
        *totals.columns,
        col("dense_rank").alias("rep_rank"),
        when(is_consecutive_month, lag("dense_rank").over(rep_window)).alias(
            "prev_month_rank"
        ),
    )
    return rank_history.filter(col("rep_rank") <= k)


def build_hourly_profile(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by day of week and hour, ranked by order volume."""
    hourly_metrics = (
        filter_dated_orders(orders)
        .groupBy(
            dayofweek("order_date").alias("order_dow"),
            hour("order_ts").alias("order_hour"),
        )
        .agg(
            count("*").alias("order_rows"),
            count_distinct("customer_id").alias("unique_customers"),
            money_sum(col("amount")).alias("revenue"),
        )
    )
    return hourly_metrics.withColumn(
        "busy_rank", rank().over(Window.orderBy(desc("order_rows")))
    )


def get_largest_orders(orders: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` orders by amount, ranked in `place`. Break ties by ID, customer and product."""
    tie_breakers = ["order_id", "customer_id", "product"]
    sort_order = [desc("amount"), *[asc_nulls_last(name) for name in tie_breakers]]
    top_orders = orders.filter(col("amount").isNotNull()).orderBy(*sort_order).limit(k)
    row_number = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top_orders.select(row_number, *tie_breakers, "amount")
