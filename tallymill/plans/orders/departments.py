"""Sales, customer and revenue metrics by department."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    desc_nulls_last,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.times import utc_clock_to_timestamp
from tallymill.operators.clipping import clip_outliers
from tallymill.operators.distributions import exact_percentiles
from tallymill.operators.joins import combine_metrics
from tallymill.operators.lists import (
    collect_sorted_values,
    distinct_values,
    require_array_fits,
)
from tallymill.plans.orders.dimensions import filter_dated_orders


def kpis(
    orders: DataFrame, by: str = "department", products: DataFrame | None = None
) -> DataFrame:
    """Compute order, customer, product, revenue and order value KPIs, sorted by revenue descending.

    Standard deviation and variance are sample statistics; skewness is a population statistic. Pass
    each group's distinct `products`, if already available, to avoid recomputing them.
    """
    if products is None:
        distinct_metrics = _aggregate_distinct(
            orders, by, unique_customers="customer_id", unique_products="product"
        )
    else:
        distinct_products = products.select(by, col("product").alias("unique_products"))
        distinct_metrics = _aggregate_distinct(
            orders, by, distinct_products, unique_customers="customer_id"
        )
    return _build_kpi_report(by, _moments(orders, by), distinct_metrics)


def _moments(orders: DataFrame, by: str, *extra_aggs: Column) -> DataFrame:
    """Compute the non-distinct KPIs and any `extra_aggs` for each group."""
    amount = col("amount")
    mean = round_money(try_divide(exact_sum(amount), count(amount)))
    # Merging partial moments introduces floating-point error, even when all amounts are equal.
    skewness = when(F.min(amount) < F.max(amount), F.skewness(amount))
    return orders.groupBy(by).agg(
        count("order_id").alias("total_orders"),
        money_sum(amount).alias("total_revenue"),
        mean.alias("avg_order_value"),
        mean.alias("mean_order_value"),
        F.max(amount).alias("max_order_value"),
        F.min(amount).alias("min_order_value"),
        F.round(stddev_samp(amount), 2).alias("stddev_order_value"),
        F.round(var_samp(amount), 2).alias("variance_order_value"),
        F.round(skewness, 4).alias("skewness_amount"),
        *extra_aggs,
    )


def _aggregate_distinct(
    orders: DataFrame, by: str, precomputed: DataFrame | None = None, **count_cols: str
) -> DataFrame:
    """Count the distinct values of `count_cols` and sum the distinct amounts for each group.

    All aggregates share one scan. Moments are computed separately to avoid widening every shuffled row.
    The columns of `precomputed` are also counted and must already be deduplicated within each group.
    """
    sum_metric = "revenue_distinct_amounts"
    source_cols = {**count_cols, sum_metric: "amount"}
    aliased = orders.select(
        by, *(col(name).alias(metric) for metric, name in source_cols.items())
    )
    deduplicated = aliased.groupingSets(
        [[by, metric] for metric in source_cols], by, *source_cols
    ).count()
    count_metrics = list(count_cols)
    if precomputed is not None:
        deduplicated = deduplicated.unionByName(precomputed, allowMissingColumns=True)
        count_metrics += precomputed.drop(by).columns
    count_aggs = (count(metric).alias(metric) for metric in count_metrics)
    return deduplicated.groupBy(by).agg(
        *count_aggs, exact_sum(col(sum_metric)).alias(sum_metric)
    )


def _build_kpi_report(by: str, *metric_dfs: DataFrame) -> DataFrame:
    report = combine_metrics(metric_dfs, [by])
    leading_cols = [by, "total_orders", "unique_customers", "unique_products"]
    remaining_cols = [name for name in report.columns if name not in leading_cols]
    return report.select(*leading_cols, *remaining_cols).orderBy(
        desc_nulls_last("total_revenue")
    )


def estimate_distinct_customers(
    orders: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Return the order count and approximate distinct customer count per department."""
    return orders.groupBy("department").agg(
        count("order_id").alias("total_orders"),
        approx_count_distinct("customer_id", relative_error).alias(
            "approx_unique_cust"
        ),
    )


def compute_amount_quartiles(orders: DataFrame) -> DataFrame:
    """Compute the count, exact quartiles and median of amounts, omitting departments with none."""
    return exact_percentiles(
        orders, ["department"], "amount", [25, 50, 75]
    ).withColumnsRenamed(
        {
            "count": "amounts",
            "p25": "lower_quartile",
            "p50": "median_amount",
            "p75": "upper_quartile",
        }
    )


def sigma_clip_amounts(orders: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Summarize each department's amounts, if any, after iterative clipping at `deviations` sigma."""
    return clip_outliers(orders, "department", "amount", deviations).withColumnsRenamed(
        {stat: f"{stat}_amount" for stat in ("mean", "stddev", "min", "max")}
    )


def product_catalogue(orders: DataFrame) -> DataFrame:
    """Return a sorted array of the distinct products sold by each department."""
    return distinct_values(
        orders, ["department"], "product", "product_catalogue", "product_ranking"
    )


def collect_daily_products(orders: DataFrame) -> DataFrame:
    """Collect a sorted product array per department and order date, keeping duplicates and null dates."""
    dated = orders.withColumn("order_date", col("order_ts").cast("date"))
    group_cols = ["department", "order_date"]
    fallback_report = "department_daily_product_counts"
    return collect_sorted_values(
        dated, group_cols, "product", "all_orders_products", fallback_report
    )


def count_daily_products(orders: DataFrame) -> DataFrame:
    """Count rows per department, date and product, without the size limit of `collect_daily_products`."""
    sales = orders.filter(col("product").isNotNull())
    order_date = col("order_ts").cast("date").alias("order_date")
    return sales.groupBy("department", order_date, "product").agg(
        count("*").alias("order_rows")
    )


def get_first_and_last_product(orders: DataFrame) -> DataFrame:
    """Return each department's first and last sale, ordered by timestamp, order ID and product."""
    sale = struct("order_ts", "order_id", "product")
    sales = filter_dated_orders(orders.filter(col("product").isNotNull()))
    first_last_sales = sales.groupBy("department").agg(
        F.min(sale).alias("first"), F.max(sale).alias("last")
    )
    return first_last_sales.select(
        "department",
        col("first.product").alias("first_product_seen"),
        utc_clock_to_timestamp(col("first.order_ts")).alias("first_order_ts"),
        col("last.product").alias("last_product_seen"),
        utc_clock_to_timestamp(col("last.order_ts")).alias("last_order_ts"),
    )


def build_overview(orders: DataFrame) -> DataFrame:
    """Combine all metrics into one row per department, sorted by revenue descending.

    The product count, catalogue and first and last sale are derived from the same aggregation by
    department and product, so they share a single scan.
    """
    is_sale = col("order_ts").isNotNull() & col("product").isNotNull()
    sale = when(is_sale, struct("order_ts", "order_id", "product"))
    sales_by_product = orders.withColumn("sale", sale).groupBy("department", "product")
    first_last_sales = sales_by_product.agg(
        F.min("sale").alias("first"), F.max("sale").alias("last")
    )
    size_checked = require_array_fits(
        first_last_sales, ["department"], "product", as_rows="product_ranking"
    )
    product_metrics = size_checked.groupBy("department").agg(
        count("product").alias("unique_products"),
        F.min("first")["product"].alias("first_product_seen"),
        F.max("last")["product"].alias("last_product_seen"),
        sort_array(collect_list("product")).alias("product_catalogue"),
    )
    approx_customers = approx_count_distinct("customer_id").alias("approx_unique_cust")
    distinct_metrics = _aggregate_distinct(
        orders, "department", unique_customers="customer_id"
    )
    report = _build_kpi_report(
        "department",
        _moments(orders, "department", approx_customers),
        distinct_metrics,
        product_metrics,
    )
    extra_cols = [
        "approx_unique_cust",
        "first_product_seen",
        "last_product_seen",
        "product_catalogue",
    ]
    return report.select(*report.drop(*extra_cols).columns, *extra_cols)
