"""Parse the purchase feed, then filter, transform and aggregate the parsed transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.functions.money import exact_sum, money_sum
from tallymill.operators.baskets import top_cooccurring_items
from tallymill.operators.delimited import (
    classified_lines,
    find_invalid_lines,
    parse_valid_records,
)
from tallymill.operators.lists import require_array_fits
from tallymill.operators.ranking import top_k_by_dense_rank
from tallymill.sources.schemas import TRANSACTIONS
from tallymill.storage import checkpoint_dataframe, materialize_table


def parse_transactions(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the valid lines into typed rows. If `strict` is set, an invalid line fails the job."""
    return parse_valid_records(lines, TRANSACTIONS, strict=strict)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail to parse, with their field count and rejection reason."""
    return find_invalid_lines(lines, TRANSACTIONS)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of `parse_transactions` and `get_rejected_lines` from a single scan of `lines`."""
    classified = materialize_table(
        classified_lines(lines, TRANSACTIONS), "classified-lines"
    )
    return tuple(
        classified.dropna(subset=column).select(f"{column}.*")
        for column in ("valid", "invalid")
    )


def high_quantity(transactions: DataFrame, threshold: int = 1) -> DataFrame:
    """Return transactions with a quantity greater than `threshold`."""
    return transactions.filter(col("quantity") > threshold)


def filter_by_category(
    transactions: DataFrame, category: str = "Electronics"
) -> DataFrame:
    """Return transactions that match `category` exactly."""
    return transactions.filter(col("category") == category)


def parse_category(lines: DataFrame, category: str = "Electronics") -> DataFrame:
    """Parse the valid lines in `category`. A substring pre-filter avoids splitting lines that can't match."""
    return filter_by_category(
        parse_transactions(lines.filter(col("line").contains(category))), category
    )


def product_names(transactions: DataFrame) -> DataFrame:
    """Return the product name of every transaction, including duplicates."""
    return transactions.select("product_name")


def with_points(transactions: DataFrame, points: int = 500) -> DataFrame:
    """Add a fixed number of loyalty points to each transaction."""
    return transactions.withColumn("points_obtained", lit(points))


def with_price_label(transactions: DataFrame) -> DataFrame:
    """Rename the price column to include the currency."""
    return transactions.withColumnRenamed("price", "price(in $)")


def _line_total() -> Column:
    return col("price") * col("quantity")


def summarize_customer_purchases(transactions: DataFrame) -> DataFrame:
    """Return each customer's transaction count, units, spend and sorted array of distinct products.

    Pre-aggregates by customer and product, so a high-volume customer's array is collected from one row
    per product instead of one per transaction.
    """
    product_totals = transactions.groupBy("customer_id", "product_name").agg(
        count("*").alias("transactions"),
        F.sum("quantity").alias("units"),
        exact_sum(_line_total()).alias("spend"),
    )
    product_totals = require_array_fits(
        product_totals, ["customer_id"], "product_name", "transactions_parse"
    )
    return product_totals.groupBy("customer_id").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("units").alias("units"),
        money_sum(col("spend")).alias("spend"),
        sort_array(collect_list("product_name")).alias("products"),
    )


def get_best_sellers(transactions: DataFrame, k: int = 3) -> DataFrame:
    """Return each category's top `k` products by dense rank of revenue, including ties."""
    product_totals = transactions.groupBy("category", "product_id").agg(
        F.sum("quantity").alias("units"), money_sum(_line_total()).alias("revenue")
    )
    return top_k_by_dense_rank(
        checkpoint_dataframe(product_totals), ["category"], "revenue", k, "revenue_rank"
    )


def summarize_category_returns(transactions: DataFrame) -> DataFrame:
    """Summarize sales, returns and net revenue by category. A negative quantity indicates a return."""
    quantity = col("quantity")
    category_totals = transactions.groupBy("category").agg(
        F.sum(greatest(quantity, lit(0))).alias("units_sold"),
        (-F.sum(least(quantity, lit(0)))).alias("units_returned"),
        zeroifnull(money_sum(when(quantity < 0, -_line_total()))).alias("refunds"),
        money_sum(_line_total()).alias("net_revenue"),
    )
    return category_totals.withColumn(
        "return_rate", try_divide("units_returned", "units_sold")
    )


def find_co_purchases(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Find each product's top `k` co-purchased products by shared buyer count, excluding returns."""
    purchases = transactions.filter(col("quantity") > 0)
    return top_cooccurring_items(
        purchases, "customer_id", "product_id", k
    ).withColumnsRenamed(
        {"item": "product_id", "other": "other_product_id", "shared": "shared_buyers"}
    )
