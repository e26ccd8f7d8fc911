"""Transaction queries over the `transaction_lines` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.transactions import reports
from tallymill.sources.tables import load_table


def transactions_parse(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the valid transaction lines into typed rows."""
    return reports.parse_transactions(
        load_table(spark, data_dir, "transaction_lines"), strict
    )


def transactions_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction lines that fail to parse, each with its rejection reason."""
    return reports.get_rejected_lines(load_table(spark, data_dir, "transaction_lines"))


def transactions_high_quantity(
    spark: SparkSession, data_dir: str, above: int = 1
) -> DataFrame:
    """Return transactions with a quantity greater than `above` (default 1)."""
    return reports.high_quantity(transactions_parse(spark, data_dir), above)


def transactions_electronics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions in the Electronics category."""
    return reports.parse_category(load_table(spark, data_dir, "transaction_lines"))


def transactions_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name of every transaction, including duplicates."""
    return reports.product_names(transactions_parse(spark, data_dir))


def transactions_with_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with the loyalty points earned by each."""
    return reports.with_points(transactions_parse(spark, data_dir))


def transactions_price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with the price column renamed to include the currency."""
    return reports.with_price_label(transactions_parse(spark, data_dir))


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's transaction count, units, spend and purchased products."""
    return reports.summarize_customer_purchases(transactions_parse(spark, data_dir))


def category_top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` (default 3) products by revenue in each category."""
    return reports.get_best_sellers(transactions_parse(spark, data_dir), k)


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, returns and net revenue by category."""
    return reports.summarize_category_returns(transactions_parse(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each product's top `k` (default 5) co-purchased products by shared buyer count."""
    return reports.find_co_purchases(transactions_parse(spark, data_dir), k)
