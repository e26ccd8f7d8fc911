"""One-off runs of the streaming jobs.

Each streams a table from a data directory into a new staging directory and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import stream_table
from tallymill.storage import new_staging_path
from tallymill.streaming import jobs
from tallymill.streaming.sinks import await_all


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return order counts and revenue per department and day."""
    orders = stream_table(spark, data_dir, "raw_orders")
    return jobs.track_daily_revenue(
        orders, new_staging_path(spark, "daily-revenue")
    ).result()


def stream_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream case reports and return confirmed cases per province and city."""
    reports = stream_table(spark, data_dir, "case_reports")
    return jobs.track_case_totals(
        reports, new_staging_path(spark, "case-totals")
    ).result()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines and return word counts."""
    lines = stream_table(spark, data_dir, "text_lines")
    return jobs.track_word_counts(
        lines, new_staging_path(spark, "word-counts")
    ).result()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status and amount, handling late, duplicate or out-of-order updates."""
    updates = stream_table(spark, data_dir, "order_updates")
    return jobs.track_order_status(
        updates, new_staging_path(spark, "order-status")
    ).result()


def stream_sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order updates and return one alert per order and SLA breach type."""
    updates = stream_table(spark, data_dir, "order_updates")
    return jobs.raise_sla_alerts(
        updates, new_staging_path(spark, "sla-alerts")
    ).result()


def stream_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines and return parsed, deduplicated transactions, quarantining invalid lines."""
    lines = stream_table(spark, data_dir, "transaction_lines")
    typed, rejected = jobs.ingest_transactions(
        lines, new_staging_path(spark, "transaction-feed")
    )
    await_all([typed, rejected])
    return typed.result()
