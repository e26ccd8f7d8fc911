"""Streaming jobs. Each takes a stream and an output directory, and resumes from its checkpoint.

`every` is the trigger interval, such as "1 minute". Without it, a job processes the available data
and stops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallymill.plans.cases.reports import PLACE, clean_cases, aggregate_by_place
from tallymill.plans.orders.dimensions import parse_orders
from tallymill.plans.orders.sla import DEFAULT_SERVICE_LEVELS, ServiceLevels, with_sla
from tallymill.plans.orders.trends import aggregate_daily_revenue
from tallymill.plans.orders.updates import VERSION_COLUMNS, status_index, status_name
from tallymill.plans.transactions.reports import parse_transactions, get_rejected_lines
from tallymill.plans.words.reports import count_words
from tallymill.storage import join_path
from tallymill.streaming.sightings import deduplicate_stream
from tallymill.streaming.sinks import StoredStream, append_stream, upsert_stream


def track_daily_revenue(
    raw_orders: DataFrame, output: str, every: str | None = None
) -> StoredStream:
    """Upsert order counts and revenue per order date and department."""
    daily_revenue = aggregate_daily_revenue(parse_orders(raw_orders))
    return upsert_stream(daily_revenue, output, ["order_date", "department"], every)


def track_case_totals(
    case_reports: DataFrame, output: str, every: str | None = None
) -> StoredStream:
    """Upsert the report count and the total and maximum confirmed cases per place."""
    return upsert_stream(
        aggregate_by_place(clean_cases(case_reports)), output, PLACE, every
    )


def track_word_counts(
    lines: DataFrame, output: str, every: str | None = None
) -> StoredStream:
    """Upsert the running count of each word."""
    return upsert_stream(count_words(lines), output, ["word"], every)


def track_order_status(
    updates: DataFrame, output: str, every: str | None = None
) -> StoredStream:
    """Upsert each order's latest status and amount, along with its earliest change timestamp."""
    version = struct(
        *VERSION_COLUMNS, status_name(status_index()).alias("status"), "amount"
    )
    by_order = parse_orders(updates).groupBy("order_id")
    state = by_order.agg(
        F.max(version).alias("latest"), F.min("changed_at").alias("first_changed_at")
    )
    latest_status = state.select(
        "order_id",
        "latest.update_id",
        "latest.changed_at",
        "first_changed_at",
        "latest.status",
        "latest.amount",
    )
    return upsert_stream(latest_status, output, ["order_id"], every)


def raise_sla_alerts(
    updates: DataFrame,
    output: str,
    every: str | None = None,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> StoredStream:
    """Append one alert per order and breach type on first detection. Alerts are never retracted.

    `days_taken` comes from an arbitrary row showing the breach in that micro-batch.
    """

    def build_sla_check(breach_type: str, limit_days: int, days_col: str) -> Column:
        return struct(
            lit(breach_type).alias("breach"),
            lit(limit_days).alias("limit_days"),
            col(days_col).alias("days_taken"),
        )

    checks = array(
        build_sla_check("ship", levels.ship_days, "days_to_ship"),
        build_sla_check("delivery", levels.delivery_days, "days_to_deliver"),
    )
    order_checks = with_sla(parse_orders(updates), levels).select(
        "order_id", inline(checks)
    )
    breaches = order_checks.filter(col("days_taken") > col("limit_days"))
    return append_stream(
        deduplicate_stream(breaches, ["order_id", "breach"]), output, every
    )


def ingest_transactions(
    lines: DataFrame, output: str, every: str | None = None
) -> tuple[StoredStream, StoredStream]:
    """Append deduplicated transactions to `typed` and all invalid lines to `rejected`."""
    transactions = parse_transactions(lines)
    deduplicated = deduplicate_stream(transactions, transactions.columns)
    return (
        append_stream(deduplicated, join_path(output, "typed"), every),
        append_stream(get_rejected_lines(lines), join_path(output, "rejected"), every),
    )
