"""Ingestion and analysis jobs for the order extract."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallymill.functions.money import money_sum
from tallymill.jobs.publishing import (
    Tables,
    publish,
    replace_table,
    run_concurrently,
    summarise,
)
from tallymill.operators.quality import require_parseable
from tallymill.plans.orders import (
    controls,
    departments,
    dimensions,
    rankings,
    sla,
    summaries,
    trends,
)
from tallymill.sources.schemas import RAW_ORDERS, require_schema

_ENRICHED = "orders_time_dimensions"
_AUDIT = "run_audit_row"
_REVENUE_COLUMNS = ("amount", "total_revenue", "rep_revenue", "daily_revenue")


def ingest_orders(raw_orders: DataFrame, output: str) -> Tables:
    """Write parsed valid orders to `accepted`, and invalid orders with their raw text to `rejected`."""
    accepted, rejected = controls.split_valid_orders(
        require_schema(raw_orders, RAW_ORDERS)
    )
    return publish({"accepted": accepted, "rejected": rejected}, output)


def combine_ingest_results(tables: Tables) -> DataFrame:
    """Union both `ingest_orders` tables with parsed timestamps. Accepted rows have no reject reason."""
    rejected = dimensions.with_ltz_timestamps(
        dimensions.parse_orders(tables["rejected"])
    )
    return tables["accepted"].unionByName(rejected, allowMissingColumns=True)


def run_order_analysis(
    raw_orders: DataFrame,
    output: str,
    run_at: dt.datetime | None = None,
    levels: sla.ServiceLevels = sla.DEFAULT_SERVICE_LEVELS,
    strict: bool = False,
    on_checked: Callable[[int], None] | None = None,
) -> Tables:
    """Write the eight order reports and then the audit row. `run_at` defaults to the current time.

    The extract is read and parsed once, into the first report. The other reports read only the columns
    they need from that table, so they stay consistent even if the extract changes during the run.
    Aggregates by rep, day, product and amount are computed in one shared pass.

    The audit table is truncated first and written last, so it has a row only when all reports come
    from the same completed run. With `strict`, an unparseable timestamp fails the run before anything
    is written. That validation calls `on_checked` with the input row count, whether or not it passes.
    """
    parsed = dimensions.parse_orders(require_schema(raw_orders, RAW_ORDERS))
    if strict:
        display_columns = ["order_id", *dimensions.TIME_COLUMNS]
        require_parseable(
            raw_orders, controls.has_invalid_timestamp(), display_columns, on_checked
        )
    run_at = controls.resolve_run_timestamp(run_at)
    replace_table(controls.build_audit_row(parsed, run_at).limit(0), output, _AUDIT)
    enriched = replace_table(dimensions.with_time_dimensions(parsed), output, _ENRICHED)

    orders = dimensions.with_ntz_timestamps(enriched.select(*RAW_ORDERS.names))
    aggregates = summaries.materialize_summaries(orders)
    report_builders = {
        "orders_sla": partial(
            sla.sla_report, orders, run_date=run_at.date(), levels=levels
        ),
        "orders_sla_breaches": partial(sla.sla_breaches, orders, levels=levels),
        "department_kpis": partial(
            departments.kpis, orders, products=aggregates.products
        ),
        "department_product_catalogue": partial(
            departments.product_catalogue, aggregates.products
        ),
        "rep_ranking": partial(rankings.rank_reps, aggregates.reps, counts="orders"),
        "daily_revenue_trend": partial(trends.daily_trend, aggregates.days),
        "revenue_reconciliation": partial(
            controls.reconciliation, orders, amounts=aggregates.amounts
        ),
    }

    def write_report(name: str) -> DataFrame:
        return replace_table(report_builders[name](), output, name)

    tables = {_ENRICHED: enriched} | run_concurrently(
        orders.sparkSession, write_report, report_builders
    )
    audit = controls.build_audit_row(aggregates.days, run_at, counts="order_rows")
    return tables | {_AUDIT: replace_table(audit, output, _AUDIT)}


def summarise_revenue(tables: Tables) -> DataFrame:
    """Return each report's row count and total revenue (null if it has no revenue column)."""

    def build_revenue_metrics(table: DataFrame) -> list[Column]:
        amounts = [col(name) for name in _REVENUE_COLUMNS if name in table.columns]
        return [
            (money_sum(amounts[0]) if amounts else lit(None).cast("double")).alias(
                "revenue"
            )
        ]

    return summarise(tables, "report", build_revenue_metrics)
