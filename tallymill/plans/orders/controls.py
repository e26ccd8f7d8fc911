"""Data quality and audit checks: control totals, duplicates, invalid rows and the run's audit row."""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    dayofmonth,
    dayofweek,
    dayofyear,
    hour,
    lit,
    minute,
    nullif,
    second,
    when,
    zeroifnull,
)

from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.times import parse_time
from tallymill.operators.columns import prevent_filter_pushdown
from tallymill.operators.membership import semi_join
from tallymill.operators.quality import count_violations
from tallymill.plans.orders.dimensions import TIME_COLUMNS, with_ltz_timestamps
from tallymill.storage import materialize_table

NAME_COLUMNS = ("customer_id", "rep_name", "department", "product")
_PARSED_COLUMNS = {name: f"parsed_{name}" for name in TIME_COLUMNS}


def reconciliation(orders: DataFrame, amounts: DataFrame | None = None) -> DataFrame:
    """Return one row with revenue, sum of distinct amounts, order count and approximate customer count.

    Pass the distinct `amounts`, if already computed, to save a scan of the orders.
    """
    if amounts is None:
        amounts = orders.select("amount").distinct()
    revenue = money_sum(col("amount"))
    distinct_amount_sum = amounts.agg(revenue).scalar()
    totals = orders.agg(
        revenue.alias("total_revenue"),
        count("order_id").alias("total_orders"),
        approx_count_distinct("customer_id").alias("approx_unique_customers"),
    )
    return totals.select(
        "total_revenue",
        distinct_amount_sum.alias("revenue_distinct_amounts"),
        "total_orders",
        "approx_unique_customers",
    )


def find_duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the duplicated order IDs with their number of distinct versions and overcounted revenue.

    Duplicate IDs are detected from `order_id` alone, and only their rows are compared on all columns.
    Those are aggregated by version, then by amount, then by ID, so the rows of a heavily duplicated
    ID are never all shuffled to one task.
    """
    id_counts = (
        raw_orders.filter(col("order_id").isNotNull()).groupBy("order_id").count()
    )
    duplicate_ids = materialize_table(
        id_counts.filter(col("count") > 1).select("order_id"), "repeated-ids"
    )
    duplicates = semi_join(raw_orders, duplicate_ids)
    per_version = duplicates.groupBy(*raw_orders.columns).agg(
        count("*").alias("copies")
    )
    per_amount = per_version.groupBy("order_id", "amount").agg(
        F.sum("copies").alias("copies"), count("*").alias("versions")
    )
    per_order = per_amount.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        F.sum("versions").alias("versions"),
        exact_sum(col("amount") * col("copies")).alias("counted"),
        exact_sum(col("amount")).alias("once"),
    )
    return per_order.select(
        "order_id",
        "copies",
        "versions",
        round_money(col("counted")).alias("amount_total"),
        round_money(col("once")).alias("distinct_amount_total"),
        round_money(col("counted") - col("once")).alias("repeated_revenue"),
    )


def _with_parsed_timestamps(raw_orders: DataFrame) -> DataFrame:
    """Add a parsed column for each timestamp, keeping the raw strings."""
    parsed = raw_orders.withColumns(
        {_PARSED_COLUMNS[name]: parse_time(col(name)) for name in TIME_COLUMNS}
    )
    return prevent_filter_pushdown(parsed, *_PARSED_COLUMNS.values())


def _is_invalid_timestamp(time_col: str) -> Column:
    return col(time_col).isNotNull() & col(_PARSED_COLUMNS[time_col]).isNull()


def count_quality_issues(raw_orders: DataFrame) -> DataFrame:
    """Count the raw rows failing each quality check. A row may fail several; empty strings count as missing."""
    order_ts, ship_ts, delivered_ts = (
        col(_PARSED_COLUMNS[name]) for name in TIME_COLUMNS
    )
    violations = {
        **{
            f"missing_{name}": col(name).isNull()
            for name in ("order_id", "amount", "order_ts")
        },
        **{f"missing_{name}": col(name).isNull() for name in NAME_COLUMNS},
        **{f"unreadable_{name}": _is_invalid_timestamp(name) for name in TIME_COLUMNS},
        "amount_not_positive": col("amount") <= 0,
        "shipped_before_ordered": ship_ts < order_ts,
        "delivered_before_shipped": delivered_ts < ship_ts,
        "delivered_without_shipping": delivered_ts.isNotNull()
        & col("ship_ts").isNull(),
    }
    empty_to_null = {
        name: nullif(col(name), lit("")) for name in (*NAME_COLUMNS, *TIME_COLUMNS)
    }
    return count_violations(
        _with_parsed_timestamps(raw_orders.withColumns(empty_to_null)), violations
    )


def has_invalid_timestamp() -> Column:
    """Return a predicate for raw orders with an unparseable non-null timestamp, including empty strings."""
    invalid_conditions = (
        col(name).isNotNull() & parse_time(col(name)).isNull() for name in TIME_COLUMNS
    )
    return reduce(operator.or_, invalid_conditions)


def split_valid_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into valid rows with parsed timestamps and unchanged rejects with a `reject_reason`.

    The reason is the name of the first invalid column. `order_id` and a valid `order_ts` are
    required; the other timestamps may be null but must parse if present.
    """
    reason = when(col("order_id").isNull(), "order_id")
    reason = reason.when(col(_PARSED_COLUMNS["order_ts"]).isNull(), "order_ts")
    for name in ("ship_ts", "delivered_ts"):
        reason = reason.when(_is_invalid_timestamp(name), name)
    checked = _with_parsed_timestamps(raw_orders).withColumn("reject_reason", reason)

    is_valid = col("reject_reason").isNull()
    accepted = checked.filter(is_valid).withColumns(
        {name: col(_PARSED_COLUMNS[name]) for name in _PARSED_COLUMNS}
    )
    rejected = checked.filter(~is_valid).select(*raw_orders.columns, "reject_reason")
    return with_ltz_timestamps(accepted.select(*raw_orders.columns)), rejected


def resolve_run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """Return `run_ts` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if run_ts is None:
        return dt.datetime.now(dt.UTC)
    return run_ts.astimezone(dt.UTC) if run_ts.tzinfo else run_ts.replace(tzinfo=dt.UTC)


def build_audit_row(
    orders: DataFrame, run_ts: dt.datetime | None = None, counts: str | None = None
) -> DataFrame:
    """Build one row with the date and time parts of the run timestamp and the input row count.

    If `orders` is pre-aggregated, `counts` names the column holding each group's input row count.
    """
    run_ts = resolve_run_timestamp(run_ts)
    run_ts_ntz = lit(run_ts.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    run_date = run_ts_ntz.cast("date")
    input_rows = zeroifnull(F.sum(counts)) if counts else count("*")
    return orders.agg(input_rows.alias("input_rows")).select(
        run_date.alias("run_date"),
        lit(run_ts.isoformat()).cast("timestamp_ltz").alias("run_ts"),
        lit(f"{run_ts:%Y-%m-%d %H:%M:%S}").alias("run_ts_fmt"),
        dayofweek(run_date).alias("dow"),
        dayofmonth(run_date).alias("dom"),
        dayofyear(run_date).alias("doy"),
        hour(run_ts_ntz).alias("run_hour"),
        minute(run_ts_ntz).alias("run_minute"),
        second(run_ts_ntz).alias("run_second"),
        "input_rows",
    )
