"""Apply order updates to the base extract and report the resulting changes.

Update batches may contain duplicates and arrive out of order. An order's latest version is the update
with the highest `changed_at`, with ties broken by the highest `update_id`. Both inputs store the
order, ship and delivery timestamps as strings.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when, zeroifnull

from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.times import date_literal
from tallymill.operators.membership import semi_join
from tallymill.operators.versions import (
    get_latest_per_key,
    upsert_by_key,
    with_next_version,
)
from tallymill.plans.orders.dimensions import filter_dated_orders, parse_orders
from tallymill.storage import materialize_table

VERSION_COLUMNS = ("changed_at", "update_id")
STATUSES = ("placed", "shipped", "delivered")


def status_index() -> Column:
    """Return the status of a parsed order as an index into `STATUSES`."""
    is_delivered = col("delivered_ts").isNotNull()
    is_shipped = col("ship_ts").isNotNull()
    return when(is_delivered, 2).when(is_shipped, 1).otherwise(0)


def status_name(index: Column) -> Column:
    """Return the status name at `index` in `STATUSES`."""
    return get(lit(list(STATUSES)), index)


def get_latest_versions(updates: DataFrame, *columns: str) -> DataFrame:
    """Return one row per updated order, with `columns` taken from its latest version."""
    return get_latest_per_key(
        updates.select("order_id", *VERSION_COLUMNS, *columns),
        ["order_id"],
        VERSION_COLUMNS,
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the status, amount and validity interval of each distinct update.

    `valid_to` is null for an order's current version, and equals `valid_from` for a version that was
    superseded within the same second.
    """
    status = status_name(status_index()).alias("status")
    versions = (
        parse_orders(updates)
        .select("order_id", *VERSION_COLUMNS, status, "amount")
        .distinct()
    )
    return with_next_version(versions, ["order_id"], VERSION_COLUMNS).select(
        "order_id",
        "update_id",
        "status",
        "amount",
        col("changed_at").alias("valid_from"),
        col("next_version.changed_at").alias("valid_to"),
    )


def known_orders(raw_orders: DataFrame, updates: DataFrame, day: dt.date) -> DataFrame:
    """Return a snapshot of the orders as of batch date `day` (inclusive), to reproduce an earlier report.

    `update_id` identifies the update a row came from, and is null for rows from the extract.
    """
    updates_as_of = updates.filter(col("batch_date") <= date_literal(day))
    value_columns = [name for name in raw_orders.columns if name != "order_id"]
    latest = materialize_table(
        get_latest_versions(updates_as_of, *value_columns).drop("changed_at"),
        "known-versions",
    )
    extract = raw_orders.withColumn("update_id", lit(None).cast("bigint"))
    return upsert_by_key(extract, latest, ["order_id"])


def status_transitions(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate the count and revenue change of updated orders by extract status and latest status.

    Orders missing from the extract get the prior status `absent`. Orders with multiple rows in the
    extract use their most advanced status and the sum of their amounts.
    """
    latest = get_latest_versions(
        parse_orders(updates).withColumn("reached", status_index()), "reached", "amount"
    )
    latest = materialize_table(latest.drop(*VERSION_COLUMNS), "latest-progress")
    extract_by_order = parse_orders(
        semi_join(raw_orders, latest.select("order_id"))
    ).groupBy("order_id")
    baseline = extract_by_order.agg(
        F.max(status_index()).alias("had_reached"),
        exact_sum(col("amount")).alias("amount_before"),
    )
    by_transition = latest.join(baseline, "order_id", "left").groupBy(
        coalesce(status_name(col("had_reached")), lit("absent")).alias("status_before"),
        status_name(col("reached")).alias("status_after"),
    )
    totals = by_transition.agg(
        count("*").alias("orders"),
        zeroifnull(money_sum(col("amount_before"))).alias("revenue_before"),
        zeroifnull(money_sum(col("amount"))).alias("revenue_after"),
    )
    revenue_change = round_money(col("revenue_after") - col("revenue_before"))
    return totals.withColumn("revenue_change", revenue_change)


def select_dated_amounts(raw_orders: DataFrame) -> DataFrame:
    """Select `order_date` and `amount` from rows with a valid order date."""
    return filter_dated_orders(parse_orders(raw_orders)).select("order_date", "amount")


def compute_revenue_deltas(
    removed_orders: DataFrame, added_orders: DataFrame
) -> DataFrame:
    """Return each raw order's `order_date`, revenue delta (`moved`) and row count delta (`moved_rows`)."""

    def to_signed_deltas(raw_orders: DataFrame, sign: int) -> DataFrame:
        delta_columns = {"moved": col("amount") * sign, "moved_rows": lit(sign)}
        return (
            select_dated_amounts(raw_orders).withColumns(delta_columns).drop("amount")
        )

    return to_signed_deltas(removed_orders, -1).union(to_signed_deltas(added_orders, 1))
