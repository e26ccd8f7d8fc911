"""Small pre-aggregations shared by several order reports, computed in a single pass over the orders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, grouping, when

from tallymill.functions.money import exact_sum
from tallymill.storage import materialize_table

# The last key of each grouping set must be unique to that set, as it is used to identify it.
_GROUPING_KEYS = {
    "reps": ["department", "rep_name"],
    "days": ["day"],
    "products": ["department", "product"],
    "amounts": ["amount"],
}


@dataclass(frozen=True)
class Summaries:
    """Four aggregations of the orders that keep the source column names. Null keys form their own group.

    `reps` holds the unrounded `amount` and the count of non-null order IDs (`orders`) per department and rep.
    `days` holds the unrounded `amount` and `order_rows` per day, with `order_ts` set to midnight.
    `products` holds the distinct (department, product) pairs, and `amounts` the distinct amounts.
    """

    reps: DataFrame
    days: DataFrame
    products: DataFrame
    amounts: DataFrame


def materialize_summaries(orders: DataFrame) -> Summaries:
    """Materialize all summaries of parsed `orders` in one work table and return DataFrames backed by it."""
    orders_with_day = orders.withColumn("day", col("order_ts").cast("date"))
    all_keys = dict.fromkeys(key for keys in _GROUPING_KEYS.values() for key in keys)
    summary_name = coalesce(
        *(when(grouping(keys[-1]) == 0, name) for name, keys in _GROUPING_KEYS.items())
    )
    aggregated = orders_with_day.groupingSets(
        list(_GROUPING_KEYS.values()), *all_keys
    ).agg(
        summary_name.alias("summary"),
        count("*").alias("order_rows"),
        count("order_id").alias("orders"),
        exact_sum(col("amount")).alias("revenue"),
    )
    materialized = materialize_table(aggregated, "order-summaries")
    summaries = {
        name: materialized.filter(col("summary") == name) for name in _GROUPING_KEYS
    }
    amount = col("revenue").alias("amount")
    midnight = col("day").cast("timestamp_ntz")
    return Summaries(
        reps=summaries["reps"].select("department", "rep_name", amount, "orders"),
        days=summaries["days"].select(midnight.alias("order_ts"), amount, "order_rows"),
        products=summaries["products"].select("department", "product"),
        amounts=summaries["amounts"].select("amount"),
    )
