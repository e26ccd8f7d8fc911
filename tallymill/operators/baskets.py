"""Top-k item co-occurrence, with exact counts for baskets of any size.

The largest baskets are never expanded into pairs. Each gets one bit in a per-item bitmask, and a pair's
count over these baskets is the number of bits set in both masks. In the remaining baskets, each item
collects the items that sort before it into arrays of bounded size. These arrays are shuffled instead of
the pairs: the receiving task explodes and counts them, and emits only the top k for both items of a pair.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.membership import join_by_key
from tallymill.storage import materialize_table

_MASKED_BASKETS = 8
# A task holds its pairs in memory to count and rank them, at up to about 300 bytes each.
_PAIRS_PER_TASK = 500_000
# Any item beyond this limit accounts for less than 0.1% of the entries.
_MOST_HOT_ITEMS = 1000


def top_cooccurring_items(
    rows: DataFrame, basket: str, item: str, k: int, part_size: int = 128
) -> DataFrame:
    """Return the top `k` `other` items for each `item`, ranked by the number of `shared` baskets.

    `place` is the 1-based rank, with ties going to the smaller item. `confidence` is the fraction of the
    item's baskets that contain the other item, and `lift` divides that by the other item's support.
    Duplicate rows count once, and rows with a null basket or item are ignored.
    """
    entries = rows.select(col(basket).alias("basket"), col(item).alias("item")).dropna()
    entries = materialize_table(entries.distinct(), "basket-entries")
    basket_sizes = materialize_table(entries.groupBy("basket").count(), "basket-sizes")
    large_baskets = basket_sizes.filter(col("count") > part_size)
    masked_baskets = (
        large_baskets.orderBy(desc("count"), "basket").limit(_MASKED_BASKETS).collect()
    )
    bit_cases = [
        when(col("basket") == row["basket"], 1 << n)
        for n, row in enumerate(masked_baskets)
    ]
    basket_bit = coalesce(*bit_cases, lit(0))
    items = entries.groupBy("item").agg(
        count("*").alias("baskets"), bit_or(basket_bit).alias("mask")
    )
    items = materialize_table(items, "basket-items")
    other_items = items.toDF("other", "other_baskets", "other_mask")

    pairs_in_basket = when(basket_bit == 0, col("count") * (col("count") - 1) / 2)
    totals = basket_sizes.agg(
        count("*"), zeroifnull(F.sum("count")), zeroifnull(F.sum(pairs_in_basket))
    )
    total_baskets, total_entries, total_pairs = totals.first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_pairs / _PAIRS_PER_TASK))
    hot = _find_hot_items(items, total_entries / num_partitions)

    pairs = _count_pairs(
        entries.filter(basket_bit == 0), large_baskets, part_size, hot, num_partitions
    )
    rank_order = desc("shared"), "other"
    top_pairs = _top_k_per_group(
        _symmetrise_pairs(pairs, items), k, "item", *rank_order
    ).drop("place")
    candidates = top_pairs.union(
        _top_k_by_mask_overlap(items, other_items, k)
    ).repartition("item")
    scored = candidates.groupBy("item", "other").agg(F.max("shared").alias("shared"))
    ranked = (
        _top_k_per_group(scored, k, "item", *rank_order)
        .join(items, "item")
        .join(other_items, "other")
    )
    confidence = col("shared") / col("baskets")
    return ranked.select(
        "item",
        "place",
        "other",
        "shared",
        confidence.alias("confidence"),
        (confidence * total_baskets / col("other_baskets")).alias("lift"),
    )


def _top_k_per_group(
    rows: DataFrame, k: int, group: str, *order_by: Column | str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def _count_mask_overlap() -> Column:
    return bit_count(col("mask").bitwiseAND(col("other_mask")))


def _find_hot_items(items: DataFrame, entries_per_task: float) -> list:
    """Return the items whose arrays alone would make up more than half of a task's input."""
    hot_items = items.filter(col("baskets") > entries_per_task / 2).orderBy(
        desc("baskets"), "item"
    )
    return [row["item"] for row in hot_items.limit(_MOST_HOT_ITEMS).collect()]


def _count_pairs(
    entries: DataFrame,
    large_baskets: DataFrame,
    part_size: int,
    hot: list,
    num_partitions: int,
) -> DataFrame:
    """Count the `shared` baskets for each pair of co-occurring items, in one direction only.

    The `hot` items sort first, so their arrays contain only hot items. These are never repartitioned by
    item: they produce few distinct pairs, which each task pre-aggregates before the shuffle.
    """
    num_parts = coalesce(ceil(col("count") / part_size), lit(1))
    with_sizes = join_by_key(entries, large_baskets, ["basket"], "left")
    replicated = with_sizes.withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    ).select(
        "basket",
        "part",
        "item",
        (pmod(xxhash64("item"), num_parts) == col("part")).alias("in_part"),
    )
    is_hot = col("item").isin(hot) if hot else lit(False)
    part_window = Window.partitionBy("basket", "part").orderBy(~is_hot, "item")
    preceding_rows = part_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_items = (
        collect_list(when(col("in_part"), col("item")))
        .over(preceding_rows)
        .alias("others")
    )

    def explode_and_count(item_arrays: DataFrame) -> DataFrame:
        pairs = item_arrays.select("item", explode("others").alias("other"))
        return pairs.groupBy("item", "other").agg(count("*").alias("shared"))

    non_hot_arrays = replicated.select("item", preceding_items).filter(
        ~is_hot & (size("others") > 0)
    )
    hot_arrays = replicated.filter(is_hot).select("item", preceding_items)
    return explode_and_count(non_hot_arrays.repartition(num_partitions, "item")).union(
        explode_and_count(hot_arrays)
    )


def _symmetrise_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Return `pairs` in both directions, with the bitmask overlap added to the `shared` count."""
    masks = items.filter(col("mask") != 0).select("item", "mask")
    with_masks = pairs.join(masks, "item", "left").join(
        masks.toDF("other", "other_mask"), "other", "left"
    )
    both_directions = stack(lit(2), "item", "other", "other", "item").alias(
        "item", "other"
    )
    return with_masks.select(
        both_directions,
        (col("shared") + zeroifnull(_count_mask_overlap())).alias("shared"),
    )


def _top_k_by_mask_overlap(
    items: DataFrame, other_items: DataFrame, k: int
) -> DataFrame:
    """Pair each item with the top k + 1 items by bitmask overlap (`shared`), then drop self-pairs.

    Any remaining item that shares no unmasked basket with it ranks below all of these.
    """
    top_per_mask = _top_k_per_group(
        other_items.filter(col("other_mask") != 0), k + 1, "other_mask", "other"
    )
    masks = explode(sequence(lit(1), lit(2**_MASKED_BASKETS - 1)))
    overlapping = top_per_mask.withColumn("mask", masks).filter(
        _count_mask_overlap() > 0
    )
    # Small enough to broadcast: at most k + 1 rows for each of the 255 masks.
    top_matches = _top_k_per_group(
        overlapping, k + 1, "mask", _count_mask_overlap().desc(), "other"
    )
    pairs = items.join(broadcast(top_matches), "mask").filter(
        col("item") != col("other")
    )
    return pairs.select("item", "other", _count_mask_overlap().alias("shared"))
