"""Partition 64-bit fingerprints into bounded-size shards and find the shard pairs to compare.

The bits are split into blocks; fingerprints within Hamming distance `radius` differ in at most `radius`
blocks. Fingerprints are bucketed by matching blocks, and most buckets fit in one self-contained shard.

Many near-duplicates can make a bucket oversized. It is then split into cells on its highest-variance
bits (the split bits, stored as `dividers`). Close fingerprints differ in at most `radius` split bits, so
the number of cells to compare with each cell is polylogarithmic in the bucket size: 575 of 32,768 at
radius 3. A cell that is still too large is hash-partitioned into parts, which are also compared with
each other, so no pair within the radius is missed.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    getbit,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tallymill.llm.spreading import salted_join
from tallymill.storage import materialize_table

_TARGET_BUCKET_SIZE = 64
_MAX_SHARED_BLOCKS = 3


def build_block_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within `radius` match under at least one.

    Larger inputs get more and wider masks, so that unrelated fingerprints rarely share a bucket.
    """
    for num_shared in range(1, _MAX_SHARED_BLOCKS + 1):
        num_blocks = num_shared + radius
        if (
            num_fingerprints / 2 ** (64 * num_shared // num_blocks)
            <= _TARGET_BUCKET_SIZE
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in itertools.combinations(blocks, num_shared)
    ]


def build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return each `shard` (bucket, cell, part) with its sorted `nodes` and its `dividers` bit mask.

    The mask is 0 when the bucket was not split. Buckets with a single fingerprint are dropped.
    """
    fingerprint = col("fingerprint")
    zero = lit(0).cast("long")
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(radius, fingerprints.count())
        )
    )
    buckets = transform(
        masks, lambda mask: xxhash64(mask, fingerprint.bitwiseAND(mask))
    )
    bucketed = fingerprints.select(fingerprint, explode(buckets).alias("bucket"))
    oversized = materialize_table(
        bucketed.groupBy("bucket").count().filter(col("count") > shard_size), "crowded"
    )
    with_counts = salted_join(bucketed, oversized, "bucket", counts=oversized)

    is_oversized = col("count").isNotNull()
    assignments = with_counts.filter(~is_oversized).select(
        fingerprint, _shard_key(zero, zero), zero.alias("dividers")
    )
    if not oversized.isEmpty():
        members = materialize_table(with_counts.filter(is_oversized), "crowded-members")
        assignments = assignments.union(
            _split_oversized_buckets(members, oversized, shard_size)
        )
    nodes = sort_array(collect_list(fingerprint)).alias("nodes")
    shards = assignments.groupBy("shard", "dividers").agg(nodes)
    return shards.filter((size("nodes") > 1) | (col("dividers") != 0))


def find_candidate_shard_pairs(shards: DataFrame, radius: int) -> DataFrame:
    """Return the unique shard pairs (`guest`, `host`) that may hold fingerprints within `radius`.

    `apart` is the number of split bits that differ between any `guest` and any `host` fingerprint.
    """

    def extend_flip_masks(acc: Column, bit: Column) -> Column:
        below_radius = F.filter(acc, lambda mask: bit_count(mask) < radius)
        return concat(acc, transform(below_radius, lambda mask: mask.bitwiseOR(bit)))

    split_bits = F.filter(
        _single_bit_masks(), lambda bit: bit.bitwiseAND(col("dividers")) != 0
    )
    flip_masks = aggregate(split_bits, array(lit(0).cast("long")), extend_flip_masks)
    probes = shards.select(
        col("shard").alias("guest"), explode(flip_masks).alias("flip")
    )
    join_condition = [
        col("host.bucket") == col("guest.bucket"),
        col("host.cell") == col("guest.cell").bitwiseXOR(col("flip")),
        col("host") < col("guest"),
    ]
    pairs = probes.join(shards.select(col("shard").alias("host")), join_condition)
    return pairs.select("guest", "host", bit_count("flip").alias("apart"))


def _split_oversized_buckets(
    members: DataFrame, oversized: DataFrame, shard_size: int
) -> DataFrame:
    """Assign a `shard` and a `dividers` mask to each `fingerprint` in the `oversized` buckets."""
    split_masks = materialize_table(_choose_split_bits(members, shard_size), "dividers")
    cell = col("fingerprint").bitwiseAND(col("dividers"))
    cell_members = salted_join(
        members.drop("count"), split_masks, "bucket", "inner", counts=oversized
    )
    cell_members = cell_members.withColumn(
        "place", struct("bucket", cell.alias("cell"))
    )
    cell_sizes = materialize_table(cell_members.groupBy("place").count(), "cell-sizes")
    part = pmod(xxhash64("fingerprint"), ceil(col("count") / shard_size))
    with_counts = salted_join(
        cell_members, cell_sizes, "place", "inner", counts=cell_sizes
    )
    return with_counts.select("fingerprint", _shard_key(cell, part), "dividers")


def _choose_split_bits(members: DataFrame, shard_size: int) -> DataFrame:
    """Select the bits that split each `bucket` most evenly, one per halving needed to fit `shard_size`."""
    bit_counts = array(
        *(F.sum(getbit("fingerprint", lit(position))) for position in range(64))
    )
    bucket_stats = members.groupBy("bucket", "count").agg(bit_counts.alias("ones"))
    imbalances = zip_with(
        "ones",
        _single_bit_masks(),
        lambda ones, bit: struct(
            F.abs(2 * ones - col("count")).alias("leaning"), bit.alias("bit")
        ),
    )
    num_bits = ceil(log2(col("count") / shard_size)).cast("int")
    split_bits = F.slice(sort_array(imbalances)["bit"], 1, num_bits)
    mask = aggregate(
        split_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
    )
    return bucket_stats.select("bucket", mask.alias("dividers"))


def _shard_key(cell: Column, part: Column) -> Column:
    return struct("bucket", cell.alias("cell"), part.alias("part")).alias("shard")


def _single_bit_masks() -> Column:
    return expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
