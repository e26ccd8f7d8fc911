"""Skew-aware joins against a lookup table of keys.

Spark's built-in skew handling uses compressed sizes, so it misses skew caused by exact duplicates.
These joins never shuffle rows with a hot key. If the lookup table's measured size is small, it is
broadcast. Otherwise only its hot keys are broadcast, along with a Bloom filter for the rest, and only
the rows that pass the filter go through a shuffle join.

The lookup table must have unique keys, with the same column names as in `rows`. Joins are null-safe.
The lookup table is scanned more than once, so it should be materialized.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.joins import null_safe_join
from tallymill.operators.sketches import find_hot_keys

BROADCAST_BYTES = 64 * 2**20
# Overhead per row in a broadcast hash table, excluding its string data.
_ENTRY_BYTES = 64
# Maximum Bloom filter size in 64-bit words, one per row. Ten million keys give a 1% false positive rate.
_FILTER_WORDS = 2**21


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the `rows` whose key is in `keys_df`."""
    return join_by_key(rows, keys_df, keys_df.columns, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the `rows` whose key is not in `keys_df`."""
    return join_by_key(rows, keys_df, keys_df.columns, "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a DataFrame of scalar columns is at most `BROADCAST_BYTES`."""
    entry_bytes = octet_length(concat_ws("", *df.columns)) + _ENTRY_BYTES
    return df.agg(zeroifnull(F.sum(entry_bytes))).first()[0] <= BROADCAST_BYTES


def join_by_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` using an `inner`, `left`, `left_semi` or `left_anti` join."""
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)

    key_hash = xxhash64(*keys)
    hot_hashes = find_hot_keys(
        rows.select(key_hash.alias("fingerprint")), "fingerprint"
    )
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    candidates, unmatched = split_by_bloom_filter(
        rows.filter(~is_hot), lookup, key_hash
    )
    joined_dfs = [
        null_safe_join(candidates, lookup, keys, how),
        null_safe_join(unmatched, lookup.limit(0), keys, how),
        null_safe_join(
            rows.filter(is_hot), broadcast(lookup.filter(is_hot)), keys, how
        ),
    ]
    return reduce(DataFrame.union, joined_dfs)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `lookup` and definite non-matches, without shuffling them.

    `key_hash` is a 64-bit hash of the key. It sets three bits in one word of a Bloom filter.
    """
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        pmod(shiftright(key_hash, shift), lit(64)).cast("int") for shift in (40, 46, 52)
    )
    one = lit(1).cast("bigint")
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
