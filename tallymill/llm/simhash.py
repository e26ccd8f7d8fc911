"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so large numbers of copies only add scan
cost. Groups are connected components: transitively similar fingerprints belong to the same group.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, min_by

from tallymill.llm.bk_trees import find_links_within_radius
from tallymill.llm.columns import (
    ROW_COLUMN,
    wrap_row,
    document_key,
    unwrap_row,
    text_or_empty,
)
from tallymill.llm.components import connected_components
from tallymill.llm.spreading import salted_join
from tallymill.storage import materialize_table

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time. Shorter texts form a single shingle, and texts with no words return 0.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1024,
) -> DataFrame:
    """Group `docs` transitively, linking fingerprints within a Hamming distance of `max_distance`.

    Returns one row per input row, including duplicates, with the `document` key, `doc_id`,
    `fingerprint`, `component_id` (the smallest id in the group) and `is_first` (whether it has the
    group's smallest key). Null, empty and blank texts have fingerprint 0, which is linked like any
    other. Null ids sort last, so `component_id` is null only if every id in the group is null.
    Empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("expected shingle_words of at least 1")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprints = docs.select(
        document_key().alias("document"),
        fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    fingerprints = materialize_table(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("count")
    )
    nodes = materialize_table(nodes, "distinct-fingerprints")

    components = connected_components(
        find_links_within_radius(nodes, max_distance, shard_size)
    )
    roots = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    roots = roots.select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )
    min_keys = roots.groupBy("root").agg(F.min("first").alias("leader"))
    groups = salted_join(
        roots.drop("first"),
        min_keys,
        "root",
        "inner",
        counts=components.groupBy("root").count(),
    )
    return salted_join(
        fingerprints, groups.drop("root"), "fingerprint", "inner", counts=nodes
    ).select(
        "document",
        "document.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("document") == col("leader")).alias("is_first"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for the first document of each `group_near_duplicates` group.

    Ties on id and text are broken by the remaining columns cast to a string, in ascending order.
    """
    first_keys = groups.filter("is_first").select("document").distinct()
    # Cast to the exact type of the stored keys so the join reuses the deduplication shuffle.
    join_key = document_key().cast(first_keys.schema["document"].dataType)
    first_row = min_by(
        ROW_COLUMN, col(ROW_COLUMN).dropFields("text").cast("string")
    ).alias(ROW_COLUMN)
    deduplicated = wrap_row(docs, document=join_key).groupBy("document").agg(first_row)
    return unwrap_row(deduplicated.join(first_keys, "document", "left_semi"))
