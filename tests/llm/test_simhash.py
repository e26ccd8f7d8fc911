"""SimHash fingerprints match the reference, and BK-tree search agrees with all-pairs comparison."""

import itertools
import math
import random

import pyarrow as pa
import pytest
import xxhash

from tallymill.llm import bk_trees, hamming_shards, queries
from tallymill.llm.simhash import (
    fingerprint,
    deduplicate_by_group,
    group_near_duplicates,
)
from tallymill.storage import materialize_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import (
    TEXTS_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
    records,
    read_table_rows,
    split_on_whitespace,
)


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_on_whitespace(text)
    ]
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_hamming_pairs(values, radius: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in itertools.combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_clusters(docs: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    values = [value for _, value in doc_fingerprints]
    components = reference_connected_components(values, find_hamming_pairs(values))
    return [
        (
            doc_id,
            doc_hash,
            min(
                (
                    n
                    for n, value in doc_fingerprints
                    if value in components[doc_hash] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, doc_hash in doc_fingerprints
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters of fingerprints that differ in a few bits, mostly among the lowest 12."""
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(3)] + [0]
    bit_flips = (
        rng.sample(range(12), 3) + rng.sample(range(64), rng.randrange(4))
        for _ in range(count)
    )
    return sorted(
        {
            to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in set(bits)))
            for bits in bit_flips
        }
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "one  TWO", "a b c", "a b c d", "É é\u00a0x\x1cy z z z z"],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) == to_signed_int64(reference_fingerprint(text))


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**12])
def test_fingerprints_within_radius_share_a_blocking_key(fingerprints):
    masks = hamming_shards.build_block_masks(3, fingerprints)
    rng = random.Random(9)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2_000)
    )
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert fingerprints >> min((mask % 2**64).bit_count() for mask in masks) < 1_000


def test_bk_tree_edges_encode_distance_and_search_finds_all_pairs(monkeypatch):
    monkeypatch.setattr(bk_trees, "_STEPS_AT_A_TIME", 500)
    values = generate_clustered_fingerprints(400)
    shards = pa.array([[1, 2], values, [7]])[1:]
    edges = bk_trees.grow_trees(shards)
    root_edge, *child_edges = edges[0].as_py()
    assert root_edge == -1 and len(set(child_edges)) == len(child_edges)
    for value, edge in zip(values[1:], child_edges):
        assert ((value ^ values[edge // 65]) % 2**64).bit_count() == edge % 65
    actual = {
        frozenset(pair)
        for pairs in bk_trees.search_trees(shards, edges, shards, 3)
        for pair in zip(*pairs)
    }
    assert actual == set(map(frozenset, find_hamming_pairs(values)))


@pytest.mark.parametrize("broadcast", [True, False])
def test_oversized_buckets_preserve_connected_components(
    frame, monkeypatch, configure, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bk_trees, "BROADCAST_BYTES", 2**20 * broadcast)
    values = generate_clustered_fingerprints(800)
    links_df = bk_trees.find_links_within_radius(
        frame("fingerprint bigint", [(v,) for v in values]), 3, shard_size=8
    )
    assert ("BroadcastHashJoin" in get_physical_plan(links_df)) == broadcast
    assert reference_connected_components(
        values, collect_rows(links_df)
    ) == reference_connected_components(values, find_hamming_pairs(values))


@pytest.mark.parametrize("apart", [1, 2, 3])
def test_cross_shard_search_finds_all_pairs(apart):
    indexed = sorted({value & ~0b111 for value in generate_clustered_fingerprints(300)})
    probes = [value | 2**apart - 1 for value in indexed]
    nodes = pa.array([indexed])
    batches = bk_trees.search_trees(
        nodes, bk_trees.grow_trees(nodes), pa.array([probes]), 3, apart
    )
    expected = {
        frozenset((a, b))
        for a, b in find_hamming_pairs(indexed + probes)
        if (a ^ b) & 1
    }
    assert {frozenset(pair) for pairs in batches for pair in zip(*pairs)} == expected


def test_shards_of_oversized_bucket_are_paired_only_within_radius(frame):
    # These bits, including the sign bit, are in one block, so the other three each yield an oversized bucket.
    bit_choices = [(0, 1 << bit) for bit in range(27, 64, 4)]
    values = [(to_signed_int64(sum(bits)),) for bits in itertools.product(*bit_choices)]
    shards_df = materialize_table(
        hamming_shards.build_shards(frame("fingerprint bigint", values), 3, 4), "shards"
    )
    assert [len(row["nodes"]) for row in records(shards_df)] == [4] * 3 * 256
    assert_same_rows(
        hamming_shards.find_candidate_shard_pairs(shards_df, 3)
        .groupBy("apart")
        .count(),
        [(distance, 3 * 256 * math.comb(8, distance) // 2) for distance in (1, 2, 3)],
    )


def test_sample_data_matches_reference(spark, sample_dir):
    expected = reference_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected_hex)


def test_near_duplicates_are_grouped_transitively(frame):
    words = generate_text(random.Random(10), 900).split()
    docs = [(100 - n, " ".join(words[n : n + 800])) for n in range(100)]
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_clusters(docs)
    ]
    assert ((expected[0][1] ^ expected[-1][1]) % 2**64).bit_count() > 3
    actual_df = group_near_duplicates(frame(TEXTS_SCHEMA, docs)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(actual_df, expected)


def test_deduplicates_edge_case_rows_by_group(odd_docs, odd_rows):
    groups_df = group_near_duplicates(odd_docs)
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_clusters(
            [row[:2] for row in odd_rows]
        )
    ]
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    deduped = records(deduplicate_by_group(odd_docs, groups_df))
    assert_same_rows(
        [(row["doc_id"],) for row in deduped],
        [(doc_id,) for doc_id in (-7, 1, 2, 6, 6, 8, 2**62, None)],
    )
    assert_extra_columns_preserved(deduped)


@pytest.mark.parametrize(
    "sources", [("web", "books", "news"), ("news", "web", "books")]
)
def test_deduplication_breaks_ties_across_sources_deterministically(frame, sources):
    rows = [(1, "the very same text", source, {"from": source}) for source in sources]
    docs_df = frame(
        f"{TEXTS_SCHEMA}, source string, tags map<string, string>", rows
    ).coalesce(1)
    [retained_row] = records(
        deduplicate_by_group(docs_df, group_near_duplicates(docs_df))
    )
    assert retained_row["source"] == "books"


def test_deduplication_shuffles_documents_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    groups_df = materialize_table(group_near_duplicates(docs_df), "groups")
    # One of the two exchanges shuffles the groups table.
    assert (
        get_physical_plan(deduplicate_by_group(docs_df, groups_df)).count("Exchange")
        == 2
    )


def test_empty_input(no_docs):
    assert deduplicate_by_group(no_docs, group_near_duplicates(no_docs)).isEmpty()
