"""Link 64-bit fingerprints within a Hamming radius using BK-trees (Burkhard and Keller, 1973).

A tree keys each child by its distance to the parent. A probe at distance d from a node can only have
matches under the edges from d - radius to d + radius, so all other subtrees are pruned.

Each shard has a tree that is probed with its own fingerprints. When a bucket is split into several
shards, their trees are also broadcast for cross-shard search; `hamming_shards` selects the shard pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size

from tallymill.llm.components import LINK_SCHEMA, stream_star_links
from tallymill.llm.hamming_shards import build_shards, find_candidate_shard_pairs
from tallymill.storage import materialize_table

BROADCAST_BYTES = 32 * 2**20
_NODE_BYTES, _TREE_BYTES = 16, 128
# An edge is encoded as `parent * _DISTANCES + distance`; roots use -1.
_DISTANCES = 65
_STEPS_AT_A_TIME = 2**17


def find_links_within_radius(
    fingerprints: DataFrame, radius: int, shard_size: int = 1024
) -> DataFrame:
    """Return links (`node`, `root`) with the same connected components as all pairs within `radius` bits.

    `fingerprints` must be a materialized table with unique `fingerprint` values. Each task reduces its
    matching pairs to star graphs, so a dense cluster never emits all of its pairs.
    """
    if not 0 <= radius < 32 or shard_size < 1:
        raise ValueError(
            "expected a radius from 0 to 31 and a shard_size of at least 1"
        )
    shards = build_shards(fingerprints, radius, shard_size)
    trees = shards.withColumn("edges", arrow_udf(grow_trees, "array<bigint>")("nodes"))
    trees = materialize_table(trees, "shard-trees")
    searches = trees.select(
        "nodes", "edges", col("nodes").alias("probes"), lit(0).alias("apart")
    )

    split_trees = trees.filter(col("dividers") != 0)
    if size_bytes := split_trees.agg(
        F.sum(size("nodes") * _NODE_BYTES + _TREE_BYTES)
    ).first()[0]:
        searches = searches.union(
            _build_search_tasks(
                split_trees, radius, broadcast=size_bytes <= BROADCAST_BYTES
            )
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, edges, probes, known_distance = batch.columns
            yield from stream_star_links(
                search_trees(nodes, edges, probes, radius, known_distance.to_numpy())
            )

    return searches.mapInArrow(search_batches, LINK_SCHEMA)


def _build_search_tasks(trees: DataFrame, radius: int, broadcast: bool) -> DataFrame:
    """Return a row per shard pair: `nodes` and `edges` from `host`, `probes` from `guest`, and `apart`."""
    probe_shards = trees.select(
        col("shard").alias("guest"), col("nodes").alias("probes")
    )
    target_trees = trees.select(col("shard").alias("host"), "nodes", "edges")
    # A shard pair is only a few bytes but expensive to search, so Spark must not size partitions by bytes.
    num_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        find_candidate_shard_pairs(trees, radius)
        .repartition(num_partitions, "guest")
        .join(probe_shards, "guest")
    )
    searches = pairs.join(
        F.broadcast(target_trees) if broadcast else target_trees, "host"
    )
    return searches.select("nodes", "edges", "probes", "apart")


def grow_trees(shards: pa.Array) -> pa.Array:
    """Build a BK-tree for each list of fingerprints and return each node's incoming edge.

    The first fingerprint in a list is the root. All trees are built together, one level at a time.
    """
    values, offsets, tree_ids = _flatten_fingerprints(shards)
    edges = np.full(len(values), -1)
    roots = offsets[tree_ids]
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _DISTANCES + np.bitwise_count(
            values[pending] ^ values[parents]
        )
        unique_edges, first_idx, edge_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = unique_edges - roots[children] * _DISTANCES
        is_pending = children[edge_idx] != pending
        pending = pending[is_pending]
        parents = children[edge_idx][is_pending]
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), edges
    )


def search_trees(
    nodes: pa.Array,
    edges: pa.Array,
    probes: pa.Array,
    radius: int,
    known_distance: np.ndarray | int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, node) pairs within `radius` in each row's tree, excluding exact matches.

    `known_distance` is the number of bits on which all of a tree's nodes agree and the row's probes are
    known to differ. It is subtracted from both the distance and the radius to prune more edges.
    """
    values, offsets, tree_ids = _flatten_fingerprints(nodes)
    upper_margin = radius - 2 * np.broadcast_to(known_distance, len(nodes))[tree_ids]
    local_edges = edges.flatten().to_numpy()
    global_edges = np.where(
        local_edges < 0, -1, local_edges + offsets[tree_ids] * _DISTANCES
    )
    children = np.argsort(global_edges)
    global_edges = global_edges[children]

    probe_values, _, probe_tree_ids = _flatten_fingerprints(probes)
    stack = [(probe_values, offsets[probe_tree_ids])]
    while stack:
        probe_values, node_idx = stack.pop()
        if len(node_idx) > _STEPS_AT_A_TIME:
            stack += zip(np.array_split(probe_values, 2), np.array_split(node_idx, 2))
            continue
        distance = np.bitwise_count(probe_values ^ values[node_idx]).astype(np.int64)
        if (is_match := (distance > 0) & (distance <= radius)).any():
            yield probe_values[is_match].view(np.int64), values[
                node_idx[is_match]
            ].view(np.int64)
        low = np.searchsorted(
            global_edges, node_idx * _DISTANCES + np.maximum(distance - radius, 0)
        )
        max_distance = np.minimum(distance + upper_margin[node_idx], 64)
        high = np.searchsorted(
            global_edges, node_idx * _DISTANCES + max_distance, "right"
        )
        if total := (edge_counts := high - low).sum():
            edge_idx = np.repeat(
                high - np.cumsum(edge_counts), edge_counts
            ) + np.arange(total)
            stack.append((np.repeat(probe_values, edge_counts), children[edge_idx]))


def _flatten_fingerprints(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened uint64 fingerprints, each list's start offset, and each value's list index."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    list_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        lists.flatten().to_numpy().view(np.uint64),
        np.cumsum(sizes) - sizes,
        list_idx,
    )
