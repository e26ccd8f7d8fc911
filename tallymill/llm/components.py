"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

A link is an edge from a `node` to a smaller `root`. Each task merges the links in its partition into
star graphs, then every link is redirected to its root's own root. The number of links never grows,
and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tallymill.llm.spreading import salted_join
from tallymill.storage import materialize_table

LINK_SCHEMA = "node long, root long"
_LINK_BATCH_SIZE = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Given (`node`, `root`) links, map each `node` to the smallest node in its component as `root`.

    The smallest node of a component has no row of its own.
    """
    while True:
        links = materialize_table(
            links.repartition("node").mapInArrow(_merge_links, LINK_SCHEMA), "links"
        )
        endpoints = array(
            struct(col("node").alias("end"), col("root").alias("onward")),
            struct(col("root").alias("end"), lit(None).cast("long").alias("onward")),
        )
        node_stats = links.select(inline(endpoints)).groupBy(col("end").alias("root"))
        node_stats = node_stats.agg(
            F.min("onward").alias("onward"), F.count("*").alias("count")
        )
        # At convergence, every node with an outgoing link has degree 1.
        unconverged = node_stats.filter(col("onward").isNotNull() & (col("count") > 1))
        unconverged = materialize_table(unconverged, "junctions")
        if unconverged.isEmpty():
            return links
        redirected = salted_join(
            links, unconverged.drop("count"), "root", counts=unconverged
        )
        links = redirected.select("node", coalesce("onward", "root").alias("root"))


def to_star_links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert (`src`, `dst`) pairs to direct links from each node to the smallest in its component."""
    nodes, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (left, right), root = endpoint_idx.reshape(2, -1), np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def stream_star_links(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Apply `to_star_links` to a stream of pairs in batches to bound memory use."""
    buffer, count = [], 0
    for endpoints in pairs:
        buffer.append(np.stack(endpoints))
        count += len(endpoints[0])
        if count >= _LINK_BATCH_SIZE:
            yield to_star_links(*np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield to_star_links(*np.hstack(buffer))


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return stream_star_links(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )
