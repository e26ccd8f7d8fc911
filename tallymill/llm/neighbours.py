"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Each vector is assigned a position on each curve by range-partitioning the curve keys. A query is scored
against the vectors in a window around its own position, and the top results are merged across curves.
The window is calibrated by running a brute-force search on a sample of the queries and choosing the
smallest window that reaches the target recall. A held-out sample then gives an unbiased recall estimate.
The window is small for structured data. For uniformly distributed vectors it grows with the table size,
since no ordering can preserve locality.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tallymill.llm.hilbert import Curve
from tallymill.llm.spreading import sample_by_hash, with_prefix_sums
from tallymill.storage import materialize_table

_FOUND = "query_id long, vec_id long, score double"
_NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
_SCORES_AT_A_TIME = 2**18


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found and the number of positions searched on each side of a query (`window`).

    `recall` is measured on the queries used to calibrate the window. `held_out_recall` is measured on
    a sample of the remaining queries, and is None if there are none.
    """

    neighbours: DataFrame
    window: int
    recall: float
    held_out_recall: float | None = None


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    curves: int = 8,
    fit_sample_size: int = 4096,
    recall_queries: int = 256,
    tile_size: int = 2048,
    seed: int = 0,
) -> SearchResult:
    """Find the `k` vectors with the largest inner product for each query.

    Both inputs need `vec_id` and `embedding` columns; a query never matches its own id. The curves are
    fitted on `fit_sample_size` vectors and the window is calibrated on `recall_queries` queries, but
    every vector is indexed and every query is searched. Each task scores `tile_size` vectors and
    queries at a time, regardless of skew.

    The neighbours have `query_id`, a 1-based `rank`, `vec_id` and the exact `score`, with ties broken
    by the smaller id. Rows with a null id are dropped, as are vectors that are null, zero or contain a
    null or non-finite value. Duplicate ids are deduplicated by keeping the greatest vector. Shorter
    vectors are zero-padded. The result is empty if either input is empty.
    """
    if (
        min(k, curves, fit_sample_size, recall_queries, tile_size) < 1
        or not 0 < target_recall <= 1
    ):
        raise ValueError(
            "expected sizes of at least 1 and a recall above 0 and up to 1"
        )
    vectors = materialize_table(_clean_embeddings(vectors), "vectors")
    queries = materialize_table(_clean_embeddings(queries), "queries")
    stats_exprs = [
        F.count("*"),
        F.max(F.size("embedding")),
        F.max(_norm(col("embedding"))),
    ]
    count, width, max_norm = vectors.agg(*stats_exprs).first()
    query_count, query_width, _ = queries.agg(*stats_exprs).first()
    if not count or not query_count:
        return SearchResult(
            vectors.sparkSession.createDataFrame([], _NEIGHBOURS), 0, 1.0
        )
    width = max(width, query_width)

    vector_sample = _collect_sample(vectors, fit_sample_size, seed).sort_by("id")
    points = _project_to_sphere(_to_matrix(vector_sample["embedding"], width), max_norm)
    rng = np.random.default_rng(seed)
    fitted_curves = [Curve.fit(points, rng) for _ in range(curves)]
    positions = _compute_curve_positions(
        vectors, queries, fitted_curves, max_norm, count, query_count
    )

    query_sample = _collect_sample(queries, 2 * recall_queries, seed)
    ground_truth = materialize_table(
        _search_brute_force(vectors, query_sample, k, width), "true-neighbours"
    )
    required_windows = _compute_required_windows(ground_truth, positions)
    is_held_out = np.isin(
        required_windows["query_id"], query_sample["id"][recall_queries:]
    )
    calibration, held_out = (
        required_windows["window"].to_numpy()[mask]
        for mask in (~is_held_out, is_held_out)
    )
    window = max(
        k + 1,
        (
            int(np.quantile(calibration, target_recall, method="inverted_cdf"))
            if len(calibration)
            else 0
        ),
    )

    candidates = _search_windows(
        vectors, queries, positions, count, window, k, width, tile_size
    )
    return SearchResult(
        _rank(candidates, k),
        window,
        float(np.mean(calibration <= window)) if len(calibration) else 1.0,
        float(np.mean(held_out <= window)) if len(held_out) else None,
    )


def _norm(vector: Column) -> Column:
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def _clean_embeddings(rows: DataFrame) -> DataFrame:
    # A null element makes the norm null, and Spark orders NaN above infinity.
    norm = _norm(col("embedding"))
    valid_rows = rows.filter(col("vec_id").isNotNull() & (norm > 0) & (norm < math.inf))
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _collect_sample(rows: DataFrame, count: int, seed: int) -> pa.Table:
    return sample_by_hash(rows, xxhash64("id", lit(seed)), count).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _project_to_sphere(matrix: np.ndarray, longest: float | None) -> np.ndarray:
    """Reduce maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).

    Vectors are divided by the maximum norm, `longest`, and queries (`longest` is None) by their own
    norm. An extra coordinate then gives every point unit length.
    """
    scaled = matrix / (longest or np.linalg.norm(matrix, axis=1, keepdims=True))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _compute_curve_positions(
    vectors: DataFrame,
    queries: DataFrame,
    curves: list[Curve],
    longest: float,
    count: int,
    query_count: int,
) -> DataFrame:
    """Count the preceding vectors (`position`) and queries (`turn`) for each `curve` and `id`."""

    def explode_curve_keys(rows: DataFrame, is_vector: bool) -> DataFrame:
        @arrow_udf("array<bigint>")
        def compute_keys(embeddings: pa.Array) -> pa.Array:
            matrix = _to_matrix(embeddings, len(curves[0].centre) - 1)
            points = _project_to_sphere(matrix, longest if is_vector else None)
            return pa.array(
                list(np.column_stack([curve.keys(points) for curve in curves]))
            )

        curve_keys = posexplode(compute_keys("embedding")).alias("curve", "key")
        return rows.select("id", lit(is_vector).alias("is_vector"), curve_keys)

    is_vector = col("is_vector").cast("int")
    entries = materialize_table(
        explode_curve_keys(vectors, True).union(explode_curve_keys(queries, False)),
        "curve-keys",
    )
    ordered = with_prefix_sums(
        entries,
        ["curve", "key", "is_vector", "id"],
        position=is_vector,
        turn=1 - is_vector,
    )
    curve = col("curve").cast("long")
    relative_positions = {
        "position": col("position") - curve * count,
        "turn": col("turn") - curve * query_count,
    }
    return materialize_table(
        ordered.withColumns(relative_positions).drop("key"), "curve-positions"
    )


def _search_brute_force(
    vectors: DataFrame, query_sample: pa.Table, k: int, width: int
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _accumulate_top_k(
            (_find_top_k_in_block(query_sample, batch, k, width) for batch in batches),
            k,
        )

    return _rank(vectors.mapInArrow(scan_partition, _FOUND), k)


def _compute_required_windows(
    ground_truth: DataFrame, positions: DataFrame
) -> pa.Table:
    """Return the smallest `window` that covers each true neighbour of a query on at least one curve."""
    # Small enough to broadcast: at most k rows per calibration or held-out query.
    pairs = broadcast(ground_truth.select("query_id", "vec_id"))
    query_positions = positions.filter("NOT is_vector").join(
        pairs, col("id") == col("query_id")
    )
    vector_positions = positions.filter("is_vector").join(
        pairs, col("id") == col("vec_id")
    )
    signed_position = when(col("is_vector"), col("position")).otherwise(
        -col("position")
    )
    by_pair_and_curve = query_positions.union(vector_positions).groupBy(
        "query_id", "vec_id", "curve"
    )
    gaps = by_pair_and_curve.agg(F.sum(signed_position).alias("gap"))
    required_window = when(col("gap") < 0, -col("gap")).otherwise(col("gap") + 1)
    return (
        gaps.groupBy("query_id", "vec_id")
        .agg(F.min(required_window).alias("window"))
        .toArrow()
    )


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    count: int,
    window: int,
    k: int,
    width: int,
    tile_size: int,
) -> DataFrame:
    """Score each tile: a block of consecutive vectors and a batch of queries whose windows overlap it.

    The vectors are streamed. A block is at least as long as a query's search range, so each query has
    at most two tiles per curve and the number of matches to merge does not grow with the window.
    """
    position = col("position")
    tile_cols = ["curve", "block", "batch"]

    def get_block_index(curve_position: Column) -> Column:
        return floor(curve_position / max(tile_size, 2 * window))

    first = greatest(position - window, lit(0))
    last = least(position + window, lit(count)) - 1
    query_positions = positions.filter("NOT is_vector").withColumn(
        "batch", floor(col("turn") / tile_size)
    )
    blocks = explode(sequence(get_block_index(first), get_block_index(last)))
    tiles = query_positions.withColumn("block", blocks).select(*tile_cols).distinct()
    query_rows = query_positions.join(queries, "id").withColumn("block", blocks)
    vector_rows = positions.filter("is_vector").withColumn(
        "block", get_block_index(position)
    )
    vector_rows = vector_rows.join(tiles, ["curve", "block"]).join(vectors, "id")

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_queries, vector_chunks in _read_tiles(batches, tile_size):
            matches = (
                _find_top_k_in_block(tile_queries, chunk, k, width, window)
                for chunk in vector_chunks
            )
            yield from _accumulate_top_k(matches, k)

    sort_cols = [*tile_cols, "is_vector", "position"]
    entries = query_rows.unionByName(vector_rows).select(*sort_cols, "id", "embedding")
    return (
        entries.repartition(*tile_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*tile_cols)
        .mapInArrow(score_tiles, _FOUND)
    )


def _read_tiles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.Table, Iterator[pa.RecordBatch]]]:
    """Yield each tile's queries, with its vectors in chunks of up to `size`. Every tile has both."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["is_vector"])) + 1
            starts = np.union1d(boundaries, np.arange(0, len(batch), size))
            yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))

    runs = (
        run
        for _, run in itertools.groupby(
            iter_chunks(), lambda rows: rows["is_vector"][0].as_py()
        )
    )
    for query_chunks in runs:
        yield pa.Table.from_batches(query_chunks), next(runs)


def _accumulate_top_k(
    matches: Iterable[Iterable[pa.RecordBatch]], k: int
) -> list[pa.RecordBatch]:
    """Merge `matches` into the top `k` per query, loading only one group of batches at a time."""
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    top_k = []
    for batches in matches:
        if candidates := [*top_k, *batches]:
            ranked = (
                pa.Table.from_batches(candidates).combine_chunks().sort_by(sort_keys)
            )
            top_k = ranked.filter(
                _is_in_first_k(ranked["query_id"].to_numpy(), k)
            ).to_batches()
    return top_k


def _find_top_k_in_block(
    queries: pa.Table,
    block: pa.Table | pa.RecordBatch,
    k: int,
    width: int,
    window: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` matches in `block`, optionally only those within `window` positions."""
    ids = block["id"].to_numpy()
    matrix = _to_matrix(block["embedding"], width)
    duplicates, originals = _find_duplicate_rows(matrix)
    if window is not None:
        vector_pos = block["position"].to_numpy()
        query_pos = queries["position"].to_numpy()
        queries = queries.filter(
            (query_pos - window <= vector_pos.max())
            & (vector_pos.min() < query_pos + window)
        )
    for batch in queries.to_batches(
        max(1, _SCORES_AT_A_TIME // max(len(ids), k * width))
    ):
        query_ids = batch["id"].to_numpy()
        query_matrix = _to_matrix(batch["embedding"], width)
        is_excluded = query_ids[:, None] == ids
        if window is not None:
            query_pos = batch["position"].to_numpy()[:, None]
            is_excluded |= (vector_pos < query_pos - window) | (
                vector_pos >= query_pos + window
            )
        neg_scores = -query_matrix @ matrix.T
        # Matrix product rounding varies by column position, so force duplicate vectors to tie exactly.
        neg_scores[:, duplicates] = neg_scores[:, originals]
        neg_scores[is_excluded] = np.inf
        row, column = _k_smallest_per_row(neg_scores, ids, k)
        # Recompute with a row-wise sum so that a pair gets an identical score in every tile.
        scores = (query_matrix[row] * matrix[column]).sum(axis=1, initial=0.0)
        yield pa.record_batch(
            {"query_id": query_ids[row], "vec_id": ids[column], "score": scores}
        )


def _find_duplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate rows and of their respective first occurrences."""
    as_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    _, first_indices, group_ids = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    duplicates = np.flatnonzero(first_indices[group_ids] != np.arange(len(matrix)))
    return duplicates, first_indices[group_ids[duplicates]]


def _k_smallest_per_row(
    values: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each row's `k` smallest finite values; ties go to the smaller id."""
    kth = min(k, len(ids)) - 1
    thresholds = np.minimum(np.partition(values, kth)[:, [kth]], np.finfo(float).max)
    row, column = np.divmod(np.flatnonzero(values <= thresholds), len(ids))
    column = column[np.lexsort((ids[column], values[row, column], row))]
    is_top_k = _is_in_first_k(row, k)
    return row[is_top_k], column[is_top_k]


def _is_in_first_k(groups: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first `k` entries of each group. `groups` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < k


def _rank(found: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` across all tiles. Spark applies the limit per task before the shuffle.

    A vector found on multiple curves gets the same dense rank each time and is then deduplicated.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = found.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()
