"""Tests for nearest neighbour search: recall against brute force, exact scores and ranking."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import neighbours, queries
from tallymill.llm.hilbert import compute_hilbert_keys
from tallymill.llm.neighbours import find_nearest_neighbours
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import read_table_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def measure_recall(
    results: list[tuple], rows: list[tuple], query_ids: list[int], k: int
) -> float:
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32)
    matches_by_query, hits = defaultdict(list), 0
    for query_id, *result in sorted(results):
        matches_by_query[query_id].append(result[:3])
    assert sorted(matches_by_query) == sorted(query_ids)
    for query_id, result in matches_by_query.items():
        scores = dict(
            zip(
                ids.tolist(),
                (matrix.astype(float) * matrix[ids == query_id]).sum(axis=1),
            )
        )
        del scores[query_id]
        assert [rank for rank, _, _ in result] == list(range(1, k + 1))
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for _, vec_id, score in result
        )
        assert result == sorted(result, key=lambda match: (-match[2], match[1]))
        hits += len(
            {match[1] for match in result}
            & set(sorted(scores, key=lambda n: (-scores[n], n))[:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    results = collect_rows(queries.embedding_neighbours(spark, sample_dir))
    assert measure_recall(results, rows, [n for n, _ in rows if n % 20 == 0], 20) >= 0.9


def test_narrow_window_meets_recall_on_clustered_vectors_including_unsampled_queries(
    frame,
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 32))
    matrix = centroids[rng.integers(150, size=6_000)] + rng.normal(0, 0.1, (6_000, 32))
    rows = list(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    vectors = frame(VECTORS_SCHEMA, rows)
    search = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 10, recall_queries=100
    )
    assert search.window < 40 and search.recall >= 0.95
    assert (
        measure_recall(collect_rows(search.neighbours), rows, range(0, 6_000, 10), 10)
        >= 0.9
    )


def test_reports_true_tuning_and_held_out_recall_and_avoids_collect_list(frame):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(1_000, 24)).tolist()))
    vectors = frame(VECTORS_SCHEMA, rows)
    search = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 10, recall_queries=50
    )
    overall_recall = measure_recall(
        collect_rows(search.neighbours), rows, range(0, 1_000, 10), 10
    )
    assert (search.recall + search.held_out_recall) / 2 == pytest.approx(overall_recall)
    assert 0.9 <= search.held_out_recall < 1
    plan = get_physical_plan(search.neighbours)
    assert "WindowGroupLimit" in plan and "collect_list" not in plan


def test_merged_candidate_count_does_not_grow_with_window(
    frame, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rank_inputs, original_rank = [], neighbours._rank
    monkeypatch.setattr(
        neighbours,
        "_rank",
        lambda df, k: rank_inputs.append(df) or original_rank(df, k),
    )
    rows = list(enumerate(np.random.default_rng(3).normal(size=(800, 24)).tolist()))
    vectors = frame(VECTORS_SCHEMA, rows)
    search = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 3, curves=2, tile_size=8
    )
    assert search.window > 80
    assert (
        max(
            count
            for _, count in collect_rows(rank_inputs[-1].groupBy("query_id").count())
        )
        <= 2 * 2 * 3
    )
    overall_recall = measure_recall(
        collect_rows(search.neighbours), rows, range(0, 800, 10), 3
    )
    assert (
        overall_recall == pytest.approx(search.recall)
        and search.held_out_recall is None
    )


def test_handles_unnormalized_and_duplicate_vectors_regardless_of_tile_size(frame):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 6)) * rng.lognormal(0, 0.5, (600, 1))
    matrix[::3] = 3
    rows = list(enumerate(matrix.tolist()))
    vectors = frame(VECTORS_SCHEMA, rows)
    small_tile_results, large_tile_results = (
        collect_rows(
            find_nearest_neighbours(
                vectors, vectors.filter("vec_id % 4 = 0"), 5, tile_size=size
            ).neighbours
        )
        for size in (64, 1_000)
    )
    assert_same_rows(small_tile_results, large_tile_results)
    assert measure_recall(small_tile_results, rows, range(0, 600, 4), 5) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(frame):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [0, 1]),
        (2, [2, 1]),
        (-3, [2, 5]),
        (2**62, [-1]),
    ]
    invalid_rows = [(5, None), (6, []), (7, [0, 0]), (8, [9, None])]
    invalid_rows += [(9, [math.nan, 1]), (10, [math.inf, 1]), (None, [9, 9])]
    vectors = frame(VECTORS_SCHEMA, valid_rows + invalid_rows).withColumns(
        {name: lit("own") for name in ("id", "key", "curve")}
    )
    search = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (2, -3)"), 20
    )
    assert_same_rows(
        search.neighbours,
        [(1, 1, -3, 2.0), (1, 2, 2, 2.0), (1, 3, 2**62, -1.0)]
        + [(2**62, 1, 1, -1.0), (2**62, 2, -3, -2.0), (2**62, 3, 2, -2.0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_candidates(frame, rows):
    result = find_nearest_neighbours(
        frame(VECTORS_SCHEMA, rows), frame(VECTORS_SCHEMA, rows), 3
    ).neighbours
    assert result.isEmpty() and result.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
