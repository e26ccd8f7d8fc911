"""Tests that source mixing meets its word and document count targets without sampling bias."""

import random
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import mixing, queries
from tallymill.llm.mixing import (
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    expand_plan_to_rows,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    assert_extra_columns_preserved,
    records,
    read_table_rows,
    split_on_whitespace,
)

SOURCE_TEXTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(
    sizes: dict, weights=(5, 2, 1), budget_share=1.5, max_repeats=2
) -> dict:
    """Allocate the budget by weight, capping sources at `max_repeats` and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    source_weights, capped = {
        source: weights[n % len(weights)] for n, source in enumerate(sources)
    }, {}
    while True:
        remaining = budget_share * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        targets = {
            source: remaining
            * source_weights[source]
            / sum(map(source_weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def sum_by_source(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


@pytest.mark.parametrize("count", [3, 40, 2_000])
@pytest.mark.parametrize("equal_sizes", [False, True])
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional(
    count, equal_sizes
):
    rng = np.random.default_rng(count)
    skewed_sizes = np.sort(rng.lognormal(5, 1.5, count).round())[::-1]
    sizes = np.full(count, 7.0) if equal_sizes else skewed_sizes
    balancing_matrix = np.column_stack([sizes, np.ones(count)])
    initial_probs = np.full(count, 0.37)
    probs = run_flight_phase(initial_probs, balancing_matrix, rng)
    assert probs @ balancing_matrix == pytest.approx(
        initial_probs @ balancing_matrix, rel=1e-7
    )
    assert (
        probs.min() >= 0 and probs.max() <= 1 and ((probs > 0) & (probs < 1)).sum() <= 2
    )
    assert set(run_landing_phase(probs, balancing_matrix)) <= {0.0, 1.0}


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([90.0, 40, 33, 20, 12, 9, 5, 1])
    balancing_matrix = np.column_stack([sizes, np.ones(8)])
    trials = [
        run_flight_phase(np.full(8, 0.3), balancing_matrix, rng) for _ in range(1_500)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(0.3, abs=0.04)


def test_sample_documents_meet_source_targets(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    mix = records(queries.source_mix(spark, sample_dir))
    expected = sorted(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in docs
    )
    assert (
        sorted((row["doc_id"], row["size"], row["source"]) for row in mix) == expected
    )
    sizes = sum_by_source(mix, lambda row: row["size"])
    sampled_sizes = sum_by_source(mix, lambda row: row["taken"])
    targets = reference_targets(sizes)
    for row in mix:
        assert (
            row["source_size"] == sizes[row["source"]]
            and row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_multilevel_block_merge_is_independent_of_partitioning(frame):
    rng = random.Random(3)
    rows = [
        (n, "w " * rng.randint(1, 60), "hot" if n % 3 else "rare") for n in range(240)
    ]
    docs = frame(SOURCE_TEXTS_SCHEMA, rows)
    params = {"weights": {"hot": 1, "rare": 1}, "max_repeats": 2, "block_size": 8}
    plan = plan_mix(docs, **params)
    assert_same_rows(plan, plan_mix(docs.repartition(5), **params))
    mix = records(plan)
    for source, count in [("hot", 160), ("rare", 80)]:
        source_rows = [row for row in mix if row["source"] == source]
        target = source_rows[0]["target"]
        size = source_rows[0]["source_size"]
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target) <= 30
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - count * target / size) < 2
        )


def test_excludes_unweighted_sources_and_respects_max_repeats(frame):
    docs = frame(
        SOURCE_TEXTS_SCHEMA,
        [(1, "a b", "kept"), (2, "c d e", "unnamed"), (3, "f", None)],
    )
    plan = plan_mix(docs, {"kept": 1, None: 1}, budget_share=9, max_repeats=3)
    assert_same_rows(
        plan.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 0.0, 0), (3, 3.0, 3)],
    )


@pytest.mark.parametrize("share", [0.5, 1.5])
def test_partially_samples_large_duplicate_groups(frame, monkeypatch, share):
    monkeypatch.setattr(mixing, "_ROWS_AT_A_TIME", 7)
    rows = (
        [(0, "w " * 10, "web")] * 101 + [(None, "x y", "web")] * 30 + [(1, "z", "web")]
    )
    docs = frame(SOURCE_TEXTS_SCHEMA, rows)
    plan = plan_mix(docs, [1], budget_share=share, max_repeats=2)
    expanded_plan = records(expand_plan_to_rows(plan))
    mixed = records(apply_mix(docs, plan))
    assert Counter(row["doc_id"] for row in expanded_plan) == Counter(
        row[0] for row in rows
    )
    assert {row["copies"] for row in expanded_plan} == {int(share), int(share) + 1}
    assert sum(len(split_on_whitespace(row["text"])) for row in mixed) == pytest.approx(
        1_071 * share, abs=5
    )
    expected_counts = Counter(
        row["doc_id"] for row in expanded_plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in mixed) == expected_counts


def test_samples_edge_case_rows_according_to_plan(odd_docs, odd_rows):
    plan = plan_mix(odd_docs, **queries.MIX_PARAMS)
    plan_rows = records(plan)
    mixed = records(apply_mix(odd_docs, plan))
    assert sum(row["rows"] for row in plan_rows) == len(odd_rows)
    targets = reference_targets(
        sum_by_source(plan_rows, lambda row: row["size"] * row["rows"])
    )
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    expected_counts = Counter(
        {
            (row["doc_id"], row["size"]): row["rows"] * row["copies"] + row["extra"]
            for row in plan_rows
        }
    )
    assert (
        Counter((row["doc_id"], len(split_on_whitespace(row["text"]))) for row in mixed)
        == expected_counts
    )
    assert_extra_columns_preserved(mixed)


def test_empty_input_returns_empty_mix(no_docs):
    assert apply_mix(no_docs, plan_mix(no_docs, **queries.MIX_PARAMS)).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "max_repeats": 1.5}]
)
def test_rejects_invalid_parameters(no_docs, wrong):
    with pytest.raises(ValueError):
        plan_mix(no_docs, **wrong)
