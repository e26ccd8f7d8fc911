"""Item co-occurrence counts are exact and computed without shuffling item pairs. Baskets are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from tallymill.operators import baskets
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture
def companions(frame):
    def find_top_items(entries: list[tuple], **options):
        return baskets.top_cooccurring_items(
            frame("who int, what int", entries), "who", "what", 3, **options
        )

    return find_top_items


def brute_force_reference(entries: list[tuple]) -> list[tuple]:
    entries = {entry for entry in entries if None not in entry}
    item_counts = Counter(item for _, item in entries)
    num_baskets = len({basket for basket, _ in entries})
    entry_pairs = itertools.permutations(entries, 2)
    pair_counts = Counter(
        (item, other)
        for (basket, item), (other_basket, other) in entry_pairs
        if basket == other_basket
    )
    ranked = sorted(
        pair_counts, key=lambda pair: (pair[0], -pair_counts[pair], pair[1])
    )
    rows = []
    for item, pairs in itertools.groupby(ranked, key=lambda pair: pair[0]):
        for rank, (_, other) in enumerate(itertools.islice(pairs, 3), start=1):
            confidence = pair_counts[item, other] / item_counts[item]
            lift = confidence * num_baskets / item_counts[other]
            rows.append((item, rank, other, pair_counts[item, other], confidence, lift))
    return rows


def test_pair_explode_aggregation_and_top_k_run_in_one_stage(companions):
    plan = get_physical_plan(companions([(item // 10, item) for item in range(2000)]))
    downstream_plan = plan.split("Generate explode(others")[0]
    stage_plan = downstream_plan.rpartition("Exchange")[2]
    assert stage_plan.count("HashAggregate") == 2 and "WindowGroupLimit" in stage_plan


def test_partition_count_scales_with_pair_count(companions, monkeypatch):
    monkeypatch.setattr(baskets, "_PAIRS_PER_TASK", 9)
    for num_items, num_partitions in [(1000, 500), (3000, 1500)]:
        plan = get_physical_plan(
            companions([(item // 10, item) for item in range(num_items)])
        )
        assert re.search(rf"hashpartitioning\(item#\d+, {num_partitions}\)", plan)


def test_hot_item_is_excluded_from_repartition_by_item(companions):
    entries = [(basket, item) for basket in range(1000) for item in (basket, 7777)]
    repartition_pattern = (
        r"Exchange hashpartitioning\(item#\d+, \d+\), REPARTITION_BY_NUM"
    )
    hot_filter_pattern = r"Filter .*NOT \(item#\d+ = 7777\)"
    assert re.search(
        rf"{repartition_pattern}.*\n(.*Project .*\n)*.*{hot_filter_pattern}",
        get_physical_plan(companions(entries)),
    )


@pytest.mark.parametrize("most_hot", [0, 2, 1000])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_results_are_independent_of_hot_item_selection(
    companions, configure, monkeypatch, most_hot, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(baskets, "_MOST_HOT_ITEMS", most_hot)
    monkeypatch.setattr(baskets, "_PAIRS_PER_TASK", 100)
    rng = random.Random(most_hot)
    entries = [
        (basket, item)
        for basket, size in enumerate([25] * 11 + [0, 1, 2, 3, 6] * 12)
        for item in [*rng.sample(range(-20, 60), size), *rng.sample([-20, 17, 59], 2)]
    ]
    assert_same_rows(companions(entries, part_size=4), brute_force_reference(entries))


@pytest.mark.parametrize(
    "entries",
    [
        [],
        [(None, None), (1, None), (None, 1)],
        [(1, 1), (1, 1), (2, 2)],
        [
            (1, 1),
            (1, 1),
            (1, 2),
            (1, None),
            (None, 1),
            (None, 3),
            (2, 2),
            (2, 3),
            (3, None),
            (4, 2),
        ],
    ],
)
def test_nulls_duplicates_and_single_item_baskets_add_no_pairs(companions, entries):
    assert_same_rows(companions(entries), brute_force_reference(entries))
