"""Test ranking and cumulative operators against native window functions over entire groups."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    lag,
    lead,
    row_number,
    struct,
    zeroifnull,
)

from tallymill.operators.distributions import with_cumulative_weight, exact_percentiles
from tallymill.operators.ranking import (
    rank_counts,
    rank_within_groups,
    top_k_by_dense_rank,
)
from tallymill.operators.running import with_period_trend, compute_running_history
from tallymill.operators.versions import with_next_version
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def scores(frame):
    """Return scores skewed toward one team, with ties (including nulls) that span range partitions."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", f"lone {i}"]),
            f"n{i}" if i else None,
            rng.choice([None, None, 5.0, 5.0, 5.0, float(rng.randrange(-10, 20))]),
        )
        for i in range(400)
    ]
    return frame("team string, name string, score double", rows).repartition(4)


@pytest.mark.parametrize("slices", [None, 2, 7, 60])
def test_rank_within_groups_matches_window_for_any_partition_count(scores, slices):
    team_window = Window.partitionBy("team")
    rank_window = team_window.orderBy(desc_nulls_last("score"))
    tiebreak_window = team_window.orderBy(
        desc_nulls_last("score"), asc_nulls_last("name")
    )
    expected_df = scores.select(
        "*",
        row_number().over(tiebreak_window),
        F.rank().over(rank_window),
        dense_rank().over(rank_window),
        lag("score").over(tiebreak_window),
        lead("score").over(tiebreak_window),
        F.max("score").over(team_window),
    )
    assert_same_rows(
        rank_within_groups(scores, ["team"], "score", ["name"], slices), expected_df
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("k", [1, 3, 100])
def test_top_k_keeps_ties_and_ranks_nulls_last(scores, groups, k):
    rank = dense_rank().over(
        Window.partitionBy(*groups).orderBy(desc_nulls_last("score"))
    )
    expected_df = scores.withColumn("place", rank).filter(col("place") <= k)
    assert_same_rows(
        top_k_by_dense_rank(scores, groups, "score", k, "place"), expected_df
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("slices", [None, 7, 60])
def test_cumulative_weight_matches_window_for_any_partition_count(
    scores, groups, slices
):
    order_by = [desc("score"), "name"]
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = scores.select(
        "*",
        zeroifnull(F.sum("score").over(preceding_window)),
        F.sum("score").over(group_window),
    )
    assert_same_rows(
        with_cumulative_weight(scores, groups, order_by, "score", slices), expected_df
    )


@pytest.mark.parametrize("slices", [None, 7, 60])
def test_next_version_matches_lead_across_partitions(scores, slices):
    version_cols = ["score", "name"]
    next_version = lead(struct(*version_cols)).over(
        Window.partitionBy("team").orderBy(*version_cols)
    )
    actual_df = with_next_version(scores, ["team"], version_cols, slices)
    assert_same_rows(actual_df, scores.select("*", next_version))


def test_exact_percentiles_use_nearest_rank(frame):
    rows = [("a", value) for value in (4, 1, 1, None, 9)] + [
        (None, 7),
        ("no values", None),
    ]
    df = frame("key string, value int", rows)
    actual_df = exact_percentiles(df, ["key"], "value", [0, 50, 51, 100])
    assert actual_df.columns == ["key", "count", "p0", "p50", "p51", "p100"]
    assert_same_rows(actual_df, [("a", 4, 1, 1, 4, 9), (None, 1, 7, 7, 7, 7)])


def test_equal_counts_share_a_rank_and_leave_a_gap(frame):
    counts_df = frame(
        "word string, n bigint", [("a", 1), ("b", 1), ("c", 5), ("d", 2), ("e", 5)]
    )
    expected = [("a", 1, 1), ("b", 1, 1), ("d", 2, 3), ("c", 5, 4), ("e", 5, 4)]
    assert_same_rows(rank_counts(counts_df, "n", "place"), expected)


@pytest.mark.parametrize(
    "hot_keys", [[], ["hot", "absent"], ["hot", *(f"k{n}" for n in range(40))]]
)
def test_running_history_continues_across_months_and_gaps(frame, hot_keys):
    rng = random.Random(4)
    start = dt.datetime(2023, 11, 30, 23, 59, 59)
    events = {
        (
            rng.choice(["hot", "hot", f"k{rng.randrange(40)}"]),
            start + dt.timedelta(hours=hours),
        )
        for hours in rng.choices([*range(1500), *range(9000, 9100)], k=600)
    }
    df = frame(
        "key string, time timestamp_ntz, amount double",
        [(*event, rng.randrange(-500, 5000) / 100) for event in sorted(events)],
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        count("*").over(window),
        F.sum("amount").over(window),
        lag("time").over(window),
    )
    assert_same_rows(
        compute_running_history(df, "key", "time", "amount", hot_keys), expected_df
    )


@pytest.mark.parametrize(("step_days", "last"), [(None, (0.1, 0.1)), (7, (None, None))])
def test_period_trend_lags_by_one_row_or_fixed_interval(frame, step_days, last):
    first = dt.date(2024, 1, 7)
    second = dt.date(2024, 1, 14)
    third = dt.date(2024, 1, 28)
    weekly_df = frame(
        "week date, revenue double", [(third, 0.2), (first, None), (second, 0.1)]
    )
    assert_same_rows(
        with_period_trend(weekly_df, [], "week", "revenue", step_days),
        [
            (first, None, None, None, None),
            (second, 0.1, 0.1, None, None),
            (third, 0.2, 0.3, *last),
        ],
    )
