"""Tests for sigma clipping against a pure-Python reference implementation."""

import random
import statistics

import pytest

from tallymill.operators.clipping import clip_outliers
from tallymill.plans.orders.queries import order_amount_clipping
from tests.comparing import assert_same_rows, collect_rows, run_sql


def reference_sigma_clip(values: list[float], deviations: float) -> tuple:
    retained, iterations = values, 0
    while min(retained) < max(retained):
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= deviations * stddev
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    outlier_count = len(values) - len(retained)
    return (
        iterations,
        len(retained),
        outlier_count,
        statistics.mean(retained),
        stddev,
        min(retained),
        max(retained),
    )


def assert_clipped(result_df, groups: dict, deviations: float) -> None:
    expected = [
        (key, *reference_sigma_clip(values, deviations))
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected, tolerance=1e-9)


def test_clips_order_amounts_per_department(spark, data_dir):
    amounts_sql = "SELECT department, list(amount) FROM raw_orders WHERE amount IS NOT NULL GROUP BY 1"
    amounts_by_department = dict(collect_rows(run_sql(amounts_sql, data_dir)))
    assert_clipped(order_amount_clipping(spark, data_dir), amounts_by_department, 4.0)


@pytest.mark.parametrize("bins", [4, 2**20])
def test_result_is_independent_of_bin_count(frame, bins):
    rng = random.Random(1)
    groups = {
        None: [rng.lognormvariate(3, 1) for _ in range(300)],
        "both tails": [-1e18, 1e18, -1e9, *[rng.gauss(50, 0.01) for _ in range(200)]],
        "far from zero": [1e9 + rng.randrange(100) for _ in range(100)]
        + [1e9 + 10_000],
        "equal once clipped": [0.1] * 50 + [1000.0],
        "equal": [0.1] * 7,
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("no value", None)
    ]
    df = frame("key string, value double", rows).repartition(3)
    assert_clipped(clip_outliers(df, "key", "value", 3.0, bins), groups, 3.0)


def test_rejects_threshold_below_one_sigma(frame):
    with pytest.raises(ValueError):
        clip_outliers(frame("key int, value double", []), "key", "value", 0.5)
