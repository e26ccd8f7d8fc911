"""Validate the models against NumPy reference fits and held-out orders."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallymill.models import forecast, queries
from tallymill.models.late_delivery import backtest
from tallymill.models.segments import segment_customers
from tallymill.plans.orders.dimensions import parse_orders
from tallymill.plans.orders.sql import typed_orders_sql
from tallymill.sources.schemas import RAW_ORDERS
from tallymill.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_rows, run_sql

ORDERS_SQL = typed_orders_sql("raw_orders")
CUTOFF = dt.date(2024, 7, 1)
CUSTOMERS_SCHEMA = (
    "customer_id string, recency_days int, order_rows bigint, spend double"
)


def test_forecast_matches_least_squares_fit(spark, data_dir):
    daily_revenue_sql = f"""
        SELECT department, order_date, sum(amount) FROM {ORDERS_SQL}
        WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2"""
    history = defaultdict(dict)
    for department, date, revenue in collect_rows(run_sql(daily_revenue_sql, data_dir)):
        history[department][date] = revenue
    latest_date = max(
        (date for dates in history.values() for date in dates), default=None
    )

    def build_design_matrix(dates):
        return np.array(
            [[(date - latest_date).days, *np.eye(7)[date.weekday()]] for date in dates]
        )

    expected = {}
    for department, revenues in history.items():
        if build_design_matrix(revenues)[:, 1:].sum(axis=0).min() >= 2:
            coefficients = np.linalg.lstsq(
                build_design_matrix(revenues), list(revenues.values())
            )[0]
            for date in (
                latest_date + dt.timedelta(horizon) for horizon in range(1, 15)
            ):
                expected[department, date] = (
                    (build_design_matrix([date]) @ coefficients)[0],
                    len(revenues),
                )

    actual = collect_rows(queries.revenue_forecast(spark, data_dir))
    assert len(actual) == len(expected)
    for department, date, *values in actual:
        assert values == pytest.approx(expected[department, date], rel=1e-8, abs=1e-6)


def test_forecast_backtest_errors_match_injected_holdout_residuals(frame):
    start = dt.date(2024, 1, 1)
    residuals = {21: 30.0, 22: -10.0, 30: 0.0, 40: 999.0}
    revenue = {
        day: 100.0 + 2 * day + 50 * (day % 7 == 5) for day in [*range(21), *residuals]
    }
    rows = [
        {
            "order_ts": f"{start + dt.timedelta(day)} 12:00:00",
            "amount": baseline + residuals.get(day, 0),
        }
        for day, baseline in revenue.items()
    ]
    edge_cases = [
        {"amount": 5.0},
        {"order_ts": "2024-01-25 00:00:00"},
        {**rows[-2], "department": "new"},
    ]
    errors_df = forecast.backtest(
        parse_orders(frame(RAW_ORDERS, rows + edge_cases)), start + dt.timedelta(21)
    )
    assert_same_rows(errors_df, [(None, 3, (172 + 134 + 160) / 3, -20 / 3, 40 / 3)])


def test_forecast_errors_cover_departments_with_history(spark, sample_dir):
    errors = collect_rows(queries.revenue_forecast_errors(spark, sample_dir))
    assert errors and all(
        days <= 14 and abs(bias) <= mae for _, days, _, bias, mae in errors
    )


def test_calibration_aggregates_scored_orders_by_probability_bin(spark, data_dir):
    bins = defaultdict(list)
    for *_, is_late, probability in collect_rows(
        queries.late_delivery_model(spark, data_dir)
    ):
        if is_late is not None:
            bins[int(probability * 20) / 20].append(
                (probability, is_late, (probability - is_late) ** 2)
            )
    expected = [
        (bin_start, len(rows), *np.mean(rows, axis=0).tolist())
        for bin_start, rows in bins.items()
    ]
    assert_same_rows(queries.late_delivery_calibration(spark, data_dir), expected)


def test_every_holdout_order_gets_a_probability(spark, data_dir):
    holdout_sql = f"""
        SELECT order_id, department, order_ts, days_to_deliver > 7 FROM {ORDERS_SQL}
        WHERE order_date >= DATE '{CUTOFF}'"""
    predictions = collect_rows(queries.late_delivery_model(spark, data_dir))
    assert_same_rows([row[:4] for row in predictions], run_sql(holdout_sql, data_dir))
    assert all(0 < row[4] < 1 for row in predictions)


def relative_risk_error(spark, data_dir: str) -> float:
    """Return the model's holdout Brier score divided by that of a per-department late-rate baseline."""
    late_rates_sql = f"""
        SELECT department, grouping(department), avg((days_to_deliver > 7)::INT) FROM {ORDERS_SQL}
        WHERE order_date < DATE '{CUTOFF}' AND days_to_deliver IS NOT NULL GROUP BY ROLLUP (1)"""
    late_rates = {
        (department, is_total): rate
        for department, is_total, rate in collect_rows(
            run_sql(late_rates_sql, data_dir)
        )
    }
    predictions = collect_rows(queries.late_delivery_model(spark, data_dir))
    labeled_rows = [row for row in predictions if row[3] is not None]
    model_error = sum(
        (probability - is_late) ** 2 for *_, is_late, probability in labeled_rows
    )
    baseline_error = sum(
        (late_rates.get((row[1], 0), late_rates[None, 1]) - row[3]) ** 2
        for row in labeled_rows
    )
    return model_error / baseline_error


def test_late_delivery_model_beats_department_baseline_on_holdout(spark, sample_dir):
    assert relative_risk_error(spark, sample_dir) < 1


def test_late_delivery_model_has_no_holdout_label_leakage(spark, awkward_dir):
    orders_df = parse_orders(load_table(spark, awkward_dir, "raw_orders"))
    in_training = col("order_ts").cast("date") < lit(str(CUTOFF)).cast("date")
    masked_df = orders_df.withColumns(
        {c: when(in_training, col(c)) for c in ("ship_ts", "delivered_ts")}
    )
    assert_same_rows(
        backtest(orders_df, CUTOFF).drop("late"),
        backtest(masked_df, CUTOFF).drop("late"),
    )


@pytest.mark.parametrize(
    ("delivered", "low", "high"), [(None, 0.5, 0.5), (2, 0, 0.05), (20, 0.95, 1)]
)
def test_scores_unseen_department_with_single_class_or_unlabeled_training_data(
    frame, delivered, low, high
):
    delivered_ts = delivered and f"2024-01-{delivered:02} 00:00:00"
    training_rows = [
        {
            "department": "old",
            "order_ts": "2024-01-01 00:00:00",
            "delivered_ts": delivered_ts,
        }
    ] * 50
    orders_df = frame(
        RAW_ORDERS,
        [*training_rows, {"department": "new", "order_ts": "2024-07-01 00:00:00"}],
    )
    [(*_, is_late, probability)] = collect_rows(
        backtest(parse_orders(orders_df), CUTOFF)
    )
    assert is_late is None and low <= probability <= high


def test_late_delivery_model_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("tallymill.models.late_delivery._MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        queries.late_delivery_model(spark, sample_dir)


def assert_well_separated(segmented_rows: list[tuple]) -> None:
    features = np.array(
        [
            [recency, np.log(frequency), np.log1p(max(spend, 0))]
            for _, recency, frequency, spend, _ in segmented_rows
        ]
    )
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    points = (features - features.mean(axis=0)) / scale
    segments = np.array([row[-1] for row in segmented_rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (points**2).sum()


def test_customer_segments_have_expected_rfm_features_and_are_well_separated(
    spark, data_dir
):
    rfm_sql = f"""
        SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT, count(*),
               round(coalesce(sum(exact), 0), 2)::DOUBLE
        FROM {ORDERS_SQL} WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
    segmented_rows = collect_rows(queries.customer_segments(spark, data_dir))
    assert_same_rows([row[:4] for row in segmented_rows], run_sql(rfm_sql, data_dir))
    if segmented_rows:
        assert_well_separated(segmented_rows)


def generate_uncorrelated_features() -> list[tuple]:
    rng = random.Random(5)
    return [
        (rng.randrange(700), round(rng.lognormvariate(5, 1)), rng.lognormvariate(6, 1))
        for _ in range(3000)
    ]


@pytest.mark.parametrize(
    "figures",
    [
        pytest.param(
            [(10, 1, 5.0)] * 500 + [(10 + n, 1, 5.0) for n in (1, 2, 3, 9000)],
            id="five kinds",
        ),
        pytest.param(
            [(1, 1, 1000 + n / 100) for n in range(4)] + [(1, 1, 0.0)],
            id="a cent apart",
        ),
        pytest.param(generate_uncorrelated_features(), id="no natural groups"),
    ],
)
def test_all_five_segments_are_non_empty(frame, figures):
    customers_df = frame(
        CUSTOMERS_SCHEMA, [(str(i), *row) for i, row in enumerate(figures)]
    )
    assert_well_separated(collect_rows(segment_customers(customers_df)))


def test_segmentation_converges_from_poor_initial_centroids(frame, monkeypatch):
    monkeypatch.setattr(
        "tallymill.models.segments._starting_centres", lambda *_: [[9.0, 9.0, 9.0]]
    )
    customers_df = frame(
        CUSTOMERS_SCHEMA,
        [(str(i), *row) for i, row in enumerate(generate_uncorrelated_features())],
    )
    assert_well_separated(collect_rows(segment_customers(customers_df)))


def test_customers_with_equal_features_share_a_segment(frame):
    customers_df = frame(
        CUSTOMERS_SCHEMA, [("a", 1, 2, -3.0), ("b", 1, 2, 0.0), ("c", 1, 2, 9.0)]
    )
    segments = {
        row[0]: row[-1] for row in collect_rows(segment_customers(customers_df))
    }
    assert segments == {"a": 0, "b": 0, "c": 1}
