"""Tests that sketch-based reports match exact results within their documented error bounds."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tallymill.operators.sketches import find_frequent_items, find_hot_keys
from tallymill.plans.orders import queries as orders
from tallymill.plans.orders import sql
from tallymill.plans.words import queries as words
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

ORDERS_SQL = sql.typed_orders_sql("raw_orders")


def is_within_tolerance(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(3, rel_tol * exact)


def test_approx_customers_per_department_within_tolerance(spark, data_dir):
    counts_sql = """
        SELECT department, count(order_id), count(DISTINCT customer_id) FROM raw_orders GROUP BY 1"""
    exact = {
        department: counts
        for department, *counts in collect_rows(run_sql(counts_sql, data_dir))
    }
    actual = collect_rows(orders.department_approx_customers(spark, data_dir))
    assert len(actual) == len(exact)
    for department, order_count, estimate in actual:
        assert order_count == exact[department][0]
        assert is_within_tolerance(estimate, exact[department][1], 0.2)
        assert (estimate == 0) == (exact[department][1] == 0)


def test_overview_matches_individual_department_reports(spark, data_dir):
    overview_df = orders.department_overview(spark, data_dir)
    expected_sql = f"""
        SELECT kpis.*, first_product_seen, last_product_seen, product_catalogue
        FROM ({sql.DEPARTMENT_KPIS}) kpis
        LEFT JOIN ({sql.DEPARTMENT_FIRST_LAST_PRODUCT}) ends
             ON kpis.department IS NOT DISTINCT FROM ends.department
        JOIN ({sql.DEPARTMENT_PRODUCT_CATALOGUE}) catalogues
             ON kpis.department IS NOT DISTINCT FROM catalogues.department"""
    assert_matches_sql(overview_df.drop("approx_unique_cust"), expected_sql, data_dir)
    estimates_df = orders.department_approx_customers(spark, data_dir)
    assert_same_rows(overview_df.select(*estimates_df.columns), estimates_df)


def test_reconciliation_is_exact_except_for_customer_count(spark, data_dir):
    totals_sql = f"""
        SELECT round(sum(exact), 2)::DOUBLE, round(sum(DISTINCT exact), 2)::DOUBLE, count(order_id),
               count(DISTINCT customer_id)
        FROM {ORDERS_SQL}"""
    [exact] = collect_rows(run_sql(totals_sql, data_dir))
    [actual] = collect_rows(orders.revenue_reconciliation(spark, data_dir))
    assert_same_rows([actual[:3]], [exact[:3]])
    assert is_within_tolerance(actual[3], exact[3], 0.2)


def test_approx_rolling_customers_within_tolerance(spark, data_dir):
    customers_by_day = defaultdict(list)
    dated_orders_sql = (
        f"SELECT order_date, customer_id FROM {ORDERS_SQL} WHERE order_date IS NOT NULL"
    )
    for day, customer in collect_rows(run_sql(dated_orders_sql, data_dir)):
        customers_by_day[day].append(customer)

    actual = sorted(collect_rows(orders.approx_rolling_customers(spark, data_dir)))
    assert [row[0] for row in actual] == sorted(customers_by_day)
    cumulative_customers = set()
    for (
        day,
        order_count,
        daily_estimate,
        rolling_estimate,
        cumulative_estimate,
    ) in actual:
        rolling_customers = {
            c
            for lag in range(30)
            for c in customers_by_day.get(day - dt.timedelta(lag), [])
        }
        cumulative_customers.update(customers_by_day[day])
        assert order_count == len(customers_by_day[day])
        assert is_within_tolerance(
            daily_estimate, len(set(customers_by_day[day]) - {None}), 0.1
        )
        assert is_within_tolerance(
            rolling_estimate, len(rolling_customers - {None}), 0.1
        )
        assert is_within_tolerance(
            cumulative_estimate, len(cumulative_customers - {None}), 0.1
        )


def test_approx_delivery_percentiles_within_rank_tolerance(spark, data_dir):
    durations_sql = f"""
        SELECT department, list_sort(list(date_diff('second', order_ts, delivered_ts)))
        FROM {ORDERS_SQL} WHERE days_to_deliver IS NOT NULL GROUP BY 1"""
    durations = dict(collect_rows(run_sql(durations_sql, data_dir)))
    actual = collect_rows(orders.approx_delivery_percentiles(spark, data_dir))
    assert len(actual) == len(durations)
    for department, n, *percentiles in actual:
        assert n == len(durations[department])
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect.bisect_left(durations[department], value) + 1
            max_rank = bisect.bisect_right(durations[department], value)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def assert_frequent(
    actual: list[tuple], exact_counts: Counter, min_share: float, max_error: float
) -> None:
    total = exact_counts.total()
    assert {item for item, n in exact_counts.items() if n >= min_share * total} <= {
        row[0] for row in actual
    }
    for item, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[item] >= (min_share - max_error) * total
        assert exact_counts[item] <= estimate <= exact_counts[item] + max_error * total


def test_approx_frequent_words_within_error_bounds(spark, data_dir):
    lines = collect_rows(run_sql("SELECT line FROM text_lines", data_dir))
    exact_counts = Counter(
        word for (line,) in lines for word in line.split(" ") if word
    )
    assert_frequent(
        collect_rows(words.approx_frequent_words(spark, data_dir)),
        exact_counts,
        0.001,
        0.0004,
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    item = (
        when(row_id % 3 == 0, 0).when(row_id % 10 == 1, row_id % 70).otherwise(row_id)
    )
    df = spark.range(0, 200_000, numPartitions=300).select(item.alias("item"))
    exact_counts = Counter(df.toArrow()["item"].to_pylist())
    assert_frequent(
        collect_rows(find_frequent_items(df, "item", 0.008, 0.003)),
        exact_counts,
        0.008,
        0.003,
    )


def test_hot_keys_must_meet_share_and_row_count_thresholds(spark):
    row_id = col("id")
    df = spark.range(90_000).select(
        when(row_id % 3 == 0, -1).otherwise(row_id).alias("key")
    )
    assert find_hot_keys(df, "key", min_rows=1) == [-1]
    assert find_hot_keys(df, "key", min_rows=31_000) == []


def test_frequent_items_require_max_error_below_min_share(spark):
    with pytest.raises(ValueError):
        find_frequent_items(spark.range(1), "id", min_share=0.01, max_error=0.01)
