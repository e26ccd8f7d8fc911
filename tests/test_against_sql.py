"""Every query with DuckDB reference SQL returns the same columns, types and rows as the reference."""

import importlib
import importlib.util

import pytest

from tallymill.catalog import discover_queries
from tests.comparing import assert_matches_sql, collect_rows

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.removesuffix("queries") + "sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


def test_only_exempt_queries_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "approx_delivery_percentiles",
        "approx_frequent_words",
        "approx_rolling_customers",
        "case_hotspots",
        "customer_segments",
        "department_approx_customers",
        "department_overview",
        "late_delivery_calibration",
        "late_delivery_model",
        "order_amount_clipping",
        "revenue_forecast",
        "revenue_forecast_errors",
        "revenue_reconciliation",
        "stream_sla_alerts",
    }


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("department_kpis", ["total_revenue"], True),
        ("rep_ranking", ["department", "rank"], False),
        ("cases_city_totals", ["total_confirmed"], False),
        ("word_count_sorted", ["n"], False),
    ],
)
def test_reports_are_sorted_with_nulls_lowest(
    spark, sample_dir, name, columns, descending
):
    report = QUERIES[name](spark, sample_dir).toArrow().select(columns)
    sort_keys = [
        [(value is not None, value) for value in row] for row in collect_rows(report)
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
