"""Test that order reports share a scan and match their standalone results, using synthetic orders."""

import re
import threading

import pytest

from tallymill.jobs.orders import run_order_analysis
from tallymill.plans.orders import controls, departments, dimensions, rankings, trends
from tallymill.plans.orders.queries import RUN_MOMENT
from tallymill.sources.schemas import RAW_ORDERS
from tests.comparing import assert_same_rows, get_physical_plan

SALE = {
    "order_id": 1,
    "customer_id": "c1",
    "rep_name": "Kim",
    "department": "Toys",
    "product": "Kite",
    "amount": 10.005,
    "order_ts": "2024-03-10 02:30:00",
}
EDGE_CASE_ORDERS = [
    *[SALE, {}] * 2,
    *({**SALE, column: None} for column in SALE),
    *(
        {**SALE, column: ""}
        for column in ("customer_id", "rep_name", "department", "product", "order_ts")
    ),
    *(
        {**SALE, "rep_name": "Lee", "amount": amount}
        for amount in (0.0, -0.0, -0.004, 0.1, 0.2)
    ),
    {**SALE, "department": "Space", "amount": 1e307, "order_ts": "0001-01-01 00:00:00"},
    {"department": "Gifts", "order_ts": "2024-03-11 23:59:59"},
]


@pytest.mark.parametrize("rows", [[], [{}], EDGE_CASE_ORDERS])
def test_job_outputs_match_standalone_reports(frame, tmp_path, rows):
    raw_orders_df = frame(RAW_ORDERS, rows)
    outputs = run_order_analysis(raw_orders_df, tmp_path, RUN_MOMENT)
    orders_df = dimensions.parse_orders(raw_orders_df)
    standalone_reports = {
        "department_kpis": departments.kpis(orders_df),
        "department_product_catalogue": departments.product_catalogue(orders_df),
        "rep_ranking": rankings.rank_reps(orders_df),
        "daily_revenue_trend": trends.daily_trend(orders_df),
        "revenue_reconciliation": controls.reconciliation(orders_df),
        "run_audit_row": controls.build_audit_row(orders_df, RUN_MOMENT),
    }
    for name, expected_df in standalone_reports.items():
        assert outputs[name].dtypes == expected_df.dtypes
        assert_same_rows(outputs[name], expected_df)


def test_order_analysis_scans_stored_orders_six_times(
    frame, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    raw_orders_df = frame(RAW_ORDERS, EDGE_CASE_ORDERS)
    plans = []
    lock = threading.Lock()

    def capture_plan(action):
        def wrapper(df):
            with lock:
                plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    df_class = type(raw_orders_df)
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    run_order_analysis(raw_orders_df, tmp_path, RUN_MOMENT)
    # Expect two scans for the SLAs, two for the KPIs, one for the control totals and one shared scan.
    assert len(re.findall("FileScan .*orders_time_dimensions", "".join(plans))) == 6
