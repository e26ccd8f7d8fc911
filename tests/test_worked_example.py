"""Test the order analysis on six sample orders against hand-calculated results."""

import datetime as dt

import pytest

from tallymill.jobs.orders import run_order_analysis
from tallymill.plans.orders import sla
from tallymill.plans.orders.dimensions import parse_orders
from tallymill.sources.schemas import RAW_ORDERS
from tests.comparing import assert_same_rows

SALES = [
    (1, "c1", "Ina", "Toys", "Kite", 10.0),
    (2, "c2", "Ina", "Toys", "Ball", 10.0),
    (3, "c1", "Ole", "Toys", "Drum", 20.0),
    (4, "c3", "Uma", "Toys", "Drum", 60.0),
    (5, "c3", "Pia", "Tools", "Saw", 0.1),
    (6, "c4", "Rex", "Tools", "Saw", 0.2),
]
# Order, ship and delivery timestamps. Order 1 just meets both SLAs, despite taking over 48 hours to ship.
TIMES = [
    ("2024-12-28 00:10:00", "2024-12-30 23:00:00", "2025-01-04 23:00:00"),
    ("2024-12-28 23:50:00", "2024-12-31 00:10:00", "2025-01-02 12:00:00"),
    ("2024-12-29 12:00:00", "2024-12-30 12:00:00", "2025-01-06 08:00:00"),
    ("2024-12-31 09:00:00", "2024-12-31 15:00:00", None),
    ("2024-12-31 10:00:00", None, None),
    ("2024-12-31 11:00:00", "2025-01-04 11:00:00", None),
]


def december(day: int) -> dt.date:
    return dt.date(2024, 12, day)


def january(day: int) -> dt.date:
    return dt.date(2025, 1, day)


@pytest.fixture(scope="module")
def raw_orders(frame):
    return frame(
        RAW_ORDERS, [sale + times for sale, times in zip(SALES, TIMES, strict=True)]
    )


@pytest.fixture(scope="module")
def stored(raw_orders, tmp_path_factory):
    run_at = dt.datetime(2025, 2, 28, 6)
    return run_order_analysis(raw_orders, tmp_path_factory.mktemp("example"), run_at)


def test_year_end_dates_roll_over_to_iso_week_one(stored):
    orders = stored["orders_time_dimensions"]
    dates_df = orders.select("order_date_fmt", "order_year", "order_week", "order_dow")
    expected = [
        ("Dec-28-2024", 2024, 52, 7),
        ("Dec-29-2024", 2024, 52, 1),
        ("Dec-31-2024", 2024, 1, 3),
    ]
    assert_same_rows(dates_df.distinct(), expected)


def test_sla_uses_calendar_days(stored):
    assert_same_rows(
        stored["orders_sla"],
        [
            (1, december(28), 2, 7, False, False, january(4), 2.0, december(29)),
            (2, december(28), 3, 5, True, False, january(4), 2.0, december(29)),
            (3, december(29), 1, 8, False, True, january(5), 1.97, january(5)),
            (4, december(31), 0, None, False, None, january(7), 2.0, january(5)),
            (5, december(31), None, None, None, None, january(7), 2.0, january(5)),
            (6, december(31), 4, None, True, None, january(7), 2.0, january(5)),
        ],
    )
    assert_same_rows(
        stored["orders_sla_breaches"].select("order_id"), [(2,), (3,), (6,)]
    )


def test_department_kpis_and_product_catalogue(stored):
    # Toys deviations from the mean are -15, -15, -5 and 35: squares sum to 1700 and cubes to 36000.
    assert_same_rows(
        stored["department_kpis"],
        [
            (
                "Toys",
                4,
                3,
                3,
                100.0,
                25.0,
                25.0,
                60.0,
                10.0,
                23.8,
                566.67,
                1.0272,
                90.0,
            ),
            ("Tools", 2, 2, 1, 0.3, 0.15, 0.15, 0.2, 0.1, 0.07, 0.01, 0.0, 0.3),
        ],
    )
    catalogues = [("Toys", ["Ball", "Drum", "Kite"]), ("Tools", ["Saw"])]
    assert_same_rows(stored["department_product_catalogue"], catalogues)


def test_tied_reps_share_a_rank_but_not_a_row_number(stored):
    assert_same_rows(
        stored["rep_ranking"].filter("department = 'Toys'").drop("department"),
        [
            ("Uma", 60.0, 1, 1, 1, 1, None, 20.0, 0.0),
            ("Ina", 20.0, 2, 2, 2, 2, 60.0, 20.0, -40.0),
            ("Ole", 20.0, 1, 3, 2, 2, 20.0, None, -40.0),
        ],
    )


def test_revenue_trend_skips_days_without_orders_and_matches_control_total(stored):
    assert_same_rows(
        stored["daily_revenue_trend"],
        [
            (december(28), 20.0, 20.0, None, None),
            (december(29), 20.0, 40.0, 20.0, 0.0),
            (december(31), 60.3, 100.3, 20.0, 40.3),
        ],
    )
    assert_same_rows(stored["revenue_reconciliation"], [(100.3, 90.3, 6, 4)])


def test_final_backlog_matches_undelivered_orders(raw_orders):
    assert_same_rows(
        sla.compute_daily_backlog(parse_orders(raw_orders)),
        [
            ("Toys", december(28), 2, 0, 0, 2, 0),
            ("Toys", december(29), 1, 0, 0, 3, 0),
            ("Toys", december(30), 0, 2, 0, 1, 2),
            ("Toys", december(31), 1, 2, 0, 0, 4),
            ("Toys", january(2), 0, 0, 1, 0, 3),
            ("Toys", january(4), 0, 0, 1, 0, 2),
            ("Toys", january(6), 0, 0, 1, 0, 1),
            ("Tools", december(31), 2, 0, 0, 2, 0),
            ("Tools", january(4), 0, 1, 0, 1, 1),
        ],
    )
