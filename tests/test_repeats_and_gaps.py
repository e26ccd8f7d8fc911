"""Test reports against hand-computed results on synthetic rows with duplicates, gaps and extremes."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from tallymill.catalog import discover_queries
from tallymill.operators import lists
from tallymill.operators.baskets import top_cooccurring_items
from tallymill.plans.orders import controls, customers, sla
from tallymill.plans.orders.dimensions import parse_orders
from tallymill.plans.transactions import reports as transactions
from tallymill.plans.zipcodes.reports import build_zipcode_directory
from tallymill.sources.schemas import FILE_LINES, RAW_ORDERS
from tests.comparing import assert_same_rows, collect_rows


def noon_timestamp(month: int, day: int) -> str:
    return f"2024-{month:02}-{day:02} 12:00:00"


def test_daily_backlog_deduplicates_resent_orders(frame):
    base_order = {"order_id": 1, "department": "Toys", "order_ts": noon_timestamp(1, 1)}
    rows = [
        base_order,
        base_order,
        {
            **base_order,
            "department": "toys",
            "order_ts": noon_timestamp(1, 2),
            "ship_ts": noon_timestamp(1, 2),
        },
        {"order_id": 1, "delivered_ts": noon_timestamp(1, 4)},
        {
            **base_order,
            "order_id": 2,
            "ship_ts": noon_timestamp(1, 2),
            "delivered_ts": "soon",
        },
        {**base_order, "order_id": None},
    ]
    assert_same_rows(
        sla.compute_daily_backlog(parse_orders(frame(RAW_ORDERS, rows))),
        [
            ("Toys", dt.date(2024, 1, 1), 2, 0, 0, 2, 0),
            ("Toys", dt.date(2024, 1, 2), 0, 2, 0, 0, 2),
            ("Toys", dt.date(2024, 1, 4), 0, 0, 1, 0, 1),
        ],
    )


def test_customers_lapse_in_a_month_without_orders(frame):
    customer_months = [("a", 1), ("a", 1), ("b", 1), ("a", 4), ("c", 4), ("c", 5)]
    orders_df = frame(
        RAW_ORDERS,
        [
            {"customer_id": customer_id, "order_ts": noon_timestamp(month, 9)}
            for customer_id, month in customer_months
        ],
    )
    movement = collect_rows(
        customers.count_monthly_customer_movement(parse_orders(orders_df))
    )
    assert {month.month: counts for month, *counts in movement} == {
        1: [2, 2, 0, 0, 0],
        2: [0, 0, 0, 0, 2],
        3: [0, 0, 0, 0, 0],
        4: [2, 1, 0, 1, 0],
        5: [1, 0, 1, 0, 1],
    }


def test_empty_timestamp_counts_as_missing_not_malformed(frame):
    orders_df = frame(
        RAW_ORDERS, [{"order_ts": "", "ship_ts": ""}, {"order_ts": "soon"}, {}]
    )
    counts = {
        issue: row_count
        for issue, row_count, *_ in collect_rows(
            controls.count_quality_issues(orders_df)
        )
    }
    issues = ["missing_order_ts", "unreadable_order_ts", "unreadable_ship_ts"]
    assert [counts[issue] for issue in issues] == [2, 1, 0]


def test_zipcode_directory_keeps_leading_zeros_and_merges_spelling_variants(frame):
    records = [
        "1,00731,, Port ,qa,,1,4",
        "2,731,,Port,QA,,3,6",
        "3,00731,,Cape,QA",
        "4,-4,,Bay,QA",
    ]
    lines_df = frame(
        FILE_LINES,
        [
            ("a.csv", line_number, line)
            for line_number, line in enumerate(records, start=2)
        ],
    )
    assert collect_rows(build_zipcode_directory(lines_df)) == [
        ("00731", "QA", "Port", 2.0, 5.0, 3, 2)
    ]


def test_very_large_price_does_not_overflow(frame):
    parsed_df = transactions.parse_transactions(
        frame("line string", [("1,2,3,Moon,Toys,1e307,1",)])
    )
    assert collect_rows(transactions.summarize_customer_purchases(parsed_df)) == [
        (2, 1, 1, 1e307, ["Moon"])
    ]


def test_repeat_purchases_and_returns_do_not_inflate_buyer_counts(frame):
    purchases = [
        (1, 7, 1),
        (1, 7, 2),
        (1, 8, 1),
        (2, 7, 1),
        (2, 8, -1),
        (3, 9, 1),
        (4, 9, 0),
    ]
    lines_df = frame(
        "line string",
        [
            (f"0,{customer_id},{product_id},Kite,Toys,1,{quantity}",)
            for customer_id, product_id, quantity in purchases
        ],
    )
    co_purchases_df = transactions.find_co_purchases(
        transactions.parse_transactions(lines_df)
    )
    assert_same_rows(co_purchases_df, [(7, 1, 8, 1, 0.5, 1.5), (8, 1, 7, 1, 1.0, 1.5)])


@pytest.mark.parametrize("large_baskets", [1, 11])
def test_cooccurrence_counts_are_exact_for_large_baskets(frame, large_baskets):
    rng = random.Random(large_baskets)
    baskets = [
        rng.sample(range(60), size) for size in [45] * large_baskets + [1, 2, 3, 4] * 10
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    ranked_pairs = sorted(
        pair_counts, key=lambda pair: (pair[0], -pair_counts[pair], pair[1])
    )
    expected = [
        (item, rank, other_item, pair_counts[item, other_item])
        for _, pairs in itertools.groupby(ranked_pairs, key=lambda pair: pair[0])
        for rank, (item, other_item) in enumerate(itertools.islice(pairs, 3), start=1)
    ]
    df = frame(
        "who int, what int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    actual_df = top_cooccurring_items(df, "who", "what", k=3, part_size=4)
    assert_same_rows(actual_df.drop("confidence", "lift"), expected)


@pytest.mark.parametrize(
    ("name", "message"),
    [
        (
            "department_daily_product_lists",
            '"order_date".*department_daily_product_counts',
        ),
        ("department_product_catalogue", '"department".*product_ranking'),
        ("department_overview", '"department".*product_ranking'),
        ("customer_purchases", '"customer_id".*transactions_parse'),
        ("player_clubs", '"player".*clubs_players'),
    ],
)
def test_oversized_array_error_includes_group_key(
    spark, awkward_dir, monkeypatch, name, message
):
    monkeypatch.setattr(lists, "LIST_BYTES", 20)
    with pytest.raises(Exception, match=message):
        discover_queries()[name](spark, awkward_dir).collect()
