"""Tests for shared column expressions. Corrupt values are synthetic."""

import contextlib
import csv
import datetime as dt
import decimal
import io
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.functions.cells import narrowest_type, parse_cell
from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.text import csv_cell_count, parse_csv_line, lines_of, words_of
from tallymill.functions.times import (
    next_sunday,
    parse_date,
    parse_time,
    timestamp_to_utc_clock,
    utc_clock_to_timestamp,
)
from tests.awkward_tables import INVALID_TIMESTAMPS, INVALID_DECIMALS, INVALID_INT32
from tests.comparing import collect_rows

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def evaluate(frame):
    """Apply a single-column function to a list of values and collect the results."""

    def evaluate_column(func, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in collect_rows(df.select(func(F.col("value"))))]

    return evaluate_column


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_returns_null_for_invalid_timestamps(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(parse_time, INVALID_TIMESTAMPS) == [None] * len(INVALID_TIMESTAMPS)


def test_parse_time_enforces_exact_format_on_fuzzed_input(evaluate):
    def parse_strict(text: str) -> dt.datetime | None:
        with contextlib.suppress(ValueError):
            parsed = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return parsed if str(parsed) == text else None
        return None

    rng, texts = random.Random(8), set()
    for template in [
        "2024-3-1 1:0:0",
        "2024-03-01 1:0:0",
        "2024-03-01 10:00:0",
        "2024-03-01 10:00:00",
    ]:
        for _ in range(30_000):
            drop_index = rng.randrange(2 * len(template))
            chars = list(template[:drop_index] + template[drop_index + 1 :])
            while len(chars) < 19:
                chars.insert(rng.randrange(len(chars) + 1), rng.choice("019 \t-+:.TZ"))
            texts.add("".join(chars))
    texts = sorted(
        texts
        | {"2024-3-1 1:0:0+1:00", "  2024-3-1 10:00:00", "2024-03-01 10:00:\u0663"}
    )
    assert evaluate(parse_time, texts) == [parse_strict(text) for text in texts]


def test_timestamps_stay_utc_during_session_timezone_dst_gap(evaluate):
    texts = [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    expected = [dt.datetime.fromisoformat(text) for text in texts]
    assert evaluate(parse_time, texts) == expected
    assert (
        evaluate(lambda col: utc_clock_to_timestamp(parse_time(col)), texts) == expected
    )
    assert (
        evaluate(
            lambda col: timestamp_to_utc_clock(utc_clock_to_timestamp(parse_time(col))),
            texts,
        )
        == expected
    )


def test_parse_date_accepts_extended_and_basic_iso_formats(evaluate):
    invalid_dates = [
        None,
        "",
        "20230229",
        "2024-0229",
        "2024-2-29",
        "240229",
        " 20240229",
        "20240229\n",
    ]
    dates = evaluate(parse_date, ["2024-02-29", "20240229", *invalid_dates])
    assert dates == [dt.date(2024, 2, 29)] * 2 + [None] * len(invalid_dates)


def test_sunday_belongs_to_next_reporting_week(evaluate):
    saturday = dt.date(2025, 1, 4)
    sunday = dt.date(2025, 1, 5)
    assert evaluate(next_sunday, [saturday, sunday], "date") == [
        sunday,
        dt.date(2025, 1, 12),
    ]


@pytest.mark.parametrize(
    ("data_type", "fitting", "others"),
    [
        (
            "int",
            {"007": 7, "+3": 3, " -2\t": -2, "-2147483648": -(2**31)},
            INVALID_INT32,
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1.", "1L", "\x011"]),
        (
            "double",
            {"1": 1.0, " .5 ": 0.5, "-3.": -3.0, "1E-2": 0.01},
            INVALID_DECIMALS,
        ),
        ("boolean", {"TRUE": True, "False": False}, ["", "t", "yes", "1"]),
        ("string", {"": "", " a ": " a "}, [None]),
    ],
)
def test_parse_cell_casts_strictly(evaluate, data_type, fitting, others):
    parsed = evaluate(lambda col: parse_cell(col, data_type), [*fitting, *others])
    assert parsed == [*fitting.values(), *[None] * len(others)]


def test_parse_cell_can_reject_surrounding_whitespace(evaluate):
    parsed = evaluate(
        lambda col: parse_cell(col, "int", padded=False), ["1", " 1", "1\n"]
    )
    assert parsed == [1, None, None]


def test_parse_cell_reports_unsupported_type(evaluate):
    with pytest.raises(ValueError, match="date"):
        evaluate(lambda col: parse_cell(col, "date"), [])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["00731", None, "-2147483648", "+00000000000000000000001"], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9" * 25], "double"),
        (["2147483648", "1.5"], "double"),
        (["true", "FALSE"], "boolean"),
        (["true", "1"], "string"),
        (["1", "12f"], "string"),
        (["1", " 2"], "string"),
        (["1", "9" * 400], "string"),
        (["2024-01-01"], "string"),
        ([None], "string"),
    ],
)
def test_single_incompatible_value_widens_inferred_type(evaluate, values, expected):
    assert evaluate(narrowest_type, values) == [expected]


def test_rounds_half_away_from_zero(evaluate):
    amounts = [1.005, -1.005, 2.675, 0.125, 0.1 + 0.205, 0.00499, 1e300, None]
    assert evaluate(round_money, amounts, "double") == [
        1.01,
        -1.01,
        2.68,
        0.13,
        0.31,
        0.0,
        1e300,
        None,
    ]


def test_rounding_normalizes_negative_zero(evaluate):
    zeros = evaluate(round_money, [-0.001, -0.0], "double")
    assert [math.copysign(1, zero) for zero in zeros] == [1, 1]


def test_exact_sum_is_independent_of_partitioning(spark):
    for num_partitions in (1, 7):
        amounts_df = spark.range(0, 100_000, numPartitions=num_partitions).select(
            lit(0.1).alias("amount")
        )
        assert amounts_df.agg(exact_sum(F.col("amount"))).first()[0] == 10_000.0


@few_large_examples
@given(st.lists(st.integers(-(10**8), 10**8), min_size=30))
def test_sum_of_fractional_cents_matches_decimal_rounding(evaluate, half_cents):
    expected = (decimal.Decimal(sum(half_cents)) / 200).quantize(
        decimal.Decimal("0.01"), "ROUND_HALF_UP"
    )
    assert evaluate(money_sum, [count / 200 for count in half_cents], "double") == [
        float(expected)
    ]


@few_large_examples
@given(st.lists(st.text("a \t\r\n ", max_size=6), min_size=60))
def test_line_and_word_splitting_matches_python(evaluate, texts):
    expected_lines = [
        [line.removesuffix("\n") for line in io.StringIO(text, newline=None)]
        for text in texts
    ]
    assert evaluate(lines_of, texts) == [lines or None for lines in expected_lines]
    assert evaluate(words_of, texts) == [text.split(" ") for text in texts]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\', max_size=4), min_size=2, max_size=4), min_size=60
    )
)
def test_csv_parsing_round_trips_csv_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    expected = [tuple(cell or None for cell in [*cells, ""][:3]) for cells in records]
    assert (
        evaluate(lambda line: parse_csv_line(line, ["a", "b c", "d.e"]), lines)
        == expected
    )
    assert evaluate(csv_cell_count, lines) == [len(cells) for cells in records]
