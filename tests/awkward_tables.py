"""Small test tables of edge-case values. All data, including the malformed text, is synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.schemas import ZIPCODES
from tallymill.sources.tables import TABLE_SCHEMAS

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
NAMES = [None, "", "a", "A", "a ", " a", "café", "café", "～", "\U0001f600", "-"]
TRICKY_TEXT = [
    'say "hi"',
    '"',
    "a,b",
    "a|b",
    "a\\b",
    "end\\",
    "two\nlines",
    "cr\r\nlf",
    "c\rr",
    "#1",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-03-01",
    "2024-3-01 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:60:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00 ",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:00.5",
    "2024-03-01 1:00:00 ",
    "2024-03-01 10:00:0Z",
    "+024-03-01 10:00:00",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
]
# A leap day, an ISO year boundary, month ends, and a DST gap in the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "2024-12-30 00:00:00",
    "2024-04-30 12:00:00",
    "2024-03-10 02:30:00",
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    -5.0,
    10.0,
    10.0,
    10.0,
    0.1,
    0.2,
    0.3,
    1.005,
    -0.005,
    19.99,
    90000.0,
]
INTEGERS = ["1", "2", "2", "11", "007", "+3", "-2", " 5 ", "\t4", "0", "2147483647"]
INVALID_INT32 = [
    "",
    "-",
    "1.0",
    "1e2",
    "<5",
    "1 0",
    "2147483648",
    "9223372036854775808",
    "٣",
    "0x1",
]
DECIMALS = [
    "9.99",
    "0.10",
    "1.005",
    " 2.5 ",
    "-1.25",
    "+.5",
    "3.",
    "7",
    "1e2",
    "0.0",
    "-0.0",
]
INVALID_DECIMALS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "$5",
    "1f",
    "1d",
    "0x1p3",
    "1_0",
    ".",
]


def to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(seed: int = 7) -> dict[str, list]:
    """Generate rows for all tables, duplicating the leading rows where duplicates are allowed."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(table: list) -> list:
        return table + table[:10] + table[:1] * 20

    strings = NAMES + TRICKY_TEXT + ["007", " ", "\tx\t", "null", "2024-01-01", "\\N"]
    salaries = [None, -1, 3999, 4000, 4000, 4001]
    title_counts = [None, 0, 3, 2**31 - 1]
    return {
        "raw_orders": add_duplicates(
            [_generate_order(rng) for _ in range(700)] + _make_small_department_orders()
        ),
        "order_updates": add_duplicates(
            [_generate_update(rng, 2**40 - i) for i in range(200)]
        ),
        "transaction_lines": list(
            enumerate(
                add_duplicates([_generate_transaction_line(rng) for _ in range(400)])
            )
        ),
        "case_reports": add_duplicates(
            [_generate_case_report(rng) for _ in range(400)]
        ),
        "zipcode_lines": _generate_file_lines(
            rng, _generate_zipcode_line, header=",".join(ZIPCODES.names)
        ),
        "text_lines": _generate_file_lines(rng, _generate_text_line, header="Nep"),
        "people": add_duplicates(
            [
                (*rng.choices(strings, k=6), choice([*salaries, 2**40]))
                for _ in range(120)
            ]
            + [{}]
        ),
        "people_nested": add_duplicates(
            [
                (
                    choice(strings),
                    choice([None, (None,) * 3, tuple(rng.sample(strings, 3))]),
                    "x",
                    salary,
                )
                for salary in salaries * 5
            ]
        ),
        "clubs": add_duplicates(
            [
                (
                    choice(NAMES),
                    choice(
                        [
                            None,
                            (None,) * 3,
                            *[tuple(rng.choices(title_counts, k=3))] * 3,
                        ]
                    ),
                    choice([None, [], *[rng.choices(NAMES, k=4)] * 3]),
                    choice([None, 1, 2, 3]),
                )
                for _ in range(40)
            ]
            + [(None, None, ["only in a nameless club"], None)]
        ),
        "language_pairs": add_duplicates(
            [(choice(NAMES), choice([None, "12k", *INTEGERS])) for _ in range(20)]
        ),
        "documents": [
            {"doc_id": doc_id, "text": document}
            for doc_id, document in enumerate(
                [
                    None,
                    "",
                    "\n",
                    "\r\n",
                    "a\n\n",
                    "a b\r\nb\rc\n",
                    "\n\ra  b \r",
                    "x y\x85",
                    "a b",
                ]
            )
        ],
    }


def _generate_order(chance: random.Random) -> tuple:
    choice = chance.choice
    order_ts = dt.datetime(2024, 5, 1) + dt.timedelta(hours=23 * chance.randrange(100))

    def generate_timestamp(offset_days: int) -> str | None:
        valid_ts = str(
            order_ts
            + dt.timedelta(
                days=offset_days, hours=chance.randrange(2) * bool(offset_days)
            )
        )
        return choice(
            [valid_ts] * 8 + [choice(INVALID_TIMESTAMPS), choice(EDGE_CASE_TIMESTAMPS)]
        )

    return (
        choice([None, 2**40, *[chance.randrange(400)] * 4]),
        choice(["hot", choice(NAMES), f"c{chance.randrange(60)}"]),
        choice(NAMES),
        choice([None, "", "Toys", "Toys", "toys "]),
        choice(NAMES),
        choice(AMOUNTS),
        generate_timestamp(0),
        generate_timestamp(choice([-1, 0, 1, 2, 3])),
        choice([None, *[generate_timestamp(choice([-2, 6, 7, 8, 30]))] * 3]),
    )


def _make_small_department_orders() -> list[dict]:
    return [
        *[
            {"department": "one price", "amount": 0.1, "rep_name": name}
            for name in NAMES
        ],
        *[{"department": "no price", "rep_name": name} for name in NAMES],
        {"department": "no price", "order_ts": "2023-01-01 00:00:00"},
        {"department": "one order", "amount": 5.0, "order_ts": "2025-02-03 00:00:00"},
    ]


def _generate_update(chance: random.Random, update_id: int) -> tuple:
    changed_at = dt.datetime(2025, 1, chance.randrange(1, 4), 23, 59, 59)
    batch_date = changed_at.date() + dt.timedelta(days=chance.randrange(3))
    order_id = chance.choice(
        [2**40, chance.randrange(350, 450), chance.randrange(350, 450)]
    )
    return (update_id, order_id, *_generate_order(chance)[1:], changed_at, batch_date)


def _choose_with_edge_cases(
    chance: random.Random, typical_values: list, edge_cases: list
):
    return chance.choice(typical_values if chance.random() < 0.9 else edge_cases)


def _generate_transaction_line(chance: random.Random) -> str:
    ids = [_choose_with_edge_cases(chance, INTEGERS, INVALID_INT32) for _ in range(3)]
    category = chance.choice(
        ["Electronics", "Electronics", "electronics", "Electronics ", ""]
    )
    price = _choose_with_edge_cases(chance, DECIMALS, INVALID_DECIMALS)
    quantity = _choose_with_edge_cases(chance, INTEGERS[:-1], INVALID_INT32)
    fields = [
        *ids,
        _choose_with_edge_cases(chance, NAMES[1:], ['"a,b"']),
        category,
        price,
        quantity,
        "extra",
    ]
    return ",".join(fields[: _choose_with_edge_cases(chance, [7], [0, 1, 6, 8])])


def _generate_case_report(chance: random.Random) -> tuple:
    choice = chance.choice

    def generate_coordinate(max_degrees: int) -> str | None:
        edge_cases = [
            None,
            "-",
            "NaN",
            f"{max_degrees}",
            f"-{max_degrees}",
            f"{max_degrees}.01",
            " 1.5 ",
        ]
        return _choose_with_edge_cases(
            chance, [f"{chance.uniform(-0.2, 0.2):.4f}"], edge_cases
        )

    return (
        chance.randrange(2**33),
        choice([None, "", "Daegu", "Daegu", "daegu", "Daegu ", "007"]),
        choice(NAMES),
        choice([None, True, False]),
        choice([None, "", " x ", *TRICKY_TEXT]),
        choice([None, choice(INVALID_INT32), "1,200", *INTEGERS]),
        generate_coordinate(90),
        generate_coordinate(180),
    )


def _generate_file_lines(
    chance: random.Random, generate_line, header: str
) -> list[tuple]:
    return [
        (file_name, line_number, header if line_number == 1 else generate_line(chance))
        for file_name, num_lines in [("long", 150), ("short", 20), ("one line", 1)]
        for line_number in range(1, num_lines + 1)
    ]


def _generate_zipcode_line(chance: random.Random) -> str:
    values_by_type = {
        "bigint": (["1", "00731", "9000000000"], [""]),
        "int": (["1", "00731", "-4", "+4", '"12"', ""], [" 5", *INVALID_INT32]),
        "double": (["1.5", "-2", ".5", "1e2", ""], [" 2.5", *INVALID_DECIMALS]),
        "boolean": (["true", "FALSE", "True", ""], ['""']),
        "string": (
            ["QA", "qa", " QA ", '"a, b"', '"say ""hi"""', "a\\b", ""],
            ['""', " ", '"x\\"'],
        ),
    }
    fields = [
        _choose_with_edge_cases(chance, *values_by_type[f.dataType.simpleString()])
        for f in ZIPCODES
    ] + ["x", ""]
    fields[1], fields[6] = chance.choice(["00731", "12", ""]), chance.choice(
        ["1", "2.5", "9" * 25]
    )
    return _choose_with_edge_cases(
        chance,
        [",".join(fields[: _choose_with_edge_cases(chance, [20], [2, 8, 21, 22])])],
        ["", " \t"],
    )


def _generate_text_line(chance: random.Random) -> str:
    words = [*NAMES[1:], "Nep", "aNepal", "nep", "tab\tbed", "no break", " "]
    return " ".join(chance.choices(words, k=chance.randrange(6)))
