"""Test helpers for generating synthetic text, reading tables and collecting results."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"
INTERNAL_COLUMN_NAMES = (
    "row document unit count salt size rows copies copy lines deleted fingerprint root words "
    "number pool bin slot features label probability seen_by spans a.b"
).split()

_SYLLABLES = "ba de fi go hu ka me ni po ru sa te vi wo zu".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def generate_text(rng: random.Random, num_words: int, per_line: int = 12) -> str:
    """Generate `num_words` random words, with `per_line` words on each line."""
    words = [word(rng) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[n : n + per_line]) for n in range(0, num_words, per_line)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
