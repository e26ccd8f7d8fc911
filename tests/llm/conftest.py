"""Edge-case document fixtures for the corpus operators. All texts are synthetic."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.texts import DOCUMENTS_SCHEMA, INTERNAL_COLUMN_NAMES, generate_text


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate texts, rows and ids."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000)
    texts = [
        (1, duplicate_text),
        (2, None),
        (3, ""),
        (4, " \t\n\x0b\x0c\r "),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(rng, 40)),
        (6, generate_text(rng, 70)),
        (None, duplicate_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (
            -7,
            "ÉCOLE\u00a0d'été 𝔘nicode 😀 e\u0301 \u2028 İ ΟΔΟΣ <|endoftext|> it's 1,234.5\x00\x1c",
        ),
        (2**62, long_text),
        (8, "One"),
    ]
    sources = ["web", None, "books", "Web", ""]
    return [
        (
            doc_id,
            text,
            None if n % 4 else "en",
            sources[(doc_id or 0) % 5],
            len(text) if text else None,
        )
        for n, (doc_id, text) in enumerate(texts, start=2)
    ]


@pytest.fixture(scope="session")
def odd_docs(frame, odd_rows) -> DataFrame:
    """Return the edge-case rows with extra columns that collide with the operators' internal names."""
    extra_columns = {name: lit(f"own {name}") for name in INTERNAL_COLUMN_NAMES}
    return frame(DOCUMENTS_SCHEMA, odd_rows).withColumns(extra_columns)


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame(DOCUMENTS_SCHEMA, [])
