"""Per-word encoding matches the tokenizer's token IDs, and length histogram statistics are exact."""

import math
import random
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import encoding, queries
from tallymill.llm.encoding import Encoder, get_tokenizer_path
from tallymill.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import generate_text, read_table_rows

TOKENIZER = Tokenizer.from_file(get_tokenizer_path())
ENCODER = Encoder(Path(get_tokenizer_path()).read_text())
TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u0301'.,!sΣİ7",
    "Word",
    "word",
    "'ll",
    "<|endoftext|>",
    "</w>",
]


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr(encoding, "_KNOWN_WORDS", 50)
    for seed in range(4):
        texts = pa.array(["unused", generate_text(random.Random(seed), 3_000)])[1:]
        assert ENCODER.encode(texts).to_pylist() == [plain_ids(texts[0].as_py())]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    text = " two  Words\n"
    expected = plain_ids(text, Tokenizer.from_str(tokenizer_json))
    assert Encoder(tokenizer_json).encode(pa.array([text, ""])).to_pylist() == [
        expected,
        [],
    ]


def test_sample_data_matches_reference(spark, sample_dir):
    lengths = sorted(
        len(plain_ids(text))
        for (text,) in read_table_rows(sample_dir, "documents", "text")
    )
    histogram_df = queries.token_lengths(spark, sample_dir)
    assert_same_rows(histogram_df, reference_histogram(lengths))

    limits = [0, lengths[100], 2_047, 10**9]
    retained_totals = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert_same_rows(
        compute_truncation_totals(histogram_df, limits),
        [
            (limit, sum(n > limit for n in lengths), retained, sum(lengths) - retained)
            for limit, retained in zip(limits, retained_totals)
        ],
    )
    quantiles = [0.0, 0.07, 0.5, 0.999, 1.0]
    ranks = [max(1, math.ceil(Fraction(str(q)) * len(lengths))) for q in quantiles]
    assert_same_rows(
        compute_length_quantiles(histogram_df, quantiles),
        [(q, lengths[r - 1]) for q, r in zip(quantiles, ranks)],
    )


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_histogram_counts_all_edge_case_rows(
    odd_docs, odd_rows, configure, large_types
):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    lengths = [len(plain_ids(row[1])) for row in odd_rows]
    assert_same_rows(
        compute_length_histogram(odd_docs, get_tokenizer_path()),
        reference_histogram(lengths),
    )


def test_empty_input(no_docs):
    assert compute_length_histogram(no_docs, get_tokenizer_path()).isEmpty()
