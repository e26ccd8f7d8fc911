"""Tests that winnowing-based deduplication removes the same lines as a brute-force comparison."""

import random
import re

import pytest

from tallymill.llm import queries, sql
from tallymill.llm.line_dedup import remove_duplicate_runs
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.texts import (
    TEXTS_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
    records,
    split_on_whitespace,
)


def reference_dedup(
    rows: list[tuple], min_lines: int, min_words: int, longest: int = 12
) -> list[tuple]:
    """Deduplicate by brute force in `doc_id` order, tracking every run of up to `longest` lines."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, deleted = (text or "").split("\n"), set()
        non_blank = [
            (n, line.strip(" \t\r\x0b\x0c"))
            for n, line in enumerate(lines)
            if split_on_whitespace(line)
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + longest, len(non_blank)) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if (
                    len(run) >= min_lines
                    or len(split_on_whitespace(" ".join(run))) >= min_words
                ):
                    if run in seen:
                        deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                    seen.add(run)
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text if deleted else text,
            sorted(deleted),
        )
    return [results[row] for row in rows]


def test_removes_duplicate_runs_without_python_udfs(frame):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\n b\n\nc \nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "q\nq\nq\nq\nq"),
    ]
    cleaned = remove_duplicate_runs(frame(TEXTS_SCHEMA, docs))
    assert_same_rows(
        cleaned,
        [
            (*docs[0], []),
            (2, "x\ny", [1, 2, 3, 4]),
            (*docs[2], []),
            (4, "q", [1, 2, 3, 4]),
        ],
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(cleaned))


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 9)])
def test_low_cardinality_lines_match_reference(frame, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", "b", "b ", "c c", "d d d", "e e e e e e", "", " ", "f", "g g"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(400)]
    cleaned = remove_duplicate_runs(frame(TEXTS_SCHEMA, rows), min_lines, min_words)
    assert_same_rows(cleaned, reference_dedup(rows, min_lines, min_words))


def test_removes_duplicate_passages_regardless_of_context_and_line_frequency(frame):
    rng = random.Random(5)
    passage = generate_text(rng, 60, per_line=5)
    paragraph = generate_text(rng, 51, per_line=51)
    rows = [
        (n, f"{line}\nfirst seen alone {n}")
        for n, line in enumerate(passage.split("\n"))
    ]
    rows += [
        (n, f"top {n}\n{passage}\nmiddle {n}\n{paragraph}\nend {n}")
        for n in range(100, 600)
    ]
    texts = {
        row["doc_id"]: row["text"]
        for row in records(remove_duplicate_runs(frame(TEXTS_SCHEMA, rows)))
    }
    assert texts == {
        n: text if n <= 100 else f"top {n}\nmiddle {n}\nend {n}" for n, text in rows
    }


def test_deduplicates_very_long_document(frame):
    text = "\n".join(f"line {n}" for n in range(40_000))
    cleaned = remove_duplicate_runs(frame(TEXTS_SCHEMA, [(1, f"{text}\n{text}\nend")]))
    assert_same_rows(cleaned.select("text"), [(f"{text}\nend",)])


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_dir),
        sql.DEDUPLICATED_LINES,
        sample_dir,
    )


def test_edge_case_rows_match_reference(odd_docs, odd_rows):
    cleaned = records(remove_duplicate_runs(odd_docs))
    actual = [(row["doc_id"], row["text"], row["deleted_lines"]) for row in cleaned]
    assert_same_rows(
        actual, reference_dedup([row[:2] for row in odd_rows], 3, 50, longest=4)
    )
    assert_extra_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_runs(no_docs).isEmpty()
