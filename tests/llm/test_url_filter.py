"""The longest matching rule takes precedence, and the tree model classifies unseen URLs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallymill.llm import queries, sql
from tallymill.llm.url_filter import (
    Rule,
    entropy,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.texts import assert_extra_columns_preserved, records, word

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def untrained(frame):
    return train_url_model(
        frame(LABELLED_URLS_SCHEMA, [(None, True), ("http://a.test/", None)])
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(frame, untrained):
    expected = [
        (
            "HTTP://WWW.Example.COM/en/A?/y#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "//a?to=x://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://awww.example.com/en/#?",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/\nx", "net", "/es/\nx", "net/es/", "block"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.telecom/", "É.telecom", "/", None, "allow"),
        ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame("url string", [row[:1] for row in expected])
    assert_same_rows(
        classify_urls(pages_df, queries.URL_RULES, untrained).drop("risk"), expected
    )


def test_entropy_matches_reference(frame):
    def reference_entropy(text: str) -> float:
        return sum(
            (-n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()),
            0.0,
        )

    texts = ["", "aaaa", "ab", "mississippi\n", "😀😀é", "xy" * 50_000]
    df = frame("text string", [(text,) for text in texts])
    actual_df = df.withColumn("bits", entropy(col("text")))
    assert_same_rows(actual_df, [(text, reference_entropy(text)) for text in texts])


def test_model_classifies_unseen_urls_unless_a_rule_matches(frame, odd_docs, odd_rows):
    rng = random.Random(12)

    def generate_url(kind: int) -> str:
        """Generate a synthetic URL: benign for kind 0, suspicious for kinds 1 to 3."""
        name = f"{rng.getrandbits(60):x}" if kind == 1 else word(rng)
        host = name + (".invalid" if kind == 2 else ".test")
        query_string = "&".join(
            f"p={word(rng)}" for _ in range(rng.randrange(2) + 4 * (kind == 3))
        )
        return f"https://{host}/{word(rng)}/{rng.randrange(999)}?{query_string}"

    rows = [
        (generate_url(kind), kind > 0)
        for kind in rng.choices(range(4), [3, 1, 1, 1], k=1_200)
    ]
    model = train_url_model(frame(LABELLED_URLS_SCHEMA, rows[:900]), max_urls=600)
    held_out = records(
        classify_urls(frame(LABELLED_URLS_SCHEMA, rows[900:]), [], model)
    )
    assert sum(
        (row["verdict"] == "block") == row["blocked"] for row in held_out
    ) >= 0.97 * len(held_out)
    [allowlisted] = records(
        classify_urls(
            frame(LABELLED_URLS_SCHEMA, [(generate_url(2), True)]),
            [Rule("allow", "invalid")],
            model,
        )
    )
    assert allowlisted["risk"] > 0.5 and allowlisted["verdict"] == "allow"

    edge_cases = records(
        classify_urls(
            odd_docs.withColumnsRenamed({"text": "url", "lang": "host"}), [], model
        )
    )
    assert len(edge_cases) == len(odd_rows) and all(
        0 <= row["risk"] <= 1 and row["host"] == "" for row in edge_cases
    )
    assert_extra_columns_preserved(edge_cases)


def test_sample_verdicts_match_sql_and_model_agrees_with_rules(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = verdicts_df.drop("risk").withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    quoted_pages_path = f"'{sample_dir}/pages.parquet'"
    assert_matches_sql(
        rule_verdicts_df,
        re.sub(r"\bpages\b", quoted_pages_path, sql.RULE_VERDICTS),
        sample_dir,
    )
    matched_rows = [row for row in records(verdicts_df) if row["rule"]]
    assert sum(
        (row["risk"] > 0.5) == (row["verdict"] == "block") for row in matched_rows
    ) >= 0.9 * len(matched_rows)


def test_single_class_training_set_predicts_that_class(frame):
    pages_df = frame("url string", [("http://a.test/",), ("http://b.invalid/",)])
    model = train_url_model(label_by_rules(pages_df, [Rule("block", "test")]))
    assert [row["verdict"] for row in records(classify_urls(pages_df, [], model))] == [
        "block",
        "block",
    ]


def test_handles_empty_input_and_rejects_invalid_verdict(frame, untrained):
    assert classify_urls(
        frame("url string", []), queries.URL_RULES, untrained
    ).isEmpty()
    with pytest.raises(ValueError):
        Rule("maybe", "test")
