"""Text metrics are exact, and rule ordering reduces the cascade's cost without changing verdicts."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit, raise_error, repeat, size

from tallymill.llm import queries, sql
from tallymill.llm.columns import text_or_empty
from tallymill.llm.quality import (
    STANDARD_RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
    compute_text_metrics,
)
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.texts import (
    TEXTS_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
    records,
    read_table_rows,
    split_on_whitespace,
)


def plain_measures(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def as_steps(rules) -> list[CascadeStep]:
    return [CascadeStep(rule, 0.0, 0.0) for rule in rules]


def test_text_metrics_match_reference(frame, odd_rows):
    rng = random.Random(6)
    fragments = ["a ", "a ", "a ", "b ", "😀\t", "#|\n", "\n", "\r\n", "\u00a0 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += ["x " * count for count in (7, 8, 9, 50_000)] + [
        row[1] for row in odd_rows
    ]
    metrics_df = frame(TEXTS_SCHEMA, list(enumerate(texts))).select(
        "doc_id", compute_text_metrics(text_or_empty())
    )
    assert_same_rows(metrics_df, list(enumerate(map(plain_measures, texts))))


def test_each_rule_rejects_matching_text_regardless_of_order(frame):
    # The low-quality texts are synthetic test data.
    clean = generate_text(random.Random(7), 100)
    text_by_failed_rule = {
        None: clean,
        "too_short": "just a few words",
        "repetitive": clean.replace("\n", " ") + " " + clean,
        "symbols": clean.replace(" ", "### "),
        "duplicate_lines": clean.replace("\n", "\nnext\nback\n"),
        "odd_word_length": " ".join(
            clean.replace(" ", "").split() + [str(n) + "x" * 9 for n in range(12)]
        ),
        "few_letters": clean + " " + " ".join(map(str, range(100))),
        "stuttering": " ".join(f"{word} {word}" for word in clean.split()),
        "shouting": clean.upper(),
    }
    docs_df = frame("flaw string, text string", list(text_by_failed_rule.items()))
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        verdicts_df = apply_cascade(docs_df, as_steps(rules)).drop("text")
        assert_same_rows(
            verdicts_df,
            [
                (rule_name, rule_name, rule_name is None)
                for rule_name in text_by_failed_rule
            ],
        )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("slow", "quick", "shadowed", "rare")]
    outcome_counts = {
        (True, False, False, False): 50,
        (False, True, True, False): 20,
        (False, False, False, True): 2,
        (False, False, False, False): 28,
    }
    steps = order_rules(rules, [10.0, 1.0, 1.5, 1.0], outcome_counts)
    assert [step.rule.name for step in steps] == ["quick", "slow", "rare", "shadowed"]
    assert [step.rejected for step in steps] == [20 / 100, 50 / 80, 2 / 30, 0]


def test_plan_cascade_profiles_rules_on_a_sample(spark):
    docs_df = spark.range(5_000).select(
        repeat(lit("word "), (col("id") % 10).cast("int")).alias("text")
    )
    noop_rule = Rule("idle", lambda text, _: text == "never")
    selective_rule = Rule("busy", lambda _, words: size(words) < 4)
    first, second = plan_cascade(docs_df, [noop_rule, selective_rule], sample_size=500)
    assert (first.rule, second.rule, second.rejected) == (selective_rule, noop_rule, 0)
    assert 0.3 < first.rejected < 0.5 and first.seconds > 0


def test_cascade_short_circuits_on_first_rejection(frame):
    raising_rule = Rule("trap", lambda text, _: raise_error(text).cast("boolean"))
    rules = [Rule("first", lambda text, _: text == "bad"), raising_rule]
    verdicts_df = apply_cascade(
        frame(TEXTS_SCHEMA, [(1, "bad")]).repartition(2), as_steps(rules)
    )
    assert_same_rows(verdicts_df, [(1, "bad", "first", False)])


def test_keeps_sample_documents_labelled_high_quality(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sql.QUALITY_VERDICTS, sample_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(verdicts_df))
    high_quality_ids = {
        doc_id
        for doc_id, label in read_table_rows(sample_dir, "labels", "doc_id", "quality")
        if label
    }
    kept_flags = [
        row["kept"]
        for row in records(verdicts_df)
        if row["doc_id"] in high_quality_ids and not row["base_failed"]
    ]
    assert sum(kept_flags) >= 0.97 * len(kept_flags)


def test_evaluates_all_edge_case_rows(odd_docs, odd_rows):
    verdicts = records(apply_cascade(odd_docs, plan_cascade(odd_docs)))
    assert len(verdicts) == len(odd_rows)
    assert all(
        row["kept"] == (len(split_on_whitespace(row["text"])) >= 20) for row in verdicts
    )
    assert_extra_columns_preserved(verdicts)


def test_plan_includes_all_rules_for_empty_input(no_docs):
    steps = plan_cascade(no_docs)
    assert {step.rule for step in steps} == set(STANDARD_RULES)
    assert apply_cascade(no_docs, steps).isEmpty()
