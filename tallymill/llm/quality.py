"""Text quality filtering with a rule cascade that short-circuits on the first rejection.

Rule order affects cost but never whether a text is kept. The order is planned greedily on a sample:
each step picks the rule that rejects the most remaining texts per second of evaluation time.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.columns import WORD_PATTERN, let, text_or_empty, split_words
from tallymill.storage import materialize_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
_TIMING_RUNS = 2
# Timing differences below this fraction of the sample's read time are indistinguishable from noise.
_TIMING_RESOLUTION = 0.05


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects(text, words)` is true for texts to drop; its arguments are never null."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost per text (`seconds`) and rejection rate on texts that reach it (`rejected`)."""

    rule: Rule
    seconds: float
    rejected: float


def count_word_characters(words: Column) -> Column:
    """Count the code points across all words."""
    return length(array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    """Count the characters typical of markup, tables and code."""
    return regexp_count(text, lit(r"[#*$%&|<>]")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: _count_duplicates(lines).cast("long")
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams (n = `REPEAT_WINDOW`), including first occurrences.

    `words` is evaluated once per n-gram, so it should be a materialized column or bound with `let`.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return array_join(F.slice(words, start, REPEAT_WINDOW), " ")

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def equals_at(ngram: Column, index: Column) -> Column:
            return ngram["text"].eqNullSafe(get(sorted_ngrams, index)["text"])

        return F.filter(
            sorted_ngrams,
            lambda ngram, i: equals_at(ngram, i - 1) | equals_at(ngram, i + 1),
        )["start"]

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        starts,
        lambda start: struct(get_ngram(start).alias("text"), start.alias("start")),
    )
    exact_count = let(
        sort_array(let(sort_array(ngrams), find_duplicate_starts)), count_covered_words
    )
    # Fast path: most texts have no repeated n-grams, and distinct hashes prove that without a sort.
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    repeated_count = (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(exact_count)
    )
    return repeated_count.cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda values: size(values) - size(array_distinct(values)))


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return count.cast("long") * 100 > total.cast("long") * percent


def _has_abnormal_word_length(_: Column, words: Column) -> Column:
    return ~zeroifnull(try_divide(count_word_characters(words), size(words))).between(
        2, 15
    )


def _has_excess_non_alpha_words(_: Column, words: Column) -> Column:
    return _exceeds_percent(
        size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))), 30, size(words)
    )


def _has_excess_adjacent_repeats(_: Column, words: Column) -> Column:
    return _exceeds_percent(
        size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        30,
        size(words),
    )


def _has_excess_uppercase(text: Column, words: Column) -> Column:
    return _exceeds_percent(regexp_count(text, lit(r"\p{Lu}{2,}")), 50, size(words))


# Reject texts that are too short or too repetitive for training.
BASE_RULES = (
    Rule("too_short", lambda _, words: size(words) < MIN_WORDS),
    Rule(
        "repetitive",
        lambda _, words: _exceeds_percent(
            count_repeated_words(words), MAX_REPEAT_PERCENT, size(words)
        ),
    ),
)
# Reject texts that don't look like prose.
PROSE_RULES = (
    Rule(
        "symbols", lambda text, words: _exceeds_percent(symbols(text), 10, size(words))
    ),
    Rule(
        "duplicate_lines",
        lambda text, _: _exceeds_percent(
            duplicate_lines(text), 40, size(_non_blank_lines(text))
        ),
    ),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("few_letters", _has_excess_non_alpha_words),
    Rule("stuttering", _has_excess_adjacent_repeats),
    Rule("shouting", _has_excess_uppercase),
)
STANDARD_RULES = BASE_RULES + PROSE_RULES


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""
    return let(
        split_words(text),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            count_word_characters(words).alias("word_chars"),
            symbols(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = 4_000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order `rules` by rejections per second on a random sample of about `sample_size` documents.

    The plan includes every rule. Rules that reject no additional texts (for example, on an empty table)
    are ordered cheapest first.
    """
    if not rules:
        raise ValueError("expected at least one rule")
    fraction = min(1.0, sample_size / (docs.count() or 1))
    sampled_docs = docs.select(text_or_empty().alias("text")).sample(fraction, seed)
    sampled_docs = sampled_docs.repartition(1 + sample_size // 1_000).withColumn(
        "words", split_words(col("text"))
    )
    sample = materialize_table(sampled_docs, "rule-sample")
    text = col("text")
    words = col("words")

    predicates = [coalesce(rule.rejects(text, words), lit(False)) for rule in rules]
    baseline = _seconds(sample, lit(True))
    seconds = [
        max(_seconds(sample, predicate) - baseline, _TIMING_RESOLUTION * baseline)
        for predicate in predicates
    ]
    outcome_counts = sample.groupBy(array(*predicates)).count().collect()
    return order_rules(
        rules, seconds, {tuple(outcome): count for outcome, count in outcome_counts}
    )


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily, given their runtimes on a sample and its row count per tuple of outcomes."""
    sample_size = sum(outcome_counts.values()) or 1
    remaining = list(range(len(rules)))
    steps = []
    while remaining:
        rejections = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / seconds[i], -seconds[i]))
        rejection_rate = rejections[best] / (sum(outcome_counts.values()) or 1)
        steps.append(
            CascadeStep(rules[best], seconds[best] / sample_size, rejection_rate)
        )
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best]
        }
        remaining.remove(best)
    return steps


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add `rejected_by` (the first rule in `steps` to reject the text) and a `kept` flag to every row.

    Rules run on the full text, with null treated as empty. Duplicate rows get the same result. Empty
    input produces empty output. Existing columns with either name are overwritten.
    """

    def get_first_rejection(words: Column) -> Column:
        rules = [step.rule for step in steps]
        return coalesce(
            *(when(rule.rejects(text_or_empty(), words), rule.name) for rule in rules)
        )

    evaluated = docs.withColumn(
        "rejected_by", let(split_words(text_or_empty()), get_first_rejection)
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def _seconds(sample: DataFrame, predicate: Column) -> float:
    """Return the fastest measured time to read both columns of `sample` and evaluate `predicate`."""
    timings = []
    for _ in range(_TIMING_RUNS):
        query = sample.select(predicate, octet_length("text"), size("words"))
        start_time = time.perf_counter()
        query.write.format("noop").mode("overwrite").save()
        timings.append(time.perf_counter() - start_time)
    return min(timings)
