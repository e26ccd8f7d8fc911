"""Toxicity scoring with a weighted lexicon trained on labelled documents.

Spark counts the words and stems in a labelled sample and selects those most associated with the toxic
class as candidate terms. A sparse logistic regression then assigns their weights, most of them zero.
Contexts of the remaining terms that occur only in non-toxic documents become exception phrases.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    max_by,
    split,
    struct,
    transform,
    xxhash64,
)

from tallymill.llm.columns import text_or_empty
from tallymill.llm.lexicon import Lexicon, Matcher, normalise_text, match_density
from tallymill.llm.spreading import sample_by_hash
from tallymill.storage import materialize_table

_STEM_LENGTHS = range(4, 9)
# A candidate must occur in at least two toxic documents, at this multiple of its non-toxic rate or more.
_MIN_TOXIC_ASSOCIATION = 4
# L1 penalty, L2 penalty, and convergence tolerance on the estimated loss reduction.
_LASSO, _RIDGE, _CONVERGED = 0.05, 0.01, 1e-3
_MIN_NON_TOXIC_OCCURRENCES = 3


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 to every row of `docs`, based only on its full `text`.

    Texts with no matching term, including null and empty ones, get the lexicon's base rate. Duplicate
    rows get the same score, and empty input produces empty output. An existing `score` column is replaced.
    """
    return docs.withColumn(
        "score", _apply_matcher(lexicon, Matcher.score, "double", text_or_empty())
    )


def train_lexicon(
    docs: DataFrame, labels: DataFrame, per_class: int = 5_000, max_terms: int = 2_000
) -> Lexicon:
    """Fit a lexicon to the `docs` that have a label in `labels` (`doc_id`, `toxic` 0 or 1).

    Samples at most `per_class` documents per class. The lexicon has at most `max_terms` terms and
    `max_terms` exceptions. Null labels and ids are ignored, texts are deduplicated, and conflicting
    labels resolve to toxic. Returns an empty lexicon if either class has no examples.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1))
    labelled = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = materialize_table(
        labelled.join(docs.select("doc_id").distinct(), "doc_id"), "labelled-ids"
    )
    population_counts = dict(labelled.groupBy("toxic").count().collect())
    sample = _draw_sample(docs, labelled, per_class)
    sample_counts = dict(sample.groupBy("toxic").count().collect())
    if len(sample_counts) < 2:
        return Lexicon({})

    terms = _select_candidate_terms(sample, sample_counts, max_terms)
    candidates = Lexicon(dict.fromkeys(terms, 1.0))
    densities = _apply_matcher(
        candidates,
        _compute_term_densities,
        "array<struct<term: int, density: double>>",
        "folded",
    )
    examples = (
        sample.select("doc_id", "toxic", densities.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["toxic"].to_numpy().astype(int)
    # Reweight the classes to the full label distribution so that scores are calibrated probabilities.
    class_weights = np.array(
        [population_counts[label] / sample_counts[label] for label in (0, 1)]
    )
    bias, weights = _fit_logistic_regression(
        examples["found"].combine_chunks(),
        targets,
        class_weights / class_weights.min(),
        len(terms),
    )
    lexicon = Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight},
        bias=bias,
    )
    return replace(
        lexicon, exceptions=_find_exception_phrases(sample, lexicon, max_terms)
    )


def _apply_matcher(
    lexicon: Lexicon, func, result_type: str, text: Column | str
) -> Column:
    """Apply `func(matcher, text)` to each row, building the matcher's automaton once per task."""

    @arrow_udf(result_type)
    def matcher_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pa.array([func(matcher, value.as_py()) for value in texts])

    return matcher_udf(text)


def _draw_sample(docs: DataFrame, labelled: DataFrame, per_class: int) -> DataFrame:
    non_toxic, toxic = (
        sample_by_hash(
            labelled.filter(col("toxic") == label), xxhash64("doc_id"), per_class
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    unique_docs = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    normalised = _apply_matcher(
        Lexicon({}), lambda _, text: normalise_text(text), "string", "text"
    )
    by_text = unique_docs.select("doc_id", "toxic", normalised.alias("folded")).groupBy(
        "folded"
    )
    return materialize_table(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")),
        "labelled-texts",
    )


def _select_candidate_terms(
    sample: DataFrame, sample_counts: dict[int, int], max_terms: int
) -> list[str]:
    """Return the words and stems most strongly associated with the toxic class."""
    words = array_remove(array_distinct(split("folded", " ")), "")

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter("words", lambda word: F.length(word) >= length)
        return transform(
            eligible_words, lambda word: concat(F.left(word, lit(length)), lit("*"))
        )

    terms = concat(
        "words", *(array_distinct(extract_stems(length)) for length in _STEM_LENGTHS)
    )
    doc_terms = sample.select("doc_id", "toxic", words.alias("words")).withColumn(
        "term", explode(terms)
    )
    term_counts = doc_terms.groupBy("term").agg(
        count_if(col("toxic") == 1).alias("toxic"),
        count_if(col("toxic") == 0).alias("harmless"),
        bit_xor(xxhash64("doc_id")).alias("documents"),
    )
    likelihood_ratio = (col("toxic") / sample_counts[1]) / (
        (col("harmless") + 0.5) / sample_counts[0]
    )
    candidates = term_counts.filter(
        (col("toxic") >= 2) & (likelihood_ratio >= _MIN_TOXIC_ASSOCIATION)
    )
    # If a word and its stems occur in exactly the same documents, keep only the most specific term.
    specificity = struct(~col("term").endswith("*"), F.length("term"), "term")
    deduplicated = candidates.groupBy(
        "documents", F.left("term", lit(_STEM_LENGTHS[0]))
    ).agg(
        max_by("term", specificity).alias("term"),
        F.max(col("toxic") * log(likelihood_ratio)).alias("evidence"),
    )
    top_terms = deduplicated.orderBy(desc("evidence"), "term").limit(max_terms)
    return [row["term"] for row in top_terms.collect()]


def _compute_term_densities(matcher: Matcher, folded: str) -> list[dict]:
    counts = Counter(term_id for term_id, _, _ in matcher.matches(folded))
    density = match_density(folded)
    return [
        {"term": term_id, "density": count * density}
        for term_id, count in counts.items()
    ]


def _fit_logistic_regression(
    densities: pa.ListArray,
    targets: np.ndarray,
    class_weights: np.ndarray,
    num_terms: int,
) -> tuple[float, np.ndarray]:
    """Fit an elastic-net logistic regression and return its bias and non-negative weights.

    Uses greedy coordinate descent, updating the coefficient with the largest estimated gain. The
    loss decreases at every step and is bounded below by zero, so the loop terminates.
    """
    entries = densities.flatten()
    all_row_ids = np.arange(len(targets))
    # Model the bias as a final, unpenalised feature with value 1 in every document.
    row_ids = np.append(densities.value_parent_indices().to_numpy(), all_row_ids)
    term_ids = np.append(
        entries.field("term").to_numpy(), np.full(len(targets), num_terms)
    )
    values = np.append(entries.field("density").to_numpy(), np.ones(len(targets)))
    penalty_mask = np.arange(num_terms + 1) < num_terms
    sample_weights = class_weights[targets]
    weights, logits = np.zeros(num_terms + 1), np.zeros(len(targets))

    def loss(weights: np.ndarray, logits: np.ndarray) -> float:
        penalty = (_LASSO * weights + _RIDGE * weights**2 / 2) @ penalty_mask
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    while True:
        probs = (1 + np.tanh(logits / 2)) / 2
        gradient = np.bincount(
            term_ids, (sample_weights * (probs - targets))[row_ids] * values
        )
        gradient += (_LASSO + _RIDGE * weights) * penalty_mask
        hessian_diag = (
            np.bincount(
                term_ids, (sample_weights * probs * (1 - probs))[row_ids] * values**2
            )
            + _RIDGE
        )
        steps = np.maximum(
            -gradient / hessian_diag, np.where(penalty_mask, -weights, -np.inf)
        )
        gains = -steps * (gradient + hessian_diag * steps / 2)
        if gains.max() < _CONVERGED:
            return float(weights[-1]), weights[:-1]
        weight_delta = np.where(np.arange(num_terms + 1) == gains.argmax(), steps, 0)
        logit_delta = np.bincount(row_ids, weight_delta[term_ids] * values)
        current_loss = loss(weights, logits)
        while loss(weights + weight_delta, logits + logit_delta) > current_loss:
            weight_delta = weight_delta / 2
            logit_delta = logit_delta / 2
        weights, logits = weights + weight_delta, logits + logit_delta


def _extract_match_contexts(matcher: Matcher, folded: str) -> list[str]:
    """Return each match as whole words: alone, with the previous word and with the next word."""
    phrases = set()
    for _, start, end in matcher.matches(folded):
        left = folded.rfind(" ", 0, max(start - 1, 0)) + 1
        right = folded.find(" ", end + 1)
        phrases |= {
            folded[start:end],
            folded[left:end],
            folded[start : right if right > 0 else None],
        }
    return sorted(phrases)


def _find_exception_phrases(
    sample: DataFrame, lexicon: Lexicon, max_phrases: int
) -> tuple[str, ...]:
    contexts = _apply_matcher(
        lexicon, _extract_match_contexts, "array<string>", "folded"
    )
    by_phrase = sample.select("toxic", explode(contexts).alias("phrase")).groupBy(
        "phrase"
    )
    phrase_counts = by_phrase.agg(
        F.max("toxic").alias("toxic"), F.count("*").alias("uses")
    )
    non_toxic = phrase_counts.filter(
        (col("toxic") == 0) & (col("uses") >= _MIN_NON_TOXIC_OCCURRENCES)
    )
    top_phrases = non_toxic.orderBy(desc("uses"), "phrase").limit(max_phrases)
    return tuple(row["phrase"] for row in top_phrases.collect())
