"""The matcher detects obfuscated terms, and a trained lexicon generalises to held-out documents.

The toxic terms and their obfuscations are synthetic test data.
"""

import random
import zlib

import pytest
from pyspark.sql.functions import expr, lit

from tallymill.llm import queries
from tallymill.llm.lexicon import Lexicon, Matcher, normalise_text
from tallymill.llm.toxicity import train_lexicon, score_toxicity
from tests.llm.texts import (
    TEXTS_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
    records,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"slopface": 3.0, "grub*": 3.0, "wet sock": 3.0, "ass": 3.0},
    ["grub screw", "grubstake"],
)
BASE_RATE = Matcher(LEXICON).score("")


@pytest.mark.parametrize(
    "text",
    ["slopface", "SlopFace!", "$l0pf4c3", "s1opface", "ѕlорfасе", "ｓｌｏｐｆａｃｅ"]
    + [
        "slop\u200bface",
        "sl\u0336opface",
        "a grubby one",
        "wet,\nsock",
        "grub screw grub",
        "a55",
    ],
)
def test_matches_obfuscated_terms(text):
    assert Matcher(LEXICON).score(text) > 0.9


@pytest.mark.parametrize(
    "text",
    [
        "",
        "class",
        "slopfaces",
        "scrub",
        "wet socket",
        "a Grub-Screw",
        "grubst4ke",
        "room 455",
        "$455",
    ],
)
def test_ignores_substrings_numbers_and_exceptions(text):
    assert Matcher(LEXICON).score(text) == BASE_RATE < 0.1


def test_normalisation_preserves_accents_and_other_scripts():
    assert normalise_text("Ça_va, 2024 l'ÉTÉ! नमस्ते") == "ça va l été नमस्ते"
    assert normalise_text("ΜΟΝΕΥ νοτε") == "money vote"


def test_score_reflects_term_density_over_full_text():
    matcher = Matcher(LEXICON)
    filler = "word " * 5_000
    assert (
        matcher.score(filler + "slopface")
        < 0.1
        < 0.9
        < matcher.score(filler + "slopface " * 200)
    )


def test_training_learns_words_stems_and_exceptions(frame):
    rng = random.Random(11)

    def generate_document(toxic: bool) -> str:
        toxic_terms = [
            rng.choice(["slopface", "toad", f"grub{generate_text(rng, 1)}"])
            for _ in range(3)
        ]
        injected_terms = toxic_terms if toxic else ["pond toad"] * (rng.random() < 0.05)
        return " ".join(
            f"{generate_text(rng, 20)} {term}"
            for term in [*injected_terms, "", "", ""][:3]
        )

    rows = [(n, generate_document(n % 4 == 0)) for n in range(800)]
    docs_df = frame(TEXTS_SCHEMA, rows)
    lexicon = train_lexicon(
        docs_df,
        frame(LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(600)]),
        per_class=300,
    )
    assert {
        "slopface",
        "toad",
        "grub*",
    } <= lexicon.weights.keys() and "pond toad" in lexicon.exceptions
    held_out = records(score_toxicity(docs_df.filter("doc_id >= 600"), lexicon))
    assert (
        sum((row["score"] >= 0.5) != (row["doc_id"] % 4 == 0) for row in held_out) <= 2
    )


def test_f1_score_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = records(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored)
    prediction_label_pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        2 * prediction_label_pairs.count((1, 1)) / sum(map(sum, prediction_label_pairs))
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.get_trained_lexicon(
        spark, str(tmp_path)
    ) == queries.get_trained_lexicon(spark, sample_dir)


def test_handles_edge_case_rows_and_labels(frame, odd_docs, odd_rows):
    labels_df = frame(
        LABELS_SCHEMA,
        [
            (1, 1),
            (1, 0),
            (2, 0),
            (3, None),
            (None, 1),
            (6, 1),
            (8, 0),
            (99, 1),
            (2**62, 0),
        ],
    )
    scored = records(
        score_toxicity(
            odd_docs.withColumn("score", lit("old")), train_lexicon(odd_docs, labels_df)
        )
    )
    assert len(scored) == len(odd_rows) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert_extra_columns_preserved(scored)


def test_empty_training_set_predicts_non_toxic(frame, no_docs):
    lexicon = train_lexicon(no_docs, frame(LABELS_SCHEMA, []))
    assert (
        score_toxicity(no_docs, lexicon).isEmpty()
        and Matcher(lexicon).score("any text") < 0.5
    )
