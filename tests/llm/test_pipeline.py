"""End-to-end tests that each pipeline stage processes the full output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm import queries
from tallymill.storage import materialize_table
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_mixing import reference_targets, sum_by_source
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_simhash import reference_clusters
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    generate_text,
    records,
    split_on_whitespace,
)


@pytest.fixture
def write_corpus(frame, tmp_path):
    def write(docs: list[tuple], labels: list[tuple]) -> str:
        frame(DOCUMENTS_SCHEMA, docs).write.parquet(str(tmp_path / "documents.parquet"))
        frame("doc_id bigint, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(
    spark, write_corpus
):
    rng = random.Random(13)
    texts = {n: generate_text(rng, rng.randrange(60, 300)) for n in range(200)}
    # The toxic term is synthetic test data.
    toxic = {n: f"{texts[n]} slopface slopface slopface" for n in range(0, 200, 5)}
    passage = generate_text(rng, 55, per_line=55)
    duplicates = {201: texts[1], 202: texts[2].replace("\n", " ").upper()}
    with_passage = {n: f"{texts[n]}\n{passage}" for n in (3, 4, 6)}
    corpus = texts | toxic | duplicates | with_passage
    data_dir = write_corpus(
        [(n, text, "en", f"source {n % 3}", len(text)) for n, text in corpus.items()],
        [(n, int(n in toxic)) for n in range(150)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_table(stage(spark, docs_df, data_dir), name)
        outputs.append(records(docs_df))
    non_toxic, line_deduped, near_deduped = (
        {row["doc_id"]: row["text"] for row in rows} for rows in outputs[:3]
    )
    mixed, packed = outputs[3:]

    assert non_toxic == {n: text for n, text in corpus.items() if n not in toxic}
    assert line_deduped == {
        n: text
        for n, text, _ in reference_dedup(list(non_toxic.items()), 3, 50)
        if text
    }
    assert 201 not in line_deduped and (line_deduped[3], line_deduped[4]) == (
        with_passage[3],
        texts[4],
    )
    assert near_deduped == {
        n: line_deduped[n]
        for n, _, component_id in reference_clusters(list(line_deduped.items()))
        if n == component_id
    }
    assert line_deduped.keys() - near_deduped.keys() == {202}

    def count_words(row: dict) -> int:
        return len(split_on_whitespace(row["text"]))

    assert all(
        row["text"] == near_deduped[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    assert sum_by_source(mixed, count_words) == pytest.approx(
        reference_targets(sum_by_source(outputs[2], count_words)), rel=0.03
    )
    assert Counter(piece["doc_id"] for piece in packed) == Counter(
        row["doc_id"] for row in mixed
    )
    assert validate_and_count_sequences(packed, queries.SEQUENCE_TOKENS)


def test_handles_edge_case_rows(spark, write_corpus, odd_rows):
    packed = records(
        corpus_pipeline.run(spark, write_corpus(odd_rows, [(1, 0), (None, 1)]))
    )
    assert validate_and_count_sequences(packed, queries.SEQUENCE_TOKENS)
    assert {piece["doc_id"] for piece in packed} & {5, 2**62} == {2**62}


def test_empty_corpus_produces_no_sequences(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [])).isEmpty()
