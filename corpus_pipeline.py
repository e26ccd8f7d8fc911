"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. Its result is
materialized to shared storage, so losing an executor never recomputes an earlier stage.

Every stage processes the full document text and returns no rows for empty input. All stages except
the last pass extra columns through.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from tallymill.llm import line_dedup, mixing, queries, simhash, toxicity
from tallymill.llm.columns import WORD_PATTERN, wrap_row, unwrap_row
from tallymill.session import start_session
from tallymill.sources.tables import load_with_file_schema
from tallymill.storage import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in `sf_dir`.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts match no terms.
    """
    lexicon = queries.get_trained_lexicon(spark, sf_dir)
    scored_df = toxicity.score_toxicity(wrap_row(docs, text=col("text")), lexicon)
    return unwrap_row(scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, dropping documents that lose all their words as a result.

    The first occurrence of a run is kept, ordered by `doc_id` with nulls last. Null and empty texts
    are unchanged, and duplicate rows are trimmed identically. `n_chars` is recomputed when the text
    changes.
    """
    wrapped_df = wrap_row(docs, doc_id=col("doc_id"), text=col("text"))
    compact_df = wrapped_df.withColumn("row", col("row").withField("text", lit("")))
    deduped_df = line_dedup.remove_duplicate_runs(compact_df)
    is_unchanged = size("deleted_lines") == 0
    return unwrap_row(
        deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, ordered by `doc_id` with nulls last.

    Duplicate rows are reduced to one. All texts with no words, including nulls, form a single group.
    """
    return simhash.deduplicate_by_group(
        docs, simhash.group_near_duplicates(docs, **queries.SIMHASH_PARAMS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each row zero, one or two times.

    A null source is treated as a separate source, null text has no words, and duplicate rows are
    counted individually.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **queries.MIX_PARAMS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences.

    An upsampled row is packed twice. Null or empty text produces only the end token.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory `sf_dir`."""
    docs = load_with_file_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack the documents of a data folder."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    run(start_session(), options.data_dir).write.parquet(options.output)
