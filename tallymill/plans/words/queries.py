"""Word count queries over the `text_lines` and `documents` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.words import reports
from tallymill.sources.tables import load_table


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per file."""
    return reports.count_words(
        load_table(spark, data_dir, "text_lines"), by=["file_name"]
    )


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word counts sorted by ascending frequency."""
    return reports.rank_words_by_frequency(load_table(spark, data_dir, "text_lines"))


def word_count_containing(
    spark: SparkSession, data_dir: str, fragment: str = "Nep"
) -> DataFrame:
    """Count the occurrences of each word containing the substring `fragment`."""
    return reports.count_words_containing(
        load_table(spark, data_dir, "text_lines"), fragment
    )


def text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for a word count: files, lines, words and vocabulary size."""
    return reports.compute_control_totals(load_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words with approximate counts."""
    return reports.find_frequent_words(load_table(spark, data_dir, "text_lines"))


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return reports.count_words(
        reports.explode_document_lines(load_table(spark, data_dir, "documents"))
    )
