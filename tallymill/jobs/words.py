"""Word count job for text files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.words.reports import count_words
from tallymill.sources.files import read_lines


def count_words_in_files(
    spark: SparkSession, path: str, per_file: bool = False
) -> DataFrame:
    """Count occurrences of each word in the UTF-8 text files at `path`, overall or per file."""
    return count_words(read_lines(spark, path), by=["file_name"] if per_file else [])
