"""Word count reports. Map-side partial aggregation keeps frequent words from causing skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.text import lines_of, words_of
from tallymill.operators.partitions import ensure_parallelism
from tallymill.operators.ranking import rank_counts
from tallymill.operators.sketches import find_frequent_items


def _words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return lines.select(*by, explode(words_of(col("line"))).alias("word"))


def explode_document_lines(documents: DataFrame) -> DataFrame:
    """Explode each document's `text` into one row per line, as if reading a text file."""
    return ensure_parallelism(documents.select("text")).select(
        explode(lines_of(col("text"))).alias("line")
    )


def count_words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each word's occurrences as `n`, grouped by `by`. Supports streaming DataFrames."""
    return _words(lines, by).groupBy(*by, "word").agg(count("*").alias("n"))


def count_words_containing(lines: DataFrame, fragment: str) -> DataFrame:
    """Count words containing the literal substring `fragment`, filtering lines before tokenizing."""
    matching_lines = lines.filter(col("line").contains(fragment))
    return count_words(matching_lines).filter(col("word").contains(fragment))


def rank_words_by_frequency(lines: DataFrame) -> DataFrame:
    """Rank and sort all words by ascending frequency. Ties share a `count_rank`."""
    # Most words occur once, so adding the word to the sort key avoids skewed partitions.
    return rank_counts(count_words(lines), "n", "count_rank").orderBy("n", "word")


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Return one row with the counts of files, lines, words, empty words and distinct words."""
    input_counts = struct(
        count_distinct("file_name").alias("file_count"), count("*").alias("line_count")
    )
    word_totals = count_words(lines).agg(
        zeroifnull(F.sum("n")).alias("total_words"),
        zeroifnull(F.sum(when(col("word") == "", col("n")))).alias("empty_words"),
        count("*").alias("distinct_words"),
    )
    return word_totals.withColumn("sizes", lines.agg(input_counts).scalar()).select(
        "sizes.*", *word_totals.columns
    )


def find_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return approximate counts for words making up at least `min_share` of all non-empty words.

    Counts are never underestimated, and the error is less than 0.4 * `min_share` of the total.
    """
    words = _words(lines).filter(col("word") != "")
    frequent_words = find_frequent_items(
        words, "word", min_share, max_error=0.4 * min_share
    )
    return frequent_words.withColumnsRenamed(
        {"estimate": "approx_n", "total": "total_words"}
    )
