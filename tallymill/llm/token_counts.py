"""Exact token counts from a histogram of encoded lengths.

The corpus is tokenized once. The histogram has at most about sqrt(2 * total_tokens) rows, and its
cumulative sums in descending length order are enough to derive totals, quantiles and truncation losses.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when, zeroifnull

from tallymill.llm.encoding import map_encoded
from tallymill.llm.spreading import with_prefix_sums
from tallymill.storage import materialize_table


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize `docs` with the tokenizer at `tokenizer_path` and return one row per distinct `length`.

    - `documents`: number of documents with exactly this many tokens.
    - `documents_at_least`, `tokens_at_least`: totals over documents of this length or longer.
    - `truncated_tokens`: tokens remaining if every document is truncated to this length.
    - `share_up_to`: fraction of documents of this length or shorter.
    - `total_documents`, `total_tokens`: corpus totals.

    Null and empty texts have length 0. Every row is counted regardless of its id. Empty input
    produces empty output.
    """
    batch_counts = map_encoded(
        docs, tokenizer_path, _count_lengths, "length long, documents long"
    )
    counts = materialize_table(
        batch_counts.groupBy("length").agg(F.sum("documents").alias("documents")),
        "lengths",
    )
    length = col("length")
    doc_count = col("documents")
    total_documents, total_tokens = (
        lit(total).cast("long")
        for total in counts.agg(F.sum(doc_count), F.sum(length * doc_count)).first()
    )
    cumulative = with_prefix_sums(
        counts, [length.desc()], longer=doc_count, longer_tokens=length * doc_count
    )
    return cumulative.select(
        length,
        doc_count,
        (col("longer") + doc_count).alias("documents_at_least"),
        (col("longer_tokens") + length * doc_count).alias("tokens_at_least"),
        (total_tokens - col("longer_tokens") + length * col("longer")).alias(
            "truncated_tokens"
        ),
        ((total_documents - col("longer")) / total_documents).alias("share_up_to"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for truncation at each `context_limit`."""
    limit = col("context_limit")
    is_truncated = col("length") > limit
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    num_truncated = zeroifnull(F.max(when(is_truncated, col("documents_at_least"))))
    tokens_lost = (
        zeroifnull(F.max(when(is_truncated, col("tokens_at_least"))))
        - num_truncated * limit
    )
    return exploded.groupBy(limit).agg(
        num_truncated.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, per `share`, the smallest observed `length` covering at least that fraction of documents."""
    exact_probabilities = array(
        *(lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities)
    )
    exploded = histogram.withColumn("share", explode(exact_probabilities))
    cumulative_count = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )
    candidates = exploded.filter(
        cumulative_count >= col("share") * col("total_documents")
    )
    by_quantile = candidates.groupBy(col("share").cast("double").alias("share"))
    return by_quantile.agg(F.min("length").alias("length"))


def _count_lengths(_: pa.Array, token_ids: pa.ListArray) -> pa.RecordBatch:
    lengths, doc_counts = np.unique(
        token_ids.value_lengths().to_numpy(), return_counts=True
    )
    return pa.record_batch(
        {"length": lengths.astype(np.int64), "documents": doc_counts}
    )
