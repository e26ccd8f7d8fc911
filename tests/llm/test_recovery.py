"""Corpus query results do not depend on executor-local state."""

import pytest

from tallymill.llm import queries
from tests.comparing import assert_same_rows, collect_rows
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.packed_pieces,
        queries.embedding_neighbours,
        queries.near_duplicates,
        queries.token_lengths,
    ],
)
def test_result_is_recomputed_identically_after_executor_loss(
    spark, sample_dir, configure, query
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = query(spark, sample_dir)
    expected = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(result_df, expected)
