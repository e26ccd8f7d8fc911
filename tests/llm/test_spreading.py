"""Salted joins, prefix sums and connected components return correct results without hot-key skew."""

import random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from tallymill.llm.columns import wrap_row, unwrap_row
from tallymill.llm.components import LINK_SCHEMA, connected_components
from tallymill.llm.spreading import sample_by_hash, salted_join, with_prefix_sums
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def many_tasks(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_unwrap_row_replaces_columns_case_insensitively(frame):
    df = frame("Score int, row string, `a.b` map<string, int>", [(1, "x", {"k": 2})])
    unwrapped_df = unwrap_row(wrap_row(df), score=lit(5), added=lit(6))
    assert unwrapped_df.columns == ["score", "row", "a.b", "added"]
    assert tuple(unwrapped_df.first()) == (5, "x", {"k": 2}, 6)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(
    many_tasks, spark, frame, hot_key
):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(0, 30_000, numPartitions=4).withColumn("key", join_key)
    joined_df = salted_join(
        skewed_df,
        frame("key bigint, name string", [(hot_key, "hot"), (1, "one")]),
        "key",
    )
    partition_counts = collect_rows(
        joined_df.groupBy(spark_partition_id(), "name").count()
    )
    assert max(count for _, name, count in partition_counts if name == "hot") < 3_000
    for expected_name, expected_count in [("hot", 10_000), ("one", 1), (None, 19_999)]:
        assert (
            sum(count for _, name, count in partition_counts if name == expected_name)
            == expected_count
        )


@pytest.mark.parametrize("size", [1, 50, 9_000])
def test_sample_by_hash_returns_rows_with_smallest_hashes(spark, size):
    df = spark.range(5_000)
    hash_col = xxhash64("id")
    assert_same_rows(
        sample_by_hash(df, hash_col, size), df.orderBy(hash_col).limit(size)
    )


def test_prefix_sums_accumulate_across_partitions(many_tasks, spark):
    prefix_sums_df = with_prefix_sums(
        spark.range(500), [desc("id")], rank=lit(1), larger=col("id")
    )
    assert_same_rows(
        prefix_sums_df, [(n, 499 - n, sum(range(n + 1, 500))) for n in range(500)]
    )


def test_connected_components_merges_long_chains_across_partitions(many_tasks, frame):
    nodes = random.Random(2).sample(range(-1_000, 1_000), 120)
    chains = [nodes[:80], sorted(nodes[80:])]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (5_000, 5_000)
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(connected_components(frame(LINK_SCHEMA, edges * 2)), expected)
