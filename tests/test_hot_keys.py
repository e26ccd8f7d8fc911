"""Data skew tests: duplicates that make up a third of all rows must not be shuffled to a single task."""

import datetime as dt
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tallymill.jobs.order_updates import DailyTrend, OrderTable
from tallymill.operators import membership
from tallymill.plans.orders.controls import find_duplicate_orders
from tallymill.plans.orders.updates import known_orders, status_transitions
from tallymill.sources.schemas import ORDER_UPDATES, RAW_ORDERS
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

ROW_COUNT = 360_000
DAY = dt.date(2025, 1, 1)


@pytest.fixture
def too_large_to_broadcast(configure, monkeypatch):
    """Treat every key table as too large to broadcast and disable AQE, including its skew handling."""
    monkeypatch.setattr(membership, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def versions(spark):
    """Return skewed order updates: every third row repeats order 0 and the rest have unique order IDs."""
    row_id = col("id")
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in ORDER_UPDATES
    }
    overrides = {
        "order_id": when(row_id % 3 == 0, 0).otherwise(row_id),
        "update_id": row_id,
        "amount": lit(2.5),
        "order_ts": lit("2024-01-01 00:00:00"),
        "batch_date": lit(DAY.isoformat()).cast("date"),
    }
    return (
        spark.range(0, ROW_COUNT, numPartitions=8)
        .withColumns(null_columns | overrides)
        .drop("id")
    )


@pytest.fixture(scope="module")
def extract(versions):
    return versions.select(*RAW_ORDERS.names)


def get_max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_hot_keys_not_shuffled(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    operator_patterns = [
        "Exchange hashpartitioning",
        "BroadcastHashJoin .*_word",
        "Filter .*NOT .*xxhash64",
    ]
    assert re.search(r".*\n(.*Project .*\n)*.*".join(operator_patterns), plan)
    assert re.search("BroadcastHashJoin .* Left(Semi|Anti)", plan)


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("listed", [True, False])
@pytest.mark.parametrize("large", [True, False])
def test_semi_and_anti_joins_keep_partitions_balanced(
    request, spark, frame, hot_key, listed, large
):
    if large:
        request.getfixturevalue("too_large_to_broadcast")
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    df = spark.range(0, ROW_COUNT, numPartitions=8).select(join_key)
    keys_df = frame("key bigint", [(1,), (-5,), *[(hot_key,)] * listed])
    matched_df = membership.semi_join(df, keys_df)
    unmatched_df = membership.anti_join(df, keys_df)

    assert_same_rows(
        matched_df.groupBy("key").count(),
        [(1, 1), *[(hot_key, ROW_COUNT // 3)] * listed],
    )
    assert matched_df.count() + unmatched_df.count() == ROW_COUNT
    assert (
        max(get_max_partition_size(matched_df), get_max_partition_size(unmatched_df))
        <= ROW_COUNT // 8
    )


@pytest.mark.parametrize("report", [status_transitions, partial(known_orders, day=DAY)])
def test_applying_updates_does_not_shuffle_hot_keys(
    too_large_to_broadcast, extract, versions, report
):
    assert_hot_keys_not_shuffled(report(extract, versions.filter("update_id < 500")))


def test_merged_orders_avoid_read_shuffles_and_skewed_files(
    too_large_to_broadcast, spark, extract, versions, tmp_path
):
    table = OrderTable(spark, tmp_path)
    table.create(extract)
    for condition, expected_count in [
        ("order_id IN (1, 2)", ROW_COUNT),
        ("update_id < 500", ROW_COUNT - ROW_COUNT // 3 + 1),
    ]:
        table.merge(versions.filter(condition))
        current_df = table.read()
        assert not re.search("Exchange|Join", get_physical_plan(current_df))
        assert current_df.count() == expected_count
    rows_per_file = [
        pq.read_metadata(part).num_rows for part in tmp_path.rglob("*.parquet")
    ]
    assert max(rows_per_file) <= ROW_COUNT // 4


def test_trend_refresh_handles_hot_keys(
    too_large_to_broadcast, spark, extract, versions, tmp_path
):
    trend = DailyTrend(spark, tmp_path)
    trend.create(extract)
    trend.refresh(extract, versions.filter("update_id < 500"))
    assert collect_rows(trend.read().select("daily_revenue")) == [
        (2.5 * (ROW_COUNT - ROW_COUNT // 3 + 1),)
    ]


def test_bloom_filter_excludes_unmatched_rows_from_shuffle(
    too_large_to_broadcast, spark
):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 100).withColumn("name", lit("known"))
    candidates_df, unmatched_df = membership.split_by_bloom_filter(
        df, lookup_df, xxhash64("id")
    )
    assert (
        500 <= candidates_df.count() < 510
        and candidates_df.count() + unmatched_df.count() == 50_000
    )
    joined_df = membership.join_by_key(df, lookup_df, ["id"], "left")
    assert_same_rows(
        joined_df.groupBy("name").count(), [("known", 500), (None, 49_500)]
    )


def test_duplicate_detection_does_not_shuffle_hot_keys(too_large_to_broadcast, extract):
    duplicates_df = find_duplicate_orders(extract)
    assert_hot_keys_not_shuffled(duplicates_df)
    assert collect_rows(duplicates_df) == [(0, 120_000, 1, 300_000.0, 2.5, 299_997.5)]
