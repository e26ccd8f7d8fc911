"""Test that query results do not depend on executor-local state."""

import pytest
from pyspark.sql import SparkSession

from tallymill.catalog import discover_queries
from tests.comparing import assert_same_rows, collect_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Invalidate all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "case_hotspots",
        "customer_segments",
        "order_amount_clipping",
        "order_version_history",
        "orders_upsert",
        "product_revenue_classes",
        "rep_ranking",
    ],
)
def test_query_recomputes_same_result_after_executor_loss(
    spark, awkward_dir, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = discover_queries()[name](spark, awkward_dir)
    rows_before = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert rows_before
    assert_same_rows(result_df, rows_before)
