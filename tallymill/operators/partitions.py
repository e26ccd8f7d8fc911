"""Repartition DataFrames for downstream processing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from tallymill.storage import checkpoint_dataframe

SLICE_COLUMN = "_slice"


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few partitions to use all cores.

    Useful before transformations that cost far more than the scan. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition `df` evenly by `order_by`, adding the ordered partition ID as `SLICE_COLUMN`.

    Spark chooses the partition count unless `num_partitions` is given. Range boundaries are sampled,
    so the result is checkpointed to keep the partitions consistent across reads.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return checkpoint_dataframe(
        partitioned.withColumn(SLICE_COLUMN, spark_partition_id())
    )
