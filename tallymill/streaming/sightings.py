"""Skew-resistant streaming deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

_NUM_SALT_BUCKETS = 256


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, using only the state store.

    A plain `dropDuplicates` would shuffle all rows for a hot key to one task. To avoid that skew,
    salt the keys by input partition, deduplicate within each salt bucket, then deduplicate globally.
    """
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_keys = {
        name: col(name) + 0.0
        for name, dtype in df.select(*keys).dtypes
        if dtype == "double"
    }
    salted = df.withColumns(
        {**normalized_keys, "_lane": spark_partition_id() % _NUM_SALT_BUCKETS}
    )
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )
