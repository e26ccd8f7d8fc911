"""Sigma clipping: iteratively remove each group's outliers until none remain.

Clipping can take dozens of iterations, too many to scan the data for each. Each pass therefore
aggregates a group's remaining values into a bounded number of narrow bins, and one task clips whole
bins as long as no clipping bound falls inside a bin. If one does, the next pass re-bins the narrower
range. The result is exact either way, and two passes are usually enough.
"""

import sys
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, try_divide
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.joins import null_safe_join
from tallymill.storage import checkpoint_dataframe

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIP_STATE_SCHEMA = pa.schema(
    {
        "settled": pa.bool_(),
        "rounds": pa.int32(),
        "total": pa.int64(),
        "kept": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
        "min": pa.float64(),
        "max": pa.float64(),
    }
)


def clip_outliers(
    df: DataFrame, key: str, value_col: str, deviations: float, num_bins: int = 2**20
) -> DataFrame:
    """Per key, clip finite values more than `deviations` sample standard deviations from the mean.

    Returns the number of `rounds` that removed values, the `kept` and `removed` row counts, and the
    `mean`, `stddev`, `min` and `max` of the retained values. Nulls are ignored. No task receives more
    than `num_bins` rows per key.
    """
    if deviations < 1 or num_bins < 1:
        raise ValueError(
            "clipping needs at least one deviation, or nothing may remain, and one bin"
        )
    grouped = df.where(col(value_col).isNotNull()).groupBy(
        key, col(value_col).alias("_value")
    )
    histogram = checkpoint_dataframe(grouped.agg(F.count("*").alias("_copies")))
    unconverged = histogram.groupBy(key).agg(
        lit(0).alias("rounds"),
        F.sum("_copies").alias("total"),
        F.min("_value").alias("min"),
        F.max("_value").alias("max"),
    )
    schema = StructType([df.schema[key], *from_arrow_schema(_CLIP_STATE_SCHEMA)])
    clip = partial(_clip_whole_bins, key=key, deviations=deviations)
    converged_dfs = []
    while True:
        binned = _bin_remaining(histogram, unconverged, key, num_bins)
        state = checkpoint_dataframe(
            binned.groupBy(key).applyInArrow(lambda group: clip(group), schema)
        )
        converged_dfs.append(state.where("settled"))
        unconverged = state.where("NOT settled").select(*unconverged.columns)
        if unconverged.isEmpty():
            break
    removed = (col("total") - col("kept")).alias("removed")
    return reduce(DataFrame.union, converged_dfs).select(
        key, "rounds", "kept", removed, "mean", "stddev", "min", "max"
    )


def _bin_remaining(
    histogram: DataFrame, unconverged: DataFrame, key: str, num_bins: int
) -> DataFrame:
    """Aggregate the values between each key's `min` and `max` into equal-width bins."""
    value = col("_value")
    frequency = col("_copies")
    low = col("min")
    high = col("max")
    bin_width = (high - low) / num_bins
    bin_index = least(floor(try_divide(value - low, bin_width)), lit(num_bins - 1))
    remaining = null_safe_join(histogram, unconverged, [key]).where(
        value.between(low, high)
    )
    # Offsets from the start of the bin are small, so their squares lose no precision.
    offset = value - col("start")
    return (
        remaining.withColumn("start", low + bin_index * bin_width)
        .groupBy(key, "rounds", "total", "start")
        .agg(
            F.sum(frequency).alias("count"),
            F.sum(frequency * offset).alias("offsets"),
            F.sum(frequency * offset * offset).alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )


def _clip_whole_bins(group: pa.Table, key: str, deviations: float) -> pa.Table:
    """Clip one key's bins until no outliers remain or a clipping bound falls inside a bin."""
    column_names = ("start", "count", "offsets", "squares", "low", "high")
    columns = [group[name].to_numpy() for name in column_names]
    rounds = group["rounds"][0].as_py()
    while True:
        start, count, offset_sums, square_sums, low, high = columns
        kept_count = count.sum()
        min_value = low.min()
        max_value = high.max()
        if min_value == max_value:
            mean = min_value
            stddev = 0.0 if kept_count > 1 else None
            converged = True
            break
        if max_value - min_value < min_value - start.min():
            # The range is so narrow relative to the bin width that rounding error would dominate the stddev.
            mean, stddev, converged = None, None, False
            break
        mean = (count * start + offset_sums).sum() / kept_count
        shift = start - mean
        stddev = np.sqrt(
            (square_sums + shift * (2 * offset_sums + count * shift)).sum()
            / (kept_count - 1)
        )
        lower_bound = mean - deviations * stddev
        upper_bound = mean + deviations * stddev
        converged = not (min_value < lower_bound or max_value > upper_bound)
        if converged:
            break
        rounds += 1
        min_value = max(min_value, lower_bound)
        max_value = min(max_value, upper_bound)
        inside, outside = (low >= lower_bound) & (high <= upper_bound), (
            high < lower_bound
        ) | (low > upper_bound)
        if not (inside | outside).all():
            break
        columns = [column[inside] for column in columns]
    state = (
        converged,
        rounds,
        group["total"][0].as_py(),
        kept_count,
        mean,
        stddev,
        min_value,
        max_value,
    )
    result = pa.table([[value] for value in state], schema=_CLIP_STATE_SCHEMA)
    return result.add_column(0, key, group[key].slice(0, 1))
