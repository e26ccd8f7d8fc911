"""Customer segmentation using k-means on recency, frequency and spend.

k-means scans its input dozens of times, so customers are first aggregated into a fine grid over
their scaled features, and the initial centroids are fitted to the grid cells, weighted by customer
count. k-means then continues on the individual customers until the assignments converge.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tallymill.storage import checkpoint_dataframe

Point = Sequence[float]

_SCALED_FEATURES = ("scaled_recency", "scaled_frequency", "scaled_spend")
# These only affect centroid initialisation. The first two are in standard deviations.
_CELL_WIDTH = 0.05
_TOLERANCE = 0.01
_GRID_ITERATIONS = 100
# The fit has converged once at most this fraction of customers are closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.01


def segment_customers(customers: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add a `segment` from 0 to `k - 1`, based on `recency_days`, `order_rows` and `spend`.

    Segments are numbered in ascending order of spend. No segment is empty if at least `k`
    customers have distinct features.
    """
    features = [
        col("recency_days"),
        log("order_rows"),
        log1p(greatest("spend", lit(0.0))),
    ]
    points = _standardise_features(checkpoint_dataframe(customers), features)
    centroids = _refine_centroids(points, _starting_centres(points, k, seed), k)
    centroids_by_spend = sorted(centroids, key=lambda centroid: centroid[-1])
    return _assign_clusters(points, centroids_by_spend).select(
        *customers.columns, "segment"
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the features scaled to mean 0 and variance 1. A constant feature becomes 0."""
    moments = [
        struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features
    ]
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*moments).first(), strict=True
        )
    ]
    return df.withColumns(dict(zip(_SCALED_FEATURES, scaled, strict=True)))


def _starting_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    cells = points.groupBy(
        *[floor(col(feature) / _CELL_WIDTH) for feature in _SCALED_FEATURES]
    ).agg(
        array_to_vector(array(*[avg(feature) for feature in _SCALED_FEATURES])).alias(
            "features"
        ),
        count("*").alias("weight"),
    )
    cells = checkpoint_dataframe(cells.select("features", "weight"))
    if cells.isEmpty():
        return [[0.0] * len(_SCALED_FEATURES)]
    # The block solver fails if there are fewer than k distinct points.
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=_GRID_ITERATIONS,
        tol=_TOLERANCE,
        weightCol="weight",
        solver="row",
    )
    return [centroid.tolist() for centroid in kmeans.fit(cells).clusterCenters()]


def _refine_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[Point]:
    """Run Lloyd's algorithm to convergence. Each iteration reduces the cost, so the loop terminates."""
    while True:
        centroids = _reseed_empty_clusters(points, centroids, k)
        assigned = _assign_clusters(points, centroids).withColumnRenamed(
            "segment", "own"
        )
        mean_rows = (
            assigned.groupBy("own")
            .agg(array(*[avg(feature) for feature in _SCALED_FEATURES]))
            .collect()
        )
        means = [mean for _, mean in sorted(mean_rows)] or centroids
        is_reassigned = (col("distance") < col("distances")[col("own")]).cast("int")
        if (
            _assign_clusters(assigned, means)
            .agg(zeroifnull(avg(is_reassigned)))
            .first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters, which duplicates can cause, with the points farthest from their centroids."""
    while True:
        used_segments, max_distance, farthest_point = (
            _assign_clusters(points, centroids)
            .agg(
                collect_set("segment"),
                F.max("distance"),
                max_by(array(*_SCALED_FEATURES), "distance"),
            )
            .first()
        )
        centroids = [
            centroids[segment] for segment in sorted(used_segments)
        ] or centroids
        if len(centroids) == k or not max_distance:
            return centroids
        centroids.append(farthest_point)


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest centroid as `segment`, and the squared `distance` to it."""
    squared_distances = []
    for centroid in centroids:
        deltas = [
            col(feature) - value
            for feature, value in zip(_SCALED_FEATURES, centroid, strict=True)
        ]
        squared_distances.append(sum(delta * delta for delta in deltas))
    min_distance = array_min("distances")
    return points.withColumn("distances", array(*squared_distances)).withColumns(
        {
            "segment": (array_position("distances", min_distance) - 1).cast("int"),
            "distance": min_distance,
        }
    )
