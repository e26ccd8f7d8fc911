"""Geospatial aggregations of case reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, when, zeroifnull

from tallymill.operators.columns import prevent_filter_pushdown, parse_columns
from tallymill.operators.grid import label_regions


def _with_coordinates(cases: DataFrame) -> DataFrame:
    parsed = parse_columns(cases, {"latitude": "double", "longitude": "double"})
    return prevent_filter_pushdown(parsed, "latitude", "longitude")


def profile_provinces(cases: DataFrame) -> DataFrame:
    """Return each province's total cases, group outbreak cases and centroid of geolocated reports."""
    latitude = col("latitude")
    longitude = col("longitude")
    confirmed = col("confirmed")
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    by_province = _with_coordinates(cases).groupBy("province")
    return by_province.agg(
        count("*").alias("reports"),
        zeroifnull(F.sum(confirmed)).alias("total_confirmed"),
        zeroifnull(F.sum(when(col("is_group"), confirmed))).alias("group_confirmed"),
        count_if(has_coordinates).alias("located_reports"),
        avg(when(has_coordinates, latitude)).alias("mean_latitude"),
        avg(when(has_coordinates, longitude)).alias("mean_longitude"),
    )


def find_hotspots(cases: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Cluster adjacent grid cells that contain reports into hotspots, and aggregate each hotspot.

    A hotspot is identified by its southernmost cell, using the westernmost to break ties. The grid
    does not wrap around at the antimeridian.
    """
    south = -90 * cells_per_degree
    west = -180 * cells_per_degree
    latitude = col("latitude")
    longitude = col("longitude")
    cells = (
        _with_coordinates(cases)
        .filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .groupBy(
            (floor(latitude * cells_per_degree) - south).alias("row"),
            (floor(longitude * cells_per_degree) - west).alias("column"),
        )
        .agg(count("*").alias("reports"), F.sum("confirmed").alias("confirmed"))
    )
    by_region = label_regions(cells, extent=360 * cells_per_degree + 1).groupBy(
        (col("region_row") + south).alias("cell_lat"),
        (col("region_column") + west).alias("cell_lon"),
    )
    return by_region.agg(
        count("*").alias("cells"),
        F.sum("reports").alias("reports"),
        F.sum("confirmed").alias("total_confirmed"),
    )
