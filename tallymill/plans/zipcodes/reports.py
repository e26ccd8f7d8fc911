"""Parsing, validation and aggregation of postal code CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lpad,
    min_by,
    nullif,
    size,
    struct,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallymill.functions.cells import SAFE_CAST_PATTERNS, parse_cell
from tallymill.functions.text import csv_cell_count, parse_csv_line, is_blank
from tallymill.operators.columns import prevent_filter_pushdown, parse_columns
from tallymill.sources.schemas import ZIPCODES


def _with_cells(lines: DataFrame, schema: StructType) -> DataFrame:
    data_lines = lines.filter((col("line_no") != 1) & ~is_blank(col("line")))
    return data_lines.withColumn("cells", parse_csv_line(col("line"), schema.names))


def parse_records(lines: DataFrame, schema: StructType = ZIPCODES) -> DataFrame:
    """Parse each data line into a typed row. Empty, missing or invalid cells become null."""
    return parse_columns(
        _with_cells(lines, schema).select("cells.*"), schema, padded=False
    )


def find_malformed_lines(lines: DataFrame, schema: StructType = ZIPCODES) -> DataFrame:
    """Return data lines with the wrong cell count or values that cannot be cast to their type."""
    cast_failures = []
    for field in schema:
        if field.dataType != StringType():
            cell = col("cells")[field.name]
            parsed = parse_cell(cell, field.dataType.simpleString(), padded=False)
            cast_failures.append(when(cell.isNotNull() & parsed.isNull(), field.name))
    candidate_lines = lines.filter(
        ~col("line").rlike(_build_valid_line_pattern(schema))
    )
    validated = _with_cells(candidate_lines, schema).select(
        *lines.columns,
        csv_cell_count(col("line")).alias("cell_count"),
        array(*cast_failures).alias("bad_columns"),
    )
    validated = prevent_filter_pushdown(validated, "cell_count", "bad_columns")
    validated = validated.withColumn("bad_columns", array_compact("bad_columns"))
    return validated.filter(
        (col("cell_count") != len(schema)) | (size("bad_columns") > 0)
    )


def _build_valid_line_pattern(schema: StructType) -> str:
    """Build a fast-path regex that matches typical valid lines so they can skip CSV parsing."""
    string_pattern = r'(?:"[^"]*+")++|[^",]++'
    patterns = [
        SAFE_CAST_PATTERNS.get(field.dataType.simpleString(), string_pattern)
        for field in schema
    ]
    return r"\A" + ",".join(f"(?:{pattern})?+" for pattern in patterns) + r"\z"


def summarize_by_state(records: DataFrame) -> DataFrame:
    """Aggregate records, distinct codes, decommissioned records, population and wages by state."""
    return records.groupBy("state").agg(
        count("*").alias("records"),
        count_distinct("zipcode").alias("zipcodes"),
        count_if("decommisioned").alias("retired_records"),
        F.sum("estimated_population").alias("population"),
        F.sum("total_wages").alias("wages"),
    )


def build_zipcode_directory(lines: DataFrame) -> DataFrame:
    """Return each postal code's most frequent state and city, with the centroid of those records.

    Codes of one to five digits are zero-padded to five-digit strings; records with any other code
    are dropped. Names are trimmed and states are uppercased. Ties are broken by state, then city,
    with nulls first. `places` is the number of distinct (state, city) pairs for the code.
    """
    zipcode = trim("cells.zipcode")
    cells = col("cells")
    records = _with_cells(lines, ZIPCODES).select(
        when(zipcode.rlike(r"\A\d{1,5}\z"), lpad(zipcode, 5, "0")).alias("zipcode"),
        nullif(upper(trim(cells["state"])), lit("")).alias("state"),
        nullif(trim(cells["city"]), lit("")).alias("city"),
        *[
            parse_cell(cells[axis], "double", padded=False).alias(axis)
            for axis in ("lat", "long")
        ],
    )
    has_coordinates = col("lat").isNotNull() & col("long").isNotNull()
    place_stats = records.groupBy("zipcode", "state", "city").agg(
        count("zipcode").alias("records"),
        avg(when(has_coordinates, col("lat"))).alias("lat"),
        avg(when(has_coordinates, col("long"))).alias("long"),
    )
    most_frequent_first = struct(-col("records"), "state", "city")
    by_zipcode = place_stats.filter(col("records") > 0).groupBy("zipcode")
    return by_zipcode.agg(
        min_by(struct("state", "city", "lat", "long"), most_frequent_first).alias(
            "usual"
        ),
        F.sum("records").alias("records"),
        count("*").alias("places"),
    ).select("zipcode", "usual.*", "records", "places")
