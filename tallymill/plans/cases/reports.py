"""Views and aggregations of the case reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tallymill.functions.cells import parse_cell
from tallymill.operators.columns import drop_columns, parse_columns
from tallymill.operators.joins import null_safe_join
from tallymill.operators.ranking import top_k_by_dense_rank
from tallymill.storage import checkpoint_dataframe

PLACE = ("province", "city")
TRIMMED_AWAY = ("case_id", "latitude", "longitude")


@dataclass(frozen=True)
class FocusCriteria:
    """Filter criteria: a province and an exclusive lower bound on the case count."""

    province: str = "Daegu"
    above: int = 10

    def holds(self, count: str) -> Column:
        """Return a predicate for rows in the province whose `count` column exceeds the threshold."""
        return (col("province") == self.province) & (col(count) > self.above)


STANDARD_FOCUS = FocusCriteria()


def clean_cases(raw_cases: DataFrame) -> DataFrame:
    """Rename `infection_case` to `infection_source` and parse `confirmed` as an integer (null if invalid)."""
    renamed = raw_cases.withColumnRenamed("infection_case", "infection_source")
    return parse_columns(renamed, {"confirmed": "int"})


def has_malformed_count() -> Column:
    """Return a predicate for raw reports whose count is neither null, empty nor a 32-bit integer."""
    raw_count = coalesce("confirmed", lit(""))
    return (raw_count != "") & parse_cell(raw_count, "int").isNull()


def summarise_malformed_counts(raw_cases: DataFrame) -> DataFrame:
    """Count the reports whose `confirmed` value `clean_cases` cannot parse, by province and raw value."""
    raw_count = col("confirmed")
    malformed = raw_cases.filter(
        raw_count.isNotNull() & parse_cell(raw_count, "int").isNull()
    )
    return malformed.groupBy("province", raw_count.alias("confirmed_text")).agg(
        F.count("*").alias("reports")
    )


def source_view(cases: DataFrame) -> DataFrame:
    """Select each report's place, infection source and confirmed count."""
    return cases.select(*PLACE, "infection_source", "confirmed")


def trimmed(cases: DataFrame) -> DataFrame:
    """Drop the ID and coordinate columns."""
    return drop_columns(cases, TRIMMED_AWAY)


def aggregate_by_place(cases: DataFrame) -> DataFrame:
    """Return the report count and the sum and maximum of `confirmed` per place. `cases` may be a stream."""
    return cases.groupBy(*PLACE).agg(
        F.count("*").alias("reports"),
        F.sum("confirmed").alias("total_confirmed"),
        F.max("confirmed").alias("max_from_one_confirmed_case"),
    )


def place_totals(cases: DataFrame) -> DataFrame:
    """Return the total and maximum confirmed count per place, sorted by ascending total."""
    # Place is only a tie-breaker, so that equal totals don't all land in one partition.
    return aggregate_by_place(cases).drop("reports").orderBy("total_confirmed", *PLACE)


def sum_confirmed_by(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `total_confirmed` per group, which is null if the group has no valid counts."""
    return cases.groupBy(*group_cols).agg(F.sum("confirmed").alias("total_confirmed"))


def get_top_totals(totals: DataFrame, k: int = 2) -> DataFrame:
    """Return the rows with the `k` highest totals, including ties, with their `case_rank`."""
    return top_k_by_dense_rank(totals, [], "total_confirmed", k, "case_rank")


def focus_places(
    totals: DataFrame, criteria: FocusCriteria = STANDARD_FOCUS
) -> DataFrame:
    """Return the places in the focus province whose total exceeds the threshold."""
    return totals.filter(criteria.holds("total_confirmed"))


def filter_focus_reports(
    cases: DataFrame, criteria: FocusCriteria = STANDARD_FOCUS
) -> DataFrame:
    """Return the individual reports that match `criteria`, without the ID and coordinate columns."""
    return trimmed(cases.filter(criteria.holds("confirmed")))


def get_top_sources(cases: DataFrame, k: int = 2) -> DataFrame:
    """Return each province's sources with the `k` highest totals, and their share of its cases."""
    total = col("total_confirmed")
    source_totals = checkpoint_dataframe(
        sum_confirmed_by(cases, ["province", "infection_source"]).filter(
            total.isNotNull()
        )
    )
    province_totals = source_totals.groupBy("province").agg(
        F.sum(total).alias("province_total")
    )
    top_sources = top_k_by_dense_rank(
        source_totals, ["province"], "total_confirmed", k, "source_rank"
    )
    share = try_divide(total, col("province_total")).alias("province_share")
    return null_safe_join(top_sources, province_totals, ["province"]).select(
        *top_sources.columns, share
    )
