"""Queries over the `case_reports` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.quality import find_spelling_variants
from tallymill.plans.cases import geography, reports
from tallymill.sources.tables import load_table

_FOCUS = reports.STANDARD_FOCUS


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clean_cases(load_table(spark, data_dir, "case_reports"))


def cases_source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case report's place, infection source and confirmed count."""
    return reports.source_view(_load_cases(spark, data_dir))


def cases_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all case reports without the ID and coordinate columns."""
    return reports.trimmed(_load_cases(spark, data_dir))


def cases_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and maximum confirmed count per province and city, by ascending total."""
    return reports.place_totals(_load_cases(spark, data_dir))


def cases_top_places(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the places with the `k` highest totals, including ties."""
    return reports.get_top_totals(
        reports.sum_confirmed_by(_load_cases(spark, data_dir), reports.PLACE), k
    )


def cases_top_provinces(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the provinces with the `k` highest totals, including ties."""
    return reports.get_top_totals(
        reports.sum_confirmed_by(_load_cases(spark, data_dir), ["province"]), k
    )


def cases_focus_cities(
    spark: SparkSession,
    data_dir: str,
    province: str = _FOCUS.province,
    above: int = _FOCUS.above,
) -> DataFrame:
    """Return the cities in `province` with more than `above` cases in total."""
    totals = reports.sum_confirmed_by(_load_cases(spark, data_dir), reports.PLACE)
    return reports.focus_places(totals, reports.FocusCriteria(province, above))


def cases_focus_rows(
    spark: SparkSession,
    data_dir: str,
    province: str = _FOCUS.province,
    above: int = _FOCUS.above,
) -> DataFrame:
    """Return the individual reports in `province` with more than `above` cases."""
    return reports.filter_focus_reports(
        _load_cases(spark, data_dir), reports.FocusCriteria(province, above)
    )


def cases_top_sources(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return each province's top infection sources and their share of its cases."""
    return reports.get_top_sources(_load_cases(spark, data_dir), k)


def cases_province_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's group outbreak cases and the count and centroid of its geolocated reports."""
    return geography.profile_provinces(_load_cases(spark, data_dir))


def cases_unreadable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the non-integer counts excluded from totals, by province and raw value."""
    return reports.summarise_malformed_counts(
        load_table(spark, data_dir, "case_reports")
    )


def cases_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provinces, cities and sources whose totals are split by casing or whitespace differences."""
    return find_spelling_variants(
        _load_cases(spark, data_dir), [*reports.PLACE, "infection_source"]
    )


def case_hotspots(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 64
) -> DataFrame:
    """Return contiguous clusters of case locations and their totals, ignoring city and province borders."""
    return geography.find_hotspots(_load_cases(spark, data_dir), cells_per_degree)
