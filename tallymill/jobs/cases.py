"""Infection case analysis job that reads a CSV export and writes five reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.jobs.publishing import Tables, publish
from tallymill.operators.columns import parse_columns
from tallymill.operators.joins import combine_metrics
from tallymill.operators.profiling import infer_column_types
from tallymill.operators.quality import require_parseable
from tallymill.plans.cases import reports
from tallymill.sources.files import read_csv

# Skip type inference: names must stay strings even if they look numeric; counts are parsed per row later.
_TEXT_COLUMNS = ("province", "city", "infection_case", "confirmed")


def read_case_export(
    spark: SparkSession, csv_path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV export with a header, keeping all columns as strings."""
    return read_csv(spark, csv_path, header=True, multiLine=multiline)


def run_case_analysis(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    focus: reports.FocusCriteria = reports.STANDARD_FOCUS,
    multiline: bool = False,
    strict: bool = False,
    on_checked: Callable[[int], None] | None = None,
) -> Tables:
    """Write `trimmed`, `source_view`, `place_totals`, `top_places` and `focus_places`.

    `csv_path` points to CSV files with a header. Set `multiline` if fields may contain line breaks.
    Each report is built from the smallest published table with the required data, not from the CSV.
    With `strict`, a malformed count fails the job before anything is written. That validation calls
    `on_checked` with the input row count, whether it passes or fails.
    """
    raw_df = read_case_export(spark, csv_path, multiline)
    if strict:
        error_columns = [*reports.PLACE, "confirmed"]
        require_parseable(
            raw_df, reports.has_malformed_count(), error_columns, on_checked
        )
    trimmed_df = reports.trimmed(raw_df).withColumnRenamed("group", "is_group")
    typed_df = parse_columns(
        trimmed_df, infer_column_types(trimmed_df.drop(*_TEXT_COLUMNS)), padded=False
    )
    tables = publish({"trimmed": reports.clean_cases(typed_df)}, output_dir)
    cases_df = tables["trimmed"]
    tables |= publish(
        {
            "source_view": reports.source_view(cases_df),
            "place_totals": reports.place_totals(cases_df),
        },
        output_dir,
    )
    totals_df = tables["place_totals"].select(*reports.PLACE, "total_confirmed")
    tables |= publish(
        {
            "top_places": reports.get_top_totals(
                totals_df.dropna(subset="total_confirmed")
            ),
            "focus_places": reports.focus_places(totals_df, focus),
        },
        output_dir,
    )
    return tables


def build_place_overview(tables: Tables) -> DataFrame:
    """Return each place's published totals with its focus flag and, for top places, its rank."""
    ranks_df = tables["top_places"].select(*reports.PLACE, "case_rank")
    focus_df = tables["focus_places"].select(
        *reports.PLACE, lit(True).alias("in_focus")
    )
    overview_df = combine_metrics(
        [tables["place_totals"], ranks_df, focus_df], reports.PLACE
    )
    return overview_df.fillna({"in_focus": False})
