"""Pipeline that runs the transaction, club and case jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallymill.jobs.cases import read_case_export, run_case_analysis
from tallymill.jobs.clubs import load_clubs
from tallymill.jobs.transactions import run_transactions
from tallymill.storage import join_path


def run_combined(
    transaction_lines: DataFrame,
    clubs_df: DataFrame,
    cases_csv: str,
    output_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Run the three jobs sequentially and return row counts for each job's input and main output table.

    A failure in any job aborts the run. Each job overwrites its own subdirectory, so a rerun
    produces the same output as an uninterrupted run.
    """
    transaction_tables = run_transactions(
        transaction_lines, join_path(output_dir, "transactions")
    )
    club_tables = load_clubs(clubs_df, join_path(output_dir, "clubs"))
    spark = clubs_df.sparkSession
    case_tables = run_case_analysis(
        spark, cases_csv, join_path(output_dir, "cases"), multiline=multiline
    )
    job_datasets = {
        "transactions_job": (transaction_lines, transaction_tables["typed"]),
        "clubs_nested_load": (clubs_df, club_tables["clubs"]),
        "case_analysis_job": (
            read_case_export(spark, cases_csv, multiline),
            case_tables["place_totals"],
        ),
    }
    job_summaries = [
        input_df.agg(count("*").alias("rows_read")).select(
            lit(job_name).alias("job"),
            lit(step_no).alias("step_no"),
            "rows_read",
            output_df.agg(count("*")).scalar().alias("rows_stored"),
        )
        for step_no, (job_name, (input_df, output_df)) in enumerate(
            job_datasets.items(), start=1
        )
    ]
    return reduce(DataFrame.union, job_summaries)
