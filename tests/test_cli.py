"""End-to-end tests for CLI arguments, printed output and written data. Invalid input is synthetic."""

import datetime as dt
import json
import re
import subprocess
import sys
from pathlib import Path

import pytest

from tallymill.catalog import get_default_parameters, discover_queries, parse_parameters
from tallymill.cli import main
from tallymill.jobs import sql as job_sql
from tallymill.jobs.order_updates import DailyTrend, OrderTable
from tallymill.operators.quality import MalformedInputError
from tallymill.plans.cases.sql import CASES_TOP_PROVINCES
from tallymill.sources.files import read_files, write_files
from tallymill.sources.journal import open_table
from tallymill.sources.schemas import PEOPLE, RAW_ORDERS, ZIPCODES, SchemaMismatch
from tallymill.streaming.sql import STREAM_CASE_TOTALS
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

ORDERS_CSV = f"""\
{",".join(RAW_ORDERS.names)}
1,c1,Ina,Toys,Kite,12.5,2024-05-01 09:00:00,2024-05-03 09:00:00,2024-05-06 09:00:00
2,c2,Ina,Toys,Ball,3,2024-05-02 09:00:00,soon,
"""
CASES_CSV = """\
 case_id,province,city,group,infection_case,confirmed,latitude,longitude
1,Coast,Port,TRUE,market,4,-,-
2,Coast,Cape,FALSE,travel,3,-,-
"""


@pytest.fixture
def run(spark):
    """Run a CLI command in the test Spark session."""
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def result_of(spark, run, tmp_path_factory):
    """Run a CLI command and read its output back as a DataFrame."""

    def run_and_read(*args):
        output_dir = tmp_path_factory.mktemp("result")
        run(*args, "--output", output_dir, "--mode", "overwrite")
        return read_files(spark, output_dir)

    return run_and_read


@pytest.fixture
def file_with(tmp_path):
    """Write a text file and return its path."""

    def write_file(text: str, name: str = "input.txt") -> Path:
        (tmp_path / name).write_text(text)
        return tmp_path / name

    return write_file


def test_list_prints_report_descriptions(capsys):
    main(["list"])
    assert (
        "orders_top_amounts: The twenty largest orders."
        in capsys.readouterr().out.splitlines()
    )


def test_docs_match_report_catalog():
    docs_path = Path(__file__).parents[1] / "docs" / "reports.md"
    assert re.findall(r"^- \*\*`(\w+)`", docs_path.read_text(), re.MULTILINE) == list(
        discover_queries()
    )


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "anywhere"])
    assert "no_such_report" in capsys.readouterr().err


def test_report_prints_or_writes_output(run, result_of, awkward_dir, capsys):
    run("report", "cases_source_view", awkward_dir, "--rows", 2)
    stdout = capsys.readouterr().out
    assert "confirmed: integer" in stdout and "only showing top 2 rows" in stdout
    output_df = result_of("report", "cases_top_provinces", awkward_dir)
    assert_matches_sql(output_df, CASES_TOP_PROVINCES, awkward_dir)


def test_report_applies_and_validates_parameters(result_of, awkward_dir):
    assert (
        result_of("report", "orders_top_amounts", awkward_dir, "--set", "k=3").count()
        == 3
    )
    overdue_args = ["report", "open_orders_overdue", awkward_dir, "--set"]
    assert result_of(*overdue_args, "report_date=2020-01-01").isEmpty()
    for invalid_param in ("report_date=soon", "day=2020-01-01", "report_date"):
        with pytest.raises(ValueError, match=invalid_param):
            result_of(*overdue_args, invalid_param)


def test_default_parameters_round_trip_through_strings():
    for query in discover_queries().values():
        for name, default in get_default_parameters(query).items():
            serialized = {tuple: ",".join, bool: json.dumps}.get(type(default), str)(
                default
            )
            assert parse_parameters(query, [f"{name}={serialized}"]) == {name: default}


def test_describes_and_queries_csv_with_unknown_schema(result_of, file_with):
    staff_path = file_with("name,salary\nIna,900\nOle,4000\n,12000\n")
    expected_fields = [("name", 1, "string", 3, 1), ("salary", 2, "int", 3, 0)]
    assert_same_rows(
        result_of("describe", staff_path, "--format", "csv"), expected_fields
    )
    assert (True, 1, "salary", "int") in collect_rows(
        result_of("describe-csv", staff_path)
    )
    result_df = result_of(
        "sql",
        staff_path,
        "staff",
        "SELECT max(salary) AS most FROM staff",
        "--format",
        "csv",
    )
    assert collect_rows(result_df) == [(12000,)]


def test_counts_words(result_of, file_with):
    assert_same_rows(
        result_of("word-count", file_with("to be\nto")), [("to", 2), ("be", 1)]
    )


def test_ingests_and_analyses_orders_from_csv(spark, run, file_with, tmp_path):
    input_path = file_with(ORDERS_CSV)
    output_dir = tmp_path / "out"
    run("ingest-orders", input_path, output_dir, "--format", "csv")
    rejected_df = read_files(spark, output_dir / "rejected").select(
        "ship_ts", "reject_reason"
    )
    assert collect_rows(rejected_df) == [("soon", "ship_ts")]

    run(
        "order-analysis",
        input_path,
        output_dir,
        "--format=csv",
        "--ship-days=1",
        "--run-at=2024-06-01T08:00",
    )
    assert collect_rows(
        read_files(spark, output_dir / "orders_sla_breaches").select("order_id")
    ) == [(1,)]
    audit_df = read_files(spark, output_dir / "run_audit_row").select(
        "run_ts", "input_rows"
    )
    assert collect_rows(audit_df) == [(dt.datetime(2024, 6, 1, 8), 2)]


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("rep_name,department", "department,rep_name", "header"),
        ("12.5", "twelve", "MALFORMED"),
    ],
)
def test_ingest_fails_on_malformed_csv(
    run, file_with, tmp_path, right, wrong, complaint
):
    input_path = file_with(ORDERS_CSV.replace(right, wrong))
    with pytest.raises(Exception, match=complaint):
        run("ingest-orders", input_path, tmp_path / "out", "--format", "csv")


def test_rejects_input_with_mismatched_schema(run, awkward_dir, tmp_path):
    with pytest.raises(SchemaMismatch):
        run("load-clubs", f"{awkward_dir}/people.parquet", tmp_path)


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("merge-orders", job_sql.ORDERS_UPSERT),
        ("refresh-trend", job_sql.DAILY_TREND_REFRESH),
    ],
    ids=["merge-orders", "refresh-trend"],
)
def test_applying_updates_is_idempotent(
    result_of, awkward_dir, tmp_path, command, statement
):
    input_paths = [
        f"{awkward_dir}/raw_orders.parquet",
        f"{awkward_dir}/order_updates.parquet",
    ]
    for _ in range(2):
        assert_matches_sql(
            result_of(command, *input_paths, tmp_path), statement, awkward_dir
        )


def test_incremental_runs_match_full_load(spark, run, awkward_dir, tmp_path):
    updates_df = read_files(spark, f"{awkward_dir}/order_updates.parquet")
    output_dir = tmp_path / "out"
    for batch_name, condition in [
        ("first", "day(batch_date) <= 2"),
        ("second", "day(batch_date) >= 2"),
    ]:
        write_files(updates_df.filter(condition), tmp_path / batch_name)
        run(
            "update-orders",
            f"{awkward_dir}/raw_orders.parquet",
            tmp_path / batch_name,
            output_dir,
        )
    for table, expected_sql in [
        (open_table(spark, output_dir / "update_history"), "FROM order_updates"),
        (OrderTable(spark, output_dir / "current_orders"), job_sql.ORDERS_UPSERT),
        (DailyTrend(spark, output_dir / "daily_trend"), job_sql.DAILY_TREND_REFRESH),
    ]:
        assert_matches_sql(table.read(), expected_sql, awkward_dir)


def test_appends_updates_to_history_table(spark, run, awkward_dir, tmp_path):
    run("append-updates", f"{awkward_dir}/order_updates.parquet", tmp_path)
    assert_matches_sql(
        open_table(spark, tmp_path).read(), "FROM order_updates", awkward_dir
    )


def test_case_analysis_filters_by_province_and_threshold(
    spark, run, file_with, tmp_path
):
    run(
        "case-analysis",
        file_with(CASES_CSV),
        tmp_path / "out",
        "--province",
        "Coast",
        "--above",
        3,
    )
    assert collect_rows(read_files(spark, tmp_path / "out/focus_places")) == [
        ("Coast", "Port", 4)
    ]


def test_combined_run_matches_individual_jobs(spark, run, file_with, tmp_path):
    feed_path = file_with("1,2,3,Radio,Electronics,9.5,2\ncut,off\n", "feed.txt")
    clubs_path = file_with(
        json.dumps({"clubs_name": "Rovers", "players_famous": ["Ina"]}), "clubs.json"
    )
    run("transactions", feed_path, tmp_path / "single/transactions")
    run("load-clubs", clubs_path, tmp_path / "single/clubs", "--format", "json")
    run(
        "combined",
        feed_path,
        clubs_path,
        file_with(CASES_CSV),
        tmp_path / "all",
        "--format",
        "json",
    )
    for table in ("transactions/typed", "transactions/rejected", "clubs/clubs"):
        [row] = collect_rows(read_files(spark, tmp_path / "single" / table))
        assert collect_rows(read_files(spark, tmp_path / "all" / table)) == [row]


def test_sql_reads_back_both_csv_exports(run, result_of, file_with, tmp_path):
    person_json = json.dumps({"id": "007", "firstname": 'a|"b"\nc', "salary": 5})
    run(
        "export-people",
        file_with(person_json, "people.json"),
        tmp_path / "people",
        "--format",
        "json",
    )
    csv_args = ["--format", "csv", "--delimiter", "|", "--multiline", "--as-text"]
    result_df = result_of(
        "sql",
        tmp_path / "people",
        "staff",
        "SELECT id, firstname FROM staff",
        *csv_args,
    )
    assert collect_rows(result_df) == [("007", 'a|"b"\nc')]

    run(
        "export-zipcodes",
        file_with(f"{','.join(ZIPCODES.names)}\n1,731\n2,12"),
        tmp_path,
    )
    query = "SELECT sum(_c1), count(_c19) FROM codes"
    csv_args = ["--format", "csv", "--no-header"]
    assert collect_rows(
        result_of("sql", tmp_path / "zipcodes", "codes", query, *csv_args)
    ) == [(743, 0)]
    assert result_of("describe", tmp_path / "zipcodes", *csv_args).count() == len(
        ZIPCODES
    )


def test_strict_mode_rejects_malformed_orders_and_cases(run, file_with, tmp_path):
    with pytest.raises(MalformedInputError, match="soon"):
        run(
            "order-analysis",
            file_with(ORDERS_CSV),
            tmp_path / "out",
            "--format",
            "csv",
            "--strict",
        )
    with pytest.raises(MalformedInputError, match="few"):
        run(
            "case-analysis",
            file_with(CASES_CSV.replace(",4,", ",few,")),
            tmp_path / "out",
            "--strict",
        )


def test_validates_and_exports_zipcodes(spark, run, result_of, file_with, tmp_path):
    zipcodes_path = file_with(
        "\n".join([",".join(ZIPCODES.names), "1,00731" + "," * 18, "2,none"])
    )
    violations_df = result_of("check-zipcodes", zipcodes_path).select(
        "line_no", "cell_count", "bad_columns"
    )
    assert collect_rows(violations_df) == [(3, 2, ["zipcode"])]
    run("export-zipcodes", zipcodes_path, tmp_path / "out")
    exported_df = read_files(spark, tmp_path / "out/zipcodes", "csv", ZIPCODES)
    assert_same_rows(
        exported_df.select("record_number", "zipcode"), [(1, 731), (2, None)]
    )


def test_converts_and_exports_people(spark, run, file_with, tmp_path):
    people_path = file_with(json.dumps({"id": "007", "firstname": "a;b", "salary": 5}))
    run("convert-people", people_path, tmp_path / "copies", "--format", "json")
    run(
        "export-people",
        tmp_path / "copies/orc",
        tmp_path / "text",
        "--format=orc",
        "--separator=;",
    )
    [export_path] = (tmp_path / "text").glob("*.csv")
    assert export_path.read_text().splitlines() == [
        ";".join(PEOPLE.names),
        '007;"a;b";;;;;5',
    ]


def test_stream_processes_available_records_and_terminates(
    run, result_of, awkward_dir, tmp_path
):
    run("stream", "case-totals", f"{awkward_dir}/case_*.parquet", tmp_path)
    assert_matches_sql(
        result_of("stream-result", tmp_path), STREAM_CASE_TOTALS, awkward_dir
    )


def test_text_stream_resumes_with_new_files(run, result_of, file_with, tmp_path):
    for name, text in [
        ("1.txt", "1,2,3,Pan,Kitchen,3,1\ncut"),
        ("2.txt", "01,2,3,Pan,Kitchen,3.0,1"),
    ]:
        file_with(text, name)
        run(
            "stream",
            "transactions",
            tmp_path / "*.txt",
            tmp_path / "out",
            "--format",
            "text",
        )
    typed_df, rejected_df = (
        result_of("stream-result", tmp_path / "out" / table)
        for table in ("typed", "rejected")
    )
    assert collect_rows(typed_df) == [(1, 2, 3, "Pan", "Kitchen", 3.0, 1)]
    assert collect_rows(rejected_df.select("line", "reason")) == [
        ("cut", "too_few_fields")
    ]


def test_record_stream_rejects_text_format(run, tmp_path):
    with pytest.raises(ValueError, match="plain text"):
        run("stream", "sla-alerts", tmp_path, tmp_path, "--format", "text")


def test_new_session_applies_defaults_unless_overridden():
    script = """
from tallymill.session import DEFAULTS, start_session
chosen = {"spark.sql.session.timeZone": "Asia/Tokyo"}
spark = start_session({"spark.master": "local[1]", "spark.ui.enabled": "false"} | chosen)
assert {key: spark.conf.get(key) for key in DEFAULTS} == DEFAULTS | chosen
"""
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=120
    )
