"""Test batch job outputs, idempotency and failure recovery. Invalid inputs are synthetic."""

import datetime as dt
from contextlib import nullcontext
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error

from tallymill.jobs import (
    cases,
    clubs,
    combined,
    exports,
    orders,
    transactions,
    zipcodes,
)
from tallymill.jobs.order_updates import (
    DailyTrend,
    OrderTable,
    UpdateHistory,
    apply_update_batches,
)
from tallymill.jobs.sql import DAILY_TREND_REFRESH, ORDERS_UPSERT
from tallymill.operators.quality import MalformedInputError
from tallymill.plans.orders import controls
from tallymill.plans.orders import sql as order_sql
from tallymill.plans.orders.queries import RUN_MOMENT
from tallymill.sources.schemas import (
    CLUBS,
    ORDER_UPDATES,
    RAW_ORDERS,
    ZIPCODES,
    SchemaMismatch,
)
from tallymill.sources.tables import load_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

CASES_CSV = """\
 case_id,province,city,group,infection_case,confirmed,latitude,longitude
1,Daegu,-,TRUE,"gym, ""north""\",8,-,-
2,Daegu,-,FALSE,travel, 3 ,1.5,2.5
3,Daegu,007,FALSE,travel,10,-,-
4,Coast,Port,TRUE,market,11,-,-
5,Coast,Port,TRUE,market,1.5,-,-
6,Hills,,,etc,<5,-,-
7,Hills,Peak,TRUE,etc,2,-,-
"""
TRANSACTION_LINES = [
    ("1,2,3,Radio,Electronics,9.5,2",),
    ("4,5,6,Pan,Kitchen,3,1",),
    ("7,8",),
]


@pytest.fixture(scope="module")
def raw_orders(spark, awkward_dir):
    return load_table(spark, awkward_dir, "raw_orders")


@pytest.fixture(scope="module")
def updates(spark, awkward_dir):
    return load_table(spark, awkward_dir, "order_updates")


@pytest.fixture
def cases_csv(tmp_path):
    (tmp_path / "cases.csv").write_text(CASES_CSV)
    return tmp_path / "cases.csv"


def inject_task_failure(df, column="product"):
    """Simulate an interrupted run by failing tasks that read a null in `column`."""
    return df.withColumn(column, coalesce(column, raise_error(lit("stopped"))))


def expect_injected_failure():
    return pytest.raises(Exception, match="stopped")


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def update(update_id: int, order_id: int, amount: float, day: int = 1) -> dict:
    return {
        "update_id": update_id,
        "order_id": order_id,
        "amount": amount,
        "order_ts": "2024-05-01 00:00:00",
        "changed_at": dt.datetime(2025, 1, 1, update_id),
        "batch_date": dt.date(2025, 1, day),
    }


@pytest.fixture
def deliver(frame, tmp_path):
    """Provide a daily job runner that returns the update history, order revenue and trend revenue."""

    def run(*rows: dict) -> tuple:
        snapshot_df = frame(RAW_ORDERS, [update(0, 1, 10.0)])
        outputs = apply_update_batches(
            snapshot_df, frame(ORDER_UPDATES, list(rows)), tmp_path
        )
        return (
            outputs["update_history"],
            outputs["current_orders"].agg(F.sum("amount")).first()[0],
            outputs["daily_trend"].agg(F.sum("daily_revenue")).first()[0],
        )

    return run


def test_same_day_batches_are_applied_exactly_once_to_all_tables(deliver, tmp_path):
    deliver(update(1, 1, 30.0))
    history_df, *revenues = deliver(update(1, 1, 30.0), update(2, 2, 500.0))
    assert sorted(collect_rows(history_df.select("update_id"))) == [
        (1,),
        (2,),
    ] and revenues == [530, 530]
    mtimes_before = get_file_mtimes(tmp_path)
    assert deliver(update(2, 2, 500.0))[1:] == (530, 530)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_run_does_not_read_earlier_loads(deliver, tmp_path):
    deliver(update(2, 1, 30.0), update(3, 2, 5.0))
    for part_file in (tmp_path / "update_history").rglob("*.parquet"):
        part_file.write_text("spoilt for the test")
    assert deliver(update(1, 2, 999.0, day=2), update(4, 1, 40.0, day=2))[1:] == (
        45,
        45,
    )


def test_next_daily_run_recovers_from_interrupted_run(deliver, monkeypatch):
    with monkeypatch.context() as patched, expect_injected_failure():
        patched.setattr(DailyTrend, "_moves", Mock(side_effect=RuntimeError("stopped")))
        deliver(update(1, 1, 30.0))
    assert deliver(update(2, 2, 7.0, day=2))[1:] == (37, 37)


def test_strict_order_analysis_fails_on_invalid_timestamp_before_writing(
    frame, tmp_path
):
    valid_row = {"order_id": 1, "order_ts": "2024-01-01 10:00:00"}
    orders.run_order_analysis(frame(RAW_ORDERS, [valid_row, {}]), tmp_path, strict=True)
    mtimes_before = get_file_mtimes(tmp_path)
    invalid_rows = [{**valid_row, "ship_ts": ""}, {"order_ts": "2024-02-30 00:00:00"}]
    with pytest.raises(MalformedInputError, match='2 rows .*"ship_ts":""'):
        orders.run_order_analysis(
            frame(RAW_ORDERS, [valid_row, *invalid_rows]), tmp_path, strict=True
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_strict_case_analysis_fails_on_invalid_count_before_writing(
    spark, cases_csv, tmp_path
):
    with pytest.raises(MalformedInputError) as exc_info:
        cases.run_case_analysis(spark, cases_csv, tmp_path / "out", strict=True)
    assert exc_info.value.bad_rows == 2 and not (tmp_path / "out").exists()


@pytest.mark.parametrize(("copies", "bad_rows"), [(0, 0), (2, 0), (2, 3)])
def test_strict_order_analysis_counts_input_rows_during_validation(
    frame, tmp_path, copies, bad_rows
):
    valid_row = {"order_id": 1, "order_ts": "2024-01-01 10:00:00"}
    rows = [valid_row, {}] * copies + [{"ship_ts": ""}] * bad_rows
    row_counts = []
    with (
        pytest.raises(MalformedInputError, match=f"^{bad_rows} rows")
        if bad_rows
        else nullcontext()
    ):
        orders.run_order_analysis(
            frame(RAW_ORDERS, rows), tmp_path, strict=True, on_checked=row_counts.append
        )
    assert row_counts == [len(rows)]


def test_strict_case_analysis_counts_input_rows_during_validation(
    spark, cases_csv, tmp_path
):
    cases_csv.write_text(CASES_CSV + ",,,,,,,\n" * 2)
    row_counts, output_dir = [], tmp_path / "out"
    with pytest.raises(MalformedInputError, match="^2 rows"):
        cases.run_case_analysis(
            spark, cases_csv, output_dir, strict=True, on_checked=row_counts.append
        )
    assert row_counts == [9]


def test_combined_run_counts_reflect_rows_dropped_by_case_job(
    frame, cases_csv, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cases.reports, "trimmed", lambda df: df.filter("province = 'Coast'")
    )
    inputs = frame("line string", []), frame(CLUBS, []), cases_csv
    assert ("case_analysis_job", 3, 7, 1) in collect_rows(
        combined.run_combined(*inputs, tmp_path / "out")
    )


def test_order_analysis_writes_all_reports_after_interrupted_rerun(
    spark, raw_orders, awkward_dir, tmp_path
):
    orders.run_order_analysis(raw_orders.filter("amount > 10"), tmp_path, RUN_MOMENT)
    with expect_injected_failure():
        orders.run_order_analysis(inject_task_failure(raw_orders), tmp_path, RUN_MOMENT)
    assert spark.read.parquet(str(tmp_path / "run_audit_row")).isEmpty()

    outputs = orders.run_order_analysis(raw_orders, tmp_path, RUN_MOMENT)
    assert sorted(outputs) == sorted(directory.name for directory in tmp_path.iterdir())
    for name in outputs.keys() - {"revenue_reconciliation"}:
        report_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(report_df, getattr(order_sql, name.upper()), awkward_dir)
    commit_times = {
        name: (tmp_path / name / "_SUCCESS").stat().st_mtime_ns for name in outputs
    }
    assert max(commit_times, key=commit_times.get) == "run_audit_row"


def test_audit_row_defaults_to_current_time(raw_orders):
    start_ts = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    [(date, run_ts, formatted_ts, *_, hour, minute, second, _)] = collect_rows(
        controls.build_audit_row(raw_orders)
    )
    assert start_ts <= run_ts <= dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert (
        formatted_ts
        == f"{date} {hour:02}:{minute:02}:{second:02}"
        == f"{run_ts:%Y-%m-%d %H:%M:%S}"
    )


def test_audit_row_converts_other_time_zones_to_utc(raw_orders):
    run_ts = dt.datetime.fromisoformat("2025-01-01 01:00:00+02:00")
    [row] = collect_rows(controls.build_audit_row(raw_orders, run_ts))
    assert row[2:7] == ("2024-12-31 23:00:00", 3, 31, 366, 23)


def test_ingest_preserves_raw_rejected_values_and_overwrites_both_tables(
    frame, raw_orders, tmp_path
):
    orders.ingest_orders(raw_orders, tmp_path)
    valid_row = {"order_id": 1, "order_ts": "2024-01-01 10:00:00"}
    outputs = orders.ingest_orders(
        frame(RAW_ORDERS, [valid_row, {**valid_row, "ship_ts": "soon"}]), tmp_path
    )
    assert collect_rows(outputs["accepted"].select("order_ts")) == [
        (dt.datetime(2024, 1, 1, 10),)
    ]
    assert collect_rows(outputs["rejected"].select("ship_ts", "reject_reason")) == [
        ("soon", "ship_ts")
    ]


def test_order_jobs_reject_schema_mismatch(raw_orders, tmp_path):
    for job in (orders.ingest_orders, orders.run_order_analysis):
        with pytest.raises(SchemaMismatch):
            job(raw_orders.drop("ship_ts"), tmp_path)
    assert not list(tmp_path.iterdir())


def test_merge_is_idempotent_and_handles_out_of_order_updates(
    spark, raw_orders, updates, awkward_dir, tmp_path
):
    table = OrderTable(spark, tmp_path)
    table.create(raw_orders)
    table.merge(updates.filter("day(changed_at) >= 2"))
    table.merge(updates.filter("day(changed_at) <= 2"))
    assert_matches_sql(table.read(), ORDERS_UPSERT, awkward_dir)
    table.merge(updates)
    assert not (tmp_path / "changes" / "step=3").exists()
    assert_matches_sql(table.read(), ORDERS_UPSERT, awkward_dir)


def test_interrupted_merge_preserves_existing_orders(
    spark, raw_orders, updates, awkward_dir, tmp_path
):
    table = OrderTable(spark, tmp_path)
    with pytest.raises(ValueError, match="create"):
        table.merge(updates)
    table.create(raw_orders)
    with expect_injected_failure():
        table.merge(inject_task_failure(updates))
    assert_same_rows(table.read().drop("update_id"), raw_orders)
    table.merge(updates)
    assert_matches_sql(table.read(), ORDERS_UPSERT, awkward_dir)


def test_history_append_is_idempotent_and_recovers_uncommitted_load(
    spark, updates, tmp_path
):
    history = UpdateHistory(spark, tmp_path)
    history.append(updates.filter("day(batch_date) IN (2, 3)"))
    first_load_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    history.append(updates.filter("update_id % 2 = 0"))
    (tmp_path / "step=2" / "_SUCCESS").unlink()

    for _ in range(2):
        history.append(updates)
        assert_same_rows(history.read(), updates)
    load_id_by_day = {
        date.day: load_id for date, load_id, *_ in collect_rows(history.deliveries())
    }
    assert load_id_by_day == {1: 2, 2: 1, 3: 1, 4: 2, 5: 2}
    assert first_load_mtimes == {
        path: path.stat().st_mtime_ns for path in first_load_mtimes
    }
    assert not (tmp_path / "step=3").exists()


def test_trend_refresh_is_idempotent(spark, raw_orders, updates, awkward_dir, tmp_path):
    trend = DailyTrend(spark, tmp_path)
    trend.create(raw_orders)
    assert (
        trend.read()
        .filter("restated_by != 0 OR daily_revenue != revenue_before")
        .isEmpty()
    )
    for _ in range(2):
        trend.refresh(raw_orders, updates)
        assert_matches_sql(trend.read(), DAILY_TREND_REFRESH, awkward_dir)


def test_date_correction_restates_revenue_and_drops_intermediate_date(
    spark, frame, tmp_path
):
    def make_version(day: int) -> dict:
        metadata = {"update_id": day, "changed_at": dt.datetime(2025, 1, day)}
        return {
            "order_id": 1,
            "amount": 5.0,
            "order_ts": f"2024-01-0{day} 00:00:00",
            **metadata,
        }

    snapshot_df = frame(RAW_ORDERS, [make_version(1), make_version(1)])
    trend = DailyTrend(spark, tmp_path)
    trend.create(snapshot_df)
    trend.refresh(snapshot_df, frame(ORDER_UPDATES, [make_version(2)]))
    trend.refresh(snapshot_df, frame(ORDER_UPDATES, [make_version(2), make_version(3)]))
    assert_same_rows(
        trend.read(),
        [
            (dt.date(2024, 1, 1), 10.0, 0.0, -10.0, 0.0),
            (dt.date(2024, 1, 3), 0.0, 5.0, 5.0, 5.0),
        ],
    )


def test_case_analysis_writes_five_reports_and_overwrites_on_rerun(
    spark, cases_csv, tmp_path
):
    for _ in range(2):
        outputs = cases.run_case_analysis(spark, cases_csv, tmp_path / "out")
    assert outputs["trimmed"].schema.simpleString() == (
        "struct<province:string,city:string,is_group:boolean,infection_source:string,confirmed:int>"
    )
    assert ("Daegu", "-", 'gym, "north"', 8) in collect_rows(outputs["source_view"])
    assert outputs["source_view"].count() == outputs["trimmed"].count() == 7
    assert collect_rows(outputs["focus_places"]) == [("Daegu", "-", 11)]
    assert_same_rows(
        cases.build_place_overview(outputs),
        [
            ("Daegu", "-", 11, 8, 1, True),
            ("Coast", "Port", 11, 11, 1, False),
            ("Daegu", "007", 10, 10, 2, False),
            ("Hills", "Peak", 2, 2, None, False),
            ("Hills", None, None, None, None, False),
        ],
    )


def test_case_analysis_does_not_rank_places_with_null_counts(
    spark, cases_csv, tmp_path
):
    lines = CASES_CSV.splitlines()
    cases_csv.write_text("\n".join([lines[0], lines[6], lines[7]]))
    overview_df = cases.build_place_overview(
        cases.run_case_analysis(spark, cases_csv, tmp_path / "out")
    )
    assert_same_rows(
        overview_df.select("city", "case_rank"), [("Peak", 1), (None, None)]
    )


def test_transaction_job_writes_outputs_and_overwrites_on_rerun(frame, tmp_path):
    for _ in range(2):
        outputs = transactions.run_transactions(
            frame("line string", TRANSACTION_LINES), tmp_path
        )
    radio = (1, 2, 3, "Radio", "Electronics", 9.5, 2)
    pan = (4, 5, 6, "Pan", "Kitchen", 3.0, 1)
    assert {name: sorted(collect_rows(df)) for name, df in outputs.items()} == {
        "typed": [radio, pan],
        "rejected": [("7,8", 2, "too_few_fields")],
        "high_quantity": [radio],
        "product_names": [("Pan",), ("Radio",)],
        "electronics": [radio],
        "with_points": [(*radio, 500), (*pan, 500)],
        "price_label": [radio, pan],
    }
    assert outputs["price_label"].columns[5] == "price(in $)"


def test_clubs_schema_mismatch_leaves_existing_table_unchanged(spark, frame, tmp_path):
    clubs_df = frame(CLUBS, [("Harbour", (None, None, None), [], 1)])
    for _ in range(2):
        clubs.load_clubs(clubs_df, tmp_path)
    with pytest.raises(SchemaMismatch):
        clubs.load_clubs(clubs_df.withColumn("trophies_won", lit(3)), tmp_path)
    assert_same_rows(spark.read.parquet(str(tmp_path / "clubs")), clubs_df)


def test_combined_run_aborts_on_job_failure_and_completes_on_rerun(
    frame, cases_csv, tmp_path
):
    lines_df = frame("line string", TRANSACTION_LINES)
    clubs_df = frame(CLUBS, [{}, {}])
    output_dir = tmp_path / "out"
    with pytest.raises(SchemaMismatch):
        combined.run_combined(
            lines_df, clubs_df.drop("clubs_name"), cases_csv, output_dir
        )
    assert [directory.name for directory in output_dir.iterdir()] == ["transactions"]
    assert_same_rows(
        combined.run_combined(lines_df, clubs_df, cases_csv, output_dir),
        [
            ("transactions_job", 1, 3, 2),
            ("clubs_nested_load", 2, 2, 2),
            ("case_analysis_job", 3, 7, 5),
        ],
    )


def test_zipcode_export_omits_header_and_overwrites_previous_export(spark, tmp_path):
    input_path = tmp_path / "in.csv"
    for line in ("1,11111", '2,00731,BOX," A, ""B"" ",,,1.5,,2.5'):
        input_path.write_text(f"{','.join(ZIPCODES.names)}\n{line}\n")
        exported_df = zipcodes.export_zipcodes(spark, input_path, tmp_path)
    assert collect_rows(exported_df) == [
        (2, 731, "BOX", 'A, "B"', None, None, 1.5, *[None] * 13)
    ]
    [part_file] = (tmp_path / "zipcodes").glob("part-*")
    assert part_file.read_text().startswith("2,731,")


def test_convert_formats_registers_views_and_does_not_overwrite_by_default(
    spark, frame, tmp_path
):
    df = frame("name string, pay bigint", [("a ", 1), ("", 2), (None, None)])
    for converted_df in exports.convert_formats(df, tmp_path, "staff").values():
        assert_same_rows(converted_df, df)
    for view in ("staff_parquet", "staff_orc"):
        assert collect_rows(spark.sql(f"SELECT name FROM {view} WHERE pay < 2")) == [
            ("a ",)
        ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.convert_formats(df, tmp_path, "staff")
