"""Test that streaming results are independent of input batching, ordering and restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, timestamp_seconds

from tallymill.plans.transactions.sql import TRANSACTIONS_REJECTS
from tallymill.plans.words.reports import count_words
from tallymill.sources.files import stream_files, stream_lines
from tallymill.sources.schemas import TEXT, record
from tallymill.sources.tables import TABLE_SCHEMAS
from tallymill.streaming import jobs, queries, sql
from tallymill.streaming.sinks import append_stream, await_all, upsert_stream
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

LINES_SCHEMA = record(line=TEXT)
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def run_interrupted(spark, awkward_dir, tmp_path, configure):
    """Run a job on a table shuffled into four files, simulating a crash between write and commit."""
    configure({"spark.sql.shuffle.partitions": "2"})
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()

    def process_available(job, table: str) -> list:
        streams = job(
            stream_files(spark, source, TABLE_SCHEMAS[table], maxFilesPerTrigger=1),
            output,
        )
        return [
            stream.result()
            for stream in (streams if isinstance(streams, tuple) else [streams])
        ]

    def run(job, table: str) -> list:
        rows = pq.read_table(Path(awkward_dir, f"{table}.parquet"))
        shuffled_indices = random.Random(6).sample(range(len(rows)), len(rows))
        for part in (0, 1):
            pq.write_table(
                rows.take(shuffled_indices[part::4]), source / f"{part}.parquet"
            )
        process_available(job, table)

        last_commit_files = list(output.glob("**/checkpoint/commits/*1*"))
        assert last_commit_files
        for commit_file in last_commit_files:
            commit_file.unlink()
        for part in (2, 3):
            pq.write_table(
                rows.take(shuffled_indices[part::4]), source / f"{part}.parquet"
            )
        os.utime(source / "3.parquet", (1e9, 1e9))
        return process_available(job, table)

    return run


@pytest.mark.parametrize(
    ("job", "table", "statements"),
    [
        (jobs.track_daily_revenue, "raw_orders", [sql.STREAM_DAILY_REVENUE]),
        (jobs.track_case_totals, "case_reports", [sql.STREAM_CASE_TOTALS]),
        (jobs.track_word_counts, "text_lines", [sql.STREAM_WORD_COUNT]),
        (jobs.track_order_status, "order_updates", [sql.STREAM_ORDER_STATUS]),
        (
            jobs.ingest_transactions,
            "transaction_lines",
            [sql.STREAM_TRANSACTIONS_INGEST, TRANSACTIONS_REJECTS],
        ),
    ],
)
def test_restarted_stream_writes_rows_exactly_once(
    run_interrupted, awkward_dir, job, table, statements
):
    for result_df, statement in zip(
        run_interrupted(job, table), statements, strict=True
    ):
        assert_matches_sql(result_df, statement, awkward_dir)


def assert_one_alert_per_breach(alerts, data_dir: str) -> None:
    breaches_sql = (
        f"SELECT DISTINCT * EXCLUDE (days_taken) FROM ({sql.POSSIBLE_SLA_ALERTS})"
    )
    assert_matches_sql(alerts.drop("days_taken"), breaches_sql, data_dir)
    assert alerts.dtypes[-1] == ("days_taken", "int")
    assert set(collect_rows(alerts)) <= set(
        collect_rows(run_sql(sql.POSSIBLE_SLA_ALERTS, data_dir))
    )


def test_every_breach_raises_one_alert(spark, data_dir):
    assert_one_alert_per_breach(queries.stream_sla_alerts(spark, data_dir), data_dir)


def test_restarted_stream_raises_alerts_exactly_once(run_interrupted, awkward_dir):
    [alerts] = run_interrupted(jobs.raise_sla_alerts, "order_updates")
    assert_one_alert_per_breach(alerts, awkward_dir)


def test_deduplicates_resent_transactions_with_frozen_clock(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    for name, price in [("a", "0"), ("b", "-0.0"), ("c", "0")]:
        (tmp_path / f"{name}.txt").write_text(f"1,2,3,Sample,Toys,{price},1")
    lines = stream_lines(spark, tmp_path / "*.txt", maxFilesPerTrigger=1)
    valid_df, rejected_df = (
        stream.result() for stream in jobs.ingest_transactions(lines, tmp_path / "out")
    )
    assert (
        collect_rows(valid_df) == [(1, 2, 3, "Sample", "Toys", 0.0, 1)]
        and rejected_df.isEmpty()
    )


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    lines = stream_files(spark, source, LINES_SCHEMA, "csv")
    stream = jobs.track_word_counts(lines, tmp_path / "output", every="50 milliseconds")
    try:
        for text, expected in [
            ("a b", [("a", 1), ("b", 1)]),
            ("a", [("a", 2), ("b", 1)]),
        ]:
            (tmp_path / "arriving").write_text(text)
            (tmp_path / "arriving").rename(source / f"{len(text)}.txt")
            stream.query.processAllAvailable()
            assert_same_rows(stream.table.read(), expected)
    finally:
        stream.query.stop()


def test_upsert_stream_compacts_changes_into_snapshots(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    for name in "uvwxyz":
        (tmp_path / f"{name}.txt").write_text(f"a {name}")
    counts = count_words(stream_lines(spark, tmp_path / "*.txt", maxFilesPerTrigger=1))
    result_df = upsert_stream(
        counts, tmp_path / "out", ["word"], max_changes=2
    ).result()
    assert_same_rows(result_df, [("a", 6), *[(name, 1) for name in "uvwxyz"]])
    assert any("snapshots/step=4" in path for path in result_df.inputFiles())


def test_streams_multi_file_table(spark, awkward_dir, tmp_path):
    lines = spark.read.parquet(f"{awkward_dir}/text_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    assert_matches_sql(
        queries.stream_word_count(spark, tmp_path), sql.STREAM_WORD_COUNT, awkward_dir
    )


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="text_lines"):
        queries.stream_word_count(spark, tmp_path)


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, configure, chosen
):
    if chosen:
        configure(
            {
                STATE_STORE_PROVIDER_KEY: f"org.apache.spark.sql.execution.streaming.state.{chosen}"
            }
        )
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
    (tmp_path / "a.txt").write_text("a")
    lines = stream_files(spark, tmp_path / "*.txt", LINES_SCHEMA, "csv")
    stream = jobs.track_word_counts(lines, tmp_path / "out")
    stream.result()
    metrics = stream.query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (chosen is None)
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == original_provider


def test_one_failed_stream_stops_the_others(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a")
    lines = stream_files(spark, tmp_path / "*.txt", LINES_SCHEMA, "csv")
    healthy_stream = append_stream(lines, tmp_path / "healthy", every="1 second")
    failing_stream = append_stream(
        lines.filter(raise_error("line").isNull()), tmp_path / "broken"
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_stream, failing_stream])
    assert not healthy_stream.query.isActive


@pytest.mark.parametrize("batches", ["a", "ab"])
@pytest.mark.parametrize(
    ("kept", "error"),
    [("table", RuntimeError), ("checkpoint", StreamingQueryException)],
)
def test_restart_fails_when_table_or_checkpoint_is_missing(
    spark, tmp_path, kept, error, batches
):
    lines = stream_files(
        spark, tmp_path / "*.txt", LINES_SCHEMA, "csv", maxFilesPerTrigger=1
    )
    for name in batches:
        (tmp_path / f"{name}.txt").write_text(name)
    append_stream(lines, tmp_path / "whole").result()
    shutil.copytree(tmp_path / "whole" / kept, tmp_path / "half" / kept)
    (tmp_path / "c.txt").write_text("c")
    with pytest.raises(error, match="don't belong together"):
        append_stream(lines, tmp_path / "half").result()
