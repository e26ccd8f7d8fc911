"""Tests for the corpus query CLI."""

import pytest

from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.llm.secret_scan import read_ledger
from tests.comparing import assert_same_rows


def test_writes_query_output(spark, sample_dir, tmp_path):
    main(["secret_findings", sample_dir, str(tmp_path), "--mode", "overwrite"])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), queries.secret_findings(spark, sample_dir)
    )


def test_rerun_with_same_ledger_does_not_rescan(spark, sample_dir, tmp_path):
    ledger, first_output, second_output = (
        str(tmp_path / name) for name in ("ledger", "first", "second")
    )
    main(["secret_findings", sample_dir, first_output, "--ledger", ledger])
    scan_count = read_ledger(spark, ledger).count()
    main(["secret_findings", sample_dir, second_output, "--ledger", ledger])
    assert read_ledger(spark, ledger).count() == scan_count > 0
    assert_same_rows(
        spark.read.parquet(first_output), spark.read.parquet(second_output)
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["unknown", "in", "out"])
