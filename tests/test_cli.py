"""The command line runs a job by name and lands its result."""

import tempfile

from eventide.__main__ import main
from eventide.plans.catalog import jobs
from eventide.plans import event_time


def test_catalog_lists_every_job():
    names = jobs()
    assert "baseline_window_alerts" in names and "transactions" not in names
    assert len(names) >= 60


def test_run_job_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    assert main(["late_row_daily_summary", sf001, out]) == 0
    assert spark.read.parquet(out).count() == event_time.late_row_daily_summary(spark, sf001).count()


def test_unknown_job_is_a_usage_error():
    assert main(["no_such_job", "a", "b"]) == 2


def test_explain_prints_the_plan(spark, sf001, capsys):
    assert main(["late_row_flags", sf001, "--explain"]) == 0
    assert "ReadSchema: struct<seq:bigint,event_ms:bigint>" in capsys.readouterr().out
