"""The command-line runner lists jobs and writes a job's result to Parquet."""

from __future__ import annotations

import tempfile

from deposit_analytics import __main__ as cli
from deposit_analytics.plans.frequency import FREQUENCY_SEGMENTS_SQL
from tests.conftest import assert_same_rows, data_dir, run_sql


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "report_run" in listed and "frequency_segments" in listed
    assert "output_root" not in listed
    assert len(listed) == len(cli.available_jobs())


def test_writes_a_job_result(spark):
    out = f"{tempfile.mkdtemp(prefix='deposit-analytics-cli-')}/segments"
    assert cli.main(["frequency_segments", data_dir("sf0.001"), "--output", out]) == 0
    columns, rows = run_sql(data_dir("sf0.001"), FREQUENCY_SEGMENTS_SQL)
    assert_same_rows(spark.read.parquet(out), rows, columns)
