"""Streaming jobs: exactly-once results across restarts and late files.

The ledger is split into several files (repeated deliveries deliberately land
in later files than their first copy). The stream is started with only some
files present, stopped, and restarted after the rest arrive; the maintained
tables must then equal the batch definitions over the whole ledger.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deposit_analytics import jobs
from deposit_analytics.operators import ledger as ledger_ops
from deposit_analytics.plans import dormancy
from deposit_analytics.sources import loads
from deposit_analytics.sources.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from deposit_analytics.sources.tables import read_table, read_tables
from deposit_analytics.streaming import ledger_streams
from tests.conftest import assert_same_rows, data_dir, frame, run_sql


@pytest.fixture(scope="module")
def arriving(spark):
    """A folder the test fills with ledger files in two waves."""
    folder = data_dir("odd")
    ledger = read_table(spark, folder, "savings_savingsaccount")
    # First copies are spread over three files by row number; every repeated
    # delivery goes to the last file, so it arrives after its first copy.
    numbered = ledger.withColumn("n", F.monotonically_increasing_id())
    first_copy = F.row_number().over(Window.partitionBy("id").orderBy("n"))
    tagged = numbered.withColumn("copy", first_copy).withColumn(
        "part", F.when(F.col("copy") > 1, F.lit(3)).otherwise(F.pmod(F.col("n"), F.lit(3))))
    source = tempfile.mkdtemp(prefix="deposit-analytics-stream-src-")
    parts = {}
    for part in range(4):
        path = f"{tempfile.mkdtemp(prefix='deposit-analytics-part-')}"
        tagged.where(F.col("part") == part).select(*LEDGER_COLUMNS).coalesce(1) \
            .write.mode("overwrite").parquet(path)
        parts[part] = path
    return source, parts, folder


def _deliver(spark, parts, target, which):
    for part in which:
        df = spark.read.parquet(parts[part])
        df.coalesce(1).write.mode("append").parquet(target)


def test_streams_survive_restart(spark, arriving):
    source, parts, folder = arriving
    work = tempfile.mkdtemp(prefix="deposit-analytics-stream-work-")
    plans = read_table(spark, folder, "plans_plan")

    def run_all():
        stream = ledger_streams.ledger_stream(spark, source, max_files_per_trigger=1)
        return {
            "ingest": ledger_streams.stream_ledger_ingest(
                stream, f"{work}/ingest", f"{work}/ingest-cp"),
            "totals": ledger_streams.streaming_deposit_totals(
                stream, f"{work}/totals", f"{work}/totals-cp"),
            "monthly": ledger_streams.streaming_monthly_activity(
                stream, f"{work}/monthly", f"{work}/monthly-cp"),
            "alerts": ledger_streams.streaming_dormancy_alerts(
                stream, plans, f"{work}/alerts", f"{work}/alerts-cp"),
        }

    _deliver(spark, parts, source, [0, 1])
    run_all()
    _deliver(spark, parts, source, [2, 3])
    results = run_all()
    again = run_all()  # nothing new arrived: results unchanged
    expected = {
        "ingest": loads.LOAD_LEDGER_SQL,
        "totals": ledger_ops.DEPOSIT_TOTALS_SQL,
        "monthly": ledger_ops.MONTHLY_ACTIVITY_SQL,
        "alerts": dormancy.DORMANT_PLANS_SQL,
    }
    for name, sql in expected.items():
        columns, rows = run_sql(folder, sql)
        assert_same_rows(results[name], rows, columns)
        assert_same_rows(again[name], rows, columns)


def test_newest_rows_of_a_maintained_table(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "k bigint, v bigint"
    assert ledger_streams.newest_rows(spark, table, schema, ["k"]).count() == 0
    batches = [(0, [(1, 10), (2, 20), (None, 5)]), (1, [(1, 11), (3, None)]), (1, [(1, 11), (3, None)]),
               (10, [(2, 21)]), (9, [(2, 22)])]  # batch 1 is written twice
    for number, rows in batches:
        spark.createDataFrame([(*r, number) for r in rows], f"{schema}, batch bigint").write.mode(
            "append").parquet(table)
    rows = ledger_streams.newest_rows(spark, table, schema, ["k"]).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 11), (2, 21), (3, None), (None, 5)]


def test_a_replayed_or_small_batch_writes_only_its_changes(spark, tmp_path):
    source, table, progress = (str(tmp_path / name) for name in ("source", "table", "progress"))

    def deliver(*payments):
        frame(spark, LEDGER_SCHEMA, [
            {"id": i, "owner_id": owner, "confirmed_amount": kobo, "created_on": dt.datetime(2024, 1, 1)}
            for i, owner, kobo in payments]).coalesce(1).write.mode("append").parquet(source)

    def totals():
        stream = ledger_streams.ledger_stream(spark, source)
        rows = ledger_streams.streaming_deposit_totals(stream, table, progress).collect()
        return {r.owner_id: int(r.total_deposits * 100) for r in rows}

    deliver(*((i, i, 100) for i in range(50)))
    assert totals() == {i: 100 for i in range(50)}
    deliver((100, 7, 25), (3, 3, 100))  # the second is a repeated delivery
    assert totals()[7] == 125
    written = spark.read.parquet(table)
    assert [r.owner_id for r in written.where("batch = 1").collect()] == [7]
    # A run that stopped after writing, before its commit was logged, repeats the batch.
    (tmp_path / "progress" / "commits" / "1").unlink()
    (tmp_path / "progress" / "commits" / ".1.crc").unlink(missing_ok=True)
    assert totals() == {i: 125 if i == 7 else 100 for i in range(50)}
    assert written.sparkSession.read.parquet(table).where("batch = 1").count() == 2


def test_jobs_read_a_ledger_stored_as_a_folder(spark, tmp_path):
    tables = read_tables(spark, data_dir("sf0.001"))
    folder = tmp_path / "tables"
    tables.plans.write.parquet(str(folder / "plans_plan.parquet"))
    tables.customers.write.parquet(str(folder / "users_customuser.parquet"))
    parts = tables.ledger.randomSplit([0.5, 0.5], seed=1)
    for part in parts:  # the second part arrives as new files
        part.coalesce(1).write.mode("append").parquet(str(folder / "savings_savingsaccount.parquet"))
        whole = read_tables(spark, str(folder))
        for job, batch in ((jobs.streaming_deposit_totals, jobs.deposit_totals),
                           (jobs.streaming_monthly_activity, jobs.monthly_activity),
                           (jobs.streaming_dormancy_alerts, jobs.dormant_plans)):
            assert sorted(map(repr, job(spark, str(folder)).collect())) == \
                sorted(map(repr, batch(spark, str(folder)).collect()))
        ids = sorted(r.id for r in whole.ledger.select("id").distinct().collect())
        assert sorted(r.id for r in jobs.stream_ledger_ingest(spark, str(folder)).collect()) == ids


def test_a_long_backlog_is_read_in_bounded_batches(spark, tmp_path, monkeypatch):
    rows = [{"id": i % 8, "transaction_date": dt.datetime(2024, 1 + i % 4, 1),
             "created_on": dt.datetime(2024, 6, 1)} for i in range(12)]
    source = str(tmp_path / "arrived")
    for first in (0, 4, 8):
        frame(spark, LEDGER_SCHEMA, rows[first:first + 4]).coalesce(1).write.mode("append").parquet(source)
    monkeypatch.setattr(ledger_streams, "BATCH_BYTES", 1)
    stream = ledger_streams.ledger_stream(spark, source)
    got = ledger_streams.stream_ledger_ingest(stream, str(tmp_path / "data"), str(tmp_path / "state"),
                                              state_partitions=2)
    assert sorted(row.id for row in got.select("id").collect()) == list(range(8))
    assert len(list((tmp_path / "state" / "commits").glob("[0-9]*"))) == 3


def test_a_single_large_file_is_spread_over_more_tasks(spark, monkeypatch, tmp_path):
    # Made-up transactions: 3,000 ids in two months, 500 of them delivered twice.
    ids = spark.range(3000).union(spark.range(500))
    ledger = ids.select(*[
        (F.col("id") if f.name == "id" else
         F.expr("timestamp_ntz'2024-01-15 00:00:00' + make_interval(0, int(id % 2))")
         if f.name == "transaction_date" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LEDGER_SCHEMA.fields])
    source = f"{tmp_path}/savings_savingsaccount.parquet"
    ledger.coalesce(1).write.parquet(source)
    size = ledger_streams.largest_batch(spark, source)
    assert size == max(file.stat().st_size for file in Path(source).glob("*.parquet"))
    monkeypatch.setattr(ledger_streams, "BATCH_BYTES", size // 3 + 1)
    monkeypatch.setattr(ledger_streams, "STATE_PARTITION_BYTES", size // 40 + 1)
    monkeypatch.setattr(ledger_streams, "SINK_TASKS", 8)
    rows = jobs.stream_ledger_ingest(spark, str(tmp_path))
    assert sorted(r.id for r in rows.select("id").collect()) == list(range(3000))
    root = Path(jobs.output_root(spark, "ledger-stream", str(tmp_path)).removeprefix("file:"))
    assert len([p for p in (root / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == 40
    months = [len(list(month.glob("*.parquet"))) for month in root.glob("data/*/txn_month=*")]
    assert max(months) == 3
