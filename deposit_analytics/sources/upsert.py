"""Merge the ledger into a published ledger dataset one daily load batch at a time.

A load batch is the set of records written (``created_on``) on one calendar
day; batches are applied in day order. A day is pending while the dataset
lacks any of its ids, so records that reach the ledger after their day was
merged are picked up by the next run. A log folder records which days have
been applied. The dataset is partitioned by load month (``load_month``,
the first day of the ``created_on`` month), which keeps partitions few and
large.

Merging a batch inserts the ids that are not yet present and ignores the
rest: the batch is deduplicated, anti-joined by id against the rows already
stored in the months it touches, and appended. Repeated deliveries of an id
are identical in every column, ``created_on`` included, so every copy of an
id falls in the same day and month; the existence check therefore only has to
read the touched month partitions (partition pruning), not the whole
dataset. Reapplying a batch, or rerunning after a stop between the append
and the log entry, finds its ids present and appends nothing, so every batch
counts exactly once.

Up to ``batches_per_commit`` pending days are applied in one Spark job; they are
disjoint in ids, so this equals applying them one after another. A run that
stops continues with the first group that is not complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deposit_analytics.sources.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from deposit_analytics.sources.working import nothing_written_yet

_DATA = "data"
_LOG = "_applied"
BATCHES_PER_COMMIT = 366


def applied_batches(spark: SparkSession, target_root: str) -> set[dt.date]:
    """Days already merged into the dataset at ``target_root``."""
    try:
        log = (spark.read.schema("load_date date").option("recursiveFileLookup", "true")
               .json(f"{target_root.rstrip('/')}/{_LOG}"))
        return {row[0] for row in log.distinct().collect()}
    except AnalysisException as error:
        if nothing_written_yet(error):
            return set()
        raise


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{_DATA}")
    except AnalysisException as error:
        if nothing_written_yet(error):
            return None
        raise


def apply_batches(ledger: DataFrame, target_root: str, days: list[dt.date]) -> None:
    """Merge the batches of ``days`` into the dataset and log them as applied."""
    spark = ledger.sparkSession
    root = target_root.rstrip("/")
    wanted = spark.createDataFrame([(d,) for d in days], "load_date date")
    # The day list is bounded by the calendar, so broadcasting it is safe.
    batch = (ledger.where(F.col("created_on").between(
                 dt.datetime.combine(min(days), dt.time.min),
                 dt.datetime.combine(max(days), dt.time.max)))  # reaches the scan
             .withColumn("load_date", F.col("created_on").cast("date"))
             .join(F.broadcast(wanted), "load_date", "left_semi")
             .withColumn("load_month", F.trunc("load_date", "month"))
             .select(*LEDGER_COLUMNS, "load_month")
             .dropDuplicates(["id"]))
    stored = _stored(spark, root)
    if stored is not None:
        months = sorted({dt.date(d.year, d.month, 1) for d in days})
        present = stored.where(F.col("load_month").isin(months)).select("id")
        batch = batch.join(present, "id", "left_anti")
    (batch.repartitionByRange("load_month", "id")
     .write.mode("append").partitionBy("load_month").parquet(f"{root}/{_DATA}"))
    wanted.coalesce(1).write.mode("errorifexists").json(
        f"{root}/{_LOG}/{min(days).isoformat()}-{uuid.uuid4().hex[:8]}")


def pending_days(ledger: DataFrame, target_root: str) -> list[dt.date]:
    """Load days with an id that the dataset at ``target_root`` lacks, in order."""
    arrived = ledger.where(F.col("created_on").isNotNull())
    stored = _stored(ledger.sparkSession, target_root.rstrip("/"))
    if stored is not None:
        arrived = arrived.join(stored.select("id"), "id", "left_anti")
    # One row per calendar day reaches the driver: bounded by the date span.
    return sorted(day for (day,) in arrived.select(
        F.col("created_on").cast("date")).distinct().collect())


def upsert_ledger_batches(ledger: DataFrame, target_root: str,
                          batches_per_commit: int = BATCHES_PER_COMMIT,
                          max_commits: int | None = None) -> DataFrame:
    """Apply every pending daily batch of ``ledger`` in day order; return the dataset.

    One Spark job applies and logs at most ``batches_per_commit`` days.
    ``max_commits`` stops early after that many jobs, leaving the rest pending
    for the next run.
    """
    days = pending_days(ledger, target_root)
    groups = [days[i:i + batches_per_commit] for i in range(0, len(days), batches_per_commit)]
    for group in groups[:max_commits]:
        apply_batches(ledger, target_root, group)
    return read_upserted(ledger.sparkSession, target_root)


def read_upserted(spark: SparkSession, target_root: str) -> DataFrame:
    """The merged ledger at ``target_root`` with its export columns."""
    stored = _stored(spark, target_root.rstrip("/"))
    if stored is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return stored.select(*LEDGER_COLUMNS)
