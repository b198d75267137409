"""Streaming jobs over ledger records arriving as files.

Every job reads the ledger with its declared schema as a file stream, keeps
its progress and operator state in a checkpoint folder, and runs until the
files present have been processed (``availableNow``), so a scheduler can run
it repeatedly, or a long-running query can use another trigger. Stopping and
restarting at any point neither loses nor repeats a record:

* repeated deliveries are removed by streaming deduplication on the
  transaction id, whose state remembers every id seen however late a copy
  arrives (no watermark, because copies may come arbitrarily late);
* aggregates live in Spark's state store, so each micro-batch emits the new
  running value of every key it touched (update mode). Only those rows are
  appended to the maintained table, marked with their batch, and readers take
  the newest row of each key (:func:`newest_rows`). A replayed batch appends
  the same values again, which changes nothing;
* the ingest job writes through the file sink, whose commit log makes each
  micro-batch visible exactly once.

A maintained table belongs to its checkpoint: start both anew, or neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deposit_analytics.functions.money import kobo_to_naira
from deposit_analytics.operators.plans import dormant
from deposit_analytics.sources.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from deposit_analytics.sources.working import nothing_written_yet


#: Size of the files that one micro-batch reads, unless a single file is larger.
BATCH_BYTES = 512 << 20
#: Bytes of a micro-batch's files for each partition of a job's state.
STATE_PARTITION_BYTES = 32 << 20
#: Tasks that write a micro-batch's months, so that few months share one.
SINK_TASKS = 128


def ledger_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ledger records from Parquet files arriving in ``source_dir`` (a folder or a
    pattern), oldest file first. New records must arrive as new files: a file
    replaced under its old name is not read again.

    A micro-batch reads ``max_files_per_trigger`` files, or by default as many as
    have :data:`BATCH_BYTES` together, so a long backlog makes no task larger.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_dir)


def largest_batch(spark: SparkSession, source_dir: str) -> int:
    """Bytes that one micro-batch of :func:`ledger_stream` may read of the files now
    in ``source_dir``: files are never split, so a single large one counts in full."""
    largest, total = (spark.read.format("binaryFile").load(source_dir)
                      .agg(F.max("length"), F.sum("length")).first())
    return max(largest or 0, min(BATCH_BYTES, total or 0))


def _run(spark: SparkSession, query_builder, checkpoint: str, available_now: bool = True,
         state_partitions: int | None = None):
    """Start a query; with ``available_now`` process what is there and stop.

    ``state_partitions`` fixes the number of state-store partitions when the
    checkpoint is created (later runs keep the number recorded in the
    checkpoint). It applies to ``available_now`` runs, which finish before
    the session setting is restored; long-running callers set
    ``spark.sql.shuffle.partitions`` themselves.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    previous = None
    if available_now and state_partitions:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
        if available_now:
            query.awaitTermination()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    return query


def stream_ledger_ingest(stream: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True, state_partitions: int | None = None,
                         files_per_month: int = 1) -> DataFrame:
    """Append each transaction id once to the ledger dataset at ``target``.

    The dataset is partitioned by transaction year and month like the batch
    load. Rows are grouped by month (and ``files_per_month`` hash slices)
    before the sink, so a micro-batch writes a few files per month instead
    of one per task and month. Large micro-batches need more slices, since a task
    writes whole slices. Returns the dataset as committed so far.
    """
    deduped = (stream.dropDuplicates(["id"])
               .withColumn("txn_year", F.year("transaction_date"))
               .withColumn("txn_month", F.month("transaction_date"))
               .repartition(SINK_TASKS * files_per_month, "txn_year", "txn_month",
                            F.pmod(F.xxhash64("id"), F.lit(files_per_month))))
    _run(stream.sparkSession,
         deduped.writeStream.format("parquet").outputMode("append")
         .partitionBy("txn_year", "txn_month").option("path", target),
         checkpoint, available_now, state_partitions)
    return stream.sparkSession.read.parquet(target).select(*LEDGER_COLUMNS)


def newest_rows(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The current row of each key in the maintained table at ``table``.

    ``schema`` lists the keys and values. NULL is a key like any other. Before
    the first batch has been written the table is empty.
    """
    try:
        rows = spark.read.schema(f"{schema}, batch bigint").parquet(table)
    except AnalysisException as error:
        if nothing_written_yet(error):
            return spark.createDataFrame([], schema)
        raise
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*")


def _maintain(aggregated: DataFrame, table: str, schema: str, keys: list[str], checkpoint: str,
              available_now: bool, state_partitions: int | None) -> DataFrame:
    """Append each micro-batch's changed rows of a streaming aggregate to ``table``
    and return the table's current rows."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    spark = aggregated.sparkSession
    _run(spark, aggregated.writeStream.outputMode("update").foreachBatch(append),
         checkpoint, available_now, state_partitions)
    return newest_rows(spark, table, schema, keys)


def streaming_deposit_totals(stream: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True,
                             state_partitions: int | None = None) -> DataFrame:
    """Maintain each payer's inflow total (naira) as ledger records stream in."""
    totals = (stream.where(F.col("confirmed_amount") > 0)
              .dropDuplicates(["id"])
              .groupBy("owner_id")
              .agg(kobo_to_naira(F.sum("confirmed_amount")).alias("total_deposits")))
    return _maintain(totals, table, "owner_id bigint, total_deposits decimal(20,2)", ["owner_id"],
                     checkpoint, available_now, state_partitions)


def streaming_monthly_activity(stream: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True,
                               state_partitions: int | None = None) -> DataFrame:
    """Maintain transaction counts per payer and calendar month as records stream in.

    No month is ever closed: a late record updates its month however late
    it arrives, because the counts are unbounded state keyed by month.
    """
    counts = (stream.dropDuplicates(["id"])
              .groupBy("owner_id",
                       F.year("transaction_date").alias("txn_year"),
                       F.month("transaction_date").alias("txn_month"))
              .agg(F.count(F.lit(1)).alias("txn_count")))
    return _maintain(counts, table,
                     "owner_id bigint, txn_year int, txn_month int, txn_count bigint",
                     ["owner_id", "txn_year", "txn_month"],
                     checkpoint, available_now, state_partitions)


def streaming_dormancy_alerts(stream: DataFrame, plans: DataFrame, table: str, checkpoint: str,
                              as_of: dt.date | str | None = None, idle_days: int = 365,
                              available_now: bool = True,
                              state_partitions: int | None = None) -> DataFrame:
    """Maintain the dormant live plans as inflows stream in.

    The table keeps each plan's latest inflow date (``max``, so an older late
    inflow never moves it back). The alerts are the live plans whose latest
    inflow, or creation if they have none, is more than ``idle_days`` before
    ``as_of``: a plan leaves them with the batch that brings it money. Plans
    that were opened, closed or reopened since the last run count as they
    now stand in ``plans``.
    """
    latest = (stream.where((F.col("confirmed_amount") > 0) & F.col("transaction_date").isNotNull())
              .groupBy("plan_id")
              .agg(F.max(F.col("transaction_date").cast("date")).alias("last_transaction_date")))
    last = _maintain(latest, table, "plan_id bigint, last_transaction_date date", ["plan_id"],
                     checkpoint, available_now, state_partitions)
    return dormant(plans, as_of=as_of, idle_days=idle_days, last=last)
