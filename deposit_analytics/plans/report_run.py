"""Compute the four headline reports for one date and publish each as a dataset.

The three tables are read once: the columns the reports need are written to
a reliable checkpoint in the shared checkpoint folder, so every report sees
the same state of the tables even if the exports change during the run, and
a lost executor re-reads the checkpoint rather than the sources.

Each report is written to ``<root>/<report>`` partitioned by ``as_of`` with
dynamic partition overwrite: a rerun replaces exactly that date's partition
and leaves other dates alone, and a stopped run leaves no partial partition
visible because Spark moves a partition into place only when its job commits.
A report without rows replaces the date's partition by an empty one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import to_date
from deposit_analytics.operators.ledger import REPORT_COLUMNS, transactions
from deposit_analytics.plans.cross_sell import CROSS_SELL_CUSTOMERS_SQL, cross_sell_customers
from deposit_analytics.plans.dormancy import DORMANT_PLANS_SQL, dormant_plans
from deposit_analytics.plans.frequency import FREQUENCY_SEGMENTS_SQL, frequency_segments
from deposit_analytics.plans.lifetime_value import (
    CUSTOMER_LIFETIME_VALUE_SQL,
    customer_lifetime_value,
)
from deposit_analytics.session import checkpoint_root
from deposit_analytics.sources.tables import Tables

REPORTS = ("cross_sell_customers", "frequency_segments", "dormant_plans",
           "customer_lifetime_value")


def snapshot(tables: Tables) -> Tables:
    """Checkpoint the columns the four reports read, one read of each table."""
    checkpoint_root(tables.ledger.sparkSession)
    return Tables(
        customers=tables.customers.select("id", "first_name", "last_name",
                                          "date_joined").checkpoint(),
        plans=tables.plans.select("id", "owner_id", "is_regular_savings", "is_a_fund",
                                  "is_archived", "is_deleted", "created_on").checkpoint(),
        # Deduplicated by id before the checkpoint: the reports' own
        # deduplication then finds the rows already partitioned by id.
        ledger=transactions(tables.ledger, REPORT_COLUMNS).checkpoint(),
    )


def build_reports(tables: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    c, p, led = tables.customers, tables.plans, tables.ledger
    return {
        "cross_sell_customers": cross_sell_customers(c, p, led),
        "frequency_segments": frequency_segments(c, led),
        "dormant_plans": dormant_plans(p, led, as_of),
        "customer_lifetime_value": customer_lifetime_value(c, led, as_of),
    }


def report_run(spark: SparkSession, tables: Tables, output_root: str,
               as_of: dt.date | str | None = None) -> DataFrame:
    """Write the four reports for ``as_of`` under ``output_root``; return their row counts."""
    day = to_date(as_of)
    reports = build_reports(snapshot(tables), day)
    counts = []
    for name, report in reports.items():
        folder = f"{output_root.rstrip('/')}/{name}"
        if report.isEmpty():
            # A dynamic overwrite only replaces partitions that it has rows for.
            report.limit(0).write.mode("overwrite").option(
                "partitionOverwriteMode", "static").parquet(f"{folder}/as_of={day}")
        else:
            (report.withColumn("as_of", F.lit(day))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("as_of").parquet(folder))
        # Count what was committed for this date (answered from Parquet metadata).
        counts.append((name, day, read_report(spark, output_root, name, day).count()))
    return spark.createDataFrame(counts, "report string, as_of date, row_count bigint")


def read_report(spark: SparkSession, output_root: str, name: str,
                as_of: dt.date | str | None = None) -> DataFrame:
    """One published report for one date."""
    day = to_date(as_of)
    folder = f"{output_root.rstrip('/')}/{name}"
    return (spark.read.option("basePath", folder).parquet(f"{folder}/as_of={day}")
            .where(F.col("as_of") == F.lit(day)).drop("as_of"))


# Reference SQL (DuckDB): the row count each report writes for the default date.
REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, DATE '2025-07-01' AS as_of, "
    f"(SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [("cross_sell_customers", CROSS_SELL_CUSTOMERS_SQL),
                      ("frequency_segments", FREQUENCY_SEGMENTS_SQL),
                      ("dormant_plans", DORMANT_PLANS_SQL),
                      ("customer_lifetime_value", CUSTOMER_LIFETIME_VALUE_SQL)])
