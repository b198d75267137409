"""Transaction-level stages over the deposit ledger.

The ledger is delivered at-least-once: a record may arrive two or three times,
and copies are identical in every column. Every count or sum therefore runs
over *distinct transaction ids*. Deduplication is a hash aggregate keyed on
the id, which is uniformly distributed, so it never concentrates a hot
customer or plan in one task; the per-owner or per-plan aggregates that follow
use partial (map-side) aggregation, which collapses hot keys before the
shuffle. Filters and projections are applied before deduplication so only
the needed columns reach the exchange (copies are identical, so filtering
first does not change which ids survive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deposit_analytics.functions.money import divide_half_up, kobo_to_naira
from deposit_analytics.sources.schemas import LEDGER_COLUMNS


def is_inflow() -> Column:
    """The record brings money in: strictly positive confirmed amount."""
    return F.col("confirmed_amount") > 0


def transactions(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct transaction id, keeping ``columns`` (default all).

    Copies of an id are identical in every column (the export guarantees it
    and :func:`deposit_analytics.sources.loads.load_ledger` enforces it).
    With only numeric and time columns the rows are grouped by id, which
    leaves them hash-partitioned by id: deduplicating the result again (as
    the stages do when a report hands them an already deduplicated ledger)
    then needs no further shuffle, and identical deduplications in one plan
    share a single exchange. With text columns, ``distinct`` keeps a hash
    aggregate where keeping a first value per id would need a sort.
    """
    cols = list(columns) if columns else LEDGER_COLUMNS
    if "id" not in cols:
        cols = ["id", *cols]
    projected = ledger.select(*cols)
    if any(isinstance(f.dataType, StringType) for f in projected.schema.fields):
        return projected.distinct()
    return projected.dropDuplicates(["id"])


# Columns of the ledger that the reports read.
REPORT_COLUMNS = ["id", "plan_id", "owner_id", "confirmed_amount", "transaction_date"]


def inflows(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Transactions that bring money in: strictly positive confirmed amount.

    NULL, zero and negative amounts are excluded whatever the gateway status
    says; post-dated, late and orphan rows are kept.
    """
    return transactions(ledger.where(is_inflow()), columns)


def owner_inflow_sums(ledger: DataFrame) -> DataFrame:
    """``owner_id, inflow_count, inflow_kobo``: distinct inflows per payer.

    Money follows the ledger row's ``owner_id`` (the payer), not the plan's
    owner. NULL payers form one group.
    """
    return (inflows(ledger, ["id", "owner_id", "confirmed_amount"])
            .groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("inflow_count"),
                 F.sum("confirmed_amount").alias("inflow_kobo")))


def deposit_totals(ledger: DataFrame) -> DataFrame:
    """``owner_id, total_deposits``: inflow total per payer, in naira."""
    return (owner_inflow_sums(ledger)
            .select("owner_id", kobo_to_naira("inflow_kobo").alias("total_deposits")))


def deposit_stats(ledger: DataFrame) -> DataFrame:
    """``owner_id, inflow_count, inflow_total, avg_deposit`` per payer.

    ``avg_deposit`` is the total divided by the count, rounded half up to six
    decimals.
    """
    sums = owner_inflow_sums(ledger)
    total = kobo_to_naira("inflow_kobo")
    return sums.select(
        "owner_id",
        "inflow_count",
        total.alias("inflow_total"),
        divide_half_up(total, F.col("inflow_count"), 6, "decimal(20,6)").alias("avg_deposit"),
    )


def last_inflow(ledger: DataFrame) -> DataFrame:
    """``plan_id, last_inflow_at``: latest inflow time per credited plan.

    ``max`` ignores repeated deliveries, so no deduplication is needed; the
    partial aggregate keeps hot plans cheap. NULL plan ids form one row.
    """
    return (ledger.where(is_inflow())
            .groupBy("plan_id")
            .agg(F.max("transaction_date").alias("last_inflow_at")))


def plan_inflow_totals(ledger: DataFrame) -> DataFrame:
    """Per credited plan id: ``inflow_count, inflow_kobo, first_inflow_at, last_inflow_at``."""
    return (inflows(ledger, ["id", "plan_id", "confirmed_amount", "transaction_date"])
            .groupBy("plan_id")
            .agg(F.count(F.lit(1)).alias("inflow_count"),
                 F.sum("confirmed_amount").alias("inflow_kobo"),
                 F.min("transaction_date").alias("first_inflow_at"),
                 F.max("transaction_date").alias("last_inflow_at")))


def monthly_activity(ledger: DataFrame) -> DataFrame:
    """``owner_id, txn_year, txn_month, txn_count``: transactions per payer and month.

    Every transaction counts whatever its amount or status. A NULL
    transaction date is a bucket of its own (NULL year and month).
    """
    txns = transactions(ledger, ["id", "owner_id", "transaction_date"])
    return (txns
            .groupBy("owner_id",
                     F.year("transaction_date").alias("txn_year"),
                     F.month("transaction_date").alias("txn_month"))
            .agg(F.count(F.lit(1)).alias("txn_count")))


def active_month_rate(ledger: DataFrame) -> DataFrame:
    """``owner_id, active_months, monthly_rate`` for every payer in the ledger.

    The rate is the mean number of transactions over the months that have
    any, rounded half up to six decimals; empty months are not counted.
    """
    per_owner = (monthly_activity(ledger)
                 .groupBy("owner_id")
                 .agg(F.count(F.lit(1)).alias("active_months"),
                      F.sum("txn_count").alias("txns")))
    return per_owner.select(
        "owner_id",
        "active_months",
        divide_half_up(F.col("txns").cast("decimal(20,0)"), F.col("active_months"), 6,
                       "decimal(14,6)").alias("monthly_rate"),
    )


def owner_activity(ledger: DataFrame) -> DataFrame:
    """Per payer, from one deduplication of the ledger: ``active_months``,
    ``txns`` (all transactions), ``inflow_count`` and ``inflow_kobo``.

    Reports that need both the monthly rate and the inflow totals of a
    customer use this instead of two separate passes over the ledger: one
    scan, one shuffle by id, then two partially aggregated roll-ups (payer and
    month, then payer). ``inflow_kobo`` is NULL for a payer without inflows.
    """
    txns = transactions(ledger, ["id", "owner_id", "confirmed_amount", "transaction_date"])
    monthly = (txns.groupBy("owner_id",
                            F.year("transaction_date").alias("txn_year"),
                            F.month("transaction_date").alias("txn_month"))
               .agg(F.count(F.lit(1)).alias("txns"),
                    F.count_if(is_inflow()).alias("inflows"),
                    F.sum(F.when(is_inflow(), F.col("confirmed_amount"))).alias("kobo")))
    return (monthly.groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("active_months"),
                 F.sum("txns").alias("txns"),
                 F.sum("inflows").alias("inflow_count"),
                 F.sum("kobo").alias("inflow_kobo")))


def rate_from(txns: Column, active_months: Column) -> Column:
    """Mean transactions per active month, half up to six decimals (0 without any)."""
    rate = divide_half_up(txns.cast("decimal(20,0)"), active_months, 6, "decimal(14,6)")
    return F.coalesce(F.when(active_months > 0, rate), F.lit(0).cast("decimal(14,6)"))


# Reference SQL (DuckDB) for the stages above, over the raw export views.

INFLOWS_SQL = """
SELECT DISTINCT ON (id) * FROM savings_savingsaccount WHERE confirmed_amount > 0
"""

DEPOSIT_TOTALS_SQL = """
WITH inflow AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount WHERE confirmed_amount > 0)
SELECT owner_id,
       CAST(CAST(sum(confirmed_amount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS total_deposits
FROM inflow GROUP BY owner_id
"""

DEPOSIT_STATS_SQL = """
WITH inflow AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount WHERE confirmed_amount > 0),
sums AS (SELECT owner_id, count(*) AS n, sum(confirmed_amount)::HUGEINT AS kobo
         FROM inflow GROUP BY owner_id)
SELECT owner_id, n AS inflow_count,
       CAST(CAST(kobo AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS inflow_total,
       CAST(CAST((2 * kobo * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(20,6)) AS avg_deposit
FROM sums
"""

LAST_INFLOW_SQL = """
SELECT plan_id, max(transaction_date) AS last_inflow_at
FROM savings_savingsaccount WHERE confirmed_amount > 0 GROUP BY plan_id
"""

MONTHLY_ACTIVITY_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount)
SELECT owner_id, CAST(year(transaction_date) AS INTEGER) AS txn_year,
       CAST(month(transaction_date) AS INTEGER) AS txn_month, count(*) AS txn_count
FROM txn GROUP BY ALL
"""

OWNER_ACTIVITY_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
monthly AS (SELECT owner_id, year(transaction_date) AS y, month(transaction_date) AS m,
                   count(*) AS n, count(*) FILTER (WHERE confirmed_amount > 0) AS inflows,
                   sum(confirmed_amount) FILTER (WHERE confirmed_amount > 0) AS kobo
            FROM txn GROUP BY ALL)
SELECT owner_id, count(*) AS active_months, CAST(sum(n) AS BIGINT) AS txns,
       CAST(sum(inflows) AS BIGINT) AS inflow_count, CAST(sum(kobo) AS BIGINT) AS inflow_kobo
FROM monthly GROUP BY owner_id
"""

ACTIVE_MONTH_RATE_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
monthly AS (SELECT owner_id, year(transaction_date) AS y, month(transaction_date) AS m,
                   count(*) AS n FROM txn GROUP BY ALL),
per_owner AS (SELECT owner_id, count(*) AS months, sum(n)::HUGEINT AS txns
              FROM monthly GROUP BY owner_id)
SELECT owner_id, months AS active_months,
       CAST(CAST((2 * txns * 1000000 + months) // (2 * months) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(14,6)) AS monthly_rate
FROM per_owner
"""
