"""The ledger's monthly books: plan statements and the month-end close.

A transaction belongs to the calendar month in which it happened
(``transaction_date``), or was recorded (``created_on``) if that is unknown.
Both jobs first reduce the ledger to one row per plan or pair of months, with
partial sums in the tasks that read it. However many transactions a plan or a
month has, a running total then steps over one row per month.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import month_start
from deposit_analytics.functions.money import kobo_to_naira
from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.operators.ledger import transactions
from deposit_analytics.plans.sql_common import naira
from deposit_analytics.sources.publish import mark_published, read_published, write_version
from deposit_analytics.sources.schemas import LEDGER_COLUMNS

STATEMENTS = "statements"
UNKNOWN_PLANS = "unknown-plans"
_CLOSES = "closes"
_CLOSED = "_closed"


def happened_at() -> Column:
    """When a transaction happened, or was recorded if that is unknown."""
    return F.coalesce("transaction_date", "created_on")


def _movements() -> list[Column]:
    """Number of transactions, kobo paid in and kobo reversed (as a positive number)."""
    amount = F.coalesce(F.col("confirmed_amount"), F.lit(0))
    return [F.count(F.lit(1)).alias("transaction_count"),
            F.sum(F.greatest(amount, F.lit(0))).alias("paid_kobo"),
            F.sum(F.greatest(-amount, F.lit(0))).alias("reversed_kobo")]


def monthly_statements(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per plan and month with transactions: the total brought forward,
    money paid in, money reversed and the total carried forward, in naira.

    ``plan_id, month, owner_id, transaction_count, opening_total, paid_in,
    reversed, closing_total``; ``owner_id`` is the plan's owner.
    """
    monthly = (transactions(ledger, ["id", "plan_id", "confirmed_amount", "transaction_date",
                                     "created_on"])
               .groupBy("plan_id", month_start(happened_at()).alias("month"))
               .agg(*_movements()))
    owners = plans.select(F.col("id").alias("plan_id"), "owner_id")
    to_date = Window.partitionBy("plan_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    net = F.col("paid_kobo") - F.col("reversed_kobo")
    return (monthly.join(owners, "plan_id").withColumn("closing_kobo", F.sum(net).over(to_date))
            .select("plan_id", "month", "owner_id", "transaction_count",
                    kobo_to_naira(F.col("closing_kobo") - net).alias("opening_total"),
                    kobo_to_naira("paid_kobo").alias("paid_in"),
                    kobo_to_naira("reversed_kobo").alias("reversed"),
                    kobo_to_naira("closing_kobo").alias("closing_total")))


def transactions_of_unknown_plans(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct transactions, as stored, whose plan is NULL or not in ``plans``.

    Unknown ids are found among the distinct plan ids; the ledger then looks
    them up with hot ids spread over tasks.
    """
    unknown = (ledger.select("plan_id").distinct()
               .join(plans.select(F.col("id").alias("plan_id")), "plan_id", "left_anti")
               .where(F.col("plan_id").isNotNull()))
    rows = ledger.select(*LEDGER_COLUMNS)
    orphans = lookup_join(rows.where(F.col("plan_id").isNotNull()), unknown, "plan_id", "inner")
    return transactions(rows.where(F.col("plan_id").isNull())
                        .unionByName(orphans.select(*LEDGER_COLUMNS)))


def plan_statements(plans: DataFrame, ledger: DataFrame, target_root: str) -> DataFrame:
    """Publish :func:`monthly_statements` partitioned by month, and beside them
    the transactions of unknown plans; return the statements.

    Both datasets are written before either is published, so a run that stops
    leaves the last complete pair in place.
    """
    spark, root = ledger.sparkSession, target_root.rstrip("/")
    statements = monthly_statements(plans, ledger)
    written = [
        write_version(statements.repartitionByRange("month", "plan_id"), f"{root}/{STATEMENTS}",
                      ["month"]),
        write_version(transactions_of_unknown_plans(plans, ledger), f"{root}/{UNKNOWN_PLANS}")]
    for path in written:
        mark_published(spark, path)
    return (read_published(spark, f"{root}/{STATEMENTS}")
            .withColumn("month", F.col("month").cast("date")).select(*statements.columns))


PLAN_STATEMENTS_SQL = f"""
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
monthly AS (SELECT plan_id,
                   CAST(date_trunc('month', coalesce(transaction_date, created_on)) AS DATE) AS month,
                   count(*) AS n,
                   coalesce(sum(confirmed_amount) FILTER (WHERE confirmed_amount > 0), 0) AS paid,
                   coalesce(-sum(confirmed_amount) FILTER (WHERE confirmed_amount < 0), 0) AS back
            FROM txn GROUP BY ALL),
running AS (SELECT *, sum(paid - back) OVER (PARTITION BY plan_id ORDER BY month) AS closing
            FROM monthly)
SELECT r.plan_id, r.month, p.owner_id, r.n AS transaction_count,
       {naira('r.closing - r.paid + r.back')} AS opening_total, {naira('r.paid')} AS paid_in,
       {naira('r.back')} AS reversed, {naira('r.closing')} AS closing_total
FROM running r JOIN plans_plan p ON p.id = r.plan_id
"""


def booked_months(ledger: DataFrame) -> DataFrame:
    """``close_month, transaction_month, transaction_count, paid_kobo,
    reversed_kobo``: what the ledger holds for each month, by the month whose
    close books it.

    That is the month in which the transaction was recorded, or in which it
    happened if that is later (post-dated orders).
    """
    happened = month_start(happened_at())
    return (transactions(ledger, ["id", "confirmed_amount", "transaction_date", "created_on"])
            .groupBy(F.greatest(happened, month_start(F.col("created_on"))).alias("close_month"),
                     happened.alias("transaction_month"))
            .agg(*_movements()))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The dataset at ``path``, or an empty one before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def closed_months(spark: SparkSession, target_root: str) -> DataFrame:
    """``close_month`` of every month closed under ``target_root``."""
    return _read(spark, f"{target_root.rstrip('/')}/{_CLOSED}/*", "close_month date").distinct()


_BOOKED = ("transaction_month date, transaction_count bigint, paid_kobo bigint, "
           "reversed_kobo bigint, net_kobo bigint, close_month date")


def _published_closes(spark: SparkSession, target_root: str) -> DataFrame:
    """Rows of closed months; what a stopped run left behind is not among them."""
    closes = _read(spark, f"{target_root.rstrip('/')}/{_CLOSES}", _BOOKED)
    return closes.join(F.broadcast(closed_months(spark, target_root)), "close_month", "left_semi")


def month_close(ledger: DataFrame, target_root: str, through: str | None = None) -> DataFrame:
    """Close every month not closed yet (up to ``through``); return all closes.

    One row per closed month and month of transactions booked in it. Rows in
    which the two differ are adjustments to a month closed before.
    ``net_to_date`` is the transaction month's money after this close, in naira.

    A closed month is never written again. Records that reach the ledger only
    after the month they belong to was closed are booked in the next month to
    be closed. A month counts as closed once its name is logged, after its
    rows are written; a run that stops before that is repeated.
    All tables here have one row per pair of months.
    """
    spark, root = ledger.sparkSession, target_root.rstrip("/")
    sums = ["transaction_count", "paid_kobo", "reversed_kobo"]
    booked = booked_months(ledger)
    if through is not None:
        booked = booked.where(F.col("close_month") <= F.lit(through).cast("date"))
    closed = [row[0] for row in closed_months(spark, root).collect()]
    before = _published_closes(spark, root)
    new_months = ~F.col("close_month").isin(closed) if closed else F.lit(True)
    first_new = booked.where(new_months).agg(F.min("close_month")).first()[0]
    if first_new is not None:
        # What closed months hold now, less what was booked for them, is late.
        already = before.select("transaction_month", "close_month",
                                *[(-F.col(c)).alias(c) for c in sums])
        month = F.when(new_months, F.col("close_month")).otherwise(F.lit(first_new))
        due = (booked.unionByName(already)
               .groupBy("transaction_month", month.alias("close_month"))
               .agg(*[F.sum(c).alias(c) for c in sums])
               .where(" OR ".join(f"{c} <> 0" for c in sums)))
        to_date = Window.partitionBy("transaction_month").orderBy("close_month")
        carried = before.groupBy("transaction_month").agg(
            F.sum(F.col("paid_kobo") - F.col("reversed_kobo")).alias("carried"))
        rows = (due.join(carried, "transaction_month", "left")
                .withColumn("net_kobo", F.coalesce("carried", F.lit(0)) + F.sum(
                    F.col("paid_kobo") - F.col("reversed_kobo")).over(to_date))
                .select("transaction_month", *sums, "net_kobo", "close_month"))
        (rows.repartition("close_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("close_month")
         .parquet(f"{root}/{_CLOSES}"))
        (booked.where(new_months).select("close_month").distinct().coalesce(1)
         .write.mode("errorifexists").parquet(f"{root}/{_CLOSED}/from-{first_new}"))
    return _published_closes(spark, root).select(
        "close_month", "transaction_month", "transaction_count",
        kobo_to_naira("paid_kobo").alias("paid_in"),
        kobo_to_naira("reversed_kobo").alias("reversed"),
        kobo_to_naira("net_kobo").alias("net_to_date"))


MONTH_CLOSE_SQL = f"""
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
dated AS (SELECT *, CAST(date_trunc('month', coalesce(transaction_date, created_on)) AS DATE) AS m,
                 CAST(date_trunc('month', created_on) AS DATE) AS recorded FROM txn),
booked AS (SELECT greatest(m, recorded) AS close_month, m AS transaction_month, count(*) AS n,
                  coalesce(sum(confirmed_amount) FILTER (WHERE confirmed_amount > 0), 0) AS paid,
                  coalesce(-sum(confirmed_amount) FILTER (WHERE confirmed_amount < 0), 0) AS back
           FROM dated GROUP BY ALL)
SELECT close_month, transaction_month, n AS transaction_count, {naira('paid')} AS paid_in,
       {naira('back')} AS reversed,
       {naira('sum(paid - back) OVER (PARTITION BY transaction_month ORDER BY close_month)')}
         AS net_to_date
FROM booked
"""
