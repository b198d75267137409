"""How plans keep to what their owners set out to do: regular deposits and savings targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import as_of_literal
from deposit_analytics.functions.money import naira_or_zero
from deposit_analytics.operators.ledger import is_inflow, transactions
from deposit_analytics.operators.plans import live_plans
from deposit_analytics.plans.books import happened_at
from deposit_analytics.plans.sql_common import as_of_sql, naira


def _period(day: Column) -> Column:
    """Number of the calendar day, Monday week or month that ``day`` lies in, by ``cadence``."""
    # Day 0, 1970-01-01, was a Thursday.
    return (F.when(F.col("cadence") == "daily", F.unix_date(day))
            .when(F.col("cadence") == "weekly", F.floor((F.unix_date(day) + 3) / 7))
            .otherwise(12 * F.year(day) + F.month(day))).cast("bigint")


def missed_deposits(plans: DataFrame, ledger: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """How many of its daily, weekly or monthly deposits each live plan was due,
    how many it met, and how many it has missed since the last one it met.

    A period is due if it starts after the day the plan was created and ends
    before ``as_of``. Periods are numbered, so those due and missed are
    differences of two numbers and no list of periods is made. Only plans with
    a due period have a row: ``plan_id, owner_id, cadence, due_periods,
    met_periods, missed_in_a_row``.
    """
    cadences = plans.select(F.col("id").alias("plan_id"), F.lower(F.regexp_replace(
        "frequency", r"(?U)^\s+|\s+$", "")).alias("cadence"))
    # The periods holding the creation day and as_of are not due themselves.
    due = (live_plans(plans).join(cadences, "plan_id")
           .where(F.col("cadence").isin("daily", "weekly", "monthly"))
           .select("plan_id", "owner_id", "cadence",
                   (_period(F.col("created_at").cast("date")) + 1).alias("first"),
                   (_period(as_of_literal(as_of)) - 1).alias("last"))
           .where(F.col("first") <= F.col("last")))
    paid = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
            .select("plan_id", F.col("transaction_date").cast("date").alias("day")).distinct())
    met = (paid.join(due, "plan_id").withColumn("period", _period(F.col("day")))
           .where(F.col("period").between(F.col("first"), F.col("last")))
           .groupBy("plan_id").agg(F.count_distinct("period").alias("met"),
                                   F.max("period").alias("latest")))
    return due.join(met, "plan_id", "left").select(
        "plan_id", "owner_id", "cadence",
        (F.col("last") - F.col("first") + 1).alias("due_periods"),
        F.coalesce("met", F.lit(0)).cast("bigint").alias("met_periods"),
        (F.col("last") - F.coalesce(F.col("latest"), F.col("first") - 1)).alias("missed_in_a_row"))


# Lists every due period, unlike the job.
MISSED_DEPOSITS_SQL = f"""
WITH live AS (SELECT id AS plan_id, owner_id, lower(trim(frequency, ' \t\n\r')) AS cadence,
                     CAST(created_on AS DATE) AS created
              FROM plans_plan
              WHERE is_archived = 0 AND is_deleted = 0 AND created_on IS NOT NULL
                AND (is_regular_savings = 1 OR is_a_fund = 1)),
unit AS (SELECT *, CASE cadence WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week'
                                WHEN 'monthly' THEN 'month' END AS part,
                CASE cadence WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
                             WHEN 'monthly' THEN INTERVAL 1 MONTH END AS step
         FROM live WHERE cadence IN ('daily', 'weekly', 'monthly')),
periods AS (SELECT *, unnest(generate_series(date_trunc(part, created) + step,
                                             {as_of_sql()} - step, step)) AS start FROM unit),
paid AS (SELECT DISTINCT plan_id, CAST(transaction_date AS DATE) AS day FROM savings_savingsaccount
         WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL),
met AS (SELECT DISTINCT u.plan_id, date_trunc(u.part, p.day) AS start
        FROM unit u JOIN paid p ON p.plan_id = u.plan_id),
marked AS (SELECT p.*, m.start IS NOT NULL AS met,
                  max(CASE WHEN m.start IS NOT NULL THEN p.start END)
                    OVER (PARTITION BY p.plan_id) AS latest
           FROM periods p LEFT JOIN met m ON m.plan_id = p.plan_id AND m.start = p.start)
SELECT plan_id, owner_id, cadence, count(*) AS due_periods,
       count(*) FILTER (WHERE met) AS met_periods,
       count(*) FILTER (WHERE latest IS NULL OR start > latest) AS missed_in_a_row
FROM marked GROUP BY plan_id, owner_id, cadence
"""


def goal_progress(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """What each plan with a savings target has saved, and the day it first reached it.

    ``plan_id, owner_id, target, saved, reached_on``. Balances are those at the
    end of a day; reversals lower them, but a target once reached keeps its
    day. The running balance steps over one row per plan and day, summed
    beforehand by the tasks that read the ledger.
    """
    aimed = plans.where(F.col("amount") > 0).select(F.col("id").alias("plan_id"), "owner_id",
                                                    F.col("amount").alias("target"))
    daily = (transactions(ledger, ["id", "plan_id", "confirmed_amount", "transaction_date",
                                   "created_on"])
             .groupBy("plan_id", happened_at().cast("date").alias("day"))
             .agg(F.sum(F.coalesce("confirmed_amount", F.lit(0))).alias("kobo")))
    balance = F.sum("kobo").over(Window.partitionBy("plan_id").orderBy("day"))
    progress = (daily.join(aimed, "plan_id").withColumn("balance", balance)
                .groupBy("plan_id").agg(
                    F.sum("kobo").alias("saved"),
                    F.min(F.when(F.col("balance") >= F.col("target"), F.col("day")))
                    .alias("reached_on")))
    return aimed.join(progress, "plan_id", "left").select(
        "plan_id", "owner_id", naira_or_zero("target").alias("target"),
        naira_or_zero("saved").alias("saved"), "reached_on")


GOAL_PROGRESS_SQL = f"""
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
running AS (SELECT plan_id, CAST(coalesce(transaction_date, created_on) AS DATE) AS day,
                   sum(coalesce(confirmed_amount, 0)) OVER (
                     PARTITION BY plan_id
                     ORDER BY CAST(coalesce(transaction_date, created_on) AS DATE)) AS balance
            FROM txn),
totals AS (SELECT plan_id, sum(confirmed_amount) AS saved FROM txn GROUP BY plan_id)
SELECT p.id AS plan_id, p.owner_id, {naira('p.amount')} AS target,
       {naira('coalesce(t.saved, 0)')} AS saved,
       (SELECT min(r.day) FROM running r WHERE r.plan_id = p.id AND r.balance >= p.amount)
         AS reached_on
FROM plans_plan p LEFT JOIN totals t ON t.plan_id = p.id WHERE p.amount > 0
"""
