"""Dormancy reports: idle live plans, the money they hold, reactivations and history.

A plan's clock is reset only by an inflow (a strictly positive confirmed
amount) with a known date; a plan that never had one ages from its creation
date. ``as_of`` replaces "today" and filters nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import days_between, to_date
from deposit_analytics.functions.money import naira_or_zero
from deposit_analytics.operators.ledger import is_inflow, plan_inflow_totals
from deposit_analytics.operators.plans import dormant, live_plans
from deposit_analytics.plans.sql_common import as_of_sql, naira


def dormant_plans(plans: DataFrame, ledger: DataFrame, as_of: dt.date | str | None = None,
                  idle_days: int = 365) -> DataFrame:
    """Live savings or investment plans without an inflow for more than ``idle_days``.

    Sorted by ``inactivity_days`` descending, then ``plan_id``.
    """
    return (dormant(plans, ledger, as_of, idle_days)
            .orderBy(F.desc("inactivity_days"), F.asc("plan_id")))


DORMANT_PLANS_SQL = f"""
WITH live AS (
  SELECT id AS plan_id, owner_id,
         CASE WHEN is_regular_savings = 1 THEN 'Savings' ELSE 'Investment' END AS type,
         created_on
  FROM plans_plan
  WHERE is_archived = 0 AND is_deleted = 0 AND (is_regular_savings = 1 OR is_a_fund = 1)),
last AS (
  SELECT plan_id, CAST(max(transaction_date) AS DATE) AS d
  FROM savings_savingsaccount
  WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL GROUP BY plan_id),
aged AS (
  SELECT l.plan_id, l.owner_id, l.type, t.d AS last_transaction_date,
         CAST(date_diff('day', coalesce(t.d, CAST(l.created_on AS DATE)), {as_of_sql()})
              AS BIGINT) AS inactivity_days
  FROM live l LEFT JOIN last t ON t.plan_id = l.plan_id)
SELECT * FROM aged WHERE inactivity_days > 365
ORDER BY inactivity_days DESC, plan_id
"""


def dormant_value_at_risk(plans: DataFrame, ledger: DataFrame,
                          as_of: dt.date | str | None = None,
                          idle_days: int = 365) -> DataFrame:
    """Per owner of dormant plans: how many, how many never funded, the money
    ever paid into them (any payer, any date) and the longest idle time.

    One per-plan aggregate of distinct inflows carries both the dormancy
    clock and the money total, so the ledger is read and deduplicated once
    and joined to the plans once.
    """
    per_plan = plan_inflow_totals(ledger).select(
        "plan_id", F.col("last_inflow_at").cast("date").alias("last_transaction_date"),
        "inflow_kobo")
    return (dormant(plans, ledger, as_of, idle_days, last=per_plan)
            .groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("dormant_count"),
                 F.count_if(F.col("last_transaction_date").isNull()).alias("never_funded_count"),
                 F.sum(F.coalesce("inflow_kobo", F.lit(0))).alias("kobo"),
                 F.max("inactivity_days").alias("max_inactivity_days"))
            .select("owner_id", "dormant_count", "never_funded_count",
                    naira_or_zero("kobo").alias("lifetime_inflow"), "max_inactivity_days"))


DORMANT_VALUE_AT_RISK_SQL = f"""
WITH dormant AS ({DORMANT_PLANS_SQL.replace('ORDER BY inactivity_days DESC, plan_id', '')}),
txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
money AS (SELECT plan_id, sum(confirmed_amount) AS kobo FROM txn
          WHERE confirmed_amount > 0 GROUP BY plan_id)
SELECT d.owner_id, count(*) AS dormant_count,
       count(*) FILTER (WHERE d.last_transaction_date IS NULL) AS never_funded_count,
       {naira('coalesce(sum(m.kobo), 0)')} AS lifetime_inflow,
       max(d.inactivity_days) AS max_inactivity_days
FROM dormant d LEFT JOIN money m ON m.plan_id = d.plan_id
GROUP BY d.owner_id
"""


def plan_reactivations(plans: DataFrame, ledger: DataFrame, idle_days: int = 365) -> DataFrame:
    """Inflow dates that end a gap of more than ``idle_days`` since the plan's previous one.

    Inflows are first reduced to distinct (plan, calendar date) pairs with a
    partial aggregate, so a window partition holds at most one row per day
    of a plan's history however many deposits it receives.
    """
    days = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
            .select("plan_id", F.col("transaction_date").cast("date").alias("reactivated_on"))
            .distinct())
    known = plans.select(F.col("id").alias("plan_id"))
    days = days.join(known, "plan_id", "left_semi")
    previous = F.lag("reactivated_on").over(Window.partitionBy("plan_id").orderBy("reactivated_on"))
    gaps = (days.withColumn("previous_inflow_on", previous)
            .withColumn("gap_days", days_between(F.col("previous_inflow_on"),
                                                 F.col("reactivated_on"))))
    return (gaps.where(F.col("gap_days") > idle_days)
            .select("plan_id", "reactivated_on", "previous_inflow_on", "gap_days"))


PLAN_REACTIVATIONS_SQL = """
WITH days AS (
  SELECT DISTINCT plan_id, CAST(transaction_date AS DATE) AS d
  FROM savings_savingsaccount
  WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL
    AND plan_id IN (SELECT id FROM plans_plan)),
gaps AS (
  SELECT plan_id, d AS reactivated_on,
         lag(d) OVER (PARTITION BY plan_id ORDER BY d) AS previous_inflow_on
  FROM days)
SELECT plan_id, reactivated_on, previous_inflow_on,
       CAST(date_diff('day', previous_inflow_on, reactivated_on) AS BIGINT) AS gap_days
FROM gaps WHERE date_diff('day', previous_inflow_on, reactivated_on) > 365
"""


def _month_ends(spark, first: dt.date, last: dt.date) -> DataFrame:
    """Calendar of month ends from ``first``'s month to ``last``'s month."""
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    start = dt.date(first.year, first.month, 1)
    return spark.range(months).select(
        F.last_day(F.add_months(F.lit(start), F.col("id").cast("int"))).alias("month_end"))


def dormancy_trend(plans: DataFrame, ledger: DataFrame, idle_days: int = 365,
                   first_month: dt.date | str = "2016-01-31",
                   last_month: dt.date | str = "2025-06-30") -> DataFrame:
    """Month-end counts of live plans and of dormant ones, using only ledger
    activity dated on or before each month end.

    Instead of pairing every plan with every month end, each plan contributes
    a few interval events: +1 live from its creation month; and for each span
    between consecutive inflow dates (or from creation to the first inflow),
    +1 dormant from the first month end past the idle limit and -1 at the
    month end where the next inflow resets the clock. Events are summed per
    month end and turned into counts by a running sum over the (small) month
    calendar. It is one pass: live plans joined to their distinct inflow
    days, one window per plan (its partitioning is the join's), and the
    events generated row by row. Work is linear in the distinct inflow days.
    """
    first, last = to_date(first_month), to_date(last_month)
    live = (live_plans(plans).where(F.col("created_at").isNotNull())
            .select("plan_id", F.col("created_at").cast("date").alias("created")))
    days = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
            .select("plan_id", F.col("transaction_date").cast("date").alias("day"))
            .distinct())
    # One row per (live plan, inflow day); a never-funded plan keeps one row with NULL day.
    by_plan = Window.partitionBy("plan_id").orderBy("day")
    history = (live.join(days, "plan_id", "left")
               .withColumn("seq", F.row_number().over(by_plan))
               .withColumn("next_day", F.lead("day").over(by_plan)))
    created, day, next_day = F.col("created"), F.col("day"), F.col("next_day")
    first_row = F.col("seq") == 1

    def event(cond, when_col, live_delta: int, dormant_delta: int):
        return F.when(cond, F.struct(F.last_day(when_col).alias("month_end"),
                                     F.lit(live_delta).alias("live"),
                                     F.lit(dormant_delta).alias("dormant")))

    # Creation to first inflow, only when no inflow falls on or before creation.
    from_creation = F.date_add(created, idle_days + 1)
    creation_span = first_row & (day.isNull() | (day > created))
    creation_open = creation_span & (day.isNull() | (from_creation < day))
    creation_ends = creation_span & day.isNotNull() & (from_creation < day)
    # After each inflow date, until the next one (never before creation).
    from_inflow = F.greatest(created, F.date_add(day, idle_days + 1))
    inflow_open = day.isNotNull() & (next_day.isNull() | (from_inflow < next_day))
    inflow_ends = day.isNotNull() & next_day.isNotNull() & (from_inflow < next_day)
    events = F.array_compact(F.array(
        event(first_row, created, 1, 0),
        event(creation_open, from_creation, 0, 1),
        event(creation_ends, day, 0, -1),
        event(inflow_open, from_inflow, 0, 1),
        event(inflow_ends, next_day, 0, -1),
    ))
    first_end = F.last_day(F.lit(first))
    deltas = (history.select(F.explode(events).alias("e")).select("e.*")
              .where(F.col("month_end") <= F.last_day(F.lit(last)))
              .groupBy(F.greatest(F.col("month_end"), first_end).alias("month_end"))
              .agg(F.sum("live").alias("live"), F.sum("dormant").alias("dormant")))
    calendar = _month_ends(plans.sparkSession, first, last)
    # The running sum spans the month calendar only (one row per month).
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(deltas, "month_end", "left")
            .select("month_end",
                    F.sum(F.coalesce("live", F.lit(0))).over(running).cast("bigint")
                    .alias("live_plans"),
                    F.sum(F.coalesce("dormant", F.lit(0))).over(running).cast("bigint")
                    .alias("dormant_plans")))


DORMANCY_TREND_SQL = """
WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) t(m)),
live AS (
  SELECT id AS plan_id, CAST(created_on AS DATE) AS created FROM plans_plan
  WHERE is_archived = 0 AND is_deleted = 0 AND (is_regular_savings = 1 OR is_a_fund = 1)
    AND created_on IS NOT NULL),
days AS (
  SELECT DISTINCT plan_id, CAST(transaction_date AS DATE) AS d FROM savings_savingsaccount
  WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL),
pairs AS (
  SELECT m.month_end, l.plan_id, l.created, max(d.d) AS last_day
  FROM months m JOIN live l ON l.created <= m.month_end
  LEFT JOIN days d ON d.plan_id = l.plan_id AND d.d <= m.month_end
  GROUP BY ALL),
counts AS (
  SELECT month_end, count(*) AS live_plans,
         count(*) FILTER (WHERE date_diff('day', coalesce(last_day, created), month_end) > 365)
           AS dormant_plans
  FROM pairs GROUP BY month_end)
SELECT m.month_end, coalesce(c.live_plans, 0) AS live_plans,
       coalesce(c.dormant_plans, 0) AS dormant_plans
FROM months m LEFT JOIN counts c USING (month_end)
ORDER BY m.month_end
"""


def customer_reactivations(customers: DataFrame, ledger: DataFrame,
                           idle_days: int = 365) -> DataFrame:
    """Customers paying in again after more than ``idle_days`` without any inflow.

    One row per customer and inflow date (ledger rows they paid, positive
    amount, known date) whose previous inflow date is more than ``idle_days``
    earlier: ``customer_id, reactivated_on, previous_inflow_on, gap_days``.
    A customer's first inflow is never a reactivation. Rows are reduced to
    distinct (payer, day) pairs first, so a window partition holds at most
    one row per day of a customer's history.
    """
    days = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
            .select(F.col("owner_id").alias("customer_id"),
                    F.col("transaction_date").cast("date").alias("reactivated_on"))
            .distinct()
            .join(customers.select(F.col("id").alias("customer_id")), "customer_id",
                  "left_semi"))
    previous = F.lag("reactivated_on").over(
        Window.partitionBy("customer_id").orderBy("reactivated_on"))
    gaps = (days.withColumn("previous_inflow_on", previous)
            .withColumn("gap_days", days_between(F.col("previous_inflow_on"),
                                                 F.col("reactivated_on"))))
    return (gaps.where(F.col("gap_days") > idle_days)
            .select("customer_id", "reactivated_on", "previous_inflow_on", "gap_days"))


CUSTOMER_REACTIVATIONS_SQL = """
WITH days AS (
  SELECT DISTINCT owner_id AS customer_id, CAST(transaction_date AS DATE) AS d
  FROM savings_savingsaccount
  WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL
    AND owner_id IN (SELECT id FROM users_customuser)),
gaps AS (
  SELECT customer_id, d AS reactivated_on,
         lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS previous_inflow_on
  FROM days)
SELECT customer_id, reactivated_on, previous_inflow_on,
       CAST(date_diff('day', previous_inflow_on, reactivated_on) AS BIGINT) AS gap_days
FROM gaps WHERE date_diff('day', previous_inflow_on, reactivated_on) > 365
"""
