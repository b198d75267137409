"""Plan-level stages: funding, kinds, liveness and inactivity.

Plan facts are derived from the ledger by aggregating it *per plan id first*
(distinct plan ids, or one row per plan) and only then joining to the plan
table, so a plan that receives a large share of all deposits never becomes a
hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import as_of_literal, days_between
from deposit_analytics.operators.ledger import is_inflow


def is_savings() -> Column:
    """The plan's regular-savings flag is 1 (NULL is not)."""
    return F.col("is_regular_savings") == 1


def is_investment() -> Column:
    """The plan's fund flag is 1 (NULL is not)."""
    return F.col("is_a_fund") == 1


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, 0 when it is false or NULL."""
    return F.when(condition, 1).otherwise(0)


def plan_kind() -> Column:
    """'Both', 'Savings', 'Investment' or 'Other' from the two kind flags (NULL is not 1)."""
    return (F.when(is_savings() & is_investment(), "Both")
            .when(is_savings(), "Savings")
            .when(is_investment(), "Investment")
            .otherwise("Other"))


def funded_plan_ids(ledger: DataFrame) -> DataFrame:
    """Distinct plan ids that received at least one inflow (any payer, any date)."""
    return ledger.where(is_inflow()).select("plan_id").distinct()


def funded_plans(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """``plan_id, owner_id, is_savings, is_investment`` for plans with an inflow.

    A semi join against the distinct funded plan ids: archived and deleted
    plans are included, ledger plan ids missing from the plan table give
    nothing, and NULL flags normalise to 0.
    """
    funded = funded_plan_ids(ledger).withColumnRenamed("plan_id", "id")
    return (plans.join(funded, "id", "left_semi")
            .select(F.col("id").alias("plan_id"), "owner_id",
                    flag(is_savings()).alias("is_savings"),
                    flag(is_investment()).alias("is_investment")))


def funded_plan_counts(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """``owner_id, savings_count, investment_count`` per owner of a funded plan.

    A plan with both flags counts in both columns. NULL owners form one row.
    """
    return (funded_plans(plans, ledger)
            .groupBy("owner_id")
            .agg(F.sum("is_savings").cast("bigint").alias("savings_count"),
                 F.sum("is_investment").cast("bigint").alias("investment_count")))


def multi_product_owners(plans: DataFrame, ledger: DataFrame,
                         min_savings: int = 1, min_investment: int = 1) -> DataFrame:
    """Owners whose funded savings and investment plan counts both reach the minimums."""
    return (funded_plan_counts(plans, ledger)
            .where((F.col("savings_count") >= min_savings)
                   & (F.col("investment_count") >= min_investment)))


def live_plans(plans: DataFrame) -> DataFrame:
    """``plan_id, owner_id, type, created_at`` for live savings or investment plans.

    Live means ``is_archived = 0`` and ``is_deleted = 0`` (a NULL flag fails)
    and at least one kind flag set. ``type`` prefers 'Savings' when both are.
    """
    live = ((F.col("is_archived") == 0) & (F.col("is_deleted") == 0)
            & (is_savings() | is_investment()))
    return (plans.where(live)
            .select(F.col("id").alias("plan_id"), "owner_id",
                    F.when(is_savings(), "Savings").otherwise("Investment").alias("type"),
                    F.col("created_on").alias("created_at")))


def last_inflow_date(ledger: DataFrame) -> DataFrame:
    """``plan_id, last_transaction_date``: calendar date of each plan's latest dated inflow."""
    return (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
            .groupBy("plan_id")
            .agg(F.max("transaction_date").cast("date").alias("last_transaction_date")))


def plan_inactivity(plans: DataFrame, ledger: DataFrame | None = None,
                    as_of: dt.date | str | None = None,
                    last: DataFrame | None = None) -> DataFrame:
    """Days since each live plan last received money, or since creation if never.

    Inflows dated after ``as_of`` still count (giving a negative age); the
    date only replaces "today". NULL when neither date is known. Instead of the
    ledger, ``last`` may supply a precomputed per-plan aggregate with ``plan_id`` and
    ``last_transaction_date``; its other columns are carried through.
    """
    if last is None:
        last = last_inflow_date(ledger)
    extra = [c for c in last.columns if c not in ("plan_id", "last_transaction_date")]
    joined = live_plans(plans).join(last, "plan_id", "left")
    since = F.coalesce(F.col("last_transaction_date"), F.col("created_at").cast("date"))
    return joined.select(
        "plan_id", "owner_id", "type", "last_transaction_date",
        days_between(since, as_of_literal(as_of)).alias("inactivity_days"),
        *extra,
    )


def dormant(plans: DataFrame, ledger: DataFrame | None = None,
            as_of: dt.date | str | None = None, idle_days: int = 365,
            last: DataFrame | None = None) -> DataFrame:
    """Live plans idle for strictly more than ``idle_days`` (unsorted)."""
    return (plan_inactivity(plans, ledger, as_of, last)
            .where(F.col("inactivity_days") > idle_days))


# Reference SQL (DuckDB) for the stages above, over the raw export views.

FUNDED_PLANS_SQL = """
SELECT id AS plan_id, owner_id,
       CASE WHEN is_regular_savings = 1 THEN 1 ELSE 0 END AS is_savings,
       CASE WHEN is_a_fund = 1 THEN 1 ELSE 0 END AS is_investment
FROM plans_plan
WHERE id IN (SELECT plan_id FROM savings_savingsaccount WHERE confirmed_amount > 0)
"""

FUNDED_PLAN_COUNTS_SQL = f"""
SELECT owner_id, CAST(sum(is_savings) AS BIGINT) AS savings_count,
       CAST(sum(is_investment) AS BIGINT) AS investment_count
FROM ({FUNDED_PLANS_SQL}) GROUP BY owner_id
"""

MULTI_PRODUCT_OWNERS_SQL = f"""
SELECT * FROM ({FUNDED_PLAN_COUNTS_SQL}) WHERE savings_count >= 1 AND investment_count >= 1
"""

LIVE_PLANS_SQL = """
SELECT id AS plan_id, owner_id,
       CASE WHEN is_regular_savings = 1 THEN 'Savings' ELSE 'Investment' END AS type,
       created_on AS created_at
FROM plans_plan
WHERE is_archived = 0 AND is_deleted = 0 AND (is_regular_savings = 1 OR is_a_fund = 1)
"""

PLAN_INACTIVITY_SQL = f"""
WITH last AS (
  SELECT plan_id, CAST(max(transaction_date) AS DATE) AS d FROM savings_savingsaccount
  WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL GROUP BY plan_id)
SELECT l.plan_id, l.owner_id, l.type, t.d AS last_transaction_date,
       CAST(date_diff('day', coalesce(t.d, CAST(l.created_at AS DATE)), DATE '2025-07-01')
            AS BIGINT) AS inactivity_days
FROM ({LIVE_PLANS_SQL}) l LEFT JOIN last t ON t.plan_id = l.plan_id
"""
