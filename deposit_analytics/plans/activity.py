"""Activity reports: money in per month and per plan kind, first deposits, top payers.

Month-level reports group by the first day of the calendar month of
``transaction_date``. Distinct-customer counts are computed by first reducing
to one row per (month, customer) with a partial aggregate and then counting,
which avoids the row explosion of Spark's multi-distinct ``Expand`` plan and
keeps a customer with many transactions from weighing on any one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import days_between, month_start
from deposit_analytics.functions.money import kobo_to_naira, naira_or_zero
from deposit_analytics.functions.text import display_name
from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.operators.ledger import (
    inflows,
    is_inflow,
    owner_inflow_sums,
    plan_inflow_totals,
)
from deposit_analytics.operators.plans import plan_kind
from deposit_analytics.plans.sql_common import NAME, TXN_CTES, naira


def monthly_inflow_totals(ledger: DataFrame) -> DataFrame:
    """Per calendar month: inflow count, distinct paying customers and money in.

    Inflows without a transaction date are left out; post-dated months appear.
    """
    dated = (inflows(ledger.where(F.col("transaction_date").isNotNull()),
                     ["id", "owner_id", "confirmed_amount", "transaction_date"])
             .withColumn("month", month_start(F.col("transaction_date"))))
    per_payer = (dated.groupBy("month", "owner_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("confirmed_amount").alias("kobo")))
    return (per_payer.groupBy("month")
            .agg(F.sum("n").alias("inflow_count"),
                 F.count("owner_id").alias("payer_count"),
                 F.sum("kobo").alias("kobo"))
            .select("month", "inflow_count", "payer_count",
                    kobo_to_naira("kobo").alias("inflow_total"))
            .orderBy("month"))


MONTHLY_INFLOW_TOTALS_SQL = f"""
WITH {TXN_CTES}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) AS inflow_count, count(DISTINCT owner_id) AS payer_count,
       {naira('sum(confirmed_amount)')} AS inflow_total
FROM inflow WHERE transaction_date IS NOT NULL
GROUP BY ALL ORDER BY month
"""


def monthly_active_savers(ledger: DataFrame) -> DataFrame:
    """Per calendar month: distinct customers transacting and distinct customers paying in.

    Only records with a known date and payer count; any amount makes a
    customer active, a positive one makes them a depositor.
    """
    per_payer = (ledger.where(F.col("transaction_date").isNotNull()
                              & F.col("owner_id").isNotNull())
                 .groupBy(month_start(F.col("transaction_date")).alias("month"), "owner_id")
                 .agg(F.max(is_inflow()).alias("paid_in")))
    return (per_payer.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_savers"),
                 F.count_if(F.col("paid_in")).alias("depositing_savers"))
            .orderBy("month"))


MONTHLY_ACTIVE_SAVERS_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(DISTINCT owner_id) AS active_savers,
       count(DISTINCT owner_id) FILTER (WHERE confirmed_amount > 0) AS depositing_savers
FROM savings_savingsaccount
WHERE transaction_date IS NOT NULL AND owner_id IS NOT NULL
GROUP BY ALL ORDER BY month
"""


def first_deposit_lag(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """When each paying customer's first dated inflow came, and how many days
    after joining (negative if before; NULL if the join date is unknown)."""
    first = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
             .groupBy("owner_id")
             .agg(F.min("transaction_date").alias("first_inflow_at")))
    people = customers.select(F.col("id").alias("owner_id"), "date_joined")
    return (people.join(first, "owner_id", "inner")
            .select(F.col("owner_id").alias("customer_id"), "first_inflow_at",
                    days_between(F.col("date_joined"), F.col("first_inflow_at"))
                    .alias("days_to_first_inflow")))


FIRST_DEPOSIT_LAG_SQL = """
WITH firsts AS (
  SELECT owner_id, min(transaction_date) AS first_inflow_at FROM savings_savingsaccount
  WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL GROUP BY owner_id)
SELECT u.id AS customer_id, f.first_inflow_at,
       CAST(date_diff('day', CAST(u.date_joined AS DATE), CAST(f.first_inflow_at AS DATE))
            AS BIGINT) AS days_to_first_inflow
FROM users_customuser u JOIN firsts f ON f.owner_id = u.id
"""


def top_depositors(customers: DataFrame, ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest inflow totals, ties to the smaller id.

    ``orderBy(...).limit(k)`` plans as a top-k (each partition keeps its best
    ``k`` before one merge), so no full sort of the customer base happens;
    the rank is then numbered over those ``k`` rows only.
    """
    sums = owner_inflow_sums(ledger).withColumnRenamed("owner_id", "customer_id")
    people = customers.select(F.col("id").alias("customer_id"), display_name().alias("name"))
    best = (people.join(sums, "customer_id", "inner")
            .select("customer_id", "name", kobo_to_naira("inflow_kobo").alias("total_deposits"))
            .orderBy(F.desc("total_deposits"), F.asc("customer_id"))
            .limit(k))
    order = Window.orderBy(F.desc("total_deposits"), F.asc("customer_id"))
    return (best.select(F.row_number().over(order).cast("int").alias("rank"),
                        "customer_id", "name", "total_deposits")
            .orderBy("rank"))


TOP_DEPOSITORS_SQL = f"""
WITH {TXN_CTES},
totals AS (SELECT owner_id, sum(confirmed_amount) AS kobo FROM inflow GROUP BY owner_id)
SELECT CAST(row_number() OVER (ORDER BY t.kobo DESC, u.id) AS INTEGER) AS rank,
       u.id AS customer_id, {NAME} AS name, {naira('t.kobo')} AS total_deposits
FROM users_customuser u JOIN totals t ON t.owner_id = u.id
ORDER BY rank LIMIT 100
"""


def plan_kind_inflow_summary(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Plans, funded plans and inflow money per plan kind.

    Kinds are 'Both', 'Savings', 'Investment' and 'Other'; inflows into a NULL
    or unknown plan id fall under 'Unknown'. The ledger is reduced to one row
    per plan id before the full outer join with the plan table.
    """
    per_plan = plan_inflow_totals(ledger).select("plan_id", "inflow_count", "inflow_kobo")
    kinds = plans.select(F.col("id").alias("plan_id"), plan_kind().alias("kind"),
                         F.lit(True).alias("listed"))
    joined = kinds.join(per_plan, "plan_id", "full_outer")
    return (joined.groupBy(F.coalesce("kind", F.lit("Unknown")).alias("plan_kind"))
            .agg(F.count_if(F.col("listed").isNotNull()).alias("plans"),
                 F.count_if(F.col("listed").isNotNull() & (F.col("inflow_count") > 0))
                 .alias("funded_plans"),
                 F.sum(F.coalesce("inflow_count", F.lit(0))).alias("inflow_count"),
                 F.sum(F.coalesce("inflow_kobo", F.lit(0))).alias("kobo"))
            .select("plan_kind", "plans", "funded_plans",
                    F.col("inflow_count").cast("bigint").alias("inflow_count"),
                    naira_or_zero("kobo").alias("inflow_total"))
            .orderBy("plan_kind"))


PLAN_KIND_INFLOW_SUMMARY_SQL = f"""
WITH {TXN_CTES},
kinds AS (
  SELECT id, CASE WHEN is_regular_savings = 1 AND is_a_fund = 1 THEN 'Both'
                  WHEN is_regular_savings = 1 THEN 'Savings'
                  WHEN is_a_fund = 1 THEN 'Investment' ELSE 'Other' END AS kind
  FROM plans_plan),
plan_counts AS (
  SELECT kind, count(*) AS plans,
         count(*) FILTER (WHERE id IN (SELECT plan_id FROM inflow)) AS funded_plans
  FROM kinds GROUP BY kind),
money AS (
  SELECT coalesce(k.kind, 'Unknown') AS kind, count(*) AS inflow_count,
         sum(i.confirmed_amount) AS kobo
  FROM inflow i LEFT JOIN kinds k ON k.id = i.plan_id GROUP BY ALL)
SELECT coalesce(p.kind, m.kind) AS plan_kind, coalesce(p.plans, 0) AS plans,
       coalesce(p.funded_plans, 0) AS funded_plans, coalesce(m.inflow_count, 0) AS inflow_count,
       {naira('coalesce(m.kobo, 0)')} AS inflow_total
FROM plan_counts p FULL OUTER JOIN money m ON m.kind = p.kind
ORDER BY plan_kind
"""


def plan_deposit_totals(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per plan: count and sum of inflows received (any payer) and first and last inflow times."""
    per_plan = plan_inflow_totals(ledger)
    return (plans.select(F.col("id").alias("plan_id"), "owner_id")
            .join(per_plan, "plan_id", "left")
            .select("plan_id", "owner_id",
                    F.coalesce("inflow_count", F.lit(0)).cast("bigint").alias("inflow_count"),
                    naira_or_zero("inflow_kobo").alias("inflow_total"),
                    "first_inflow_at", "last_inflow_at"))


PLAN_DEPOSIT_TOTALS_SQL = f"""
WITH {TXN_CTES},
per_plan AS (SELECT plan_id, count(*) AS n, sum(confirmed_amount) AS kobo,
                    min(transaction_date) AS first_at, max(transaction_date) AS last_at
             FROM inflow GROUP BY plan_id)
SELECT p.id AS plan_id, p.owner_id, coalesce(q.n, 0) AS inflow_count,
       {naira('coalesce(q.kobo, 0)')} AS inflow_total,
       q.first_at AS first_inflow_at, q.last_at AS last_inflow_at
FROM plans_plan p LEFT JOIN per_plan q ON q.plan_id = p.id
"""


def third_party_deposits(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per plan owner and calendar month: inflows paid into the owner's plans
    by someone else — how many, from how many distinct payers, and how much.

    A measure of third-party funding (family, employers, group savings).
    Inflows are distinct ids with a known date, payer and plan; the plan's
    owner comes from a lookup that salts very hot plans.
    """
    dated = inflows(ledger.where(F.col("transaction_date").isNotNull()
                                 & F.col("owner_id").isNotNull()),
                    ["id", "plan_id", "owner_id", "confirmed_amount", "transaction_date"])
    owners = (plans.where(F.col("owner_id").isNotNull())
              .select(F.col("id").alias("plan_id"), F.col("owner_id").alias("plan_owner")))
    paid_in = (lookup_join(dated, owners, "plan_id", how="inner",
                           counts_from=ledger.select("plan_id"))
               .where(F.col("owner_id") != F.col("plan_owner")))
    per_payer = (paid_in.groupBy("plan_owner", month_start(F.col("transaction_date"))
                                 .alias("month"), "owner_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("confirmed_amount").alias("kobo")))
    return (per_payer.groupBy("plan_owner", "month")
            .agg(F.sum("n").alias("deposits"), F.count(F.lit(1)).alias("payers"),
                 F.sum("kobo").alias("kobo"))
            .select(F.col("plan_owner").alias("owner_id"), "month", "deposits", "payers",
                    kobo_to_naira("kobo").alias("amount")))


THIRD_PARTY_DEPOSITS_SQL = f"""
WITH {TXN_CTES}
SELECT p.owner_id, CAST(date_trunc('month', i.transaction_date) AS DATE) AS month,
       count(*) AS deposits, count(DISTINCT i.owner_id) AS payers,
       {naira('sum(i.confirmed_amount)')} AS amount
FROM inflow i JOIN plans_plan p ON p.id = i.plan_id
WHERE i.transaction_date IS NOT NULL AND i.owner_id IS NOT NULL AND p.owner_id IS NOT NULL
  AND i.owner_id <> p.owner_id
GROUP BY ALL
"""
