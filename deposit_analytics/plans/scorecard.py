"""One row per customer combining every per-customer measure of the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import as_of_literal, completed_months, days_between
from deposit_analytics.functions.money import naira_or_zero
from deposit_analytics.functions.text import display_name
from deposit_analytics.operators.customers import clv_from, tier_of
from deposit_analytics.operators.ledger import last_inflow, owner_activity, rate_from
from deposit_analytics.operators.plans import is_investment, is_savings
from deposit_analytics.plans.sql_common import (
    TXN_CTES,
    cents,
    clv_ctes,
    naira,
    rate_decimal,
    tiers_ctes,
)


def customer_scorecard(customers: DataFrame, plans: DataFrame, ledger: DataFrame,
                       as_of: dt.date | str | None = None, idle_days: int = 365) -> DataFrame:
    """Frequency tier, tenure, lifetime value, deposits, cross-sell status and
    dormant plan count for every customer, each as its own report defines it.

    The ledger is read twice, once per grain: a per-payer profile (monthly
    rate and inflow totals from one deduplication) and a per-plan latest
    inflow (which also marks funded plans). The plan side is rolled up to
    one row per owner (funded plans of each kind, dormant plans) in a single
    aggregate, so the final joins are one-to-one on the customer key.
    """
    profile = owner_activity(ledger).withColumnRenamed("owner_id", "customer_id")
    people = customers.select(F.col("id").alias("customer_id"), display_name().alias("name"),
                              completed_months(F.col("date_joined"), as_of)
                              .alias("tenure_months"))
    per_plan = last_inflow(ledger).select(
        F.col("plan_id").alias("id"), F.lit(True).alias("funded"),
        F.col("last_inflow_at").cast("date").alias("last_day"))
    live = ((F.col("is_archived") == 0) & (F.col("is_deleted") == 0)
            & (is_savings() | is_investment()))
    since = F.coalesce(F.col("last_day"), F.col("created_on").cast("date"))
    idle = live & (days_between(since, as_of_literal(as_of)) > idle_days)
    funded = F.coalesce(F.col("funded"), F.lit(False))
    per_owner = (plans.join(per_plan, "id", "left")
                 .groupBy(F.col("owner_id").alias("customer_id"))
                 .agg(F.count_if(funded & is_savings()).alias("savings_count"),
                      F.count_if(funded & is_investment()).alias("investment_count"),
                      F.count_if(F.coalesce(idle, F.lit(False))).alias("dormant_plan_count")))
    joined = (people.join(profile, "customer_id", "left")
              .join(per_owner, "customer_id", "left"))
    rate = rate_from(F.col("txns"), F.col("active_months"))
    cross_sell = ((F.coalesce(F.col("savings_count"), F.lit(0)) >= 1)
                  & (F.coalesce(F.col("investment_count"), F.lit(0)) >= 1)
                  & F.col("inflow_kobo").isNotNull())
    return joined.select(
        "customer_id", "name",
        rate.alias("monthly_rate"),
        tier_of(rate).alias("frequency_category"),
        "tenure_months",
        clv_from(F.col("inflow_kobo"), F.col("inflow_count"), F.col("tenure_months"))
        .alias("estimated_clv"),
        naira_or_zero("inflow_kobo").alias("total_deposits"),
        cross_sell.alias("is_cross_sell"),
        F.coalesce(F.col("dormant_plan_count"), F.lit(0)).cast("bigint")
        .alias("dormant_plan_count"),
    )


CUSTOMER_SCORECARD_SQL = f"""
WITH {TXN_CTES},{tiers_ctes()},{clv_ctes()},
funded AS (SELECT p.owner_id,
                  CASE WHEN p.is_regular_savings = 1 THEN 1 ELSE 0 END AS s,
                  CASE WHEN p.is_a_fund = 1 THEN 1 ELSE 0 END AS i
           FROM plans_plan p WHERE p.id IN (SELECT plan_id FROM inflow)),
both_kinds AS (SELECT owner_id FROM funded GROUP BY owner_id
               HAVING sum(s) >= 1 AND sum(i) >= 1),
live AS (SELECT id, owner_id, created_on FROM plans_plan
         WHERE is_archived = 0 AND is_deleted = 0
           AND (is_regular_savings = 1 OR is_a_fund = 1)),
last AS (SELECT plan_id, CAST(max(transaction_date) AS DATE) AS d FROM savings_savingsaccount
         WHERE confirmed_amount > 0 AND transaction_date IS NOT NULL GROUP BY plan_id),
idle AS (SELECT l.owner_id, count(*) AS n
         FROM live l LEFT JOIN last t ON t.plan_id = l.id
         WHERE date_diff('day', coalesce(t.d, CAST(l.created_on AS DATE)), DATE '2025-07-01') > 365
         GROUP BY l.owner_id)
SELECT c.customer_id, c.name, {rate_decimal('t.rate_u')} AS monthly_rate, t.frequency_category,
       c.tenure_months, {cents('c.clv_cents')} AS estimated_clv,
       {naira('coalesce(s.kobo, 0)')} AS total_deposits,
       (b.owner_id IS NOT NULL AND s.kobo IS NOT NULL) AS is_cross_sell,
       coalesce(i.n, 0) AS dormant_plan_count
FROM clv c JOIN tiered t ON t.owner_id = c.customer_id
LEFT JOIN sums s ON s.owner_id = c.customer_id
LEFT JOIN both_kinds b ON b.owner_id = c.customer_id
LEFT JOIN idle i ON i.owner_id = c.customer_id
"""
