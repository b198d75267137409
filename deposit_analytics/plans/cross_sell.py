"""Cross-sell reports: who holds funded plans of both kinds, and who holds one.

Plan counts follow the *plan's* owner (a plan is funded by any payer), while
money follows the *ledger row's* owner. Both sides are aggregated to one row
per owner before they are joined to the customer table, so every join here
is one-to-one on the owner key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.money import naira_or_zero
from deposit_analytics.functions.text import display_name
from deposit_analytics.operators.ledger import deposit_totals, owner_inflow_sums
from deposit_analytics.operators.plans import funded_plan_counts, multi_product_owners
from deposit_analytics.plans.sql_common import NAME, TXN_CTES, naira


def cross_sell_customers(customers: DataFrame, plans: DataFrame, ledger: DataFrame,
                         min_savings: int = 1, min_investment: int = 1) -> DataFrame:
    """Customers with at least ``min_savings`` funded savings plans and
    ``min_investment`` funded investment plans, with their deposit total.

    An owner must be a customer and must have paid at least one inflow
    themselves. Sorted by ``total_deposits`` descending, then ``owner_id``.
    """
    eligible = multi_product_owners(plans, ledger, min_savings, min_investment)
    names = customers.select(F.col("id").alias("owner_id"), display_name().alias("name"))
    totals = deposit_totals(ledger)
    return (eligible.join(names, "owner_id", "inner")
            .join(totals, "owner_id", "inner")
            .select("owner_id", "name", "savings_count", "investment_count", "total_deposits")
            .orderBy(F.desc("total_deposits"), F.asc("owner_id")))


CROSS_SELL_CUSTOMERS_SQL = f"""
WITH {TXN_CTES},
funded AS (SELECT p.id, p.owner_id,
                  CASE WHEN p.is_regular_savings = 1 THEN 1 ELSE 0 END AS s,
                  CASE WHEN p.is_a_fund = 1 THEN 1 ELSE 0 END AS i
           FROM plans_plan p WHERE p.id IN (SELECT plan_id FROM inflow)),
counts AS (SELECT owner_id, CAST(sum(s) AS BIGINT) AS savings_count,
                  CAST(sum(i) AS BIGINT) AS investment_count
           FROM funded GROUP BY owner_id),
totals AS (SELECT owner_id, sum(confirmed_amount) AS kobo FROM inflow GROUP BY owner_id)
SELECT c.owner_id, {NAME} AS name, c.savings_count, c.investment_count,
       {naira('t.kobo')} AS total_deposits
FROM counts c JOIN users_customuser u ON u.id = c.owner_id
JOIN totals t ON t.owner_id = c.owner_id
WHERE c.savings_count >= 1 AND c.investment_count >= 1
ORDER BY total_deposits DESC, c.owner_id
"""


def cross_sell_targets(customers: DataFrame, plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Customers with funded plans of exactly one kind: candidates for the other.

    ``held_kind`` is the kind they hold and ``funded_count`` how many such
    funded plans; ``total_deposits`` is 0.00 when they never paid in
    themselves. Sorted by ``total_deposits`` descending, then ``customer_id``.
    """
    counts = funded_plan_counts(plans, ledger)
    one_kind = counts.where(
        ((F.col("savings_count") > 0) & (F.col("investment_count") == 0))
        | ((F.col("savings_count") == 0) & (F.col("investment_count") > 0)))
    kobo = owner_inflow_sums(ledger).select("owner_id", "inflow_kobo")
    people = customers.select(F.col("id").alias("owner_id"), display_name().alias("name"))
    return (one_kind.join(people, "owner_id", "inner")
            .join(kobo, "owner_id", "left")
            .select(F.col("owner_id").alias("customer_id"), "name",
                    F.when(F.col("savings_count") > 0, "Savings")
                    .otherwise("Investment").alias("held_kind"),
                    F.greatest("savings_count", "investment_count").alias("funded_count"),
                    naira_or_zero("inflow_kobo").alias("total_deposits"))
            .orderBy(F.desc("total_deposits"), F.asc("customer_id")))


CROSS_SELL_TARGETS_SQL = f"""
WITH {TXN_CTES},
funded AS (SELECT p.id, p.owner_id,
                  CASE WHEN p.is_regular_savings = 1 THEN 1 ELSE 0 END AS s,
                  CASE WHEN p.is_a_fund = 1 THEN 1 ELSE 0 END AS i
           FROM plans_plan p WHERE p.id IN (SELECT plan_id FROM inflow)),
counts AS (SELECT owner_id, CAST(sum(s) AS BIGINT) AS sc, CAST(sum(i) AS BIGINT) AS ic
           FROM funded GROUP BY owner_id),
totals AS (SELECT owner_id, sum(confirmed_amount) AS kobo FROM inflow GROUP BY owner_id)
SELECT u.id AS customer_id, {NAME} AS name,
       CASE WHEN c.sc > 0 THEN 'Savings' ELSE 'Investment' END AS held_kind,
       greatest(c.sc, c.ic) AS funded_count,
       {naira('coalesce(t.kobo, 0)')} AS total_deposits
FROM counts c JOIN users_customuser u ON u.id = c.owner_id
LEFT JOIN totals t ON t.owner_id = c.owner_id
WHERE (c.sc > 0 AND c.ic = 0) OR (c.sc = 0 AND c.ic > 0)
ORDER BY total_deposits DESC, customer_id
"""
