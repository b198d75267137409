"""How long new customers keep paying in, by the month they joined."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import as_of_literal, month_start
from deposit_analytics.functions.money import divide_half_up
from deposit_analytics.operators.ledger import is_inflow
from deposit_analytics.plans.sql_common import as_of_sql


def cohort_retention(customers: DataFrame, ledger: DataFrame,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Share of each monthly sign-up cohort that paid in, month by month after joining.

    ``cohort_month, month_number, cohort_size, active_customers,
    retention_rate``, with a row for every calendar month that ended before
    ``as_of``, silent ones included; month 0 is the joining month. The ledger
    is reduced to one row per payer and month before it meets the customers;
    the grid of months is built from the cohorts, of which there are as many
    as months.
    """
    joined = customers.where(F.col("date_joined").isNotNull()).select(
        F.col("id").alias("owner_id"), month_start(F.col("date_joined")).alias("cohort_month"))
    paying = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
              .select("owner_id", month_start(F.col("transaction_date")).alias("month")).distinct())

    def number(month):
        return (12 * (F.year(month) - F.year("cohort_month"))
                + F.month(month) - F.month("cohort_month"))

    active = (paying.join(joined, "owner_id")
              .groupBy("cohort_month", number("month").alias("month_number"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # The month that holds as_of has not ended before it.
    months = number(as_of_literal(as_of))
    grid = (joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
            .where(months > 0)
            .withColumn("month_number", F.explode(F.sequence(F.lit(0), months - 1))))
    count = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_size", count.alias("active_customers"),
        divide_half_up(count.cast("decimal(20,0)"), F.col("cohort_size"), 6, "decimal(7,6)")
        .alias("retention_rate"))


COHORT_RETENTION_SQL = f"""
WITH joined AS (SELECT id, CAST(date_trunc('month', date_joined) AS DATE) AS cohort_month
                FROM users_customuser WHERE date_joined IS NOT NULL),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month),
grid AS (SELECT cohort_month, cohort_size, CAST(unnest(range(
           date_diff('month', cohort_month, {as_of_sql()}))) AS INTEGER) AS month_number
         FROM cohorts WHERE cohort_month < date_trunc('month', {as_of_sql()})),
active AS (SELECT j.cohort_month, date_diff('month', j.cohort_month, s.transaction_date) AS k,
                  count(DISTINCT j.id) AS n
           FROM savings_savingsaccount s JOIN joined j ON j.id = s.owner_id
           WHERE s.confirmed_amount > 0 AND s.transaction_date IS NOT NULL GROUP BY ALL)
SELECT g.cohort_month, g.month_number, g.cohort_size, coalesce(a.n, 0) AS active_customers,
       CAST(((2 * coalesce(a.n, 0) * 1000000 + g.cohort_size) // (2 * g.cohort_size))
            * 0.000001 AS DECIMAL(7,6)) AS retention_rate
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.k = g.month_number
"""
