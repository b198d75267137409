"""Customer lifetime value under a 0.1% margin per transaction.

``CLV = (inflows / tenure_months) * 12 * (0.001 * mean inflow)``; the inflow
count cancels, leaving ``0.012 * total inflow / tenure_months``, which is
computed exactly in decimal arithmetic and rounded half up to kobo.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import completed_months, to_date
from deposit_analytics.functions.money import divide_half_up, naira_or_zero
from deposit_analytics.operators.customers import clv_from, customer_value, tier_of, tier_rank
from deposit_analytics.operators.ledger import inflows, owner_activity, rate_from
from deposit_analytics.operators.ranking import with_rank
from deposit_analytics.plans.sql_common import (
    NAME,
    TXN_CTES,
    cents,
    clv_ctes,
    tenure,
    tiers_ctes,
)


def customer_lifetime_value(customers: DataFrame, ledger: DataFrame,
                            as_of: dt.date | str | None = None,
                            margin_bp: int = 10) -> DataFrame:
    """Every customer's tenure, inflow count and estimated lifetime value.

    ``margin_bp`` is the profit per transaction in basis points of its value.
    Sorted by ``estimated_clv`` descending, then ``customer_id``.
    """
    return (customer_value(customers, ledger, as_of, margin_bp).drop("inflow_kobo")
            .orderBy(F.desc("estimated_clv"), F.asc("customer_id")))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {TXN_CTES},{clv_ctes()}
SELECT customer_id, name, tenure_months, total_transactions,
       {cents('clv_cents')} AS estimated_clv
FROM clv ORDER BY estimated_clv DESC, customer_id
"""

CUSTOMER_TENURE_SQL = f"""
SELECT u.id AS customer_id, {NAME} AS name, {tenure('u.date_joined')} AS tenure_months
FROM users_customuser u
"""


def clv_by_frequency_tier(customers: DataFrame, ledger: DataFrame,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Lifetime value summarised per frequency tier, High to Low.

    ``valued_count`` counts customers with a positive value; ``mean_clv`` is
    ``total_clv / customer_count`` rounded half up to kobo. Each customer's
    rate and value come from one per-payer profile of the ledger joined once
    to the customer table.
    """
    profile = owner_activity(ledger).withColumnRenamed("owner_id", "id")
    scored = customers.select("id", "date_joined").join(profile, "id", "left").select(
        tier_of(rate_from(F.col("txns"), F.col("active_months"))).alias("frequency_category"),
        clv_from(F.col("inflow_kobo"), F.col("inflow_count"),
                 completed_months(F.col("date_joined"), as_of)).alias("estimated_clv"))
    summary = (scored.groupBy("frequency_category")
               .agg(F.count(F.lit(1)).alias("customer_count"),
                    F.count_if(F.col("estimated_clv") > 0).alias("valued_count"),
                    F.sum("estimated_clv").alias("clv_sum")))
    return (summary.select(
        "frequency_category", "customer_count", "valued_count",
        F.col("clv_sum").cast("decimal(20,2)").alias("total_clv"),
        divide_half_up(F.col("clv_sum"), F.col("customer_count"), 2, "decimal(20,2)")
        .alias("mean_clv"))
        .orderBy(tier_rank(F.col("frequency_category"))))


CLV_BY_FREQUENCY_TIER_SQL = f"""
WITH {TXN_CTES},{tiers_ctes()},{clv_ctes()}
SELECT t.frequency_category, count(*) AS customer_count,
       count(*) FILTER (WHERE c.clv_cents > 0) AS valued_count,
       {cents('sum(c.clv_cents)')} AS total_clv,
       {cents('(2 * sum(c.clv_cents)::HUGEINT + count(*)) // (2 * count(*))')} AS mean_clv
FROM tiered t JOIN clv c ON c.customer_id = t.owner_id
GROUP BY t.frequency_category
ORDER BY CASE t.frequency_category WHEN 'High Frequency' THEN 1
                                   WHEN 'Medium Frequency' THEN 2 ELSE 3 END
"""


BACKTEST_CUTOFF = dt.date(2024, 7, 1)
BANDS = 10


def clv_backtest(customers: DataFrame, ledger: DataFrame,
                 cutoff: dt.date | str = BACKTEST_CUTOFF, margin_bp: int = 10) -> DataFrame:
    """Lifetime values estimated at ``cutoff`` against the margin of the year after it.

    Customers who had joined by then are ranked by their estimate, from the
    ledger before the cutoff, and cut into ten equal bands (band 0: no value).
    Each band shows how many they are, what was estimated, what they brought
    in, and the mean absolute error. One pass over the ledger gives both sums
    per customer. Ranks are exact, over range-partitioned customers.
    """
    start = F.lit(to_date(cutoff)).cast("timestamp_ntz")
    end = F.add_months(F.lit(to_date(cutoff)), 12).cast("timestamp_ntz")
    at, kobo = F.col("transaction_date"), F.col("confirmed_amount")
    sums = (inflows(ledger.where(at < end), ["id", "owner_id", "confirmed_amount",
                                             "transaction_date"])
            .groupBy(F.col("owner_id").alias("id"))
            .agg(F.sum(F.when(at < start, kobo)).alias("past_kobo"),
                 F.count_if(at < start).alias("past_count"),
                 F.sum(F.when(at >= start, kobo)).alias("next_kobo")))
    tenure_months = completed_months(F.col("date_joined"), cutoff)
    margin = divide_half_up(naira_or_zero("next_kobo") * margin_bp, F.lit(10_000), 2,
                            "decimal(20,2)")
    valued = (customers.where(F.col("date_joined") < start).select("id", "date_joined")
              .join(sums, "id", "left")
              .select("id", clv_from(F.col("past_kobo"), F.col("past_count"), tenure_months,
                                     margin_bp).alias("estimated"), margin.alias("realised")))
    # Customers without a value come last, so they don't shift the others' ranks.
    ranked, _ = with_rank(valued, [F.desc("estimated"), F.asc("id")], "position", "clv-ranks")
    count = ranked.where("estimated > 0").count()
    band = F.when(F.col("estimated") > 0, F.ceil(
        ((F.col("position") + 1) * BANDS).cast("decimal(20,0)") / F.lit(max(count, 1)))).otherwise(0)
    error = F.sum(F.abs(F.col("estimated") - F.col("realised")))
    return (ranked.groupBy(band.cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("estimated").cast("decimal(20,2)").alias("estimated_total"),
                 F.sum("realised").cast("decimal(20,2)").alias("realised_total"),
                 error.cast("decimal(20,2)").alias("error"))
            .select("band", "customer_count", "estimated_total", "realised_total",
                    divide_half_up(F.col("error"), F.col("customer_count"), 2, "decimal(20,2)")
                    .alias("mean_abs_error"))
            .orderBy("band"))


CLV_BACKTEST_SQL = f"""
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
inflow AS (SELECT * FROM txn WHERE confirmed_amount > 0
           AND transaction_date < TIMESTAMP '2024-07-01'),
{clv_ctes(BACKTEST_CUTOFF)},
next AS (SELECT owner_id, sum(confirmed_amount)::HUGEINT AS kobo FROM txn
         WHERE confirmed_amount > 0 AND transaction_date >= TIMESTAMP '2024-07-01'
           AND transaction_date < TIMESTAMP '2025-07-01' GROUP BY owner_id),
pairs AS (SELECT c.customer_id, c.clv_cents AS est, (coalesce(n.kobo, 0) + 500) // 1000 AS got
          FROM clv c JOIN users_customuser u ON u.id = c.customer_id
          LEFT JOIN next n ON n.owner_id = c.customer_id
          WHERE u.date_joined < TIMESTAMP '2024-07-01'),
banded AS (SELECT *, CASE WHEN est = 0 THEN 0 ELSE
                  (10 * row_number() OVER (PARTITION BY est = 0 ORDER BY est DESC, customer_id)
                   + count(*) OVER (PARTITION BY est = 0) - 1)
                  // count(*) OVER (PARTITION BY est = 0) END AS band FROM pairs)
SELECT CAST(band AS INTEGER) AS band, count(*) AS customer_count,
       {cents('sum(est)')} AS estimated_total, {cents('sum(got)')} AS realised_total,
       {cents('(2 * sum(abs(est - got)) + count(*)) // (2 * count(*))')} AS mean_abs_error
FROM banded GROUP BY ALL ORDER BY band
"""
