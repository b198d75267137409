"""Transaction frequency segmentation.

Each customer's rate is the mean number of transactions per *active* month
(months without transactions are not counted, and the amount does not
matter). Customers without ledger rows have rate 0. The summary is a
three-row aggregate computed with partial aggregation, so its cost is one
pass over the per-customer rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.money import divide_half_up
from deposit_analytics.operators.customers import frequency_tiers, tier_rank
from deposit_analytics.plans.sql_common import TXN_CTES, tiers_ctes

_MEAN_RATE = "decimal(10,1)"


def _summarise(tiers: DataFrame, *keys: str) -> DataFrame:
    grouped = tiers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("monthly_rate").alias("rate_sum"))
    return grouped.select(
        *keys, "customer_count",
        divide_half_up(F.col("rate_sum"), F.col("customer_count"), 1, _MEAN_RATE)
        .alias("avg_transactions_per_month"))


def frequency_segments(customers: DataFrame, ledger: DataFrame,
                       high: int = 10, medium: int = 3) -> DataFrame:
    """Head count and mean monthly rate per frequency tier, High to Low.

    The mean is unweighted over customers and rounded half up to one decimal.
    Empty tiers give no row; the counts sum to the number of customers.
    """
    tiers = frequency_tiers(customers, ledger, high, medium)
    return (_summarise(tiers, "frequency_category")
            .orderBy(tier_rank(F.col("frequency_category"))))


FREQUENCY_SEGMENTS_SQL = f"""
WITH {TXN_CTES},{tiers_ctes()}
SELECT frequency_category, count(*) AS customer_count,
       CAST(CAST((2 * sum(rate_u)::HUGEINT + count(*) * 100000) // (2 * count(*) * 100000)
                 AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS avg_transactions_per_month
FROM tiered GROUP BY frequency_category
ORDER BY CASE frequency_category WHEN 'High Frequency' THEN 1
                                 WHEN 'Medium Frequency' THEN 2 ELSE 3 END
"""


def frequency_segments_by_cohort(customers: DataFrame, ledger: DataFrame,
                                 high: int = 10, medium: int = 3) -> DataFrame:
    """The frequency tier report split by the calendar year customers joined.

    NULL join dates form one cohort with NULL ``join_year``.
    """
    with_year = customers.withColumn("join_year", F.year("date_joined"))
    tiers = frequency_tiers(with_year, ledger, high, medium, keep=["join_year"])
    return (_summarise(tiers, "join_year", "frequency_category")
            .orderBy(F.asc_nulls_first("join_year"), tier_rank(F.col("frequency_category"))))


FREQUENCY_SEGMENTS_BY_COHORT_SQL = f"""
WITH {TXN_CTES},{tiers_ctes()}
SELECT CAST(year(u.date_joined) AS INTEGER) AS join_year, t.frequency_category,
       count(*) AS customer_count,
       CAST(CAST((2 * sum(t.rate_u)::HUGEINT + count(*) * 100000) // (2 * count(*) * 100000)
                 AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS avg_transactions_per_month
FROM tiered t JOIN users_customuser u ON u.id = t.owner_id
GROUP BY 1, 2
ORDER BY join_year NULLS FIRST,
         CASE frequency_category WHEN 'High Frequency' THEN 1
                                 WHEN 'Medium Frequency' THEN 2 ELSE 3 END
"""
