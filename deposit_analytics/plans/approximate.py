"""Approximate distinct counts and percentiles with stated error bounds.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx``): each task builds
a small sketch and only sketches cross the shuffle, so memory per group is
fixed however many rows a group holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import month_start
from deposit_analytics.operators.customers import customer_value
from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.operators.ledger import inflows
from deposit_analytics.operators.plans import plan_kind

QUANTILES = [0.5, 0.9, 0.99]


def approx_monthly_active_savers(ledger: DataFrame, relative_sd: float = 0.004) -> DataFrame:
    """``month, active_savers_est``: estimated distinct payers per calendar month.

    ``relative_sd`` 0.004 keeps each estimate inside a 2% relative error with
    five standard deviations to spare (about 100 KB of sketch per month); the
    set of months is exact.
    """
    return (ledger.where(F.col("transaction_date").isNotNull() & F.col("owner_id").isNotNull())
            .groupBy(month_start(F.col("transaction_date")).alias("month"))
            .agg(F.approx_count_distinct("owner_id", relative_sd).cast("double")
                 .alias("active_savers_est"))
            .orderBy("month"))


def approx_deposit_quantiles(plans: DataFrame, ledger: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """``plan_kind, inflow_count, p50, p90, p99`` of inflow amounts (naira) per plan kind.

    Inflows into NULL or unknown plans form the 'Unknown' kind. With
    ``accuracy`` 10000 each returned amount's rank is within ``n / 10000`` of
    the exact quantile's rank.
    """
    kinds = plans.select(F.col("id").alias("plan_id"), plan_kind().alias("kind"))
    amounts = (lookup_join(inflows(ledger, ["id", "plan_id", "confirmed_amount"]), kinds,
                           "plan_id", counts_from=ledger.select("plan_id"))
               .withColumn("plan_kind", F.coalesce("kind", F.lit("Unknown"))))
    summary = amounts.groupBy("plan_kind").agg(
        F.count(F.lit(1)).alias("inflow_count"),
        F.percentile_approx("confirmed_amount", QUANTILES, accuracy).alias("q"))
    return summary.select(
        "plan_kind", "inflow_count",
        *[(F.col("q")[i] / F.lit(100.0)).alias(name)
          for i, name in enumerate(["p50", "p90", "p99"])]).orderBy("plan_kind")


def approx_clv_percentiles(customers: DataFrame, ledger: DataFrame,
                           as_of: dt.date | str | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """One row: how many customers have a positive lifetime value, and its
    approximate 50th, 90th and 99th percentiles (NULL when none has)."""
    valued = customer_value(customers, ledger, as_of).where(F.col("estimated_clv") > 0)
    summary = valued.agg(F.count(F.lit(1)).alias("valued_count"),
                         F.percentile_approx(F.col("estimated_clv").cast("double"),
                                             QUANTILES, accuracy).alias("q"))
    return summary.select("valued_count",
                          *[F.col("q")[i].alias(name)
                            for i, name in enumerate(["p50", "p90", "p99"])])
