"""Rings of customers who pay into each other's plans in a circle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.operators.ledger import is_inflow
from deposit_analytics.sources.working import stored


def funding_days(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """``payer, owner, day``: days on which a customer paid into another's plan."""
    paid = (ledger.where(is_inflow() & F.col("transaction_date").isNotNull()
                         & F.col("owner_id").isNotNull() & F.col("plan_id").isNotNull())
            .select(F.col("owner_id").alias("payer"), "plan_id",
                    F.unix_date(F.col("transaction_date").cast("date")).alias("day")).distinct())
    owners = plans.where(F.col("owner_id").isNotNull()).select(
        F.col("id").alias("plan_id"), F.col("owner_id").alias("owner"))
    return (lookup_join(paid, owners, "plan_id", "inner").where("payer <> owner")
            .select("payer", "owner", "day").distinct())


def _periods(day: str, window_days: int) -> Column:
    """The period of ``window_days + 1`` days that ``day`` lies in, with its neighbours:
    days at most ``window_days`` apart lie in the same or in adjoining periods."""
    period = F.floor(F.col(day) / (window_days + 1))
    return F.explode(F.array(period - 1, period, period + 1))


def circular_funding(plans: DataFrame, ledger: DataFrame, window_days: int = 30) -> DataFrame:
    """Three customers, each paying into a plan of the next, within ``window_days`` days.

    ``customer_1, customer_2, customer_3, closed_on``: the smallest id comes
    first and pays the second; ``closed_on`` is the first day on which such a
    ring was complete.

    Each ring is looked for at that one of its customers who has the fewest
    payments, by joining payments to and from them that lie close in time. A
    customer who pays very many others is thus only met from the other side.
    """
    links = stored(funding_days(plans, ledger), "funding-days")
    ends = links.select(F.explode(F.array("payer", "owner")).alias("node"))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).alias("payments"))

    def ranked(df: DataFrame, column: str) -> DataFrame:
        rank = degree.select(F.col("node").alias(column),
                             F.struct("payments", "node").alias(f"{column}_rank"))
        return lookup_join(df, rank, column, "inner")

    by_rank = stored(ranked(ranked(links, "payer"), "owner"), "funding-ranks")
    period = F.floor(F.col("day") / (window_days + 1)).alias("period")
    paid_out = by_rank.where("payer_rank < owner_rank").select(
        F.col("payer").alias("quiet"), F.col("owner").alias("next"), F.col("day").alias("out_day"),
        period)
    paid_in = by_rank.where("owner_rank < payer_rank").select(
        F.col("owner").alias("quiet"), F.col("payer").alias("last"), F.col("day").alias("in_day"),
        _periods("day", window_days).alias("period"))
    open_rings = (paid_out.join(paid_in, ["quiet", "period"])
                  .where(F.col("next") != F.col("last"))
                  .select("quiet", "next", "last", F.least("out_day", "in_day").alias("first_day"),
                          F.greatest("out_day", "in_day").alias("last_day"))
                  .where(F.col("last_day") - F.col("first_day") <= window_days)
                  .distinct()
                  .withColumn("period", F.floor(F.col("last_day") / (window_days + 1))))
    closing = links.select(F.col("payer").alias("next"), F.col("owner").alias("last"), "day",
                           _periods("day", window_days).alias("period"))
    closed_on = F.greatest("last_day", "day")
    rings = (open_rings.join(closing, ["next", "last", "period"])
             .where(closed_on - F.least("first_day", "day") <= window_days)
             .groupBy("quiet", "next", "last").agg(F.min(closed_on).alias("closed_on")))
    smallest = F.least("quiet", "next", "last")

    def turned(*names: str) -> Column:
        return F.struct(*[F.col(n).alias(f"customer_{i}") for i, n in enumerate(names, 1)])

    ring = (F.when(F.col("quiet") == smallest, turned("quiet", "next", "last"))
            .when(F.col("next") == smallest, turned("next", "last", "quiet"))
            .otherwise(turned("last", "quiet", "next")))
    return rings.select(ring.alias("ring"), F.date_from_unix_date("closed_on").alias("closed_on")
                        ).select("ring.*", "closed_on")


CIRCULAR_FUNDING_SQL = """
WITH paid AS (SELECT DISTINCT s.owner_id AS x, p.owner_id AS y, CAST(s.transaction_date AS DATE) AS d
              FROM savings_savingsaccount s JOIN plans_plan p ON p.id = s.plan_id
              WHERE s.confirmed_amount > 0 AND s.transaction_date IS NOT NULL
                AND s.owner_id <> p.owner_id)
SELECT a.x AS customer_1, b.x AS customer_2, c.x AS customer_3,
       min(greatest(a.d, b.d, c.d)) AS closed_on
FROM paid a JOIN paid b ON b.x = a.y JOIN paid c ON c.x = b.y AND c.y = a.x
WHERE a.x < b.x AND a.x < c.x
  AND greatest(a.d, b.d, c.d) - least(a.d, b.d, c.d) <= 30
GROUP BY ALL
"""
