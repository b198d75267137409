"""Groups of customers connected by paying into each other's plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.operators.graph import connected_components
from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.session import checkpoint_root


def funding_links(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """``payer, owner`` pairs: a ledger row's payer paid into a plan owned by
    a different customer (any amount or date).

    The ledger is first reduced to distinct (payer, plan) pairs with a partial
    aggregate, so repeated payments and very active payers collapse before
    the join with the plan table. The pairs are checkpointed once: the
    hot-plan count and the lookup both read them.
    """
    checkpoint_root(ledger.sparkSession)
    paid = (ledger.where(F.col("owner_id").isNotNull() & F.col("plan_id").isNotNull())
            .select(F.col("owner_id").alias("payer"), "plan_id")
            .distinct()
            .checkpoint())
    owners = (plans.where(F.col("owner_id").isNotNull())
              .select(F.col("id").alias("plan_id"), F.col("owner_id").alias("owner")))
    return (lookup_join(paid, owners, "plan_id", how="inner")
            .where(F.col("payer") != F.col("owner"))
            .select("payer", "owner"))


def funding_groups(plans: DataFrame, ledger: DataFrame) -> DataFrame:
    """``customer_id, group_id, group_size`` for every id in a funding group of two or more.

    ``group_id`` is the smallest id in the group. Ids need not be customers.
    """
    members = connected_components(funding_links(plans, ledger), "payer", "owner")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (lookup_join(members, sizes, "component", how="inner")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"),
                    "group_size"))
