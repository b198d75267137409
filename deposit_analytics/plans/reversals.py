"""Which inflows each reversal takes its money back from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.functions.money import kobo_to_naira
from deposit_analytics.operators.ledger import transactions
from deposit_analytics.plans.books import happened_at

#: Transactions of one payer and plan that are matched in one task.
ROWS_PER_PART = 1_000_000
_ACCOUNT = ["plan_id", "owner_id"]


def _covered(ledger: DataFrame) -> DataFrame:
    """Transactions with their place on the money axis of their payer and plan.

    All money paid in lies on an axis, oldest first. An inflow owns the stretch
    from ``low`` to ``high``; a reversal owns the one whose money it takes, and
    ``uncovered`` is what no inflow was left for. That is the running total of
    reversals less the most by which it ever exceeded the money paid in.

    Running totals are taken within days, then over the daily totals, so that
    an account with a large share of the ledger is spread over tasks.
    """
    amount = F.col("confirmed_amount")
    txns = (transactions(ledger.where(amount != 0), ["id", *_ACCOUNT, "confirmed_amount",
                                                     "transaction_date", "created_on"])
            .where(F.col("plan_id").isNotNull() & F.col("owner_id").isNotNull())
            .select("id", *_ACCOUNT, happened_at().alias("at"),
                    F.greatest(amount, F.lit(0)).alias("paid"),
                    F.greatest(-amount, F.lit(0)).alias("back"))
            .withColumn("day", F.col("at").cast("date")))
    in_day = Window.partitionBy(*_ACCOUNT, "day").orderBy("at", "id")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    running = (txns.withColumn("paid_now", F.sum("paid").over(in_day))
               .withColumn("back_now", F.sum("back").over(in_day))
               .withColumn("short", F.col("back_now") - F.col("paid_now"))
               .withColumn("short_before", F.max("short").over(before))
               .withColumn("short_now", F.max("short").over(in_day)))
    whole = Window.partitionBy(*_ACCOUNT)
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def total_before(name: str):
        return F.coalesce(F.sum(name).over(earlier), F.lit(0))

    days = (running.groupBy(*_ACCOUNT, "day")
            .agg(F.sum("paid").alias("day_paid"), F.sum("back").alias("day_back"),
                 F.max("short").alias("day_short"), F.count(F.lit(1)).alias("rows"))
            .withColumn("paid_0", total_before("day_paid"))
            .withColumn("back_0", total_before("day_back"))
            .withColumn("peak", F.col("back_0") - F.col("paid_0") + F.col("day_short"))
            .withColumn("peak_0", F.greatest(F.max("peak").over(earlier), F.lit(0)))
            .withColumn("taken", F.sum("day_back").over(whole)
                        - F.greatest(F.max("peak").over(whole), F.lit(0)))
            .withColumn("parts", F.ceil(F.sum("rows").over(whole) / ROWS_PER_PART))
            .where("taken > 0 OR day_back > 0")
            .select(*_ACCOUNT, "day", "paid_0", "back_0", "peak_0", "taken", "parts"))
    start = F.col("back_0") - F.col("paid_0")
    lost_before = F.greatest(F.col("peak_0"), start + F.col("short_before"))
    lost = F.greatest(F.col("peak_0"), start + F.col("short_now"))
    taken_back = F.col("back_0") + F.col("back_now")
    is_reversal = F.col("back") > 0
    paid_in = F.col("paid_0") + F.col("paid_now")
    return (running.join(days, [*_ACCOUNT, "day"]).select(
        "id", *_ACCOUNT, "taken", "parts", is_reversal.alias("is_reversal"),
        F.when(is_reversal, taken_back - F.col("back") - lost_before)
        .otherwise(paid_in - F.col("paid")).alias("low"),
        F.when(is_reversal, taken_back - lost).otherwise(F.least(paid_in, F.col("taken")))
        .alias("high"),
        F.when(is_reversal, lost - lost_before).otherwise(0).alias("uncovered")))


def reversal_matches(ledger: DataFrame) -> DataFrame:
    """Every reversal with the earlier inflows of the same payer and plan whose
    money it takes back, oldest first.

    ``reversal_id, inflow_id, plan_id, owner_id, matched_amount`` in naira. Money
    taken once is gone; what no inflow covers is a row with a NULL
    ``inflow_id``, as is a reversal without a plan or payer.

    The ends of all stretches cut the money axis into pieces, each owned by one
    inflow and one reversal, so nothing is compared pair by pair. The axis of
    an account with very many transactions is cut into equal parts first.
    """
    placed = _covered(ledger)
    part_width = F.greatest(F.ceil(F.col("taken") / F.col("parts")), F.lit(1))
    owned = (placed.where("low < high").withColumn("width", part_width)
             .withColumn("part", F.explode(F.sequence(F.floor(F.col("low") / F.col("width")),
                                                      F.floor((F.col("high") - 1) / F.col("width")))))
             .withColumn("from", F.col("part") * F.col("width"))
             .select(*_ACCOUNT, "part", "from",
                     F.least("high", F.col("from") + F.col("width")).alias("end"),
                     F.when(F.col("is_reversal"), F.col("id")).alias("reversal_id"),
                     F.when(~F.col("is_reversal"), F.col("id")).alias("inflow_id")))
    # From the far end, the last owners seen are those of the piece before each cut.
    backwards = Window.partitionBy(*_ACCOUNT, "part").orderBy(F.desc("end"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = owned.select(
        *_ACCOUNT, F.last("reversal_id", ignorenulls=True).over(so_far).alias("reversal_id"),
        F.last("inflow_id", ignorenulls=True).over(so_far).alias("inflow_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.col("from"))).alias("kobo"))
    matched = (pieces.where("kobo > 0").groupBy("reversal_id", "inflow_id", *_ACCOUNT)
               .agg(F.sum("kobo").alias("kobo")))
    columns = [F.col("id").alias("reversal_id"), F.lit(None).cast("bigint").alias("inflow_id"),
               *_ACCOUNT]
    rest = placed.where("uncovered > 0").select(*columns, F.col("uncovered").alias("kobo"))
    astray = (transactions(ledger.where("confirmed_amount < 0 AND (plan_id IS NULL OR "
                                        "owner_id IS NULL)"), ["id", *_ACCOUNT, "confirmed_amount"])
              .select(*columns, (-F.col("confirmed_amount")).alias("kobo")))
    return matched.unionByName(rest).unionByName(astray).select(
        "reversal_id", "inflow_id", *_ACCOUNT, kobo_to_naira("kobo").alias("matched_amount"))
