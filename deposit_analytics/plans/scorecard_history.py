"""The customer scorecard over time: one row per spell in which it stayed the same.

Nothing is computed once per customer and month end. What can change a
scorecard is turned into events at the first month end that shows it:

* payments of a customer in a calendar month (count, inflows, money);
* the first inflow into one of their plans, which makes it a funded one;
* a live plan that has gone without an inflow for too long, or is woken again.

Events are summed per customer and month end, so a customer has at most one
row per month end however much they do, and running sums over these rows give
the scorecard after each change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import completed_months, to_date
from deposit_analytics.functions.money import naira_or_zero
from deposit_analytics.functions.text import display_name
from deposit_analytics.operators.customers import clv_from, tier_of
from deposit_analytics.operators.ledger import is_inflow, rate_from, transactions
from deposit_analytics.operators.plans import is_investment, is_savings, live_plans

#: Tasks per part in which Spark reads the ledger.
TASKS_PER_SPLIT = 8
#: Running totals behind a scorecard.
_TOTALS = ["active_months", "txns", "inflow_count", "inflow_kobo", "savings", "investments",
           "dormant"]
#: The values whose change starts a new spell.
_WATCHED = ["monthly_rate", "total_deposits", "is_cross_sell", "dormant_plan_count"]


def _events(df: DataFrame, customer: str, day: Column, **totals: Column) -> DataFrame:
    """``customer_id, month_end`` and the change of every running total."""
    return df.select(F.col(customer).alias("customer_id"), F.last_day(day).alias("month_end"),
                     *[F.coalesce(totals.get(name, F.lit(0)), F.lit(0)).cast("bigint").alias(name)
                       for name in _TOTALS])


def _tasks(ledger: DataFrame) -> int:
    """Tasks among which sums and histories are dealt.

    There are nearly as many of them as payments, a task holds all of its own, and
    they take far more memory than their compressed size tells Spark. So the number
    of tasks follows from the size of the ledger.
    """
    return TASKS_PER_SPLIT * ledger.rdd.getNumPartitions()


def payment_events(ledger: DataFrame) -> DataFrame:
    """What each customer paid per calendar month."""
    amount = F.when(is_inflow(), F.col("confirmed_amount"))
    monthly = (transactions(ledger.where(F.col("transaction_date").isNotNull()),
                            ["id", "owner_id", "confirmed_amount", "transaction_date"])
               .withColumn("day", F.last_day("transaction_date"))
               .repartition(_tasks(ledger), "owner_id", "day").groupBy("owner_id", "day")
               .agg(F.count(F.lit(1)).alias("txns"), F.count(amount).alias("inflows"),
                    F.sum(amount).alias("kobo")))
    return _events(monthly, "owner_id", F.col("day"), active_months=F.lit(1), txns=F.col("txns"),
                   inflow_count=F.col("inflows"), inflow_kobo=F.col("kobo"))


def inflow_days(ledger: DataFrame, idle_days: int) -> DataFrame:
    """``id, day``: the days with an inflow into each plan next to which it may
    have been idle for more than ``idle_days``, its first and last among them.

    No two days of a period of ``idle_days + 1`` days are that far apart, so the
    first and last one of each period are enough, however busy the plan is.
    """
    day = F.col("transaction_date").cast("date")
    period = F.floor(F.unix_date(day) / (max(idle_days, 0) + 1))
    return (ledger.where(is_inflow() & F.col("transaction_date").isNotNull())
            .groupBy(F.col("plan_id").alias("id"), period.alias("period"))
            .agg(F.min(day).alias("first"), F.max(day).alias("last"))
            .select("id", F.explode(F.array_distinct(F.array("first", "last"))).alias("day")))


def plan_events(plans: DataFrame, ledger: DataFrame, idle_days: int) -> DataFrame:
    """When plans are first funded, go dormant and wake again, for their owners.

    A live plan is dormant from ``idle_days + 1`` days after an inflow until
    the next one. Before its first inflow it counts from its creation.
    """
    days = inflow_days(ledger, idle_days)
    by_plan = Window.partitionBy("id").orderBy("day")
    live = live_plans(plans).select(F.col("plan_id").alias("id"), F.lit(True).alias("live"))
    owned = (plans.where(F.col("owner_id").isNotNull())
             .select("id", "owner_id", F.col("created_on").cast("date").alias("created"),
                     is_savings().alias("savings"), is_investment().alias("investment"))
             .join(live, "id", "left"))
    tasks = _tasks(ledger)
    history = (owned.repartition(tasks, "id").join(days.repartition(tasks, "id"), "id", "left")
               .withColumn("first", F.row_number().over(by_plan) == 1)
               .withColumn("next", F.lead("day").over(by_plan)))
    funded = _events(history.where(F.col("first") & F.col("day").isNotNull()), "owner_id",
                     F.col("day"), savings=F.col("savings").cast("int"),
                     investments=F.col("investment").cast("int"))
    # Spans without an inflow: after each one, and from creation to the first.
    span = F.struct(F.col("day").alias("since"), F.col("next").alias("until"))
    opening = F.when(F.col("first"), F.struct(F.col("created").alias("since"),
                                              F.col("day").alias("until")))
    spans = (history.where("live").select("owner_id", F.explode(F.array(span, opening)).alias("s"))
             .select("owner_id", F.date_add("s.since", idle_days + 1).alias("sleeps"),
                     F.col("s.until").alias("wakes"))
             .where("sleeps IS NOT NULL AND (wakes IS NULL OR sleeps < wakes)"))
    return (funded.unionByName(_events(spans, "owner_id", F.col("sleeps"), dormant=F.lit(1)))
            .unionByName(_events(spans.where("wakes IS NOT NULL"), "owner_id", F.col("wakes"),
                                 dormant=F.lit(-1))))


def scorecard_history(customers: DataFrame, plans: DataFrame, ledger: DataFrame,
                      first: dt.date | str = "2016-01-31", last: dt.date | str = "2025-06-30",
                      idle_days: int = 365) -> DataFrame:
    """Every customer's scorecard at the month ends from ``first`` to ``last``,
    one row per longest run of month ends with the same rate, deposits,
    cross-sell flag and number of dormant plans.

    A month end sees only ledger rows dated up to it; undated ones never
    count. Customers start at the first month end on or after the day they
    joined (``first`` if unknown). ``valid_to`` is NULL for the spell that
    lasts to ``last``. Tenure and lifetime value are those at ``valid_from``.
    """
    first_end, last_end = F.last_day(F.lit(to_date(first))), F.last_day(F.lit(to_date(last)))
    starts = customers.select(
        F.col("id").alias("customer_id"), display_name().alias("name"), "date_joined",
        F.greatest(F.last_day("date_joined"), first_end).alias("starts")).where(
        F.col("starts") <= last_end)
    changes = (payment_events(ledger).unionByName(plan_events(plans, ledger, idle_days))
               .where(F.col("month_end") <= last_end)
               .groupBy("customer_id", F.greatest("month_end", first_end).alias("month_end"))
               .agg(*[F.sum(name).alias(name) for name in _TOTALS]))
    # A first row per customer, which also takes in what came before it.
    opening = _events(starts, "customer_id", F.col("starts"))
    month_end = F.greatest("month_end", "starts").alias("month_end")
    rows = (starts.join(changes.unionByName(opening), "customer_id")
            .groupBy("customer_id", "name", "date_joined", month_end)
            .agg(*[F.sum(name).alias(name) for name in _TOTALS]))
    by_customer = Window.partitionBy("customer_id").orderBy("month_end")
    rate = rate_from(F.col("txns"), F.col("active_months"))
    state = rows.select("customer_id", "name", "date_joined", "month_end",
                        *[F.sum(name).over(by_customer).alias(name) for name in _TOTALS]).select(
        "*", rate.alias("monthly_rate"), naira_or_zero("inflow_kobo").alias("total_deposits"),
        ((F.col("savings") > 0) & (F.col("investments") > 0) & (F.col("inflow_count") > 0))
        .alias("is_cross_sell"), F.col("dormant").alias("dormant_plan_count"))
    watched = F.struct(*_WATCHED)
    spells = (state.withColumn("before", F.lag(watched).over(by_customer))
              .where(F.col("before").isNull() | (F.col("before") != watched))
              .withColumn("next", F.lead("month_end").over(by_customer)))
    tenure = completed_months(F.col("date_joined"), F.col("month_end"))
    return spells.select(
        "customer_id", F.col("month_end").alias("valid_from"),
        F.last_day(F.add_months("next", -1)).alias("valid_to"), "name", "monthly_rate",
        tier_of(F.col("monthly_rate")).alias("frequency_category"), tenure.alias("tenure_months"),
        clv_from(F.col("inflow_kobo"), F.col("inflow_count"), tenure).alias("estimated_clv"),
        "total_deposits", "is_cross_sell", "dormant_plan_count")
