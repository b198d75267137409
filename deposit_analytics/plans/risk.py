"""Dormancy risk: the chance that a live plan goes dormant within the next year.

A plan is dormant after more than 365 days without an inflow (or since its
creation, if it never had one). The model is learned from the plans' own
history. For a few past cut-off dates every live plan that existed and was not
yet dormant is described only by inflows dated and written on or before the
cut-off, and labelled by whether it then went dormant within a year. A
logistic regression (Spark ML) fitted on those rows scores the live plans at
``as_of``. Plans that are dormant already get the score 1.

All features come from one aggregation over (plan, inflow day, day written)
rows, computed for every cut-off at once with conditional aggregates, so the
ledger is read once and no plan is paired with more than the fixed, small
number of cut-offs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import to_date
from deposit_analytics.operators.ledger import inflows
from deposit_analytics.operators.plans import live_plans
from deposit_analytics.session import checkpoint_root

IDLE_DAYS = 365
#: ``missed_inflows`` is what the plan's usual rate would have brought while idle.
FEATURES = ["idle_days", "log_idle_days", "log_age_days", "log_inflows_365", "log_inflows_all",
            "log_missed_inflows", "log_naira_365", "never_funded"]


def _daily_inflows(ledger: DataFrame) -> DataFrame:
    """Inflows per plan, day and day of writing: their number and total in kobo."""
    dated = inflows(ledger.where(F.col("transaction_date").isNotNull()),
                    ["id", "plan_id", "confirmed_amount", "transaction_date", "created_on"])
    return (dated.groupBy("plan_id", F.col("transaction_date").cast("date").alias("day"),
                          F.col("created_on").cast("date").alias("written"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("confirmed_amount").alias("kobo")))


def plan_features(plans: DataFrame, ledger: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Features of every live plan at each cut-off, plus the next year's label.

    At the first cut-off every live plan has a row, at the others those created
    by then. ``label`` is 1.0 if the plan goes dormant within a year; it only
    means something for cut-offs that far in the past. ``idle_days`` is 0 where
    no date is known.
    """
    days = _daily_inflows(ledger)
    aggs = []
    for i, cut in enumerate(cutoffs):
        c = F.lit(cut)
        known = (F.col("day") <= c) & (F.col("written") <= c)
        aggs += [F.max(F.when(known, F.col("day"))).alias(f"last_{i}"),
                 F.min(F.when(F.col("day") > c, F.col("day"))).alias(f"next_{i}"),
                 F.sum(F.when(known, F.col("n"))).alias(f"nall_{i}")]
        recent = known & (F.col("day") > F.date_sub(c, 365))
        aggs += [F.sum(F.when(recent, F.col("n"))).alias(f"n365_{i}"),
                 F.sum(F.when(recent, F.col("kobo"))).alias(f"kobo_{i}")]
    joined = live_plans(plans).join(days.groupBy("plan_id").agg(*aggs), "plan_id", "left")
    created = F.col("created_at").cast("date")

    def number(column) -> Column:
        return F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)).cast("double")

    snapshots = []
    for i, cut in enumerate(cutoffs):
        c = F.lit(cut)
        since = F.coalesce(F.col(f"last_{i}"), F.least(created, c), c)
        # Dormant on the first day that is more than IDLE_DAYS after the last inflow.
        dormant_on = F.date_add(since, IDLE_DAYS + 1)
        label = (dormant_on <= F.date_add(c, 365)) & (
            F.col(f"next_{i}").isNull() | (F.col(f"next_{i}") > dormant_on))
        idle, age = number(F.datediff(c, since)), number(F.datediff(c, created))
        count = number(F.col(f"nall_{i}"))
        row = F.struct(
            c.alias("cutoff"), idle.alias("idle_days"), F.log1p(idle).alias("log_idle_days"),
            F.log1p(age).alias("log_age_days"),
            F.log1p(number(F.col(f"n365_{i}"))).alias("log_inflows_365"),
            F.log1p(count).alias("log_inflows_all"),
            F.log1p(idle * count / (age + 30)).alias("log_missed_inflows"),
            F.log1p(number(F.col(f"kobo_{i}")) / 100.0).alias("log_naira_365"),
            F.when(F.col(f"last_{i}").isNull(), 1.0).otherwise(0.0).alias("never_funded"),
            label.cast("double").alias("label"))
        snapshots.append(row if i == 0 else F.when(created <= c, row))
    # One row per (plan, cut-off) the plan existed at, from a single pass.
    return (joined.select("plan_id", "owner_id", "type",
                          F.explode(F.array_compact(F.array(*snapshots))).alias("s"))
            .select("plan_id", "owner_id", "type", "s.*"))


def not_yet_dormant(features: DataFrame) -> DataFrame:
    return features.where(F.col("idle_days") <= IDLE_DAYS)


def fit_risk_model(training: DataFrame, max_iter: int = 25):
    """Standardised logistic regression on :data:`FEATURES`."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=0.01),
    ])
    return pipeline.fit(training)


def dormancy_risk_scores(plans: DataFrame, ledger: DataFrame,
                         as_of: dt.date | str | None = None,
                         history_years: int = 3) -> DataFrame:
    """``plan_id, owner_id, type, idle_days, risk_score`` for every live plan.

    ``risk_score`` is the modelled probability that the plan goes dormant in the
    year after ``as_of``, and 1 for plans that are dormant already.
    """
    day = to_date(as_of)
    checkpoint_root(plans.sparkSession)
    past = [day - dt.timedelta(days=365 * k) for k in range(1, history_years + 1)]
    # Fitting reads the features several times; a reliable checkpoint in the
    # shared folder computes them once and survives a lost executor.
    features = plan_features(plans, ledger, [day, *past]).checkpoint()
    model = fit_risk_model(not_yet_dormant(features.where(F.col("cutoff") != F.lit(day))))
    scored = model.transform(features.where(F.col("cutoff") == F.lit(day)))
    risk = vector_to_array("probability")[1]
    return scored.select("plan_id", "owner_id", "type",
                         F.col("idle_days").cast("bigint").alias("idle_days"),
                         F.when(F.col("idle_days") > IDLE_DAYS, 1.0).otherwise(risk)
                         .alias("risk_score"))
