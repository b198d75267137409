"""Data-quality checks on the exports.

Checks flag rows; they never remove them from any dataset. Ledger checks run
over distinct transaction ids. Lookups against the plan and customer tables
are equi-joins on a unique dimension key where the ledger side may carry
very hot keys (the house account); they go through
:func:`~deposit_analytics.operators.joins.lookup_join`, which joins hot keys
by a bounded broadcast. The summary profile avoids row-level joins
altogether by first reducing the ledger to one row per (plan, payer) pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.dates import as_of_literal
from deposit_analytics.functions.text import normalised_key
from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.operators.ledger import transactions

_DAY_MICROS = 86_400_000_000


def _reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the names of the checks that hold, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _known_plans(plans: DataFrame) -> DataFrame:
    return plans.select(F.col("id").alias("plan_id"), F.col("owner_id").alias("plan_owner"),
                        F.lit(True).alias("plan_known"))


def ledger_rejects(plans: DataFrame, customers: DataFrame, ledger: DataFrame,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """``id, plan_id, owner_id, reasons`` for transactions failing any validity check.

    Reasons, in order: null_plan, unknown_plan, null_owner, unknown_owner,
    owner_mismatch (payer differs from the plan's owner), null_date,
    post_dated (after ``as_of``), null_amount. Zero and negative amounts are
    valid.
    """
    txns = transactions(ledger, ["id", "plan_id", "owner_id", "confirmed_amount",
                                 "transaction_date"])
    owners = customers.select(F.col("id").alias("owner_id"), F.lit(True).alias("owner_known"))
    # Row-level lookups: hot plans and payers (the house account) are joined
    # by a bounded broadcast, the rest by a shuffle join.
    with_plan = lookup_join(txns, _known_plans(plans), "plan_id",
                            counts_from=ledger.select("plan_id"))
    joined = lookup_join(with_plan, owners, "owner_id", counts_from=ledger.select("owner_id"))
    plan, owner = F.col("plan_id"), F.col("owner_id")
    reasons = _reasons(
        ("null_plan", plan.isNull()),
        ("unknown_plan", plan.isNotNull() & F.col("plan_known").isNull()),
        ("null_owner", owner.isNull()),
        ("unknown_owner", owner.isNotNull() & F.col("owner_known").isNull()),
        ("owner_mismatch", F.col("plan_known") & (owner != F.col("plan_owner"))),
        ("null_date", F.col("transaction_date").isNull()),
        ("post_dated", F.col("transaction_date").cast("date") > as_of_literal(as_of)),
        ("null_amount", F.col("confirmed_amount").isNull()),
    )
    return (joined.select("id", "plan_id", "owner_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


LEDGER_REJECTS_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
flags AS (
  SELECT t.id, t.plan_id, t.owner_id,
    list_filter([
      CASE WHEN t.plan_id IS NULL THEN 'null_plan' END,
      CASE WHEN t.plan_id IS NOT NULL AND p.id IS NULL THEN 'unknown_plan' END,
      CASE WHEN t.owner_id IS NULL THEN 'null_owner' END,
      CASE WHEN t.owner_id IS NOT NULL AND u.id IS NULL THEN 'unknown_owner' END,
      CASE WHEN p.id IS NOT NULL AND t.owner_id <> p.owner_id THEN 'owner_mismatch' END,
      CASE WHEN t.transaction_date IS NULL THEN 'null_date' END,
      CASE WHEN CAST(t.transaction_date AS DATE) > DATE '2025-07-01' THEN 'post_dated' END,
      CASE WHEN t.confirmed_amount IS NULL THEN 'null_amount' END], lambda x: x IS NOT NULL)
      AS reasons
  FROM txn t LEFT JOIN plans_plan p ON p.id = t.plan_id
  LEFT JOIN users_customuser u ON u.id = t.owner_id)
SELECT * FROM flags WHERE len(reasons) > 0
"""


def plan_rejects(plans: DataFrame, customers: DataFrame) -> DataFrame:
    """``id, owner_id, reasons`` for plans failing any check.

    Reasons, in order: null_owner, unknown_owner, null_flag (any kind or
    status flag NULL), null_created, created_before_owner (created before
    the owner joined). Plans with both kinds or neither are valid.
    """
    owners = customers.select(F.col("id").alias("owner_id"), F.lit(True).alias("owner_known"),
                              "date_joined")
    # An owner may hold a large share of all plans: salted lookup.
    joined = lookup_join(plans, owners, "owner_id")
    flags = ["is_regular_savings", "is_a_fund", "is_archived", "is_deleted"]
    any_null_flag = F.lit(False)
    for name in flags:
        any_null_flag = any_null_flag | F.col(name).isNull()
    reasons = _reasons(
        ("null_owner", F.col("owner_id").isNull()),
        ("unknown_owner", F.col("owner_id").isNotNull() & F.col("owner_known").isNull()),
        ("null_flag", any_null_flag),
        ("null_created", F.col("created_on").isNull()),
        ("created_before_owner", F.col("owner_known")
         & (F.col("created_on") < F.col("date_joined"))),
    )
    return (joined.select("id", "owner_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


PLAN_REJECTS_SQL = """
WITH flags AS (
  SELECT p.id, p.owner_id,
    list_filter([
      CASE WHEN p.owner_id IS NULL THEN 'null_owner' END,
      CASE WHEN p.owner_id IS NOT NULL AND u.id IS NULL THEN 'unknown_owner' END,
      CASE WHEN p.is_regular_savings IS NULL OR p.is_a_fund IS NULL
             OR p.is_archived IS NULL OR p.is_deleted IS NULL THEN 'null_flag' END,
      CASE WHEN p.created_on IS NULL THEN 'null_created' END,
      CASE WHEN u.id IS NOT NULL AND p.created_on < u.date_joined
           THEN 'created_before_owner' END], lambda x: x IS NOT NULL) AS reasons
  FROM plans_plan p LEFT JOIN users_customuser u ON u.id = p.owner_id)
SELECT * FROM flags WHERE len(reasons) > 0
"""


def repeated_deliveries(ledger: DataFrame) -> DataFrame:
    """``id, copies, first_created_on`` for ids delivered more than once."""
    return (ledger.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("created_on").alias("first_created_on"))
            .where(F.col("copies") > 1))


REPEATED_DELIVERIES_SQL = """
SELECT id, count(*) AS copies, min(created_on) AS first_created_on
FROM savings_savingsaccount GROUP BY id HAVING count(*) > 1
"""


def late_arrivals(ledger: DataFrame, lag_days: int = 7) -> DataFrame:
    """Transactions written more than ``lag_days`` * 24 hours after they happened.

    ``delay_days`` is the number of whole 24-hour periods between the two
    times. A NULL transaction date never qualifies.
    """
    elapsed = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("created_on"))
    late = (transactions(ledger, ["id", "plan_id", "transaction_date", "created_on"])
            .withColumn("elapsed", elapsed)
            .where(F.col("elapsed") > F.lit(lag_days * _DAY_MICROS)))
    return late.select("id", "plan_id", "transaction_date", "created_on",
                       F.floor(F.col("elapsed") / F.lit(_DAY_MICROS)).cast("bigint")
                       .alias("delay_days"))


LATE_ARRIVALS_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
timed AS (SELECT id, plan_id, transaction_date, created_on,
                 epoch_us(created_on) - epoch_us(transaction_date) AS elapsed FROM txn)
SELECT id, plan_id, transaction_date, created_on,
       CAST(elapsed // 86400000000 AS BIGINT) AS delay_days
FROM timed WHERE elapsed > 7 * 86400000000
"""


def ledger_quality_summary(plans: DataFrame, ledger: DataFrame,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """One-row profile of the ledger.

    ``records`` counts delivered rows and ``transactions`` distinct ids; the
    other counts are over distinct ids: amount signs (positive, zero,
    negative, NULL), NULL and post-dated transaction dates, unknown plans and
    payer/plan-owner mismatches.
    """
    per_id = (ledger.groupBy("id")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.first("plan_id").alias("plan_id"),
                   F.first("owner_id").alias("owner_id"),
                   F.first("confirmed_amount").alias("amount"),
                   F.first("transaction_date").alias("txn_at")))
    amount = F.col("amount")
    counts = {
        "positive": amount > 0,
        "zero": amount == 0,
        "negative": amount < 0,
        "null_amount": amount.isNull(),
        "null_date": F.col("txn_at").isNull(),
        "post_dated": F.col("txn_at").cast("date") > as_of_literal(as_of),
    }
    pairs = (per_id.groupBy("plan_id", "owner_id")
             .agg(F.sum("copies").alias("records"),
                  F.count(F.lit(1)).alias("transactions"),
                  *[F.count_if(cond).alias(name) for name, cond in counts.items()]))
    joined = pairs.join(_known_plans(plans), "plan_id", "left")
    unknown = F.col("plan_id").isNotNull() & F.col("plan_known").isNull()
    mismatch = F.col("plan_known") & (F.col("owner_id") != F.col("plan_owner"))
    totals = ["records", "transactions", *counts]
    summary = joined.agg(
        *[F.sum(name).alias(name) for name in totals],
        F.sum(F.when(unknown, F.col("transactions")).otherwise(0)).alias("unknown_plan"),
        F.sum(F.when(mismatch, F.col("transactions")).otherwise(0)).alias("owner_mismatch"))
    columns = [*totals, "unknown_plan", "owner_mismatch"]
    return summary.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in columns])


LEDGER_QUALITY_SUMMARY_SQL = """
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount)
SELECT (SELECT count(*) FROM savings_savingsaccount) AS records,
       count(*) AS transactions,
       count(*) FILTER (WHERE t.confirmed_amount > 0) AS positive,
       count(*) FILTER (WHERE t.confirmed_amount = 0) AS zero,
       count(*) FILTER (WHERE t.confirmed_amount < 0) AS negative,
       count(*) FILTER (WHERE t.confirmed_amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE t.transaction_date IS NULL) AS null_date,
       count(*) FILTER (WHERE CAST(t.transaction_date AS DATE) > DATE '2025-07-01') AS post_dated,
       count(*) FILTER (WHERE t.plan_id IS NOT NULL AND p.id IS NULL) AS unknown_plan,
       count(*) FILTER (WHERE p.id IS NOT NULL AND t.owner_id <> p.owner_id) AS owner_mismatch
FROM txn t LEFT JOIN plans_plan p ON p.id = t.plan_id
"""


def status_amount_conflicts(ledger: DataFrame) -> DataFrame:
    """Transactions whose gateway status contradicts their confirmed amount.

    'success_without_money': status 'success' (any case or padding) with a
    NULL or non-positive amount. 'money_without_success': a positive amount
    with any other or no status.
    """
    txns = transactions(ledger, ["id", "transaction_status", "confirmed_amount"])
    key = normalised_key("transaction_status")
    amount = F.col("confirmed_amount")
    success = F.coalesce(key == "success", F.lit(False))
    conflict = (F.when(success & (amount.isNull() | (amount <= 0)), "success_without_money")
                .when((amount > 0) & ~success, "money_without_success"))
    return (txns.select("id", "transaction_status", "confirmed_amount",
                        conflict.alias("conflict"))
            .where(F.col("conflict").isNotNull()))


STATUS_AMOUNT_CONFLICTS_SQL = r"""
WITH txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
keyed AS (SELECT id, transaction_status, confirmed_amount,
                 coalesce(lower(regexp_replace(transaction_status, '^\s+|\s+$', '', 'g'))
                          = 'success', false) AS success
          FROM txn)
SELECT id, transaction_status, confirmed_amount,
       CASE WHEN success AND (confirmed_amount IS NULL OR confirmed_amount <= 0)
              THEN 'success_without_money'
            WHEN confirmed_amount > 0 AND NOT success THEN 'money_without_success' END
         AS conflict
FROM keyed WHERE conflict IS NOT NULL
"""


def shared_email_accounts(customers: DataFrame) -> DataFrame:
    """Accounts whose e-mail address (trimmed, lower-cased) is held by two or more accounts.

    Counts per address come from a partial aggregate and are joined back
    with a salted lookup, so an address shared by very many accounts never
    forms one large group or one hot join key.
    """
    keyed = (customers.select(F.col("id").alias("customer_id"),
                              normalised_key("email").alias("email_key"))
             .where(F.col("email_key").isNotNull() & (F.col("email_key") != "")))
    shared = (keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("accounts"))
              .where(F.col("accounts") >= 2))
    return (lookup_join(keyed, shared, "email_key", how="inner")
            .select("customer_id", "email_key", "accounts"))


SHARED_EMAIL_ACCOUNTS_SQL = r"""
WITH keyed AS (SELECT id AS customer_id,
                      lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
               FROM users_customuser),
valid AS (SELECT * FROM keyed WHERE email_key IS NOT NULL AND email_key <> ''),
shared AS (SELECT email_key, count(*) AS accounts FROM valid GROUP BY email_key
           HAVING count(*) >= 2)
SELECT v.customer_id, v.email_key, s.accounts FROM valid v JOIN shared s USING (email_key)
"""
