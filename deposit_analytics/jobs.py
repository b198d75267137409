"""Runnable jobs: each reads the exports under a folder and returns one result.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``users_customuser.parquet``, ``plans_plan.parquet`` and
``savings_savingsaccount.parquet``, and runs one report or stage with its
default parameters (reports dated ``as_of`` 2025-07-01, the export cut).
They are the entry points a scheduler calls; the functions they wrap take
DataFrames and parameters for use in other pipelines.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession

from deposit_analytics.operators import customers as customer_ops
from deposit_analytics.operators import ledger as ledger_ops
from deposit_analytics.operators import plans as plan_ops
from deposit_analytics.operators import quality
from deposit_analytics.plans import activity, cross_sell, dormancy, frequency, lifetime_value
from deposit_analytics.plans import approximate, books, funding, goals, matching, retention
from deposit_analytics.plans import reversals, rings, risk, scorecard, scorecard_history as history
from deposit_analytics.plans import report_run as run
from deposit_analytics.session import checkpoint_root
from deposit_analytics.sources import loads, tables, upsert
from deposit_analytics.sources.schemas import CUSTOMERS, LEDGER, PLANS
from deposit_analytics.sources.tables import read_table, read_tables, table_path
from deposit_analytics.streaming import ledger_streams


# Session setting naming the shared folder for published datasets; when it is
# unset they go under the checkpoint folder.
OUTPUT_ROOT_CONF = "spark.depositAnalytics.outputRoot"


def output_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Stable folder for a job's published output.

    Under ``spark.depositAnalytics.outputRoot`` when set, else under the
    shared checkpoint folder. Keyed by the input folder so outputs of
    different inputs never mix, and stable across reruns so a rerun replaces
    (or resumes) the same dataset.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    base = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if base:
        checkpoint_root(spark)
        return f"{base.rstrip('/')}/{name}-{digest}"
    return f"{checkpoint_root(spark)}/deposit-analytics-published/{name}-{digest}"


# Reports.

def cross_sell_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with funded savings and investment plans, their plan counts and deposits."""
    t = read_tables(spark, tables_dir)
    return cross_sell.cross_sell_customers(t.customers, t.plans, t.ledger)


def frequency_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and mean monthly transaction rate per frequency tier."""
    t = read_tables(spark, tables_dir)
    return frequency.frequency_segments(t.customers, t.ledger)


def dormant_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live savings or investment plans without an inflow for over 365 days."""
    t = read_tables(spark, tables_dir)
    return dormancy.dormant_plans(t.plans, t.ledger)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's tenure, inflow count and estimated lifetime value."""
    t = read_tables(spark, tables_dir)
    return lifetime_value.customer_lifetime_value(t.customers, t.ledger)


def customer_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with tier, tenure, value, deposits, cross-sell flag and dormant plans."""
    t = read_tables(spark, tables_dir)
    return scorecard.customer_scorecard(t.customers, t.plans, t.ledger)


def cross_sell_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers funding only one plan kind, ranked by deposits, as cross-sell candidates."""
    t = read_tables(spark, tables_dir)
    return cross_sell.cross_sell_targets(t.customers, t.plans, t.ledger)


def dormant_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner of dormant plans: count, never-funded count, money paid in, longest idle time."""
    t = read_tables(spark, tables_dir)
    return dormancy.dormant_value_at_risk(t.plans, t.ledger)


def monthly_inflow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow count, paying customers and money in per calendar month."""
    return activity.monthly_inflow_totals(read_tables(spark, tables_dir).ledger)


def plan_kind_inflow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans, funded plans and inflow money per plan kind, unknown plans included."""
    t = read_tables(spark, tables_dir)
    return activity.plan_kind_inflow_summary(t.plans, t.ledger)


def first_deposit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First dated inflow of each paying customer and the days from joining to it."""
    t = read_tables(spark, tables_dir)
    return activity.first_deposit_lag(t.customers, t.ledger)


def top_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the largest inflow totals, ranked."""
    t = read_tables(spark, tables_dir)
    return activity.top_depositors(t.customers, t.ledger)


def frequency_segments_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequency tier report split by the year customers joined."""
    t = read_tables(spark, tables_dir)
    return frequency.frequency_segments_by_cohort(t.customers, t.ledger)


def clv_by_frequency_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value summarised per frequency tier."""
    t = read_tables(spark, tables_dir)
    return lifetime_value.clv_by_frequency_tier(t.customers, t.ledger)


def plan_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow dates that end a gap of more than a year since the plan's previous inflow."""
    t = read_tables(spark, tables_dir)
    return dormancy.plan_reactivations(t.plans, t.ledger)


def customer_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers paying in again after more than a year without any inflow."""
    t = read_tables(spark, tables_dir)
    return dormancy.customer_reactivations(t.customers, t.ledger)


def plan_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan: inflow count and total, first and last inflow times."""
    t = read_tables(spark, tables_dir)
    return activity.plan_deposit_totals(t.plans, t.ledger)


def dormancy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end counts of live and dormant plans from January 2016 to June 2025."""
    t = read_tables(spark, tables_dir)
    return dormancy.dormancy_trend(t.plans, t.ledger)


def monthly_active_savers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers transacting and paying in per calendar month."""
    return activity.monthly_active_savers(read_tables(spark, tables_dir).ledger)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort paying in, month by month after joining."""
    t = read_tables(spark, tables_dir)
    return retention.cohort_retention(t.customers, t.ledger)


def missed_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly or monthly deposits each live plan was due, met, and missed in a row."""
    t = read_tables(spark, tables_dir)
    return goals.missed_deposits(t.plans, t.ledger)


def goal_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each plan with a savings target has saved and when it first reached it."""
    t = read_tables(spark, tables_dir)
    return goals.goal_progress(t.plans, t.ledger)


def clv_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime values estimated a year ago against the margin since, by value band."""
    t = read_tables(spark, tables_dir)
    return lifetime_value.clv_backtest(t.customers, t.ledger)


def scorecard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer scorecard at month ends, one row per spell in which it stayed the same."""
    t = read_tables(spark, tables_dir)
    return history.scorecard_history(t.customers, t.plans, t.ledger)


def reversal_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reversal with the inflows whose money it takes back, oldest first."""
    return reversals.reversal_matches(read_tables(spark, tables_dir).ledger)


def customer_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts with similar names and mailboxes."""
    return matching.customer_matches(read_tables(spark, tables_dir).customers)


def circular_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of three customers paying into each other's plans within 30 days."""
    t = read_tables(spark, tables_dir)
    return rings.circular_funding(t.plans, t.ledger)


# Monthly books, published as datasets.

def plan_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every plan's monthly statements and, apart, transactions of unknown plans."""
    t = read_tables(spark, tables_dir)
    return books.plan_statements(t.plans, t.ledger,
                                 output_root(spark, "plan-statements", tables_dir))


def month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close the ledger's open months; late records become adjustments in a later close."""
    return books.month_close(read_tables(spark, tables_dir).ledger,
                             output_root(spark, "month-closes", tables_dir))


# Stages.

def inflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger transactions with a positive confirmed amount, all columns."""
    return ledger_ops.inflows(read_tables(spark, tables_dir).ledger)


def funded_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans with at least one inflow, with owner and normalised kind flags."""
    t = read_tables(spark, tables_dir)
    return plan_ops.funded_plans(t.plans, t.ledger)


def funded_plan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded savings and investment plans per plan owner."""
    t = read_tables(spark, tables_dir)
    return plan_ops.funded_plan_counts(t.plans, t.ledger)


def multi_product_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan owners with at least one funded plan of each kind."""
    t = read_tables(spark, tables_dir)
    return plan_ops.multi_product_owners(t.plans, t.ledger)


def deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow total per payer in naira."""
    return ledger_ops.deposit_totals(read_tables(spark, tables_dir).ledger)


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per payer and calendar month, any amount."""
    return ledger_ops.monthly_activity(read_tables(spark, tables_dir).ledger)


def active_month_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean transactions per active month per payer."""
    return ledger_ops.active_month_rate(read_tables(spark, tables_dir).ledger)


def frequency_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's monthly rate and frequency tier."""
    t = read_tables(spark, tables_dir)
    return customer_ops.frequency_tiers(t.customers, t.ledger)


def last_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest inflow time per credited plan id."""
    return ledger_ops.last_inflow(read_tables(spark, tables_dir).ledger)


def deposit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow count, total and mean per payer."""
    return ledger_ops.deposit_stats(read_tables(spark, tables_dir).ledger)


def live_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live savings or investment plans, labelled by type."""
    return plan_ops.live_plans(read_tables(spark, tables_dir).plans)


def plan_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each live plan's last inflow, or since creation."""
    t = read_tables(spark, tables_dir)
    return plan_ops.plan_inactivity(t.plans, t.ledger)


def scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer export in the library's column names."""
    return tables.scan_customers(read_table(spark, tables_dir, CUSTOMERS))


def scan_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan export in the library's column names, flags as integers."""
    return tables.scan_plans(read_table(spark, tables_dir, PLANS))


def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger export in the library's column names; fractional kobo is rejected."""
    return tables.scan_ledger(read_table(spark, tables_dir, LEDGER))


def owner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer: active months, transactions, inflow count and total, from one pass."""
    return ledger_ops.owner_activity(read_tables(spark, tables_dir).ledger)


def third_party_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan owner and month: inflows paid into their plans by other customers."""
    t = read_tables(spark, tables_dir)
    return activity.third_party_deposits(t.plans, t.ledger)


def customer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's display name and completed months since joining."""
    return customer_ops.customer_tenure(read_tables(spark, tables_dir).customers)


# Data-quality checks.

def ledger_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger transactions failing referential or validity checks, with every reason."""
    t = read_tables(spark, tables_dir)
    return quality.ledger_rejects(t.plans, t.customers, t.ledger)


def plan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans with missing or unknown owners, NULL flags or creation dates, or created before the owner joined."""
    t = read_tables(spark, tables_dir)
    return quality.plan_rejects(t.plans, t.customers)


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with the number of copies."""
    return quality.repeated_deliveries(read_tables(spark, tables_dir).ledger)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions written to the ledger more than 7 days after they happened."""
    return quality.late_arrivals(read_tables(spark, tables_dir).ledger)


def ledger_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the ledger: records, transactions, amount signs, dates, orphans."""
    t = read_tables(spark, tables_dir)
    return quality.ledger_quality_summary(t.plans, t.ledger)


def status_amount_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose gateway status contradicts their confirmed amount."""
    return quality.status_amount_conflicts(read_tables(spark, tables_dir).ledger)


def shared_email_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts sharing one e-mail address, ignoring case and padding."""
    return quality.shared_email_accounts(read_tables(spark, tables_dir).customers)


# Loads and merges.

def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the customer export and publish the conformed customer dataset."""
    return loads.load_customers(spark, table_path(tables_dir, CUSTOMERS),
                                output_root(spark, "customers", tables_dir))


def load_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the plan export and publish the conformed plan dataset."""
    return loads.load_plans(spark, table_path(tables_dir, PLANS),
                            output_root(spark, "plans", tables_dir))


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the ledger export, keep one record per id, publish it partitioned by month."""
    return loads.load_ledger(spark, table_path(tables_dir, LEDGER),
                             output_root(spark, "ledger", tables_dir))


def upsert_ledger_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ledger into a published dataset by daily load batches, in day order."""
    return upsert.upsert_ledger_batches(read_table(spark, tables_dir, LEDGER),
                                        output_root(spark, "ledger-upserts", tables_dir))


# Streaming jobs: the ledger export is read as a file stream from its folder.

def _ledger_files(tables_dir: str) -> str:
    """A pattern that matches the table as a single file and as a folder of part files."""
    return f"{table_path(tables_dir, LEDGER)}*"


def _ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_streams.ledger_stream(spark, _ledger_files(tables_dir))


def _state_partitions(spark: SparkSession, tables_dir: str) -> int:
    """State-store partitions for new checkpoints: one per core of the cluster, and
    more if a micro-batch is too large for these."""
    batch = ledger_streams.largest_batch(spark, _ledger_files(tables_dir))
    return max(spark.sparkContext.defaultParallelism,
               math.ceil(batch / ledger_streams.STATE_PARTITION_BYTES))


def stream_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ledger files as a stream into a dataset, each transaction exactly once."""
    root = output_root(spark, "ledger-stream", tables_dir)
    batch = ledger_streams.largest_batch(spark, _ledger_files(tables_dir))
    return ledger_streams.stream_ledger_ingest(_ledger_stream(spark, tables_dir),
                                               f"{root}/data", f"{root}/checkpoint",
                                               files_per_month=max(1, math.ceil(
                                                   batch / ledger_streams.BATCH_BYTES)),
                                               state_partitions=_state_partitions(spark, tables_dir))


def streaming_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep payer inflow totals current as ledger files stream in."""
    root = output_root(spark, "deposit-totals-changes", tables_dir)
    return ledger_streams.streaming_deposit_totals(_ledger_stream(spark, tables_dir),
                                                   f"{root}/table", f"{root}/checkpoint",
                                                   state_partitions=_state_partitions(spark, tables_dir))


def streaming_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep per payer and month transaction counts current as ledger files stream in."""
    root = output_root(spark, "monthly-activity-changes", tables_dir)
    return ledger_streams.streaming_monthly_activity(_ledger_stream(spark, tables_dir),
                                                     f"{root}/table", f"{root}/checkpoint",
                                                     state_partitions=_state_partitions(spark, tables_dir))


def streaming_dormancy_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the set of dormant live plans current as inflows stream in."""
    root = output_root(spark, "dormancy-alerts-changes", tables_dir)
    return ledger_streams.streaming_dormancy_alerts(_ledger_stream(spark, tables_dir),
                                                    read_table(spark, tables_dir, PLANS),
                                                    f"{root}/table", f"{root}/checkpoint",
                                                    state_partitions=_state_partitions(spark, tables_dir))


# Graph.

def funding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers connected by paying into each other's plans."""
    checkpoint_root(spark)
    t = read_tables(spark, tables_dir)
    return funding.funding_groups(t.plans, t.ledger)


# Approximate summaries.

def approx_monthly_active_savers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct transacting customers per month (within 2%)."""
    return approximate.approx_monthly_active_savers(read_tables(spark, tables_dir).ledger)


def approx_deposit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile inflow per plan kind."""
    t = read_tables(spark, tables_dir)
    return approximate.approx_deposit_quantiles(t.plans, t.ledger)


def approx_clv_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of positive lifetime values."""
    t = read_tables(spark, tables_dir)
    return approximate.approx_clv_percentiles(t.customers, t.ledger)


# Model.

def dormancy_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each live plan goes dormant within the next year, learned from history."""
    t = read_tables(spark, tables_dir)
    return risk.dormancy_risk_scores(t.plans, t.ledger)


# Publishing run of the four headline reports.

def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the four headline reports for one date and publish each partitioned by date."""
    return run.report_run(spark, read_tables(spark, tables_dir),
                          output_root(spark, "reports", tables_dir))
