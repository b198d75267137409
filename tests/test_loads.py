"""Validated loads, atomic publishing and daily batch merges."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from deposit_analytics.sources import conform, loads, tables_from, upsert
from deposit_analytics.sources.publish import current_version, publish, read_published
from deposit_analytics.sources.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from deposit_analytics.sources.tables import (
    read_table,
    scan_customers,
    scan_ledger,
    scan_plans,
    table_path,
)
from tests.conftest import assert_same_rows, data_dir, run_sql


def scratch() -> str:
    return tempfile.mkdtemp(prefix="deposit-analytics-test-")


@pytest.mark.parametrize("scale", ["odd"])
def test_loads_match_reference(spark, scale):
    folder = data_dir(scale)
    out = scratch()
    cases = [
        (loads.load_customers, "users_customuser", loads.LOAD_CUSTOMERS_SQL),
        (loads.load_plans, "plans_plan", loads.LOAD_PLANS_SQL),
        (loads.load_ledger, "savings_savingsaccount", loads.LOAD_LEDGER_SQL),
    ]
    for load, table, sql in cases:
        got = load(spark, table_path(folder, table), f"{out}/{table}")
        columns, rows = run_sql(folder, sql)
        assert_same_rows(got, rows, columns)


def test_ledger_load_is_partitioned_by_month_and_rerun_is_identical(spark):
    folder = data_dir("odd")
    root = f"{scratch()}/ledger"
    first = loads.load_ledger(spark, table_path(folder, "savings_savingsaccount"), root)
    first_rows = sorted(first.collect())
    version = current_version(spark, root)
    assert spark.read.parquet(version).columns[-2:] == ["txn_year", "txn_month"]
    again = loads.load_ledger(spark, table_path(folder, "savings_savingsaccount"), root)
    assert current_version(spark, root) != version
    assert sorted(again.collect()) == first_rows


def test_load_rejects_missing_column_and_writes_nothing(spark):
    folder = scratch()
    raw = read_table(spark, data_dir("sf0.001"), "users_customuser").drop("email")
    raw.write.parquet(f"{folder}/users_customuser.parquet")
    with pytest.raises(loads.LoadError, match="email"):
        loads.load_customers(spark, f"{folder}/users_customuser.parquet", f"{folder}/out")
    assert current_version(spark, f"{folder}/out") is None


def test_load_rejects_repeated_id(spark):
    folder = scratch()
    raw = read_table(spark, data_dir("sf0.001"), "users_customuser")
    raw.unionByName(raw.limit(1)).write.parquet(f"{folder}/users_customuser.parquet")
    with pytest.raises(loads.LoadError, match="repeated"):
        loads.load_customers(spark, f"{folder}/users_customuser.parquet", f"{folder}/out")


def test_load_rejects_flag_out_of_range(spark):
    folder = scratch()
    raw = read_table(spark, data_dir("sf0.001"), "plans_plan")
    bad = raw.withColumn("is_a_fund", F.when(F.col("id") == F.lit(raw.first()["id"]), 2)
                         .otherwise(F.col("is_a_fund")))
    bad.write.parquet(f"{folder}/plans_plan.parquet")
    with pytest.raises(loads.LoadError, match="flag"):
        loads.load_plans(spark, f"{folder}/plans_plan.parquet", f"{folder}/out")


def test_ledger_load_rejects_copies_that_differ(spark):
    folder = scratch()
    raw = read_table(spark, data_dir("sf0.001"), "savings_savingsaccount")
    # A made-up second copy of one id that differs in one column.
    one = raw.limit(1).withColumn("gateway", F.lit("changed-for-test"))
    raw.unionByName(one).write.parquet(f"{folder}/ledger.parquet")
    with pytest.raises(loads.LoadError, match="differ"):
        loads.load_ledger(spark, f"{folder}/ledger.parquet", f"{folder}/out")
    assert current_version(spark, f"{folder}/out") is None


def test_failed_publish_keeps_previous_version(spark):
    root = f"{scratch()}/data"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    publish(df, root)
    before = current_version(spark, root)
    with pytest.raises(Exception):
        publish(df.select((F.col("x") / F.lit(0)).alias("x")), root)  # ANSI division error
    assert current_version(spark, root) == before
    assert sorted(r.x for r in read_published(spark, root).collect()) == [1, 2]


def test_upsert_resumes_and_reapplies_without_duplicates(spark):
    folder = data_dir("odd")
    ledger = read_table(spark, folder, "savings_savingsaccount")
    root = f"{scratch()}/upserts"
    partial = upsert.upsert_ledger_batches(ledger, root, batches_per_commit=500, max_commits=2)
    applied = sorted(upsert.applied_batches(spark, root))
    assert 0 < partial.count() < ledger.select("id").distinct().count()
    upsert.apply_batches(ledger, root, applied[:30])  # apply already-applied days again
    final = upsert.upsert_ledger_batches(ledger, root, batches_per_commit=500)
    columns, rows = run_sql(folder, loads.LOAD_LEDGER_SQL)
    assert_same_rows(final, rows, columns)


def test_upsert_picks_up_records_that_arrive_after_their_day_was_merged(spark):
    ledger = read_table(spark, data_dir("sf0.001"), "savings_savingsaccount")
    middle = ledger.agg(F.percentile_approx(F.col("created_on").cast("timestamp").cast("double"),
                                            0.5)).first()[0]
    early = ledger.where(F.col("created_on").cast("timestamp").cast("double") <= middle)
    root = f"{scratch()}/growing"
    upsert.upsert_ledger_batches(early, root)
    final = upsert.upsert_ledger_batches(ledger, root)
    assert final.count() == final.select("id").distinct().count() \
        == ledger.select("id").distinct().count()
    assert upsert.pending_days(ledger, root) == []


def test_conform_rejects_fractional_amounts(spark):
    raw = read_table(spark, data_dir("sf0.001"), "savings_savingsaccount").limit(3)
    for amount, good in (("12.00", True), ("12.50", False)):
        other = conform(raw.withColumn("confirmed_amount", F.lit(amount).cast("decimal(12,2)")),
                        "savings_savingsaccount")
        if good:
            assert {r.confirmed_amount for r in other.collect()} == {12}
        else:
            with pytest.raises(Exception, match="fractional kobo"):
                other.collect()


def test_upsert_on_empty_ledger(spark):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    result = upsert.upsert_ledger_batches(empty, f"{scratch()}/empty")
    assert result.columns == LEDGER_COLUMNS and result.count() == 0


def test_applied_batches_are_days(spark):
    folder = data_dir("sf0.001")
    ledger = read_table(spark, folder, "savings_savingsaccount")
    root = f"{scratch()}/days"
    upsert.upsert_ledger_batches(ledger, root)
    days = upsert.applied_batches(spark, root)
    expected = {r[0] for r in ledger.select(F.col("created_on").cast("date")).distinct().collect()}
    assert days == expected and all(isinstance(d, dt.date) for d in days)


def test_conform_casts_and_orders_other_sources(spark):
    raw = read_table(spark, data_dir("sf0.001"), "plans_plan")
    # Flags arriving as booleans and columns in another order, as from a JDBC source.
    shuffled = raw.select(*reversed(raw.columns)).withColumn(
        "is_a_fund", F.col("is_a_fund") == 1)
    conformed = conform(shuffled, "plans_plan")
    assert conformed.columns == raw.columns
    assert dict(conformed.dtypes)["is_a_fund"] == "int"
    with pytest.raises(ValueError, match="owner_id"):
        conform(raw.drop("owner_id"), "plans_plan")
    t = tables_from(read_table(spark, data_dir("sf0.001"), "users_customuser"), raw,
                    read_table(spark, data_dir("sf0.001"), "savings_savingsaccount"))
    assert t.plans.count() == raw.count()


def test_scan_ledger_rejects_fractional_amounts(spark):
    # Made-up rows from a source that stores amounts as decimals.
    raw = spark.createDataFrame([(1, 10, 5, "150.00"), (2, 10, 5, "12.50")],
                                "id long, plan_id long, owner_id long, confirmed_amount string")
    raw = raw.withColumn("confirmed_amount", F.col("confirmed_amount").cast("decimal(12,2)")) \
        .withColumn("transaction_date", F.lit(None).cast("timestamp_ntz"))
    with pytest.raises(Exception, match="fractional kobo"):
        scan_ledger(raw).collect()
    assert scan_ledger(raw.where("id = 1")).first().amount_minor == 150


def test_scans_accept_boolean_flags_and_select_columns(spark):
    raw = read_table(spark, data_dir("sf0.001"), "plans_plan")
    as_bool = raw.withColumn("is_deleted", F.col("is_deleted") == 1)
    scanned = scan_plans(as_bool, columns=["plan_id", "is_deleted"])
    assert scanned.columns == ["plan_id", "is_deleted"]
    assert dict(scanned.dtypes)["is_deleted"] == "int"
    assert scan_customers(read_table(spark, data_dir("sf0.001"), "users_customuser")).columns == \
        ["customer_id", "first_name", "last_name", "joined_at"]
