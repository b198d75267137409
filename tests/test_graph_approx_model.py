"""Funding groups against a brute-force union-find, approximate summaries
against exact ranks, the risk model on held-out history, and the report run."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from deposit_analytics.operators.graph import connected_components
from deposit_analytics.operators.joins import hot_keys, key_count_summary, lookup_join
from deposit_analytics.plans import approximate, funding, report_run, risk
from deposit_analytics.plans.lifetime_value import CUSTOMER_LIFETIME_VALUE_SQL
from deposit_analytics.sources.tables import read_tables
from tests.conftest import data_dir, run_sql


def union_find_groups(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    return {n: (min(m), len(m)) for m in members.values() if len(m) > 1 for n in m}


def test_connected_components_small_graph(spark):
    # A chain, a star, a separate pair, a self loop and a repeated edge.
    edges = [(5, 4), (4, 3), (3, 2), (10, 11), (10, 12), (10, 13), (20, 21), (21, 20),
             (30, 30), (2, 3)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: g for n, (g, _) in union_find_groups([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_funding_groups_match_union_find(spark, scale):
    folder = data_dir(scale)
    t = read_tables(spark, folder)
    got = {r[0]: (r[1], r[2]) for r in funding.funding_groups(t.plans, t.ledger).collect()}
    _, edges = run_sql(folder, """
        SELECT DISTINCT s.owner_id, p.owner_id FROM savings_savingsaccount s
        JOIN plans_plan p ON p.id = s.plan_id
        WHERE s.owner_id IS NOT NULL AND p.owner_id IS NOT NULL AND s.owner_id <> p.owner_id""")
    assert got == union_find_groups(edges)


def rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    return any(abs((i + 1) - target) <= slack for i, v in enumerate(sorted_values)
               if math.isclose(v, value, rel_tol=0, abs_tol=1e-9))


def test_approx_monthly_active_savers(spark):
    folder = data_dir("sf0.01")
    est = {r.month: r.active_savers_est for r in approximate.approx_monthly_active_savers(
        read_tables(spark, folder).ledger).collect()}
    _, exact = run_sql(folder, """
        SELECT CAST(date_trunc('month', transaction_date) AS DATE), count(DISTINCT owner_id)
        FROM savings_savingsaccount WHERE transaction_date IS NOT NULL AND owner_id IS NOT NULL
        GROUP BY ALL""")
    assert set(est) == {m for m, _ in exact}
    for month, count in exact:
        assert abs(est[month] - count) <= 0.02 * count


def test_approx_deposit_quantiles(spark):
    folder = data_dir("odd")
    t = read_tables(spark, folder)
    got = approximate.approx_deposit_quantiles(t.plans, t.ledger).collect()
    _, rows = run_sql(folder, """
        WITH inflow AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount
                        WHERE confirmed_amount > 0)
        SELECT coalesce(CASE WHEN p.is_regular_savings = 1 AND p.is_a_fund = 1 THEN 'Both'
                             WHEN p.is_regular_savings = 1 THEN 'Savings'
                             WHEN p.is_a_fund = 1 THEN 'Investment'
                             WHEN p.id IS NOT NULL THEN 'Other' END, 'Unknown'),
               i.confirmed_amount / 100.0
        FROM inflow i LEFT JOIN plans_plan p ON p.id = i.plan_id""")
    by_kind = {}
    for kind, value in rows:
        by_kind.setdefault(kind, []).append(value)
    assert {r.plan_kind for r in got} == set(by_kind)
    for r in got:
        values = sorted(by_kind[r.plan_kind])
        assert r.inflow_count == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert rank_ok(values, v, q), (r.plan_kind, q, v)


def test_approx_clv_percentiles(spark):
    folder = data_dir("sf0.01")
    t = read_tables(spark, folder)
    row = approximate.approx_clv_percentiles(t.customers, t.ledger).first()
    _, rows = run_sql(folder, CUSTOMER_LIFETIME_VALUE_SQL)
    values = sorted(float(r[4]) for r in rows if r[4] > 0)
    assert row.valued_count == len(values)
    for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert rank_ok(values, v, q)


def test_approx_clv_percentiles_empty(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    row = approximate.approx_clv_percentiles(t.customers, t.ledger.where(F.lit(False))).first()
    assert row.valued_count == 0 and row.p50 is None and row.p99 is None


def test_risk_model_beats_chance_on_held_out_year(spark):
    t = read_tables(spark, data_dir("sf0.1"))
    as_of = dt.date(2025, 7, 1)
    cutoffs = [as_of - dt.timedelta(days=365 * k) for k in range(1, 5)]
    features = risk.not_yet_dormant(risk.plan_features(t.plans, t.ledger, cutoffs)).checkpoint()
    held_out = features.where(F.col("cutoff") == F.lit(cutoffs[0]))
    training = features.where(F.col("cutoff") != F.lit(cutoffs[0]))
    model = risk.fit_risk_model(training)
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    idle_only = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="idle_days").evaluate(scored)
    assert auc > idle_only > 0.7, (auc, idle_only)


def test_risk_scores_cover_live_plans(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    scores = risk.dormancy_risk_scores(t.plans, t.ledger)
    live = run_sql(data_dir("sf0.01"), """
        SELECT count(*) FROM plans_plan WHERE is_archived = 0 AND is_deleted = 0
          AND (is_regular_savings = 1 OR is_a_fund = 1)""")[1][0][0]
    rows = scores.collect()
    assert len(rows) == live
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)


def test_report_run_replaces_only_its_date(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="deposit-analytics-reports-")
    tables = read_tables(spark, folder)
    first = {r.report: r.row_count for r in
             report_run.report_run(spark, tables, out, dt.date(2025, 7, 1)).collect()}
    report_run.report_run(spark, tables, out, dt.date(2024, 7, 1))
    again = {r.report: r.row_count for r in
             report_run.report_run(spark, tables, out, dt.date(2025, 7, 1)).collect()}
    assert first == again
    _, rows = run_sql(folder, report_run.REPORT_RUN_SQL)
    assert first == {name: count for name, _, count in rows}
    for name in report_run.REPORTS:
        stored = spark.read.parquet(f"{out}/{name}")
        dates = {r.as_of for r in stored.select("as_of").distinct().collect()}
        assert dates == {dt.date(2025, 7, 1), dt.date(2024, 7, 1)}
        assert stored.where(F.col("as_of") == dt.date(2025, 7, 1)).count() == first[name]


def test_report_run_publishes_empty_reports(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="deposit-analytics-reports-")
    report_run.report_run(spark, tables, out, dt.date(2016, 1, 1))
    day = dt.date(2025, 7, 1)
    before = {r.report: r.row_count for r in report_run.report_run(spark, tables, out, day).collect()}
    assert before["cross_sell_customers"] > 0
    unpaid = dataclasses.replace(tables, ledger=tables.ledger.limit(0))
    after = {r.report: r.row_count for r in report_run.report_run(spark, unpaid, out, day).collect()}
    assert after["cross_sell_customers"] == 0
    assert report_run.read_report(spark, out, "cross_sell_customers", day).count() == 0


def test_null_keys_of_a_left_join_are_spread_over_tasks(spark):
    facts = spark.range(400).select(F.lit(None).cast("long").alias("k"), F.col("id").alias("v"))
    dim = spark.createDataFrame([(1, "a")], "k long, d string")
    for keys in (facts, facts.unionByName(spark.range(300).selectExpr("1L AS k", "id AS v"))):
        joined = lookup_join(keys, dim.hint("shuffle_hash"), "k")
        assert joined.count() == keys.count()
        parts = joined.where("k IS NULL").select(F.spark_partition_id()).distinct()
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            assert parts.count() > 1
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lookup_join_equals_plain_join(spark):
    # Key 1 holds most rows (a hot key), key 9 has no dimension row, key NULL matches nothing.
    facts = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 100), (3, 101), (9, 102),
                                                                 (None, 103)],
                                  "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, d string")
    assert hot_keys(facts, "k", max_hot_keys=10) == (53, [(1, 50)])
    for how in ("left", "inner"):
        got = sorted(lookup_join(facts, dim, "k", how, max_hot_keys=10).collect(), key=str)
        want = sorted(facts.join(dim, "k", how).collect(), key=str)
        assert got == want


def _hot_keys_by_hand(keys, max_hot_keys):
    counts = {}
    for k in keys:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    total = sum(counts.values())
    threshold = max(2, math.ceil(total / max_hot_keys))
    return total, sorted((k, c) for k, c in counts.items() if c >= threshold)


def test_hot_keys_keeps_every_key_on_the_threshold(spark):
    # Four keys with exactly a quarter of the rows each, then three on the
    # threshold among many single-row keys: all of them are hot.
    cases = [[k for k in range(4) for _ in range(10)],
             [k for k in range(3) for _ in range(10)] + list(range(100, 110)) + [None] * 5]
    for keys in cases:
        facts = spark.createDataFrame([(k,) for k in keys], "k long")
        total, hot = hot_keys(facts, "k", max_hot_keys=4)
        assert (total, sorted(hot)) == _hot_keys_by_hand(keys, 4)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 12)), max_size=60), st.integers(1, 6))
def test_hot_keys_matches_counting_by_hand(spark, keys, max_hot_keys):
    facts = spark.createDataFrame([(k,) for k in keys], "k long")
    total, hot = hot_keys(facts, "k", max_hot_keys=max_hot_keys)
    assert (total, sorted(hot)) == _hot_keys_by_hand(keys, max_hot_keys)


def test_key_counts_are_shuffled_once(spark, capsys):
    ledger = read_tables(spark, data_dir("sf0.01")).ledger
    summary = key_count_summary(ledger, "owner_id")
    summary.collect()
    summary.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan
    assert "ReusedExchange" in plan


def test_lookup_join_spreads_a_hot_key_over_tasks(spark):
    # A third of the made-up fact rows share key 0; the rest spread over 500 keys.
    facts = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 500 + 1).alias("k"),
        F.col("id").alias("v"))
    dim = spark.range(501).select(F.col("id").alias("k"), (F.col("id") * 10).alias("d"))
    # Force the shuffle join a large table would get, and keep tiny shuffle
    # partitions from being coalesced into one.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup_join(facts, dim, "k", how="inner", max_hot_keys=10, salt_buckets=8)
        tasks = (joined.where(F.col("k") == 0)
                 .select(F.spark_partition_id().alias("task")).distinct().count())
        assert joined.count() == 3000
        assert tasks > 1
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_report_run_recovers_from_a_failed_attempt(spark, monkeypatch):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="deposit-analytics-reports-")
    tables = read_tables(spark, folder)
    day = dt.date(2025, 7, 1)
    real_build = report_run.build_reports

    def failing_build(snap, as_of):
        reports = real_build(snap, as_of)
        # The third report fails while it is being written (a made-up fault).
        broken = reports["dormant_plans"].withColumn(
            "plan_id", F.when(F.lit(True), F.raise_error(F.lit("injected failure")))
            .otherwise(F.col("plan_id")))
        return {**reports, "dormant_plans": broken}

    monkeypatch.setattr(report_run, "build_reports", failing_build)
    with pytest.raises(Exception, match="injected failure"):
        report_run.report_run(spark, tables, out, day)
    monkeypatch.setattr(report_run, "build_reports", real_build)
    counts = {r.report: r.row_count for r in report_run.report_run(spark, tables, out, day).collect()}
    _, rows = run_sql(folder, report_run.REPORT_RUN_SQL)
    assert counts == {name: count for name, _, count in rows}
    for name in report_run.REPORTS:
        assert report_run.read_report(spark, out, name, day).count() == counts[name]
