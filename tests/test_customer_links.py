"""Reversals, look-alike accounts, payment rings and scorecard spells against
plain versions that go through every row, pair or month. All data is made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deposit_analytics.plans import reversals
from deposit_analytics.plans.matching import customer_matches
from deposit_analytics.plans.rings import circular_funding
from deposit_analytics.plans.scorecard import customer_scorecard
from deposit_analytics.plans.scorecard_history import inflow_days, scorecard_history
from deposit_analytics.sources.schemas import CUSTOMER_SCHEMA, LEDGER_SCHEMA, PLAN_SCHEMA
from deposit_analytics.sources.tables import read_tables
from tests.conftest import data_dir, frame


def first_in_first_out(rows: list[dict]) -> list[tuple]:
    """Take each reversal's money from a queue of inflows."""
    queues, out = defaultdict(list), []
    distinct = {row["id"]: row for row in rows}.values()
    for row in sorted(distinct, key=lambda r: (r["transaction_date"] or r["created_on"], r["id"])):
        key, amount = (row["plan_id"], row["owner_id"]), row["confirmed_amount"] or 0
        if amount > 0:
            queues[key].append([row["id"], amount])
        left = -amount
        while left > 0 and None not in key and queues[key]:
            inflow = queues[key][0]
            taken = min(left, inflow[1])
            out.append((row["id"], inflow[0], *key, taken))
            left, inflow[1] = left - taken, inflow[1] - taken
            if not inflow[1]:
                queues[key].pop(0)
        if left > 0:
            out.append((row["id"], None, *key, left))
    return sorted(out, key=str)


@pytest.mark.parametrize("rows_per_part", [1_000_000, 7])
def test_reversals_take_the_oldest_money_once(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(reversals, "ROWS_PER_PART", rows_per_part)
    rng = random.Random(3)
    start, rows = dt.datetime(2024, 1, 1), []
    for number in range(600):
        when = start + dt.timedelta(hours=rng.randrange(0, 24 * 20, 6))
        rows.append({"id": number, "plan_id": rng.choice([1, 1, 1, 2, None]),
                     "owner_id": rng.choice([1, 1, 2, None]), "created_on": when,
                     "confirmed_amount": rng.choice([0, None, 1, 5, 40, 300, -2, -60, -150, -40]),
                     "transaction_date": when if rng.random() < 0.9 else None})
    rows += rows[::9]
    got = reversals.reversal_matches(frame(spark, LEDGER_SCHEMA, rows)).collect()
    assert sorted(((*row[:4], int(row[4] * 100)) for row in got), key=str) == first_in_first_out(rows)


def test_reversals_of_the_export(spark):
    ledger = read_tables(spark, data_dir("odd")).ledger
    rows = [row.asDict() for row in ledger.collect()]
    got = reversals.reversal_matches(ledger).collect()
    assert sorted(((*row[:4], int(row[4] * 100)) for row in got), key=str) == first_in_first_out(rows)


def test_accounts_alike_match_brute_force(spark):
    rng = random.Random(5)
    syllables = ["ba", "ké", "lo", "mi", "ọsu", "da"]
    rows = [{"id": 1, "first_name": "Al", "email": None}, {"id": 2, "first_name": " AL "},
            {"id": 3, "first_name": "Ali"}, {"id": 4, "last_name": "ali"}, {"id": 5},
            {"id": 6, "first_name": "Alix"}, {"id": 7, "email": "ALI@x@mail.example"}]
    for number in range(10, 130):
        first, last = ("".join(rng.choices(syllables, k=rng.choice([1, 2, 3]))) for _ in range(2))
        rows.append({"id": number, "first_name": rng.choice([first, first.upper(), None]),
                     "last_name": f" {last} ", "email": rng.choice([None, f"{first}@a.example"])})

    def pieces(row: dict) -> set:
        parts = [row.get("first_name"), row.get("last_name"), (row.get("email") or "").rpartition("@")[0]
                 if "@" in (row.get("email") or "") else row.get("email")]
        text = " ".join(" ".join(p for p in parts if p is not None).lower().split())
        return {text[i:i + 3] for i in range(len(text) - 2)}

    sets = {row["id"]: pieces(row) for row in rows}
    customers = frame(spark, CUSTOMER_SCHEMA, rows)
    for similarity in (0.5, 0.8):
        want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets
                if a < b and sets[a] and sets[b]
                and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])}
        got = {(a, b): float(score) for a, b, score in customer_matches(customers, similarity).collect()}
        assert got == pytest.approx(want, abs=1e-6) and len(want) > 5


def test_rings_match_brute_force(spark):
    rng = random.Random(8)
    people, days = range(1, 13), [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(120)]
    plans = [{"id": 100 + p, "owner_id": p} for p in people] + [{"id": 99}]
    rows = [{"id": n, "plan_id": 100 + rng.choice([1, 1, *people]), "owner_id": rng.choice([1, *people]),
             "confirmed_amount": rng.choice([5, 5, 5, -5, None]), "transaction_date": rng.choice(days)}
            for n in range(260)] + [{"id": 999, "plan_id": 99, "owner_id": 1, "confirmed_amount": 1,
                                     "transaction_date": days[0]}]
    paid = {(r["owner_id"], r["plan_id"] - 100, r["transaction_date"].date()) for r in rows
            if (r["confirmed_amount"] or 0) > 0 and r["plan_id"] != 99}
    want = {}
    for a, b, one in paid:
        for c, two in ((y, d) for x, y, d in paid if x == b and a < b and a < y):
            for three in (d for x, y, d in paid if (x, y) == (c, a) and b != c):
                if (max(one, two, three) - min(one, two, three)).days <= 10:
                    closed = max(one, two, three)
                    want[a, b, c] = min(closed, want.get((a, b, c), closed))
    got = circular_funding(frame(spark, PLAN_SCHEMA, plans), frame(spark, LEDGER_SCHEMA, rows + rows[:9]),
                           window_days=10)
    assert {tuple(row)[:3]: row.closed_on for row in got.collect()} == want and len(want) > 5
    assert got.count() == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spells_give_the_scorecard_of_each_month_end(spark, scale):
    t = read_tables(spark, data_dir(scale))
    history = scorecard_history(t.customers, t.plans, t.ledger).cache()
    same = ["customer_id", "name", "monthly_rate", "frequency_category", "total_deposits",
            "is_cross_sell", "dormant_plan_count"]
    for day in ("2016-01-31", "2018-02-28", "2021-12-31", "2025-05-31", "2025-06-30"):
        end = F.lit(day).cast("date")
        seen = t.ledger.where(F.col("transaction_date").cast("date") <= end)
        joined = t.customers.where(F.coalesce(F.col("date_joined").cast("date") <= end, F.lit(True)))
        want = customer_scorecard(joined, t.plans, seen, as_of=day).select(same)
        got = history.where((F.col("valid_from") <= end) & (
            F.col("valid_to").isNull() | (F.col("valid_to") >= end)))
        assert sorted(map(repr, got.select(same).collect())) == sorted(map(repr, want.collect()))
        opened = got.where(F.col("valid_from") == end).select(
            "customer_id", "tenure_months", "estimated_clv")
        card = customer_scorecard(joined, t.plans, seen, as_of=day).join(
            opened.select("customer_id"), "customer_id").select(opened.columns)
        assert sorted(map(repr, opened.collect())) == sorted(map(repr, card.collect()))


def test_later_payments_leave_earlier_scorecards_alone(spark):
    customers = frame(spark, CUSTOMER_SCHEMA, [
        {"id": 1, "first_name": "Ada", "last_name": "Obi", "date_joined": dt.datetime(2025, 3, 10)},
        {"id": 2, "date_joined": dt.datetime(2025, 7, 1)}])
    plans = frame(spark, PLAN_SCHEMA, [])
    payments = [{"id": 1, "owner_id": 1, "confirmed_amount": 100,
                 "transaction_date": dt.datetime(2025, 4, 30, 23)},
                {"id": 2, "owner_id": 1, "confirmed_amount": 100}]
    later = payments + [{"id": 3, "owner_id": 1, "confirmed_amount": 50,
                         "transaction_date": dt.datetime(2025, 6, 1)}]

    def spells(rows: list[dict]) -> list[tuple]:
        history = scorecard_history(customers, plans, frame(spark, LEDGER_SCHEMA, rows))
        return sorted((r.valid_from, r.valid_to, r.total_deposits) for r in history.collect())

    march, april, may, june = (dt.date(2025, *d) for d in ((3, 31), (4, 30), (5, 31), (6, 30)))
    assert spells(payments) == [(march, march, Decimal("0.00")), (april, None, Decimal("1.00"))]
    assert spells(later) == [(march, march, Decimal("0.00")), (april, may, Decimal("1.00")),
                             (june, None, Decimal("1.50"))]


def test_a_busy_plan_has_few_days_in_its_history(spark):
    start = dt.datetime(2020, 1, 1)
    days = [*range(0, 700), 1100, *range(1500, 1520)]
    rows = [{"id": n, "plan_id": 1, "confirmed_amount": 1, "transaction_date": start + dt.timedelta(n)}
            for n in days]
    kept = sorted((row.day - start.date()).days
                  for row in inflow_days(frame(spark, LEDGER_SCHEMA, rows), 365).collect())
    assert kept == [0, 37, 38, 403, 404, 699, 1100, 1500, 1501, 1502, 1519]
