"""Fingerprints, runs and hard negatives against brute-force versions, on small invented rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from deposit_analytics.llm import hard_negatives, periodic_runs


# Fingerprints


# Runs

def brute_runs(words, least):
    """Compare the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, period, end) for (start, end), period in found.items())


def fibonacci(count):
    """A word in which almost every stretch recurs soon."""
    one, two = "a", "ab"
    while len(two) < count:
        one, two = two, two + one
    return two[:count]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_brute_force(least):
    rng = random.Random(least)
    texts = [fibonacci(n) for n in (0, 1, 2, 34, 200)] + ["a" * 50]
    for _ in range(800):
        root = "".join(rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 13)))
        texts.append("".join(rng.choices("ab", k=rng.randrange(20))) + root * rng.randint(1, 5)
                     + root[:rng.randrange(len(root))] + "".join(rng.choices("abc", k=rng.randrange(20))))
    for text in texts:
        got = periodic_runs.runs_of(np.array([ord(c) for c in text], np.int64), least)
        assert [tuple(row) for row in got.tolist()] == brute_runs(text, least), text


# Hard negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string, score string"


def brute_negatives(rows, anchors, positives=5, negatives=5):
    """Score every row for every anchor."""
    real = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and len(v) == 4
            and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in real:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in real if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out += [(anchor, positive, rank, i, -score, -s)
                    for rank, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("per_block", [7, 4096])
def test_hard_negatives_match_brute_force(spark, monkeypatch, per_block):
    monkeypatch.setattr(hard_negatives, "_ROWS", 50)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.5, 0.7, 1.0]) for _ in range(4)], rng.randrange(3), "x", "y")
            for i in range(400)]
    rows += [(i, [0.9, 0.1, 0.2, 0.3], i % 3, "x", "y") for i in range(400, 600)]  # copies
    rows += [(600, None, 1, "", ""), (601, [1.0] * 4, None, "", ""), (None, [1.0] * 4, 1, "", ""),
             (620, [1.0, None, 1.0, 1.0], 1, "", ""), (640, [math.nan] * 4, 1, "", ""),
             (660, [math.inf] * 4, 1, "", ""), (680, [1.0] * 3, 1, "", ""), (700, [], 1, "", ""),
             (720, [3e38] * 4, 1, "", "")]
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = hard_negatives.mine_hard_negatives(df, "vec_id % 20 = 0", anchors_per_block=per_block)
    want = brute_negatives(rows[:-1], set(range(0, 1000, 20)))
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300
    assert hard_negatives.mine_hard_negatives(df.limit(0), "vec_id % 20 = 0").count() == 0


def test_near_anchors_need_few_new_scores():
    """Anchors that lie close together are bounded by each other's scores."""
    rng = np.random.default_rng(1)
    centre = rng.integers(-90, 90, 16)
    anchors = np.stack([centre + (np.arange(16) == i % 16) for i in range(40)]).astype(float)
    tree = hard_negatives.spanning_tree(np.arange(40), np.zeros(40, np.int64), anchors)
    assert tree.distance.max() < 2
    vectors = np.floor(rng.normal(0, 60, (3000, 16)))
    scored = []

    class Counting(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    windows = np.tile([60_000.0, np.inf], (40, 1, 1))
    search = hard_negatives.Search(tree, windows, 5, True)
    search.add(np.arange(100, 3100), np.zeros(3000, np.int64), vectors.view(Counting))
    assert scored[0] == 3000 and sum(scored[1:]) < 0.1 * 3000 * 39
