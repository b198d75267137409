"""Hard negatives for contrastive training, mined with bounds along a tree of anchors.

For an anchor and each of its positives, the rows of the same label nearest to
it, hard negatives are rows of another label that score nearly as well. Scores
are inner products of quantised vectors, so they are exact integers.

Anchors are queries against all rows, in blocks of bounded size. The anchors of a
block are joined into a minimum spanning tree, which a task walks for each
group of rows it reads. By the inequality of Cauchy and Schwarz, a row's score
changes between two anchors by no more than their distance times the row's
norm. The score at the parent thus bounds that at the child, and only rows whose
bounds reach into a window of wanted scores are scored again. Near anchors, and
copies above all, need few new scores; where all anchors lie far apart, as
random ones do, most rows are scored for each.

One pass finds the positives of a block, a second one the negatives in their
windows. No row is shuffled, only each task's best ones for every anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.sources.working import stored

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of the positive's score, in percent.
LEAST_PERCENT = 80
SCALE = 256
ANCHORS_PER_BLOCK = 4096
_ROWS = 4096
#: Sums of products of this size are exact in double precision.
_LARGEST_SQUARE = float(1 << 53)
_FOUND = "anchor long, window int, id long, score long"


@dataclass
class Tree:
    """Anchors in the order of a walk from the root; all arrays follow it."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    distance: np.ndarray
    last_child: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Join anchors by the shortest distances (Prim's algorithm).

    The largest branch of an anchor is walked last, when its own scores are no
    longer needed, so a walk holds the scores of few anchors at a time.
    """
    count = len(ids)
    parent, near = np.zeros(count, np.int64), np.full(count, np.inf)
    square, joined, order = (vectors ** 2).sum(axis=1), np.zeros(count, bool), [0]
    for _ in range(count - 1):
        last = order[-1]
        joined[last] = True
        gap = np.maximum(square + square[last] - 2 * (vectors @ vectors[last]), 0)
        closer = ~joined & (gap < near)
        near[closer], parent[closer] = gap[closer], last
        order.append(int(np.argmin(np.where(joined, np.inf, near))))
    below, children = np.ones(count, np.int64), [[] for _ in range(count)]
    for node in reversed(order[1:]):
        below[parent[node]] += below[node]
        children[parent[node]].append(node)
    walk, waiting = [], [0]
    while waiting:
        node = waiting.pop()
        walk.append(node)
        waiting += sorted(children[node], key=lambda child: -below[child])
    place = np.empty(count, np.int64)
    place[walk] = np.arange(count)
    last_child = np.array([place[max(children[n], key=lambda c: place[c])] if children[n] else -1
                           for n in walk])
    return Tree(ids[walk], labels[walk], vectors[walk], place[parent[walk]],
                np.sqrt(np.where(np.isinf(near), 0, near))[walk], last_child)


def _first_in(window: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` rows of each window ``(lowest, highest)``,
    -1 where there are fewer; rows are sorted best first."""
    start = np.searchsorted(-scores, -window[:, 1], side="left")
    place = start[:, None] + np.arange(count)
    inside = place < len(scores)
    place = np.where(inside, place, 0)
    if len(scores):
        inside &= scores[place] >= window[:, :1]
    return np.where(inside, place, -1)


class Search:
    """The best rows of each anchor's windows among all rows a task has seen."""

    def __init__(self, tree: Tree, windows: np.ndarray, count: int, same_label: bool):
        self.tree, self.windows, self.count, self.same_label = tree, windows, count, same_label
        # A score that a new row must reach to matter.
        self.lowest = np.where(np.isnan(windows[:, :, 0]), np.inf, windows[:, :, 0]).min(axis=1)
        self.highest = np.where(np.isnan(windows[:, :, 1]), -np.inf, windows[:, :, 1]).max(axis=1)
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(tree.ids)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look at more rows."""
        tree, norms = self.tree, np.sqrt((vectors ** 2).sum(axis=1))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for node in range(len(tree.ids)):
            if node:
                low, high = bounds[tree.parent[node]]
                if tree.last_child[tree.parent[node]] == node:
                    del bounds[tree.parent[node]]
                # A little more than the distance, for rounding.
                reach = norms * (tree.distance[node] * (1 + 1e-9)) + 1e-3 * (tree.distance[node] > 0)
                low, high = low - reach, high + reach
                again = np.flatnonzero((high >= self.lowest[node]) & (low <= self.highest[node])
                                       & (low < high))
                scores = vectors[again] @ tree.vectors[node] if len(again) < len(ids) / 2 else (
                    vectors @ tree.vectors[node])[again]
                low[again] = high[again] = scores
            else:
                low = vectors @ tree.vectors[node]
                high = low.copy()
            if tree.last_child[node] >= 0:
                bounds[node] = low, high
            self._keep(node, ids, labels, low, high)

    def _keep(self, node: int, ids: np.ndarray, labels: np.ndarray, low: np.ndarray,
              high: np.ndarray) -> None:
        tree = self.tree
        wanted = (low == high) & (low >= self.lowest[node]) & (low <= self.highest[node])
        wanted &= (labels == tree.labels[node]) == self.same_label
        wanted &= ids != tree.ids[node]
        new = np.flatnonzero(wanted)
        if not len(new):
            return
        old_scores, old_ids = self.best[node]
        scores, names = np.concatenate([old_scores, low[new]]), np.concatenate([old_ids, ids[new]])
        order = np.lexsort((names, -scores))
        scores, names = scores[order], names[order]
        place = _first_in(self.windows[node], scores, names, self.count)
        full = place[:, -1] >= 0
        floor = np.where(full, scores[place[:, -1]], self.windows[node][:, 0])
        self.lowest[node] = np.where(np.isnan(floor), np.inf, floor).min()
        kept = np.unique(place[place >= 0])
        self.best[node] = scores[kept], names[kept]

    def found(self) -> pa.RecordBatch:
        """``anchor, window, id, score`` of the best rows of every window."""
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for node, (scores, ids) in enumerate(self.best):
            place = _first_in(self.windows[node], scores, ids, self.count)
            window, _ = np.nonzero(place >= 0)
            place = place[place >= 0]
            for column, values in zip(columns, (np.full(len(place), self.tree.ids[node]), window,
                                                ids[place], scores[place])):
                column.append(values)
        types = (np.int64, np.int32, np.int64, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, types)],
            ["anchor", "window", "id", "score"])


def _quantised(column: pa.Array, scale: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite components, and these rows as whole numbers."""
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    places = np.flatnonzero(lengths == size)
    values = np.asarray(column.take(pa.array(places)).flatten().cast(pa.float64()).fill_null(np.nan))
    with np.errstate(over="ignore", invalid="ignore"):
        vectors = np.floor(values.reshape(len(places), size) * scale)
        fits = (vectors ** 2).sum(axis=1) < _LARGEST_SQUARE  # false for NaN and infinity
    return places[fits], vectors[fits]


def _search(rows: DataFrame, tree: Tree, windows: np.ndarray, count: int, same_label: bool,
            scale: int) -> DataFrame:
    """Each task's best rows of every anchor's windows. ``rows`` are ``id, label, vector``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(tree, windows, count, same_label)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                places, vectors = _quantised(part.column(2), scale, tree.vectors.shape[1])
                if len(places):
                    search.add(np.asarray(part.column(0))[places], np.asarray(part.column(1))[places],
                               vectors)
        yield search.found()

    return rows.mapInArrow(run, _FOUND)


def _best(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of every window over all tasks, with their ``rank``."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _blocks(anchors: DataFrame, blocks: int, scale: int, size: int) -> Iterator[Tree]:
    """The anchors, one block of bounded size after another."""
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        table = table.combine_chunks().sort_by([("id", "ascending"), ("label", "ascending")])
        if not len(table):
            continue
        places, vectors = _quantised(table.column(2).combine_chunks(), scale, size)
        ids, first = np.unique(np.asarray(table.column(0))[places], return_index=True)
        if len(ids):
            yield spanning_tree(ids, np.asarray(table.column(1))[places][first], vectors[first])


def mine_hard_negatives(rows: DataFrame, is_anchor: str, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label",
                        positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, scale: int = SCALE,
                        anchors_per_block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on the rows. Components are multiplied by
    ``scale`` and rounded down. An anchor's positives are the ``positives`` best rows
    of its label; for each, the result lists up to ``negatives`` best rows of other
    labels that score from ``least_percent`` percent of the positive's score up to all
    of it. Ties go to the smaller id.

    Rows take no part if their id, label or vector is null, a component is null
    or not finite, the vector is not of the usual length, or its scaled norm
    reaches ``2**26.5``. Rows that repeat an id are separate candidates, but one
    anchor, and never each other's positive or negative. An empty table gives an
    empty result.
    """
    kept = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                      & F.col(vector_col).isNotNull())
    narrow = kept.select(F.col(id_col).cast("long").alias("id"),
                         F.xxhash64(F.col(label_col)).alias("label"),
                         F.col(vector_col).alias("vector"), F.expr(is_anchor).alias("anchor"))
    sizes = (narrow.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"))
        .orderBy(F.desc("rows"), "size").limit(1).collect())
    blocks = math.ceil(sizes[0]["anchors"] / anchors_per_block) if sizes and sizes[0]["size"] else 0
    anchors = narrow.where("anchor").drop("anchor")
    if blocks > 1:
        anchors = stored(anchors, "anchors")
    narrow = narrow.drop("anchor")
    result = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
            "negative_score long")
    for tree in _blocks(anchors, blocks, scale, sizes[0]["size"] if sizes else 0):
        everything = np.tile([-np.inf, np.inf], (len(tree.ids), 1, 1))
        near = stored(_best(_search(narrow, tree, everything, positives, True, scale), positives)
                      .select("anchor", (F.col("rank") - 1).alias("window"),
                              F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                      "positives")
        windows = np.full((len(tree.ids), positives, 2), np.nan)
        place = {anchor: node for node, anchor in enumerate(tree.ids.tolist())}
        for anchor, rank, _, score in near.collect():  # a few rows per anchor of this block
            if score >= 0:
                windows[place[anchor], rank] = -(-least_percent * score // 100), score
        far = stored(_best(_search(narrow, tree, windows, negatives, False, scale), negatives),
                     "negatives")
        result = result.unionByName(far.join(near, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank",
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
