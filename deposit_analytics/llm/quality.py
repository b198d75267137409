"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models over hashed n-grams, one of target text (documents
labelled good and not toxic) and one of raw text (all documents), give every
document the log-ratio of its probabilities. The documents to keep are a
sample without replacement with these ratios as weights, drawn by adding Gumbel
noise to the logarithms and taking the highest sums.

Toxic documents are set aside first, by a rule of its own: a few insults hardly
change the probability of a long text that is otherwise good. Words that mark
toxic documents are therefore weighed apart, and a document that they make
more likely toxic than not gets no weight and is never drawn.

The number kept is the number of documents that the target model explains
better than the raw one, unless it is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from deposit_analytics.llm.rows import ROW, with_row_key
from deposit_analytics.llm.tokens import WORDS_AND_MARKS, Tokens, mix, tokenize
from deposit_analytics.operators.ranking import with_rank

BUCKET_BITS = 16
#: Added to the counts of both models, after the raw ones are scaled to the size
#: of the target. Few documents have labels, so most rare n-grams of good text are
#: missing from the target; a smaller number would count that against them.
SMOOTHING = 20.0
#: Labelled documents that target text and toxic words are learned from, at most.
MAX_LABELLED = 20_000
#: Scales the noise: 1 samples in proportion to the ratios themselves, smaller
#: values prefer high ratios more strictly.
TEMPERATURE = 1.0
#: Log-likelihood ratio (G) from which a word marks toxic text; chance alone
#: reaches it for one word in 130,000.
MARKER_G = 20.0


def _features(column: pa.Array) -> Iterator[tuple[Tokens, np.ndarray, np.ndarray]]:
    """``tokens, words, pairs`` of each chunk: the bucket of every word and of
    the pair it starts; -1 for the last word of a text."""
    shift = np.uint64(64 - BUCKET_BITS)
    for tokens in tokenize(column, WORDS_AND_MARKS):
        words = tokens.hashes
        pairs = np.full(len(words), -1, np.int64)
        pairs[:-1] = mix(words[:-1] * np.uint64(3) + words[1:] * np.uint64(5)) >> shift
        filled = tokens.bounds[1:] > tokens.bounds[:-1]
        pairs[tokens.bounds[1:][filled] - 1] = -1
        yield tokens, (words >> shift).astype(np.int64), pairs


def _labelled(labels: DataFrame, id_col: str, label_col: str, toxic_col: str,
              max_labelled: int) -> DataFrame:
    """``<id>, good, toxic`` (0 or 1) of at most ``max_labelled`` labelled documents,
    chosen by a hash of the id.

    A document is toxic if any label says so, and good if it is not toxic and
    every quality label it has is 1. Null labels are ignored; the toxic column
    may be missing.
    """
    if toxic_col not in labels.columns:
        labels = labels.withColumn(toxic_col, F.lit(None).cast("int"))
    toxic = F.coalesce(F.max(toxic_col) == 1, F.lit(False))
    good = F.coalesce(F.min(label_col) == 1, F.lit(False)) & ~toxic
    return (labels.where(F.col(label_col).isNotNull() | F.col(toxic_col).isNotNull()).groupBy(id_col)
            .agg(good.cast("int").alias("good"), toxic.cast("int").alias("toxic"))
            .orderBy(F.xxhash64(id_col), id_col).limit(max_labelled))


@dataclass
class ToxicWords:
    """Log-odds that a text is toxic: ``base`` plus the weight of every word of
    ``words`` (sorted hashes) that it holds."""

    words: np.ndarray
    weights: np.ndarray
    base: float

    def log_odds(self, tokens: Tokens) -> np.ndarray:
        """One value for each text of the chunk; a repeated word counts once."""
        texts = len(tokens.bounds) - 1
        if not len(self.words):
            return np.full(texts, self.base)
        hashes = tokens.hashes.view(np.int64)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[place] == hashes
        row = (tokens.row_of_token() - tokens.first_row)[found]
        held = np.unique(row * len(self.words) + place[found])
        return self.base + np.bincount(held // len(self.words),
                                       self.weights[held % len(self.words)], minlength=texts)


def fit_toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality", toxic_col: str = "toxic",
                    max_labelled: int = MAX_LABELLED) -> ToxicWords:
    """Naive Bayes over the words that significantly more toxic than other documents hold.

    Words are counted by their full hash: in shared buckets, common words would
    hide the rare ones that matter here.
    """
    chosen = _labelled(labels, id_col, label_col, toxic_col, max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            for tokens in tokenize(batch.column(1), WORDS_AND_MARKS):
                texts = [np.unique(words) for _, words in tokens.rows()]
                kind = np.repeat(toxic[tokens.first_row:tokens.first_row + len(texts)],
                                 [len(words) for words in texts])
                words, place = np.unique(np.concatenate(texts), return_inverse=True)
                held, held_toxic = np.bincount(place), np.bincount(place, kind).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(held_toxic), pa.array(held - held_toxic)],
                    ["word", "n_toxic", "n_other"])

    # At most max_labelled ids: safe to broadcast.
    texts = docs.join(F.broadcast(chosen), id_col).select("toxic", text_col)
    toxic, other = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                             F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not other:
        return ToxicWords(np.empty(0, np.int64), np.empty(0), -np.inf)
    share = toxic / (toxic + other)
    a, b, both = F.col("n_toxic"), F.col("n_other"), F.col("n_toxic") + F.col("n_other")
    surprise = 2 * (a * F.log(a / (both * share))
                    + F.when(b > 0, b * F.log(b / (both * (1 - share)))).otherwise(0))
    rows = (texts.mapInArrow(count, "word long, n_toxic long, n_other long")
            .groupBy("word").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
            .where((a > both * share) & (surprise > MARKER_G)).orderBy("word").collect())
    words, in_toxic, in_other = np.array(rows, np.int64).reshape(-1, 3).T
    p, r = (in_toxic + 0.5) / (toxic + 1), (in_other + 0.5) / (other + 1)
    absent = np.log((1 - p) / (1 - r))
    return ToxicWords(words, np.log(p / r) - absent, float(np.log(toxic / other) + absent.sum()))


def fit_log_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality", toxic_col: str = "toxic",
                   max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Log-ratio of target to raw probability for every n-gram bucket.

    The raw model counts every document, the target model the good ones of at
    most ``max_labelled`` labelled documents. Without good ones all ratios are 0.
    """
    chosen = _labelled(labels, id_col, label_col, toxic_col, max_labelled).where("good = 1")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            for tokens, words, pairs in _features(batch.column(1)):
                kind = good[tokens.row_of_token()]
                for k in (0, 1):
                    both = np.concatenate([words[kind == k], pairs[kind == k]])
                    totals[k] += np.bincount(both[both >= 0], minlength=1 << BUCKET_BITS)
        bucket = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(totals[1, bucket]),
                                          pa.array(totals[:, bucket].sum(axis=0))],
                                         ["bucket", "n_target", "n_raw"])

    # At most max_labelled ids: safe to broadcast. One row per bucket comes back.
    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col, "left")
            .select(F.coalesce("good", F.lit(0)).alias("good"), text_col)
            .mapInArrow(count, "bucket long, n_target long, n_raw long")
            .groupBy("bucket").agg(F.sum("n_target"), F.sum("n_raw")).collect())
    target, raw = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, n_target, n_raw in rows:
        target[bucket], raw[bucket] = n_target, n_raw
    if not target.any():
        return np.zeros(1 << BUCKET_BITS)
    return np.log(target + SMOOTHING) - np.log(raw * (target.sum() / raw.sum()) + SMOOTHING)


def _score(log_ratios: np.ndarray, toxic_words: ToxicWords) -> Callable[[pa.Array], pa.Array]:
    """The function that weighs the texts of a column. A text weighs the same
    whatever other texts are in the column."""
    table = np.append(log_ratios, 0.0)  # bucket -1 adds nothing

    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for tokens, words, pairs in _features(texts):
            first, bounds = tokens.first_row, tokens.bounds
            ratio, filled = np.zeros(len(bounds) - 1), bounds[1:] > bounds[:-1]
            if filled.any():
                ratio[filled] = np.add.reduceat(table[words] + table[pairs], bounds[:-1][filled])
            weights[first:first + len(ratio)] = np.where(
                toxic_words.log_odds(tokens) > 0, np.nan, ratio)
        return pa.array(weights, from_pandas=True)

    return score


def log_weights(docs: DataFrame, log_ratios: np.ndarray, toxic_words: ToxicWords,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, log_weight``: the log-ratio of every whole text; 0 if it has no
    words, null if it is more likely toxic than not."""
    score = _score(log_ratios, toxic_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), score(batch.column(1))],
                                             [id_col, "log_weight"])

    return docs.select(id_col, text_col).mapInArrow(
        run, StructType([docs.schema[id_col]]).add("log_weight", DoubleType()))


def _priority(weight: Column, key: Column, temperature: float, seed: int) -> Column:
    """The weight plus noise from a hash of the key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(2**52)
    return weight - temperature * F.log(-F.log(uniform))


def resample(weights: DataFrame, id_col: str = "doc_id", count: int | None = None,
             temperature: float = TEMPERATURE, seed: int = 0) -> DataFrame:
    """Add ``priority`` and ``selected`` to ``<id>, log_weight``: exactly
    ``count`` rows (all, if there are fewer) with the highest priorities are
    selected, and none without a weight.

    The noise comes from a hash of the id, so the same rows are drawn whenever
    a task runs again, and rows that repeat an id share their noise.
    """
    noisy = weights.withColumn(
        "priority", _priority(F.col("log_weight"), F.col(id_col), temperature, seed))
    ranked, _ = with_rank(noisy, [F.desc("priority"), F.col(id_col)], "_rank", "priorities")
    if count is None:
        count = ranked.where("log_weight > 0").count()
    chosen = (F.col("_rank") < count) & F.col("log_weight").isNotNull()
    return ranked.withColumn("selected", chosen).drop("_rank")


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", count: int | None = None) -> DataFrame:
    """``<id>, log_weight, priority, selected`` for every row of ``docs``.

    Null and empty texts weigh 0, below every document that resembles the
    target. Other columns are left out; empty tables give an empty result.
    """
    ratios = fit_log_ratios(docs, labels, id_col, text_col)
    toxic_words = fit_toxic_words(docs, labels, id_col, text_col)
    return resample(log_weights(docs, ratios, toxic_words, id_col, text_col), id_col, count)


def keep_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`select_quality` selects. Each row is drawn on
    its own; rows that repeat an id share its labels, rows without one have none.

    Only keys and weights are ranked. The documents are weighed again and compared
    with the last one selected, so their texts are never shuffled.
    """
    keyed = with_row_key(docs)
    by_row = labels.join(keyed.select(id_col, ROW), id_col).drop(id_col)
    ratios = fit_log_ratios(keyed, by_row, ROW, text_col)
    toxic_words = fit_toxic_words(keyed, by_row, ROW, text_col)
    chosen = resample(log_weights(keyed, ratios, toxic_words, ROW, text_col), ROW)
    # Of equal priorities, smaller keys come first.
    last = chosen.where("selected").agg(F.min("priority").alias("priority"),
                                        F.max_by(ROW, F.struct(-F.col("priority"), ROW)).alias("key")).first()
    if last["priority"] is None:
        return docs.limit(0)
    weigh = F.arrow_udf(_score(ratios, toxic_words), DoubleType())
    priority = _priority(weigh(F.col(text_col)), F.col(ROW), TEMPERATURE, 0)
    return (keyed.withColumn("_priority", priority)
            .where((F.col("_priority") > last["priority"])
                   | ((F.col("_priority") == last["priority"]) & (F.col(ROW) <= last["key"])))
            .drop("_priority", ROW))
