"""Stretches of text that repeat themselves, found with a dictionary of basic factors.

Generated pages and broken extractions often say the same words again and
again. A run is a stretch of words with a period: words that far apart are equal
throughout. All runs of a text are found in three steps:

1. Name the factors of 1, 2, 4, 8 ... words, so that equal factors have equal
   names. The name of a factor is that of its two halves. Factors that occur
   once have no name, and no longer factor holds them twice.
2. A run whose period lies between a factor's length and twice that length
   repeats the factor at its start one period later. Where three or more
   occurrences of a factor lie that close, they form an arithmetic progression,
   and only two of its members can be a run's period; otherwise there are at
   most two. These are the proposed periods.
3. Extend each proposal to both sides, by comparing ever shorter factors; drop
   what is too short, and what was found more than once.

Tasks work on many texts at a time. Words are numbered per text, so no factor
spans two of them. Main and Lorentz showed that a text of ``n`` words has at most
``n log n`` such stretches; work and memory here grow alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

LEAST_WORDS = 12
_CHUNK_CHARS = 1 << 20
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


class Factors:
    """Names of all factors of ``words`` whose length is a power of two; -1 for
    a factor that occurs once."""

    def __init__(self, words: np.ndarray):
        self.count = len(words)
        self.levels = [self._named(words, np.arange(self.count))]
        while True:
            names, half = self.levels[-1], 1 << (len(self.levels) - 1)
            first = np.flatnonzero(names[:max(self.count - half, 0)] >= 0)
            first = first[names[first + half] >= 0]
            if not len(first):
                break
            self.levels.append(self._named(names[first] * np.int64(self.count)
                                           + names[first + half], first))

    def _named(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        _, name, times = np.unique(keys, return_inverse=True, return_counts=True)
        names = np.full(self.count, -1, np.int64)
        names[places] = np.where(times[name] > 1, name, -1)
        return names

    def common(self, one: np.ndarray, other: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``one`` on equal those from ``other`` on (different places);
        or, backwards, how many before them."""
        length = np.zeros(len(one), np.int64)
        # The longest level may fit several times.
        for level in [len(self.levels) - 1, *range(len(self.levels) - 1, -1, -1)]:
            names, size = self.levels[level], 1 << level
            open_ = np.arange(len(one))
            while len(open_):
                a, b = ((one - length - size, other - length - size) if backwards
                        else (one + length, other + length))
                a, b = a[open_], b[open_]
                inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < self.count)
                open_, a, b = open_[inside], a[inside], b[inside]
                equal = (names[a] >= 0) & (names[a] == names[b])
                open_ = open_[equal]
                length[open_] += size
                if level < len(self.levels) - 1:
                    break
        return length

    def proposals(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and periods, one array of each per factor length."""
        for level, names in enumerate(self.levels):
            size = 1 << level
            place = np.flatnonzero(names >= 0)
            if not len(place):
                continue
            # All occurrences, sorted by name and place.
            order = np.sort(names[place] * np.int64(self.count) + place)
            name, place = order // self.count, order % self.count
            first = np.searchsorted(order, order + size)

            def occurrence(number: int) -> np.ndarray:
                """Place of an occurrence ``size`` to ``2 * size`` words on, or -1."""
                at = np.minimum(first + number, len(order) - 1)
                found = (first + number < len(order)) & (name[at] == name) & (
                    place[at] < place + 2 * size)
                return np.where(found, place[at], -1)

            one, two, three = occurrence(0), occurrence(1), occurrence(2)
            few = three < 0
            for other in (one, two):
                real = few & (other >= 0)
                yield place[real], other[real] - place[real]
            many = ~few
            if many.any():
                start, near, step = place[many], one[many], (two - one)[many]
                # The run ends its copy of the factor's own period where its start does ...
                reach = step + self.common(start, start + step)
                end = near + step + self.common(near, near + step)
                yield start, end - reach - start
                # ... or just before the end of that period.
                yield start, near - start + (reach - near + start) // step * step


def runs_of(words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """``start, period, end`` of every run in numbered words, sorted.

    A run has its smallest period, at least twice its period's length and
    ``least_words`` words, and cannot be extended.
    """
    found = [np.zeros((0, 3), np.int64)]
    factors = Factors(words)
    for place, period in factors.proposals():
        real = (period > 0) & (place + period < factors.count)
        place, period = place[real], period[real]
        start = place - factors.common(place, place + period, backwards=True)
        end = place + period + factors.common(place, place + period)
        long_enough = end - start >= np.maximum(2 * period, least_words)
        found.append(np.unique(np.stack([start, end, period], 1)[long_enough], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also has multiples of its period; the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new][:, [0, 2, 1]]
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _repeated(runs: np.ndarray, count: int) -> np.ndarray:
    """Words that lie in a run, after its first period."""
    depth = np.zeros(count + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 1], 1)
    np.add.at(depth, runs[:, 2], -1)
    return np.cumsum(depth[:-1]) > 0


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Word bounds of every text, and the words of all."""
    parts = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.string()), _WHITE_SPACE)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    owner = np.asarray(owner.filter(real))
    return np.searchsorted(owner, np.arange(len(texts) + 1)), words.filter(real)


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Whole texts of about a million bytes in all; a longer one is alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + _CHUNK_CHARS, side="right")), start + 1)
        yield texts.slice(start, stop - start)
        start = stop


def _find(least_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _chunks(batch.column(batch.num_columns - 1)):
                bounds, words = _split(texts)
                code = np.asarray(words.dictionary_encode().indices, np.int64)
                text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
                runs = runs_of(code * len(texts) + text_of, least_words)
                kept = ~_repeated(runs, len(code))
                keep = np.searchsorted(np.flatnonzero(kept), bounds)
                collapsed = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(keep, pa.int32()), words.filter(pa.array(kept))), " ")
                first = np.searchsorted(runs[:, 0], bounds)
                start = runs[:, 0] - bounds[text_of[runs[:, 0]]] if len(runs) else runs[:, 0]
                listed = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(runs[:, 2] - runs[:, 0]), pa.array(runs[:, 1])],
                    fields=list(_RUN)))
                rows = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], listed, collapsed],
                    [*batch.schema.names[:-1], "runs", "collapsed"])
    return find


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              least_words: int = LEAST_WORDS) -> DataFrame:
    """``<id>, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists ``start`` (the word's number, from 0), ``length`` and
    ``period`` of every run, by start, then period. ``collapsed`` is the text
    without repetition: of each run only the first period stays, and words are
    joined by single spaces. Words are separated by ASCII white space, and case
    matters. Null and empty texts have no runs and an empty ``collapsed``. Ids may
    be null or repeat. An empty table gives an empty result; other columns are
    left out.
    """
    run = StructType([StructField(f.name, LongType()) for f in _RUN])
    schema = StructType([docs.schema[id_col], StructField("runs", ArrayType(run)),
                         StructField("collapsed", StringType())])
    return docs.select(id_col, text_col).mapInArrow(_find(least_words), schema)
