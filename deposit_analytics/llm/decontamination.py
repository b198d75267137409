"""Benchmark decontamination with a positional inverted index.

A document is contaminated if it holds a window, a run of consecutive words,
of a benchmark item. Most windows have a word that is rare in the corpus, so
only the rarest words of each window are looked up:

1. count how often the benchmark's words occur in the corpus;
2. choose the rarest words of every window as its terms;
3. store the postings (word, document, position) of all terms;
4. subtract each term's place in the item from its postings: terms of one
   occurrence then agree on where the item starts, which intersects their
   lists. With ``slop`` they may differ by a few words (proximity);
5. for phrases, compare the item with the document's words at that place. Only
   texts that an item may lie in are shuffled for that.

Tasks skip other words and documents with bit maps of fixed size, so what they
receive does not grow with the tables. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from deposit_analytics.sources.working import stored
from deposit_analytics.llm.bit_maps import bit_map, may_hold
from deposit_analytics.llm.rows import ROW, with_row_key, without_rows
from deposit_analytics.llm.tokens import tokenize

WINDOW = 10
TERMS = 2
_SIEVE_BITS = 22
_DOCUMENT_SLOTS = 1 << 16
#: Runs of digits, Latin letters and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCHES = ArrayType(StructType([StructField("item_id", StringType()),
                                 StructField("first_word", LongType()),
                                 StructField("n_words", LongType())]))


def _sieve(words: DataFrame) -> np.ndarray:
    """A flag per value of the low bits of ``word``: half a megabyte of bits
    however many words there are."""
    bit = F.col("word").bitwiseAND((1 << _SIEVE_BITS) - 1) + 1
    packed = (words.groupBy(F.bitmap_bucket_number(bit).alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    flags = np.zeros(1 << _SIEVE_BITS, dtype=bool)
    for part, bits in packed:
        own = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        flags[(part - 1) * len(own):part * len(own)] = own
    return flags


def _passing(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    return np.flatnonzero(sieve[hashes & np.uint64(len(sieve) - 1)])


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, item_id, words``: hashed words of every item that has any; rows
    that repeat an id stay apart by ``item``."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in tokenize(batch.column(2)):
                count = len(tokens.bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(tokens.first_row, count),
                     batch.column(1).slice(tokens.first_row, count),
                     pa.ListArray.from_arrays(pa.array(tokens.bounds, pa.int32()),
                                              pa.array(tokens.hashes.view(np.int64)))],
                    ["item", "item_id", "words"])

    rows = items.select(F.monotonically_increasing_id().alias("item"),
                        F.col(id_col).cast("string"), F.col(text_col))
    return stored(rows.mapInArrow(words, "item long, item_id string, words array<long>")
                  .where(F.size("words") > 0), "item-words")


def corpus_counts(docs: DataFrame, words: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, occurrences`` in all of ``docs``, for the given words at least."""
    sieve = _sieve(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens.hashes[_passing(tokens.hashes, sieve)]
                     for tokens in tokenize(batch.column(0))]
            if found:
                word, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)],
                                                 ["word", "times"])

    return (docs.select(text_col).mapInArrow(count, "word long, times long")
            .groupBy("word").agg(F.sum("times").alias("occurrences")))


def choose_terms(items: DataFrame, counts: DataFrame, window: int = WINDOW,
                 terms: int = TERMS) -> DataFrame:
    """``item, item_id, words, windows``; each window is the list of positions
    (from 0, in the item) of its rarest words.

    An item with fewer than ``window`` words is one window. Windows with a
    word that the corpus lacks cannot occur and are left out.
    """
    size = F.least(F.size("cells"), F.lit(window))
    rarest_first = F.transform(
        F.sequence(F.lit(1), F.size("cells") - size + 1),
        lambda start: F.array_sort(F.slice("cells", start, size)))
    possible = F.filter(rarest_first, lambda cells: F.get(cells, F.lit(0))["occurrences"] > 0)
    cells = (items.select("item", F.posexplode("words").alias("position", "word"))
             .join(counts, "word", "left")
             .groupBy("item").agg(F.array_sort(F.collect_list(F.struct(
                 "position", F.coalesce("occurrences", F.lit(0)).alias("occurrences")))).alias("c"))
             .select("item", F.transform("c", lambda c: F.struct(
                 c["occurrences"].alias("occurrences"), c["position"].alias("position")))
                 .alias("cells")))
    return items.join(cells, "item").withColumn("windows", F.transform(
        possible, lambda w: F.slice(w, 1, terms)["position"])).drop("cells")


def postings(docs: DataFrame, words: DataFrame, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The positional index of ``docs`` for the given words: ``word, doc,
    position``, one row per occurrence, stored in the shared folder."""
    sieve = _sieve(words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in tokenize(batch.column(1)):
                hits = _passing(tokens.hashes, sieve)
                rows = np.searchsorted(tokens.bounds, hits, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.hashes[hits].view(np.int64)),
                     batch.column(0).take(pa.array(rows + tokens.first_row)),
                     pa.array(hits - tokens.bounds[rows])], ["word", "doc", "position"])

    schema = StructType([StructField("word", LongType()),
                         StructField("doc", docs.schema[id_col].dataType),
                         StructField("position", LongType())])
    index = docs.select(id_col, text_col).mapInArrow(find, schema)
    return stored(index.join(words.select("word").distinct(), "word", "left_semi"), "postings")


def _complete(window: Column, found: Column, slop: int) -> Column:
    """Whether every term of ``window`` was found at places that agree with
    those of its first term up to ``slop``."""
    first = F.get(window, F.lit(0))
    return F.exists(found, lambda a: (a["place"] == first) & F.forall(
        window, lambda term: F.exists(found, lambda b: (b["place"] == term)
                                      & (F.abs(a["shift"] - b["shift"]) <= slop))))


def matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            window: int = WINDOW, terms: int = TERMS, slop: int = 0) -> DataFrame:
    """``doc, item, item_id, shift``: where an item may lie in a document.

    ``shift`` is the document position of the item's first word (negative
    if the document begins inside the item). With ``slop`` 0 the rarest words
    of some window stand at their exact distances; otherwise they may be up to
    ``slop`` words off, and ``shift`` is that of the first one found.
    """
    chosen = stored(choose_terms(items, corpus_counts(
        docs, items.select(F.explode("words").alias("word")), text_col), window, terms), "terms")
    places = (chosen.select("item", "words", F.explode(F.array_distinct(F.flatten("windows")))
                            .alias("place"))
              .select("item", "place", F.get("words", F.col("place")).alias("word")))
    shift = F.col("position") - F.col("place")
    # Postings up to slop apart share one of two neighbouring groups.
    group = F.floor(shift / (slop + 1))
    groups = F.array(group) if not slop else F.array(group, group + 1)
    found = (postings(docs, places, id_col, text_col).join(places, "word")
             .select("doc", "item", "place", shift.alias("shift"), F.explode(groups).alias("_near"))
             .groupBy("doc", "item", "_near")
             .agg(F.collect_list(F.struct("place", "shift")).alias("found")))
    return (found.join(chosen.select("item", "item_id", "windows"), "item")
            .where(F.exists("windows", lambda w: _complete(w, F.col("found"), slop)))
            .select("doc", "item", "item_id", F.array_min("found.shift").alias("shift"))
            .distinct())


def _spans(document: np.ndarray, words: np.ndarray, shift: int, window: int) -> list[tuple]:
    """Runs of document words covered by windows of the item laid at ``shift``."""
    size = min(window, len(words))
    low, high = max(0, -shift), min(len(words), len(document) - shift)
    if high - low < size:
        return []
    equal = document[low + shift:high + shift] == words[low:high]
    total = np.concatenate([[0], np.cumsum(equal)])
    starts = np.flatnonzero(total[size:] - total[:-size] == size) + low + shift
    spans: list[tuple] = []
    for start in starts.tolist():
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], start + size)
        else:
            spans.append((start, start + size))
    return spans


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``<id>, n_words, n_hit, matches`` for every row of ``docs``.

    ``matches`` lists ``item_id, first_word, n_words`` of each run of words
    that windows of an item cover, ``n_hit`` counts the words in any of them.
    Words are runs of digits, Latin letters and non-ASCII characters, with A-Z
    in lower case. Null or empty texts have none; items without words match
    nothing; items that repeat an id count as one. Empty tables are fine.
    """
    words = item_words(items, item_id_col, item_text_col)
    # An item's words are listed once per document, with all places it may lie at.
    hits = stored(matches(docs, words, id_col, text_col, window)
                  .groupBy("doc", "item", "item_id").agg(F.collect_list("shift").alias("shifts"))
                  .join(words.select("item", "words"), "item")
                  .groupBy("doc").agg(F.collect_list(F.struct("item_id", "words", "shifts"))
                                      .alias("hits")), "contamination-candidates")
    candidates = bit_map(hits.select(F.xxhash64("doc").alias("code")), "code", _DOCUMENT_SLOTS)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = np.zeros(len(batch), np.int64)
            found: list[list] = [[] for _ in range(len(batch))]
            listed = batch.column(3)
            rows = np.flatnonzero(np.asarray(listed.is_valid()))
            for tokens in tokenize(batch.column(2).take(pa.array(rows))):
                for place, document in tokens.rows():
                    row, mask = rows[place], np.zeros(len(document), bool)
                    for hit in listed[row].as_py():
                        item = np.array(hit["words"], np.int64).view(np.uint64)
                        for shift in hit["shifts"]:
                            for start, end in _spans(document, item, shift, window):
                                mask[start:end] = True
                                found[row].append({"item_id": hit["item_id"], "first_word": start,
                                                   "n_words": end - start})
                    covered[row] = mask.sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(covered), pa.array(found, pa.list_(
                    pa.struct({"item_id": pa.string(), "first_word": pa.int64(),
                               "n_words": pa.int64()})))], [id_col, "n_words", "n_hit", "matches"])

    schema = StructType([docs.schema[id_col], StructField("n_words", LongType()),
                         StructField("n_hit", LongType()), StructField("matches", _MATCHES)])
    # Words are counted where the text is read; it only goes on if it may be contaminated.
    text = F.col(text_col)
    texts = docs.select(
        id_col, F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(may_hold(candidates, F.xxhash64(id_col), _DOCUMENT_SLOTS), text).alias(text_col))
    return (texts.join(hits, texts[id_col].eqNullSafe(hits["doc"]), "left")
            .select(id_col, "n_words", text_col, "hits").mapInArrow(verify, schema))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any window of a benchmark item, whatever their ids."""
    keyed = with_row_key(docs)
    return without_rows(keyed, find_contamination(keyed, items, ROW, text_col).where("n_hit > 0"))
