"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word n-grams. Two documents are linked if the Jaccard
similarity of their sets reaches a threshold. The join (Christiani, Pagh and
Sivertsen, "Scalable and robust set similarity join", 2018) works on buckets
of sets:

1. Every set starts in a few buckets, each named by one sampled element
   (a position of its MinHash signature), so similar sets tend to share some.
2. A bucket with few sets is compared by brute force. A larger one is split by
   further sampled elements, again and again.
3. Independent runs are repeated until a link is found with the target recall.

A large bucket that splitting does not reduce is a family of near copies. Its
texts are dealt to parts, each text to one. A part is compared in itself, then
its sets travel together to be compared with the other parts, in blocks of
bounded size that are spread over tasks. Comparisons are exact. A pair that meets in several buckets counts in the first only, so
links are counted without ever being listed. Equal sets are one set
throughout, however many documents have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, StructField, StructType)

from deposit_analytics.sources.working import stored
from deposit_analytics.llm.rows import ROW, with_row_key, without_rows
from deposit_analytics.llm.tokens import tokenize, windows
from deposit_analytics.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
SIGNATURE = 64
#: Least share of the links at exactly the threshold that is found.
RECALL = 0.999
#: Elements sampled at every split.
BRANCHES = 2
#: Splits that large buckets may need; each halves a bucket at least.
_DEPTH = 20
BUCKET_SIZE = 200
#: Sets of a family that are compared at once.
FAMILY_PART = 500
#: Elements that a task keeps of each of two groups of parts while it compares them.
BLOCK_BYTES = 8 << 20
#: A bucket is a family of near copies if it holds this share of its parent.
FAMILY_SHARE = 0.5


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """``row, sorted distinct hashes`` of the word n-grams of each text. A text
    with fewer words has one, made of all its words."""
    for tokens in tokenize(column):
        for row, hashes in tokens.rows():
            yield row, np.unique(windows(hashes, min(words, len(hashes)))
                                 if len(hashes) else hashes)


def _set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int = WORDS) -> DataFrame:
    """``<id>, key, signature`` per row: a digest of the shingle set and its
    MinHash values; both null for a text without words."""
    numbers = np.random.Generator(np.random.PCG64(7)).integers(
        0, 2**32, size=(SIGNATURE, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[bytes | None] = [None] * len(batch)
            signed: list[np.ndarray | None] = [None] * len(batch)
            for row, shingles in shingle_sets(batch.column(1), words):
                if len(shingles):
                    keys[row] = _set_key(shingles)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    signed[row] = np.array([(short * a + b).min() for a, b in numbers],
                                           np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()),
                 pa.array(signed, pa.list_(pa.int32()))], [id_col, "key", "signature"])

    schema = StructType([docs.schema[id_col], StructField("key", BinaryType()),
                         StructField("signature", ArrayType(IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(sign, schema)


def runs_for(recall: float, similarity: float, branches: int = BRANCHES) -> int:
    """Runs that find a pair of this similarity with probability ``recall``.

    A pair stays together on a path with the probability of its similarity at
    every split, and a run finds it if any path holds to the end.
    """
    found = 1.0
    for _ in range(_DEPTH):
        found = 1 - (1 - similarity * found) ** branches
    return 1 if found >= recall else math.ceil(math.log(1 - recall) / math.log(1 - found))


def _children(bucket: Column, branches: int) -> Column:
    """The buckets that a set enters from ``bucket``: one per element sampled
    there; all sets in the bucket sample the same signature positions."""
    def child(branch: Column) -> Column:
        place = F.pmod(F.xxhash64(bucket, branch), F.lit(SIGNATURE)).cast("int")
        return F.xxhash64(bucket, place, F.get("signature", place))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(branches)), child))


def leaf_buckets(sets: DataFrame, runs: int, branches: int = BRANCHES,
                 bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """``bucket, key, size``: the buckets to compare by brute force.

    Splitting ends for a bucket once it has at most ``bucket_size`` sets or
    kept at least half of its parent's. Sizes at least halve otherwise, so the
    loop ends after a number of rounds logarithmic in the number of sets.
    """
    roots = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(runs)),
                                  lambda run: _children(run, branches)))
    entries = sets.select("key", F.explode(F.array_distinct(roots)).alias("bucket"),
                          F.lit(None).cast("long").alias("parent_size"))
    leaves = None
    while True:
        sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = stored(entries.join(sizes, "bucket"), "buckets")
        done = (F.col("size") <= bucket_size) | F.coalesce(
            F.col("size") >= FAMILY_SHARE * F.col("parent_size"), F.lit(False))
        ready = shared.where(done).select("bucket", "key", "size")
        leaves = ready if leaves is None else leaves.unionByName(ready)
        large = shared.where(~done)
        if large.isEmpty():
            return leaves
        # Two paths may lead a set into one bucket.
        entries = (large.join(sets, "key")
                   .select("key", F.explode(_children(F.col("bucket"), branches)).alias("bucket"),
                           F.col("size").alias("parent_size"))
                   .groupBy("key", "bucket").agg(F.max("parent_size").alias("parent_size")))


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 4096
    for start in range(0, int(shared.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        block = np.zeros((len(sets), step), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        out += block @ block.T
    return out


class Member(NamedTuple):
    """A set in a bucket: its digest, its documents, its buckets and its elements."""

    key: bytes
    copies: int
    buckets: np.ndarray
    shingles: np.ndarray


def lowest_connected(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the lowest one that the edges connect it to."""
    label = np.arange(count)
    while True:
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        np.minimum.at(lower, right, label[left])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def compare(bucket: int, members: list[Member], similarity: float, split: int = 0
            ) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the documents linked to it that count in this bucket, and
    the first set that it is connected to (itself if none comes before it).

    With ``split``, only pairs of one of the first ``split`` sets and one of the
    others count.
    """
    size = np.array([len(m.shingles) for m in members], np.float32)
    common = common_elements([m.shingles for m in members])
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if split:
        linked[:split, :split] = linked[split:, split:] = False
    if not linked.any():
        return np.zeros(len(members), np.int64), np.arange(len(members))
    label = lowest_connected(len(members), *np.nonzero(linked))
    earlier = [m.buckets[m.buckets < bucket] for m in members]
    if sum(map(len, earlier)):
        linked &= common_elements(earlier) == 0
    return linked @ np.array([m.copies for m in members]), label


#: What comparing tasks return: links of a set, or a whole part of a family.
_FOUND = ("key binary, links long, other binary, bucket long, part long, "
          "members array<struct<key: binary, copies: long, buckets: array<long>, shingles: binary>>")
_LINKS = pa.schema([("key", pa.binary()), ("links", pa.int64()), ("other", pa.binary())])
_PARTS = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("members", pa.list_(pa.struct([
    ("key", pa.binary()), ("copies", pa.int64()), ("buckets", pa.list_(pa.int64())),
    ("shingles", pa.binary())])))])


def _found(columns: dict[str, list]) -> pa.RecordBatch:
    """A batch with these columns; the others of ``_FOUND`` are null."""
    rows = len(next(iter(columns.values())))
    fields = [*_LINKS, *_PARTS]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type)
         for f in fields], [f.name for f in fields])


def _links(members: list[Member], links: np.ndarray, label: np.ndarray) -> dict[str, list]:
    """The sets with links that count or with another set they are connected to."""
    some = np.flatnonzero((links > 0) | (label != np.arange(len(members))))
    return {"key": [members[i].key for i in some], "links": links[some].tolist(),
            "other": [members[i].key for i in label[some]]}


def _compare_parts(similarity: float, words: int):
    """The task that reads texts sorted by part and compares those of each part.
    It hands on the sets of parts that have others to be compared with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members = None, {}
        found: dict[str, list] = {"key": [], "links": [], "other": []}

        def finish() -> Iterator[pa.RecordBatch]:
            sets = list(members.values())
            if len(sets) > 1:
                for name, values in _links(sets, *compare(place[0], sets, similarity)).items():
                    found[name].extend(values)
            if sets and place[2] > 1:
                yield _found({"bucket": [place[0]], "part": [place[1]], "members": [[
                    {"key": m.key, "copies": m.copies, "buckets": m.buckets,
                     "shingles": m.shingles.tobytes()} for m in sets]]})

        for batch in batches:
            places = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            keys, copies = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for row, shingles in shingle_sets(batch.column(6), words):
                if places[row] != place:
                    yield from finish()
                    place, members = places[row], {}
                # An id may stand for several texts; only the one with this key belongs here.
                if keys[row] not in members and _set_key(shingles) == keys[row]:
                    members[keys[row]] = Member(keys[row], copies[row], np.array(
                        batch.column(5)[row].as_py(), np.int64), shingles)
            if found["key"]:
                yield _found(found)
                for values in found.values():
                    values.clear()
        yield from finish()
        if found["key"]:
            yield _found(found)

    return run


def _compare_across(similarity: float):
    """The task that reads parts sorted by block and compares each with the others:
    those of its own group if the block has one group, else those of the other."""
    def finish(block: tuple | None, parts: list[tuple[int, list[Member]]]
               ) -> Iterator[pa.RecordBatch]:
        members = [m for _, part in parts for m in part]
        ends = np.cumsum([0] + [len(part) for _, part in parts])
        links, edges = np.zeros(len(members), np.int64), []
        for i, j in combinations(range(len(parts)), 2):
            if (parts[i][0] == parts[j][0]) == (block[1] == block[2]):
                place = np.r_[ends[i]:ends[i + 1], ends[j]:ends[j + 1]]
                more, label = compare(block[0], parts[i][1] + parts[j][1], similarity,
                                      split=len(parts[i][1]))
                links[place] += more
                edges.append((place, place[label]))
        if edges:
            yield _found(_links(members, links, lowest_connected(
                len(members), *map(np.concatenate, zip(*edges)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts = None, []
        for batch in batches:
            blocks = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for row, here in enumerate(blocks):
                if here != block:
                    yield from finish(block, parts)
                    block, parts = here, []
                parts.append((batch.column(3)[row].as_py(), [
                    Member(m["key"], m["copies"], np.array(m["buckets"], np.int64),
                           np.frombuffer(m["shingles"], np.uint64))
                    for m in batch.column(4)[row].as_py()]))
        yield from finish(block, parts)

    return run


def links_across(parts: DataFrame, similarity: float, block_bytes: int) -> DataFrame:
    """Links between the parts of each family.

    The parts form groups of about ``block_bytes``, and every two groups meet in
    a task. A family that fits into one group is thus sent once.
    """
    weight = F.sum(F.aggregate("members", F.lit(0).cast("long"),
                               lambda total, m: total + F.length(m["shingles"])))
    groups = parts.groupBy("bucket").agg(
        F.least(F.count(F.lit(1)), F.ceil(weight / block_bytes)).alias("groups"))
    group, other = F.pmod("part", "groups"), F.col("with")
    return (parts.join(F.broadcast(groups), "bucket").withColumn("group", group)
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
            .select("bucket", F.least("group", other).alias("low"),
                    F.greatest("group", other).alias("high"), "group", "members")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(_compare_across(similarity), _FOUND))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL,
                    bucket_size: int = BUCKET_SIZE, family_part: int = FAMILY_PART,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``<id>, class_id, n_links`` for every row of ``docs``.

    ``class_id`` is the smallest id among all documents connected by links,
    ``n_links`` the number of other documents at least ``similarity`` alike.
    Words are runs of digits, Latin letters and non-ASCII characters, A-Z in
    lower case. A null text, or one without words, is a class of its own without
    links. Rows that repeat an id are separate documents, and null is an id like
    any other. An empty table gives an empty result; other columns are left out.
    Links at the threshold are found with probability ``recall``, closer ones
    more often.
    """
    signed = stored(signatures(docs, id_col, text_col, words), "signatures")
    sets = stored(signed.where("key IS NOT NULL").groupBy("key").agg(
        F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("signature").alias("signature")), "sets")

    leaves = leaf_buckets(sets, runs_for(recall, similarity), bucket_size=bucket_size)
    own_buckets = leaves.groupBy("key").agg(F.collect_set("bucket").alias("buckets"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    members = sets.select("key", "first_id", "copies").join(own_buckets, "key")
    parts = F.when(F.col("size") <= bucket_size, 1).otherwise(
        F.ceil(F.col("size") / family_part)).cast("long")
    # Texts come last, so they are shuffled twice only: to their buckets' rows, and to the parts.
    placed = (leaves.withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts"))).join(members, "key"))
    within = stored(
        placed.join(texts, placed["first_id"].eqNullSafe(texts["id"]))
        .select("bucket", "part", "parts", "key", "copies", "buckets", "text")
        .repartition("bucket", "part").sortWithinPartitions("bucket", "part")
        .mapInArrow(_compare_parts(similarity, words), _FOUND), "links")
    across = stored(links_across(within.where("members IS NOT NULL").select(
        "bucket", "part", "members"), similarity, block_bytes).select("key", "links", "other"),
        "links-across")
    found = within.where("key IS NOT NULL").select("key", "links", "other").unionByName(across)

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("key <> other").select("key", "other"),
                                  "key", "other").withColumnRenamed("node", "key")
    named = (sets.select("key", "first_id", "copies").join(links, "key", "left")
             .join(groups, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    classes = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    per_set = named.join(classes, "component").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(per_set, "key", "left").select(
        id_col, F.coalesce("class_id", id_col).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every class of near copies.

    One row stays of those that repeat this id; rows without an id give way to
    others.
    """
    keyed = with_row_key(docs)
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), ROW)
    members = (near_duplicates(keyed, ROW, text_col).where("n_links > 0")
               .join(keyed.select(ROW, place.alias("place")), ROW))
    members = stored(members.select(ROW, "class_id", "place"), "classes")
    first = members.groupBy("class_id").agg(F.min("place").alias("place")).select(f"place.{ROW}")
    return without_rows(keyed, members.join(first, ROW, "left_anti"))
