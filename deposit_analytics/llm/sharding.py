"""Training shards cut along a Hilbert curve through document metadata.

Neighbours on the curve are alike in every dimension at once, so each shard
(and each Parquet row group in it) spans a small range of language, source
and length, and a reader that filters on any of them skips most files. The
shards hold equal numbers of documents, at most one apart.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.operators.ranking import with_rank

DIMENSIONS = ("lang", "source", "n_chars")
BITS = 4
SHARDS = 16


@lru_cache(maxsize=8)
def curve_positions(dimensions: int, bits: int) -> tuple[int, ...]:
    """Hilbert index of every cell of a grid with ``2**bits`` cells a side,
    cells numbered with the first dimension most significant.

    The curve enters each of the ``2**dimensions`` sub-cubes in Gray-code
    order; a sub-cube's own curve is that curve with its axes rotated and
    mirrored so that it starts next to where the previous one ended.
    """
    mask = (1 << dimensions) - 1

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def rotate(value: int, by: int) -> int:
        by %= dimensions
        return ((value << by) | (value >> (dimensions - by))) & mask

    def entry(i: int) -> int:
        return 0 if i == 0 else gray(2 * ((i - 1) // 2))

    def turn(i: int) -> int:
        trailing = i if i % 2 else i - 1
        return 0 if i == 0 else ((trailing ^ (trailing + 1)).bit_length() - 1) % dimensions

    positions = [0] * (1 << dimensions * bits)
    for index in range(len(positions)):
        start, axis, cell = 0, 0, [0] * dimensions
        for level in reversed(range(bits)):
            step = (index >> level * dimensions) & mask
            corner = rotate(gray(step), axis + 1) ^ start
            for d in range(dimensions):
                cell[d] = cell[d] << 1 | (corner >> d) & 1
            start ^= rotate(entry(step), axis + 1)
            axis = (axis + turn(step) + 1) % dimensions
        number = 0
        for coordinate in cell:
            number = number << bits | coordinate
        positions[number] = index
    return tuple(positions)


def _numbers(docs: DataFrame, columns: list[str]) -> list[Column]:
    """An order-preserving number per column: numbers as they are, strings by
    the seven bytes after the prefix that all values share."""
    texts = [c for c in columns if docs.schema[c].dataType.typeName() == "string"]
    ends = docs.agg(*[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts)
                      for f in (F.min, F.max)]).first() if texts else None
    out = []
    for c in columns:
        if c in texts:
            i = texts.index(c)
            shared = len(os.path.commonprefix([(ends[f"{f}_{i}"] or "").encode()
                                               for f in ("min", "max")]))
            tail = F.substring(F.encode(F.col(c), "utf-8"), shared + 1, 7)
            out.append(F.conv(F.rpad(F.hex(tail), 14, "0"), 16, 10).cast("double"))
        else:
            out.append(F.col(c).cast("double"))
    return out


def hilbert_index(docs: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Curve position of each row of ``docs``: every column is quantised into
    ``2**bits`` cells with about equally many rows (null in the first)."""
    numbers = _numbers(docs, columns)
    cells = 1 << bits
    cuts = [i / cells for i in range(1, cells)]
    bounds = docs.agg(*[F.percentile_approx(n, cuts).alias(f"b{i}")
                        for i, n in enumerate(numbers)]).first()
    number = F.lit(0)
    for i, n in enumerate(numbers):
        above = [F.when(n > F.lit(float(b)), 1).otherwise(0) for b in bounds[i] or []]
        number = number * cells + sum(above, F.lit(0))
    table = F.array(*[F.lit(p) for p in curve_positions(len(columns), bits)])
    return F.get(table, number)


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """``<id>, size, text_crc32, curve, shard, slot`` and the ``carry`` columns:
    one row per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one (null: one), ``slot`` the
    place within the shard, counted from 0 without gaps. Rows at the same
    place of the curve are ordered by text checksum and id, so copies lie
    together and a place with very many rows is cut like any other. Fewer
    rows than shards leave the last shards empty.
    """
    keyed = docs.select(
        F.col(id_col), *carry,
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
        hilbert_index(docs, list(dimensions)).alias("curve"))
    ranked, total = with_rank(keyed, [F.col("curve"), F.col("text_crc32"), F.col(id_col)],
                              "_rank", "curve-order")
    # Shard s starts at rank ceil(s * total / shards).
    shard = F.expr(f"(_rank * {shards}) div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("_rank") - start).cast("long")).drop("_rank"))


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS,
                 max_records_per_file: int = 1_000_000) -> None:
    """Write whole documents (with unique ids) to ``path/shard=N/``, in curve order."""
    places = assign_shards(docs, id_col, text_col, dimensions, shards).select(
        id_col, "shard", "slot")
    (docs.drop("shard", "slot").join(places, id_col).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("shard").parquet(path))
