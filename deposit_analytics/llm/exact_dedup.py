"""Exact duplicates of whole texts, with frequent texts resolved map-side.

A text that makes up a large share of a corpus would send all its rows to one
task of an ordinary grouping. A Misra-Gries summary (Spark's ``approx_top_k``)
finds every digest frequent enough to matter, one exact aggregate verifies
the summary's counts and finds the row that stays, and that bounded list is
broadcast so that those rows need no shuffle. All other digests, each with
few rows, are grouped by an ordinary shuffle of digests and ids; texts never
move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deposit_analytics.sources.working import stored

MAX_FREQUENT = 1_000
MAX_TRACKED = 20_000


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty.

    Single spaces stay as they are, so the pattern only names other runs.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """``<id>, keep_id, group_size, kept, text_sha256``: one row per row of ``docs``.

    Texts are equal when their normalised forms are; null equals empty. The
    row with the smallest id stays (null ids come last); of repeated rows
    with that id exactly one stays. An empty table gives an empty result;
    further columns of ``docs`` are ignored.
    """
    digests = stored(docs.select(
        F.col(id_col).alias("_id"), F.sha2(normalised(F.col(text_col)), 256).alias("_digest"),
        F.monotonically_increasing_id().alias("_row")), "text-digests")
    # Smallest id first, null ids last, then the first of repeated rows.
    place = F.struct(F.col("_id").isNull().alias("missing"), "_id", "_row")

    summary = digests.agg(F.expr(
        f"approx_top_k(_digest, {int(max_frequent)}, {max(MAX_TRACKED, int(max_frequent))})")
        .alias("top"))
    candidates = (summary.select(F.explode("top").alias("top")).where("top.count > 1")
                  .select(F.col("top.item").alias("_digest")))
    # At most max_frequent rows each: safe to broadcast.
    winners = (digests.join(F.broadcast(candidates), "_digest")
               .groupBy("_digest").agg(F.count(F.lit(1)).alias("_size"), F.min(place).alias("_first")))
    marked = digests.join(F.broadcast(winners), "_digest", "left")

    same_text = Window.partitionBy("_digest")
    others = (marked.where(F.col("_size").isNull())
              .withColumn("_size", F.count(F.lit(1)).over(same_text))
              .withColumn("_first", F.min(place).over(same_text)))
    return marked.where(F.col("_size").isNotNull()).unionByName(others).select(
        F.col("_id").alias(id_col), F.col("_first._id").alias("keep_id"),
        F.col("_size").alias("group_size"), (F.col("_row") == F.col("_first._row")).alias("kept"),
        F.col("_digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller id repeats; ids are unique."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti")


# DuckDB, over a view named documents with unique doc_ids.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       text_sha256
FROM d
WINDOW same_text AS (PARTITION BY text_sha256)
"""
