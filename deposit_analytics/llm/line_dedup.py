"""Removal of lines that many documents share, such as menus and notices.

Lines are exploded and hashed, a hash found in enough documents is frequent, and
each document is put together again from its other lines, by position. Only
hashes, ids and positions are shuffled to find the frequent lines; texts meet
just the positions of their own. The documents that hold one very common line
are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.sources.working import stored

MIN_DOCUMENTS = 10
_POSITION_BITS = 28
_WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_WHITE_SPACE))
    # lower() also folds letters outside ASCII, so it only serves pure ASCII lines.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _LOWER))


def _fingerprint(key: Column) -> Column:
    """128 bits, so that different lines do not meet even among 10**12."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _place(key: Column, position: Column) -> Column:
    """A line's position (28 bits), with part of its hash: rows may share an id."""
    return F.shiftleft(F.xxhash64(key), _POSITION_BITS).bitwiseOR(position.cast("long"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = MIN_DOCUMENTS, min_length: int = 1) -> DataFrame:
    """``docs`` with frequent lines cut from the text, plus ``n_lines`` (before)
    and ``n_dropped``.

    A line is frequent if its key has at least ``min_length`` code points and
    at least ``min_documents`` distinct ids hold it. Blank lines stay. Null
    and empty texts are one empty line and come back as empty texts; rows that
    repeat an id, or have none, count as one document. An empty table stays empty. Other
    columns pass through unless they are named ``n_lines`` or ``n_dropped``,
    which are replaced.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(_lines(F.col(text_col))).alias(
        "position", "line")).select("id", "position", line_key(F.col("line")).alias("key"))
    places = stored(lines.where(F.char_length("key") >= max(1, min_length))
                    .groupBy("id", _fingerprint(F.col("key")).alias("hash"))
                    .agg(F.collect_list(_place(F.col("key"), F.col("position"))).alias("places")),
                    "line-hashes")
    frequent = (places.groupBy("hash").agg(F.count(F.lit(1)).alias("documents"))
                .where(F.col("documents") >= min_documents).select("hash"))
    dropped = (lookup_join(places, frequent, "hash", "inner")
               .groupBy("id").agg(F.flatten(F.collect_list("places")).alias("dropped")))

    # The row travels as one column, so that none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"))
    every = _lines(F.col(f"row.`{text_col}`"))
    # Set difference takes time in proportion to the number of lines.
    left = F.array_except(F.transform("lines", lambda line, i: _place(line_key(line), i)), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(
        left, lambda place: F.get("lines", place.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"))))
    result = (rows.join(dropped, F.col("own_id").eqNullSafe(F.col("id")), "left")
              .select("row", "dropped", every.alias("lines")).select("row", "lines", kept.alias("kept")))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col(f"row.`{c}`")
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*columns, F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


# DuckDB, over a view named documents with unique doc_ids.
REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split
), frequent AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (key IN (FROM frequent)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (key NOT IN (FROM frequent)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""
