"""Lookup joins that stay balanced when a few keys carry a large share of rows.

A ledger row looks up its plan or its payer in a table with one row per key.
If one key holds a large share of the ledger (the house account pays about a
tenth of it; a third is possible), a plain shuffle join sends all of that
key's rows to one task. :func:`lookup_join` salts the hot keys instead:

1. Find the hot keys: those holding at least ``1 / max_hot_keys`` of the
   rows, so there are at most ``max_hot_keys`` of them. This is one
   partially aggregated per-key count over the key column alone.
2. Give each hot key as many salts as its share of the rows calls for: with
   ``N`` rows and ``P`` cores (or shuffle partitions, if there are more) a task
   should get about ``N / P`` rows, and no
   more than :data:`ROWS_PER_TASK`, so a key with ``c`` rows gets
   ``ceil(c * P / N)`` salts or more. Its fact rows take a salt from a hash of the row
   (deterministic, so a retried task salts the same way); other rows get 0.
3. Replicate the dimension row of each hot key once per salt and join on
   (key, salt). The replicated rows number about ``P + max_hot_keys`` at
   most, whatever the data size.

One scan and one shuffle of the facts, and a hot key's rows are spread over
tasks in proportion to its size. The only broadcast is the hot-key list,
bounded by ``max_hot_keys`` rows by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

ROWS_PER_TASK = 4_000_000
_SALT = "_salt"
_SALTS = "_salts"


def key_count_summary(facts: DataFrame, key: str, max_hot_keys: int = 1000) -> DataFrame:
    """``is_total, <key>, rows``: the ``max_hot_keys`` keys with the most rows,
    plus one row (``is_total`` true) holding the count of all non-NULL keys.

    Both parts come from one partially aggregated count per key, so the
    key column is scanned and shuffled once.
    """
    counts = (facts.select(key).where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    largest = (counts.orderBy(F.desc("rows")).limit(max_hot_keys)
               .select(F.lit(False).alias("is_total"), key, "rows"))
    total_row = counts.agg(F.sum("rows").alias("rows")).select(
        F.lit(True).alias("is_total"), F.lit(None).cast(facts.schema[key].dataType).alias(key),
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"))
    return largest.unionByName(total_row)


def hot_keys(facts: DataFrame, key: str, max_hot_keys: int = 1000) -> tuple[int, list]:
    """Row count of ``facts`` and its keys holding at least ``1 / max_hot_keys``
    of the rows, as ``(total, [(key, rows), ...])``.

    A hot key holds at least ``total / max_hot_keys`` rows, so there are at
    most ``max_hot_keys`` of them and all are among the ``max_hot_keys``
    largest counts of :func:`key_count_summary`; at most ``max_hot_keys + 1``
    rows reach the driver. NULL keys are never hot, since they match nothing.
    """
    rows = key_count_summary(facts, key, max_hot_keys).collect()
    total = next(row["rows"] for row in rows if row["is_total"])
    threshold = max(2, math.ceil(total / max_hot_keys))
    return total, [(row[key], row["rows"]) for row in rows
                   if not row["is_total"] and row["rows"] >= threshold]


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                max_hot_keys: int = 1000, salt_buckets: int | None = None,
                counts_from: DataFrame | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` for a ``dim`` with one row per ``key``,
    with each hot key salted over tasks in proportion to its share of rows.

    ``how`` is 'left' or 'inner'. ``salt_buckets`` caps the salts of one key. ``counts_from`` may name a
    cheaper DataFrame with the same key distribution to find hot keys in (for
    example the raw ledger instead of its deduplicated transactions).
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner' joins")
    total, hot = hot_keys(counts_from if counts_from is not None else facts, key,
                          max_hot_keys)
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    # NULL keys match nothing, so in a left join they may go to any task.
    no_match = F.when(F.col(key).isNull(), row_hash)
    if not hot:
        return (facts.withColumn(_SALT, F.coalesce(no_match, F.lit(0).cast("long")))
                .join(dim.withColumn(_SALT, F.lit(0).cast("long")), [key, _SALT], how).drop(_SALT))
    spark = facts.sparkSession
    cores = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = [(k, min(salt_buckets or rows, max(math.ceil(rows * cores / total),
                                                math.ceil(rows / ROWS_PER_TASK))))
              for k, rows in hot]
    schema = StructType([StructField(key, facts.schema[key].dataType),
                         StructField(_SALTS, LongType())])
    # At most max_hot_keys rows: safe to broadcast.
    hot_list = F.broadcast(spark.createDataFrame(salted, schema))
    salted_facts = (facts.join(hot_list, key, "left")
                    .withColumn(_SALT, F.coalesce(no_match, F.pmod(row_hash, F.col(_SALTS)),
                                                  F.lit(0).cast("long")))
                    .drop(_SALTS))
    salts = F.sequence(F.lit(0).cast("long"),
                       F.coalesce(F.col(_SALTS), F.lit(1).cast("long")) - 1)
    salted_dim = (dim.join(hot_list, key, "left")
                  .withColumn(_SALT, F.explode(salts))
                  .drop(_SALTS))
    return salted_facts.join(salted_dim, [key, _SALT], how).drop(_SALT)
