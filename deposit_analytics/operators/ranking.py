"""Exact global ranks without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.sources.working import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_rank(df: DataFrame, order: list[Column], name: str, purpose: str) -> tuple[DataFrame, int]:
    """Add the zero-based position of every row in the global sort order, and
    return the row count too.

    Range partitioning spreads the sort over tasks (give ``order`` a unique
    last column, so that one frequent value can be split); each partition's
    first position is the sum of the sizes before it, a table with one row
    per partition.
    """
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)),
        purpose)
    sizes = sorted(placed.groupBy("_part").count().collect())  # one row per partition
    starts, total = [], 0
    for part, rows in sizes:
        starts.append((part, total))
        total += rows
    first = df.sparkSession.createDataFrame(starts, "_part int, _first bigint")
    ranked = (placed.join(F.broadcast(first), "_part")
              .withColumn(name, F.col("_first") + F.col("_row"))
              .drop("_part", "_row", "_first"))
    return ranked, total
