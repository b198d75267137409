"""A key for every row of a table, for decisions that ids cannot carry: ids may
be missing or repeat."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deposit_analytics.sources.working import stored

ROW = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a column ``_row_key``, which stays the same however often and
    by however many executors the table is read.

    It is a 64-bit hash of the row's file and its place in that file. A table
    that is not read from Parquet files is written to the shared folder first.
    """
    try:
        return df.withColumn(ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(("UNRESOLVED", "FIELD_NOT_FOUND")):
            raise
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose keys are in ``dropped``.

    The keys are written first: Spark then knows their size, and shuffles the
    documents only if there are too many keys to broadcast.
    """
    return keyed.join(stored(dropped.select(ROW), "dropped-rows"), ROW, "left_anti").drop(ROW)
