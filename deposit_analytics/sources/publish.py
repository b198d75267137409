"""Publishing datasets so readers never see a half-written one.

A published dataset lives under a root folder. Each publication writes a new
version folder ``<root>/v<millis>-<random>`` through Spark's file committer,
and only after that write has committed does it add a small marker dataset
``<root>/_published/<version>``. Readers pick the newest version that has a
marker, so a load that fails or is stopped part-way leaves the previous
version in place, and a rerun simply publishes a new complete version.
Older versions are kept; nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deposit_analytics.sources.working import nothing_written_yet

_MARKERS = "_published"


def new_version() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new, not yet published version under ``root``.

    Returns the version folder. Readers ignore it until :func:`mark_published`.
    """
    path = f"{root.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def mark_published(spark: SparkSession, path: str) -> None:
    """Make the version folder ``path`` the current one of its dataset."""
    root, version = path.rstrip("/").rsplit("/", 1)
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/{_MARKERS}/{version}")


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and mark it current.

    Returns the version folder.
    """
    path = write_version(df, root, partition_by)
    mark_published(df.sparkSession, path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None."""
    root = root.rstrip("/")
    try:
        markers = (spark.read.schema("version string")
                   .option("recursiveFileLookup", "true")
                   .json(f"{root}/{_MARKERS}"))
        latest = markers.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if nothing_written_yet(error):
            return None
        raise
    return f"{root}/{latest}" if latest else None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of the dataset published under ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(path)
