"""Intermediate tables in the shared folder, which cut lineage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from deposit_analytics.session import checkpoint_root


def nothing_written_yet(error: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def working_folder(spark, purpose: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet into the shared folder and read back.

    Later steps read the table, so a lost executor costs only its running
    tasks and no step before this one runs twice.
    """
    path = working_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
