"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from deposit_analytics.session import build_session

TABLES = ("users_customuser", "plans_plan", "savings_savingsaccount")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="deposit-analytics-tests",
                            shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="deposit-analytics-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    return value


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, (str, dt.date))
                 else (False, str(v)) for v in row)


def assert_same_rows(spark_df, sql_rows, columns, ordered=False):
    """Compare a Spark DataFrame with rows from DuckDB, as lists or multisets."""
    assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = [tuple(normalise(v) for v in row) for row in spark_df.collect()]
    want = [tuple(normalise(v) for v in row) for row in sql_rows]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for index, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {index}: spark={g} sql={w}"


def run_sql(folder: str, sql: str):
    con = duck_views(folder)
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def frame(spark, schema, rows: list[dict]):
    """A table with ``rows``, NULL in the columns that a row leaves out."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows],
                                 schema)
