"""Validated loads of the three exports into conformed, published datasets.

Each load checks the export against its declared schema (a missing column or
a different type fails it) and checks its keys with one aggregate over the
key column. A failing load publishes nothing, and a successful load replaces
the published dataset atomically (see :mod:`publish`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deposit_analytics.functions.text import display_name
from deposit_analytics.sources.publish import (
    mark_published,
    publish,
    read_published,
    write_version,
)
from deposit_analytics.sources.schemas import (
    CUSTOMER_SCHEMA,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    PLAN_SCHEMA,
)

PLAN_FLAGS = ("is_regular_savings", "is_a_fund", "is_archived", "is_deleted")


class LoadError(ValueError):
    """The export does not match its declared schema or keys; nothing was published."""


def check_schema(df: DataFrame, declared: StructType, table: str) -> None:
    """Fail unless every declared column is present with its declared type."""
    actual = {field.name: field.dataType for field in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    wrong = [f"{f.name}: {actual[f.name].simpleString()} (declared {f.dataType.simpleString()})"
             for f in declared.fields if f.name in actual and actual[f.name] != f.dataType]
    if missing or wrong:
        raise LoadError(f"{table}: missing columns {missing}; mismatched types {wrong}")


def _first_bad_key(df: DataFrame, key: str, *row_checks: Column) -> list:
    """Up to one key that is NULL, repeated, or fails a per-row or per-key check.

    A single aggregate over the key and the checked columns; ``limit(1)``
    bounds what reaches the driver.
    """
    checks = [F.max(check).alias(f"bad_{i}") for i, check in enumerate(row_checks)]
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), *checks)
    bad = F.col(key).isNull() | (F.col("copies") > 1)
    for i in range(len(row_checks)):
        bad = bad | F.coalesce(F.col(f"bad_{i}"), F.lit(False))
    return grouped.where(bad).limit(1).collect()


def conform_customers(df: DataFrame) -> DataFrame:
    """Conformed customer columns: ids renamed, display name built, text as stored."""
    return df.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email",
                     display_name().alias("name"), F.col("date_joined").alias("joined_at"))


def conform_plans(df: DataFrame) -> DataFrame:
    """Conformed plan columns; NULL flags are kept, never defaulted."""
    return df.select(F.col("id").alias("plan_id"), "owner_id",
                     F.col("is_regular_savings").alias("is_savings"),
                     F.col("is_a_fund").alias("is_investment"),
                     "is_archived", "is_deleted", F.col("created_on").alias("created_at"))


def load_customers(spark: SparkSession, source: str, target_root: str) -> DataFrame:
    """Validate the customer export at ``source`` and publish it under ``target_root``."""
    raw = spark.read.parquet(source)
    check_schema(raw, CUSTOMER_SCHEMA, "users_customuser")
    bad = _first_bad_key(raw.select("id"), "id")
    if bad:
        raise LoadError(f"users_customuser: NULL or repeated id {bad[0]['id']}")
    publish(conform_customers(raw), target_root)
    return read_published(spark, target_root)


def load_plans(spark: SparkSession, source: str, target_root: str) -> DataFrame:
    """Validate the plan export (unique ids, flags in 0/1/NULL) and publish it."""
    raw = spark.read.parquet(source)
    check_schema(raw, PLAN_SCHEMA, "plans_plan")
    out_of_range = F.lit(False)
    for name in PLAN_FLAGS:
        out_of_range = out_of_range | F.coalesce(~F.col(name).isin(0, 1), F.lit(False))
    bad = _first_bad_key(raw.select("id", *PLAN_FLAGS), "id", out_of_range)
    if bad:
        raise LoadError(f"plans_plan: NULL or repeated id, or a flag outside 0/1/NULL, "
                        f"at id {bad[0]['id']}")
    publish(conform_plans(raw), target_root)
    return read_published(spark, target_root)


def load_ledger(spark: SparkSession, source: str, target_root: str) -> DataFrame:
    """Validate the ledger export, keep one record per id and publish it
    partitioned by transaction year and month (NULL dates in their own partition).

    Copies of an id must agree in every column, or the load fails. Nothing
    else is removed. The check costs no extra pass over the full rows:
    ``distinct`` keeps one row per set of identical copies, so if copies of an
    id differ, the id survives twice. The distinct rows are written once to a
    new, unpublished version; the check then reads only its id column, and
    the version is published only if every id occurs once. Range
    partitioning on (year, month, id) sizes files evenly and keeps each task
    to a few neighbouring months.
    """
    raw = spark.read.parquet(source)
    check_schema(raw, LEDGER_SCHEMA, "savings_savingsaccount")
    deduped = (raw.select(*LEDGER_COLUMNS).distinct()
               .withColumn("txn_year", F.year("transaction_date"))
               .withColumn("txn_month", F.month("transaction_date"))
               .repartitionByRange("txn_year", "txn_month", "id"))
    staged = write_version(deduped, target_root, partition_by=["txn_year", "txn_month"])
    bad = _first_bad_key(spark.read.parquet(staged).select("id"), "id")
    if bad:
        raise LoadError(f"savings_savingsaccount: copies of id {bad[0]['id']} differ "
                        f"(or the id is NULL); the staged version {staged} was not published")
    mark_published(spark, staged)
    return read_published(spark, target_root).select(*LEDGER_COLUMNS)


# Reference SQL (DuckDB) for the published datasets, over the raw export views.

LOAD_CUSTOMERS_SQL = """
SELECT id AS customer_id, first_name, last_name, email,
       first_name || ' ' || last_name AS name, date_joined AS joined_at
FROM users_customuser
"""

LOAD_PLANS_SQL = """
SELECT id AS plan_id, owner_id, is_regular_savings AS is_savings, is_a_fund AS is_investment,
       is_archived, is_deleted, created_on AS created_at
FROM plans_plan
"""

LOAD_LEDGER_SQL = """
SELECT DISTINCT ON (id) * FROM savings_savingsaccount
"""
