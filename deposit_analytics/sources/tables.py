"""Readers for the three exports.

Each table is one Parquet dataset ``<root>/<table>.parquet`` (a file or a
directory of part files). Reading with the declared schema skips schema
inference; Catalyst then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deposit_analytics.sources.schemas import (
    CUSTOMERS,
    LEDGER,
    PLANS,
    SCHEMAS,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The three source DataFrames every report is built from."""

    customers: DataFrame
    plans: DataFrame
    ledger: DataFrame


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Lazily open the customer, plan and ledger exports under ``root``."""
    return Tables(
        customers=read_table(spark, root, CUSTOMERS),
        plans=read_table(spark, root, PLANS),
        ledger=read_table(spark, root, LEDGER),
    )


def whole_number(df: DataFrame, column: str) -> Column:
    """``column`` of ``df``; a row with a fraction in it raises when it is read,
    because a cast to an integer would cut the fraction off."""
    value = df[column]
    if df.schema[column].dataType.typeName() not in ("decimal", "double", "float"):
        return value
    return F.when(value.isNull() | (value == F.floor(value)), value).otherwise(
        F.raise_error(F.concat(F.lit(f"fractional kobo amount in {column}: "), value.cast("string"))))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame from any Spark reader (catalog table, JDBC, CSV ...)
    to the declared schema of export ``name``, in declared column order.

    Raises ``ValueError`` naming any declared column that is missing, so a
    renamed source fails before a report runs on it. Amounts must be whole kobo.
    """
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select(*[whole_number(df, f.name).cast(f.dataType).alias(f.name)
                       if f.dataType.typeName() == "long" else
                       df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def tables_from(customers: DataFrame, plans: DataFrame, ledger: DataFrame) -> Tables:
    """:class:`Tables` from DataFrames read by any Spark source, conformed."""
    return Tables(customers=conform(customers, CUSTOMERS), plans=conform(plans, PLANS),
                  ledger=conform(ledger, LEDGER))


def _pick(df: DataFrame, table: str, mapping: list[tuple[str, str, str]],
          columns: list[str] | None) -> DataFrame:
    missing = [source for source, _, _ in mapping if source not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    wanted = [m for m in mapping if columns is None or m[1] in columns]
    return df.select(*[F.col(source).cast(kind).alias(target) for source, target, kind in wanted])


def scan_customers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Customer dimension from any Spark source, in the library's own names:
    ``customer_id, first_name, last_name, joined_at`` (or the chosen ``columns``)."""
    return _pick(df, CUSTOMERS, [("id", "customer_id", "bigint"),
                                 ("first_name", "first_name", "string"),
                                 ("last_name", "last_name", "string"),
                                 ("date_joined", "joined_at", "timestamp_ntz")], columns)


def scan_plans(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Plan dimension: ``plan_id, owner_id, is_savings, is_investment,
    is_archived, is_deleted, created_at``; flags cast to int (booleans become 0/1)."""
    return _pick(df, PLANS, [("id", "plan_id", "bigint"), ("owner_id", "owner_id", "bigint"),
                             ("is_regular_savings", "is_savings", "int"),
                             ("is_a_fund", "is_investment", "int"),
                             ("is_archived", "is_archived", "int"),
                             ("is_deleted", "is_deleted", "int"),
                             ("created_on", "created_at", "timestamp_ntz")], columns)


def scan_ledger(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Transaction facts: ``txn_id, plan_id, owner_id, amount_minor, txn_at``.

    Amounts must be whole kobo: a fractional amount from a decimal or
    floating-point source raises when the row is read instead of being
    truncated.
    """
    checked = df.withColumn("confirmed_amount", whole_number(df, "confirmed_amount")) \
        if "confirmed_amount" in df.columns else df
    return _pick(checked, LEDGER, [("id", "txn_id", "bigint"), ("plan_id", "plan_id", "bigint"),
                                   ("owner_id", "owner_id", "bigint"),
                                   ("confirmed_amount", "amount_minor", "bigint"),
                                   ("transaction_date", "txn_at", "timestamp_ntz")], columns)


# Reference SQL (DuckDB) for the three scans over the export views.
SCAN_CUSTOMERS_SQL = """
SELECT id AS customer_id, first_name, last_name, date_joined AS joined_at FROM users_customuser
"""

SCAN_PLANS_SQL = """
SELECT id AS plan_id, owner_id, is_regular_savings AS is_savings, is_a_fund AS is_investment,
       is_archived, is_deleted, created_on AS created_at
FROM plans_plan
"""

SCAN_LEDGER_SQL = """
SELECT id AS txn_id, plan_id, owner_id, confirmed_amount AS amount_minor,
       transaction_date AS txn_at
FROM savings_savingsaccount
"""
