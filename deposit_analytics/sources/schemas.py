"""Declared schemas of the three operational exports."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "users_customuser"
PLANS = "plans_plan"
LEDGER = "savings_savingsaccount"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# One row per customer account.
CUSTOMER_SCHEMA = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("date_joined", TimestampNTZType()),
    ("is_active", IntegerType()),
    ("last_login", TimestampNTZType()),
)

# One row per savings or investment plan.
PLAN_SCHEMA = _schema(
    ("id", LongType()),
    ("owner_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("status_id", IntegerType()),
    ("is_regular_savings", IntegerType()),
    ("is_a_fund", IntegerType()),
    ("is_archived", IntegerType()),
    ("is_deleted", IntegerType()),
    ("amount", LongType()),
    ("frequency", StringType()),
    ("created_on", TimestampNTZType()),
)

# One row per delivered ledger record; repeated deliveries share an id.
LEDGER_SCHEMA = _schema(
    ("id", LongType()),
    ("plan_id", LongType()),
    ("owner_id", LongType()),
    ("confirmed_amount", LongType()),
    ("amount", LongType()),
    ("transaction_date", TimestampNTZType()),
    ("transaction_status", StringType()),
    ("transaction_reference", StringType()),
    ("gateway", StringType()),
    ("description", StringType()),
    ("created_on", TimestampNTZType()),
)

SCHEMAS = {CUSTOMERS: CUSTOMER_SCHEMA, PLANS: PLAN_SCHEMA, LEDGER: LEDGER_SCHEMA}

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
