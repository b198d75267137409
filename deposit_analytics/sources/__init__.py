"""Readers, validated loads and publishing of the three operational exports."""

from deposit_analytics.sources.schemas import (
    CUSTOMER_SCHEMA,
    LEDGER_SCHEMA,
    PLAN_SCHEMA,
)
from deposit_analytics.sources.tables import Tables, conform, read_table, read_tables, tables_from

__all__ = [
    "CUSTOMER_SCHEMA",
    "LEDGER_SCHEMA",
    "PLAN_SCHEMA",
    "Tables",
    "conform",
    "read_table",
    "read_tables",
    "tables_from",
]
