"""Shared pieces of the reference SQL (DuckDB dialect) kept beside each report.

Each report module carries a SQL statement over the three exports, registered
as views ``users_customuser``, ``plans_plan`` and ``savings_savingsaccount``,
that states independently what the report returns. The test suite runs it in
DuckDB and compares it with the Spark result. These fragments are the
definitions every statement shares. Money is computed in integer kobo and
scaled last, and half-up division uses the integer identity
``round_half_up(n / d) = (2n + d) // (2d)`` for ``n >= 0, d > 0``.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.date(2025, 7, 1)

# Distinct transactions and distinct inflows.
TXN_CTES = """
txn AS (SELECT DISTINCT ON (id) * FROM savings_savingsaccount),
inflow AS (SELECT * FROM txn WHERE confirmed_amount > 0)"""

# Display name: NULL when either part is NULL (|| propagates NULL).
NAME = "(u.first_name || ' ' || u.last_name)"


def naira(kobo_expr: str) -> str:
    """Integer kobo expression to DECIMAL(20,2) naira."""
    return f"CAST(CAST({kobo_expr} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def tenure(col: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Completed months from ``col`` to midnight of ``as_of``."""
    y, m, d = as_of.year, as_of.month, as_of.day
    midnight = f"TIMESTAMP '{as_of.isoformat()} 00:00:00'"
    raw = f"(12 * ({y} - year({col})) + {m} - month({col}))"
    after_midnight = f"({col} > CAST(CAST({col} AS DATE) AS TIMESTAMP))"
    return (f"CAST(CASE WHEN {col} IS NULL THEN NULL "
            f"WHEN {col} <= {midnight} THEN {raw} - CASE WHEN day({col}) > {d} "
            f"OR (day({col}) = {d} AND {after_midnight}) THEN 1 ELSE 0 END "
            f"ELSE {raw} + CASE WHEN day({col}) < {d} THEN 1 ELSE 0 END END AS BIGINT)")


def as_of_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"DATE '{as_of.isoformat()}'"


# Per customer: rate in millionths (half up), 0 without ledger rows, and tier.
def tiers_ctes(high: int = 10, medium: int = 3) -> str:
    return f"""
monthly AS (SELECT owner_id, year(transaction_date) AS y, month(transaction_date) AS m,
                   count(*) AS n
            FROM txn GROUP BY ALL),
rate AS (SELECT owner_id, count(*) AS months, sum(n)::HUGEINT AS txns
         FROM monthly GROUP BY owner_id),
tiers AS (SELECT u.id AS owner_id,
                 coalesce((2 * r.txns * 1000000 + r.months) // (2 * r.months), 0) AS rate_u
          FROM users_customuser u LEFT JOIN rate r ON r.owner_id = u.id),
tiered AS (SELECT owner_id, rate_u,
                  CASE WHEN rate_u >= {high} * 1000000 THEN 'High Frequency'
                       WHEN rate_u >= {medium} * 1000000 THEN 'Medium Frequency'
                       ELSE 'Low Frequency' END AS frequency_category
           FROM tiers)"""


def rate_decimal(millionths: str) -> str:
    return f"CAST(CAST({millionths} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))"


# Per customer CLV in cents (half up), with tenure T and inflow kobo K.
def clv_ctes(as_of: dt.date = DEFAULT_AS_OF) -> str:
    return f"""
sums AS (SELECT owner_id, count(*) AS cnt, sum(confirmed_amount)::HUGEINT AS kobo
         FROM inflow GROUP BY owner_id),
valued AS (SELECT u.id AS customer_id, {NAME} AS name,
                  {tenure('u.date_joined', as_of)} AS tenure_months,
                  coalesce(s.cnt, 0) AS total_transactions, s.kobo
           FROM users_customuser u LEFT JOIN sums s ON s.owner_id = u.id),
clv AS (SELECT customer_id, name, tenure_months, total_transactions,
               CASE WHEN tenure_months > 0 AND total_transactions > 0
                    THEN (24 * kobo + 1000 * tenure_months) // (2000 * tenure_months)
                    ELSE 0 END AS clv_cents
        FROM valued)"""


def cents(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"
