"""Exact money arithmetic.

Amounts are stored in kobo (minor units, 100 per naira) as 64-bit integers.
Sums stay in integer kobo, where they are exact and fast; ANSI mode turns an
overflow into an error instead of a wrong number. Conversion to naira and any
division happen in decimal arithmetic and round half up, never through doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns in the reports: up to 18 integer digits and 2 decimals.
NAIRA = "decimal(20,2)"


def kobo_to_naira(kobo: Column | str) -> Column:
    """Integer kobo to naira as ``decimal(20,2)``, exactly."""
    col = F.col(kobo) if isinstance(kobo, str) else kobo
    return (col.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(NAIRA)


def naira_or_zero(kobo: Column | str) -> Column:
    """Like :func:`kobo_to_naira` but 0.00 where the kobo value is NULL."""
    col = F.col(kobo) if isinstance(kobo, str) else kobo
    return kobo_to_naira(F.coalesce(col, F.lit(0)))


def divide_half_up(numerator: Column, denominator: Column, scale: int,
                   result_type: str | None = None) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals.

    The numerator should be an exact decimal (or integer) and the denominator
    an integer count. Spark keeps at least 18 decimals in the quotient for
    these operand sizes, so the single HALF_UP rounding that follows gives the
    exact half-up result. A NULL or zero denominator must be guarded by the
    caller (ANSI mode raises on division by zero).
    """
    quotient = numerator / denominator.cast("decimal(20,0)")
    rounded = F.round(quotient, scale)
    return rounded.cast(result_type) if result_type else rounded
