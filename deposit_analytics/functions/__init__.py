"""Column expressions shared by the reports.

Every helper returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from deposit_analytics.functions.dates import (
    as_of_literal,
    completed_months,
    days_between,
    month_start,
)
from deposit_analytics.functions.money import (
    divide_half_up,
    kobo_to_naira,
    naira_or_zero,
)
from deposit_analytics.functions.text import display_name, normalised_key

__all__ = [
    "as_of_literal",
    "completed_months",
    "days_between",
    "display_name",
    "divide_half_up",
    "kobo_to_naira",
    "month_start",
    "naira_or_zero",
    "normalised_key",
]
