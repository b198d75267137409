"""Calendar arithmetic on zone-less timestamps.

Reports are evaluated "as of" an explicit date instead of the clock, so the
same inputs always give the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 7, 1)


def to_date(value: dt.date | str | None) -> dt.date:
    """Normalise an ``as_of`` argument (date, ISO string or None)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_of_literal(as_of: dt.date | str | None) -> Column:
    """The report date as a DATE literal (constant-folded by Catalyst)."""
    return F.lit(to_date(as_of))


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end`` as bigint; time of day ignored."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts`` as a DATE."""
    return F.trunc(ts.cast("date"), "month")


def completed_months(joined: Column, as_of: Column | dt.date | str | None) -> Column:
    """Whole months from ``joined`` to midnight of ``as_of`` (a date, or a date column), signed.

    The calendar-month difference, minus one when the last month is not yet
    complete (the day of month, or the time on the same day, has not been
    reached); for a future ``joined`` plus one when its day of month is
    earlier than as_of's. NULL when ``joined`` is NULL.

    ``timestampdiff(MONTH, ...)`` and ``months_between`` both disagree with
    this rule at month ends, so it is written out explicitly.
    """
    day = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    a_day = F.dayofmonth(day)
    midnight = day.cast("timestamp_ntz")
    raw = F.lit(12) * (F.year(day) - F.year(joined)) + F.month(day) - F.month(joined)
    j_day = F.dayofmonth(joined)
    after_midnight = joined > joined.cast("date").cast("timestamp_ntz")
    short = (j_day > a_day) | ((j_day == a_day) & after_midnight)
    ahead = j_day < a_day
    months = (F.when(joined <= midnight, raw - F.when(short, 1).otherwise(0))
              .otherwise(raw + F.when(ahead, 1).otherwise(0)))
    return F.when(joined.isNotNull(), months).cast("bigint")
