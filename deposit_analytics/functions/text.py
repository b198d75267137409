"""Text expressions: customer display names and normalised lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name, exactly as stored.

    NULL when either part is NULL: ``concat`` propagates NULL, unlike
    ``concat_ws`` which would silently drop the missing part.
    """
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def normalised_key(column: str) -> Column:
    """Lower-cased value with surrounding white space removed.

    Used for gateway statuses and e-mail addresses, whose case and padding
    vary between records. Inner characters are kept exactly.
    """
    stripped = F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
    return F.lower(stripped)
