"""Filtering of web captures by block lists as they stood at fetch time.

A block list is a log of dated entries: a domain enters a category one day and
may leave it later. The log becomes validity intervals, and an as-of join
marks a capture if an interval of its host, or of a domain above it, covers
the fetch day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 127  # a domain name has no more labels, so no longer one can be listed
# Scheme, user name and host; the host ends before a port, path, query or fragment.
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^/?#\\:\s]*)"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case without a final dot; null if there is none.

    Crawled URLs often hold characters that a strict parser rejects, such as
    spaces, so only the part up to the host has to be well formed.
    """
    host = F.lower(F.rtrim(F.regexp_extract(url, _HOST, 1), F.lit(".")))
    return F.when(F.length(host) > 0, host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, category, valid_from, valid_to`` from ``domain, category,
    listed_on, listed`` (a date; true for an addition, false for a removal).

    ``valid_to`` is exclusive and null while the entry stands. Of entries for
    one domain, category and day, an addition wins. Entries without a domain,
    date or ``listed`` say nothing. One key has at most one row a day
    after that rule, which bounds what a task sorts.
    """
    days = (entries.where("domain IS NOT NULL AND listed_on IS NOT NULL AND listed IS NOT NULL")
            .groupBy(F.lower(F.rtrim("domain", F.lit("."))).alias("domain"), "category",
                     F.to_date("listed_on").alias("valid_from"))
            .agg(F.max("listed").alias("listed")))
    history = Window.partitionBy("domain", "category").orderBy("valid_from")
    changes = (days.withColumn("_before", F.lag("listed", 1, False).over(history))
               .where(F.col("listed") != F.col("_before")))
    return (changes.withColumn("valid_to", F.lead("valid_from").over(history))
            .where("listed").select("domain", "category", "valid_from", "valid_to"))


def _parent_domains(host: Column) -> Column:
    """The host itself and every domain above it that is short enough to exist."""
    labels = F.split(host, r"\.")
    first = F.greatest(F.size(labels) - MAX_LABELS + 1, F.lit(1))
    return F.transform(F.sequence(first, F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                    fetched_col: str = "fetched_on") -> DataFrame:
    """``captures`` plus ``host, blocked, listed_domain, category, valid_from``.

    The most specific listed domain is named, then the first category by name.
    Captures without a host or fetch date are not blocked. The new columns
    replace columns of the same names; repeated captures are judged alike.

    A verdict depends only on host and day, so each such pair is looked up
    once, however many captures it has. Intervals are spread by month, which
    lets the join match on equal keys and keeps long histories apart.
    """
    host, day = host_of(captures[url_col]), F.to_date(captures[fetched_col])
    visits = (captures.select(host.alias("host"), day.alias("day"))
              .where("host IS NOT NULL AND day IS NOT NULL").distinct())
    looked_up = (visits.withColumn("domain", F.explode(_parent_domains(F.col("host"))))
                 .withColumn("month", F.trunc("day", "month")))
    last_day = visits.agg(F.max("day")).first()[0]
    until = F.coalesce(F.date_sub("valid_to", 1), F.lit(last_day))
    by_month = (validity_intervals(entries).where(F.col("valid_from") <= until)
                .withColumn("month", F.explode(F.sequence(
                    F.trunc("valid_from", "month"), F.trunc(until, "month"),
                    F.expr("INTERVAL 1 MONTH")))))
    active = (F.col("valid_from") <= F.col("day")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    verdicts = (looked_up.join(by_month, ["domain", "month"]).where(active)
                .groupBy("host", "day")
                .agg(F.min(F.struct((-F.length("domain")).alias("specific"), "category", "domain",
                                    "valid_from")).alias("hit")))
    hit = verdicts["hit"]
    added = {"host": host, "blocked": hit.isNotNull(), "listed_domain": hit["domain"],
             "category": hit["category"], "valid_from": hit["valid_from"]}
    return captures.join(verdicts, (verdicts["host"] == host) & (verdicts["day"] == day), "left").select(
        *[captures[f"`{c}`"] for c in captures.columns if c not in added],
        *[column.alias(name) for name, column in added.items()])
