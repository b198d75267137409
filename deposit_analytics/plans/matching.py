"""Customer accounts that may belong to one person."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.functions.money import divide_half_up
from deposit_analytics.operators.joins import lookup_join
from deposit_analytics.sources.working import stored

#: Accounts are compared if they share this many of their rarest pieces.
SHARED = 3


def account_text() -> Column:
    """First name, last name and mailbox, in lower case, with single spaces."""
    mailbox = F.regexp_replace("email", "(?s)@[^@]*$", "")
    joined = F.lower(F.concat_ws(" ", "first_name", "last_name", mailbox))
    return F.regexp_replace(F.regexp_replace(joined, r"(?U)\s+", " "), "^ | $", "")


def pieces_of(text: str) -> Column:
    """Distinct strings of three consecutive characters."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(text) - 2),
                                        lambda i: F.substring(F.col(text), i, F.lit(3))))


def _combinations(pieces: Column, count: int) -> Column:
    """Hashes of all choices of ``count`` elements, each in their order in ``pieces``."""
    chosen = F.transform(pieces, lambda p, i: F.struct(i.alias("i"), F.xxhash64(p).alias("h")))
    for _ in range(count - 1):
        chosen = F.flatten(F.transform(chosen, lambda c: F.transform(
            F.slice(pieces, c["i"] + 2, F.size(pieces)),
            lambda p, i: F.struct((c["i"] + 1 + i).alias("i"), F.xxhash64(c["h"], p).alias("h")))))
    return F.array_distinct(chosen["h"])


def _candidates(sets: DataFrame, similarity: Fraction, shared: int) -> DataFrame:
    """``a, b``: pairs that share ``shared`` of their rarest pieces, among them
    all that are alike and have at least that many pieces in common.

    A set of ``n`` pieces has at least ``similarity * n`` in common with any set
    like it, and ``2 * similarity / (1 + similarity) * n`` with one that is not
    smaller. The rest, and ``shared`` more, therefore hold ``shared`` common ones.

    A set has hundreds of such choices, so they are many times larger than the
    sets that Spark knows the size of: they are merged, never broadcast.
    """
    def keys(least_share: Fraction, node: str, size: str) -> DataFrame:
        least = F.ceil(F.size("pieces") * F.lit(least_share.numerator) / least_share.denominator)
        rarest = F.slice("pieces", 1, (F.size("pieces") - F.greatest(least, F.lit(shared)) + shared)
                         .cast("int"))
        return (sets.where(F.size("pieces") >= shared)
                .select(F.col("node").alias(node), F.size("pieces").alias(size),
                        F.explode(_combinations(rarest, shared)).alias("key")))

    larger = keys(similarity, "a", "size_a")
    smaller = keys(2 * similarity / (1 + similarity), "b", "size_b")
    return (larger.join(smaller.hint("merge"), "key")
            .where((F.struct("size_b", "b") < F.struct("size_a", "a"))
                   & (F.col("size_b") * similarity.denominator
                      >= F.col("size_a") * similarity.numerator))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def customer_matches(customers: DataFrame, similarity: float | str = "0.5") -> DataFrame:
    """``customer_id, match_id, score`` for accounts with similar names and mailboxes.

    The score is the share of three-letter pieces that two accounts have in
    common. Case, white space and mail provider don't matter, accents do;
    texts under three characters match nothing.

    Accounts with one text are compared as one. Only texts that share three
    of their rarest pieces are compared at all, which finds every match: a
    single piece may be in very many names, three together are in few.
    """
    least = Fraction(str(similarity))
    if not 0 < least <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    accounts = customers.select("id", account_text().alias("text")).where(
        F.col("id").isNotNull() & (F.char_length("text") >= 3))
    texts = accounts.groupBy("text").agg(F.min("id").alias("node"))
    found = texts.select("node", F.explode(pieces_of("text")).alias("piece"))
    counts = found.groupBy("piece").agg(F.count(F.lit(1)).alias("accounts"))
    sets = stored(lookup_join(found, counts, "piece", "inner").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("accounts", "piece"))).alias("p"))
        .select("node", F.col("p.piece").alias("pieces")), "account-pieces")
    # Sets this small may be alike with fewer pieces in common.
    few = sets.where(F.size("pieces") * F.lit(least.numerator) <= (SHARED - 1) * least.denominator)
    pairs = _candidates(sets, least, SHARED)
    for shared in range(1, SHARED):
        pairs = pairs.unionByName(_candidates(few, least, shared))
    a = sets.select(F.col("node").alias("a"), F.col("pieces").alias("pieces_a"))
    b = sets.select(F.col("node").alias("b"), F.col("pieces").alias("pieces_b"))
    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    scored = (pairs.distinct().join(a.hint("merge"), "a").join(b.hint("merge"), "b")
              .select("a", "b", common.alias("common"),
                      (F.size("pieces_a") + F.size("pieces_b") - common).alias("all"))
              .where(F.col("common") * least.denominator >= F.col("all") * least.numerator))
    same = texts.select(F.col("node").alias("a"), F.col("node").alias("b"),
                        F.lit(1).alias("common"), F.lit(1).alias("all"))
    members = accounts.join(texts, "text")
    left = members.select(F.col("node").alias("a"), F.col("id").alias("one"))
    right = members.select(F.col("node").alias("b"), F.col("id").alias("two"))
    return (scored.unionByName(same).join(left, "a").join(right, "b")
            .where((F.col("a") != F.col("b")) | (F.col("one") < F.col("two")))
            .select(F.least("one", "two").alias("customer_id"),
                    F.greatest("one", "two").alias("match_id"),
                    divide_half_up(F.col("common").cast("decimal(20,0)"), F.col("all"), 6,
                                   "decimal(7,6)").alias("score")))


CUSTOMER_MATCHES_SQL = r"""
WITH texts AS (
  SELECT id, trim(regexp_replace(lower(concat_ws(' ', first_name, last_name,
             regexp_replace(email, '@[^@]*$', ''))), '[\s\p{Z}]+', ' ', 'g')) AS t
  FROM users_customuser),
pieces AS (SELECT id, list_distinct(list_transform(range(1, length(t) - 1),
                                                   lambda i: substring(t, i, 3))) AS p
           FROM texts WHERE length(t) >= 3),
pairs AS (SELECT a.id AS customer_id, b.id AS match_id, len(list_intersect(a.p, b.p)) AS n,
                 len(a.p) + len(b.p) AS total
          FROM pieces a JOIN pieces b ON a.id < b.id)
SELECT customer_id, match_id,
       CAST(((2 * n * 1000000 + total - n) // (2 * (total - n))) * 0.000001 AS DECIMAL(7,6)) AS score
FROM pairs WHERE 2 * n >= total - n
"""
