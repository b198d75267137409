"""Document fingerprints that survive small edits (I-Match with randomised lexicons).

Very common words say little about a document, and very rare ones are often
typing errors, names or numbers that an edit changes. A fingerprint is made
of the terms between them:

1. count in how many documents each term occurs;
2. keep the terms whose inverse document frequency lies in a band (the lexicon);
3. draw random subsets of the lexicon, some dense and some sparse;
4. for each subset, sort the document's distinct terms in it and hash them.

An edit changes only the hashes of subsets that hold a changed term. The share
of equal hashes thus tells how alike two documents are. Sparse subsets tell
heavily edited documents from unrelated ones, dense ones tell equal documents
from slightly edited ones.

The method follows Kolcz and Chowdhury, "Lexicon randomization for
near-duplicate detection with I-Match" (2008). Everything is column expressions.
The lexicon reaches them as a bit map of fixed size, so no posting is shuffled.
A term outside the lexicon passes if it shares a bit with one inside; that
holds in every document alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deposit_analytics.llm.bit_maps import bit_map, may_hold

#: Bits, log2(documents / documents with the term).
LOWEST_IDF = 5.0
HIGHEST_IDF = 8.0
#: Every draw gives one subset per density: one in so many terms of the lexicon.
DRAWS = 24
ONE_TERM_IN = (8, 32, 128)
SLOTS = 1 << 14  # of the lexicon's bit map, 64 bits each
_DIGITS = 6
_BETWEEN = "."


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def terms_of(text: Column) -> Column:
    """Hashes of the distinct terms of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def learn_lexicon(docs: DataFrame, text_col: str = "text", lowest_idf: float = LOWEST_IDF,
                  highest_idf: float = HIGHEST_IDF) -> Column:
    """The terms of all ``docs`` in the band, as a constant array of 64-bit slots.

    At most ``2**14`` rows reach the driver, whatever the size of the corpus.
    """
    terms = docs.select(F.explode(terms_of(F.col(text_col))).alias("term"))
    idf = F.log2(F.lit(float(docs.count())) / F.col("documents"))
    known = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
             .where(idf.between(lowest_idf, highest_idf)))
    return bit_map(known, "term", SLOTS)


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The fingerprint of a text: one short hash per subset, empty if the text
    has none of its terms.

    Equal texts have equal fingerprints. A text without any term in the lexicon
    is fingerprinted by all its terms; null, and texts without words, have no
    hash at all.
    """
    def known(terms: Column) -> Column:
        return F.filter(terms, lambda t: may_hold(lexicon, t, SLOTS))

    def digest(terms: Column) -> Column:
        code = F.substring(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), -_DIGITS, _DIGITS)
        return F.when(F.size(terms) > 0, F.lower(code)).otherwise("")

    def subset(terms: Column, number: Column, one_in: int) -> Column:
        return F.filter(terms, lambda t: F.xxhash64(t, number).bitwiseAND(one_in - 1) == 0)

    def draw(terms: Column, number: Column) -> Column:
        # A sparser subset lies in the densest one, so it is drawn from that.
        return _let(subset(terms, number, ONE_TERM_IN[0]), lambda drawn: F.array(*[
            digest(subset(drawn, number, one_in)) for one_in in ONE_TERM_IN]))

    chosen = _let(terms_of(text), lambda terms: _let(known(terms), lambda inside: F.array_sort(
        F.when(F.size(inside) > 0, inside).otherwise(terms))))
    return _let(chosen, lambda terms: F.array_join(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(DRAWS)), lambda number: draw(terms, number))), _BETWEEN))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes of two fingerprints, from 0 to 1, over the subsets
    of which at least one text has a term; 1 if the fingerprints are equal."""
    pairs = F.arrays_zip(F.split(one, r"\.").alias("a"), F.split(other, r"\.").alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != "") | (p["b"] != ""))
    return F.when(one == other, 1.0).otherwise(_let(used, lambda u: F.size(
        F.filter(u, lambda p: p["a"] == p["b"])) / F.greatest(F.size(u), F.lit(1))))


def add_fingerprints(docs: DataFrame, text_col: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every text, against the lexicon of all of them.

    Rows and other columns stay as they are, repeated and null ids included;
    an empty table stays empty.
    """
    return docs.withColumn(name, fingerprint(F.col(text_col), learn_lexicon(docs, text_col)))
