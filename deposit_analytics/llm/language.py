"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a language in order. A document
gets the language whose profile orders the document's own most frequent
n-grams most alike: each n-gram costs the difference of its two ranks, or
the profile's length if the profile lacks it (the out-of-place distance).

N-grams are runs of one to four UTF-8 bytes of the lower-cased text, with
everything but letters reduced to single spaces, so one fits a 32-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from deposit_analytics.llm.tokens import chunks

PROFILE_LENGTH = 300
LONGEST = 4
#: Documents per language that a profile is learned from, about.
SAMPLE_PER_LANGUAGE = 1_000
UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8)


def ngrams(data: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one lower-case text's UTF-8 bytes."""
    text = np.concatenate([[_SPACE], _LETTERS[data], [_SPACE]]).astype(np.uint32)
    text = text[np.concatenate([[True], (text[1:] != _SPACE) | (text[:-1] != _SPACE)])]
    code, codes = text, [text[text != _SPACE]]
    for length in range(2, LONGEST + 1):
        code = (code[:-1] << np.uint32(8)) | text[length - 1:]
        codes.append(code)
    return np.concatenate(codes)


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for first, data, offsets in chunks(pc.utf8_lower(column)):
        for i in range(len(offsets) - 1):
            yield first + i, data[offsets[i]:offsets[i + 1]]


def most_frequent(codes: np.ndarray, count: int = PROFILE_LENGTH) -> np.ndarray:
    """The ``count`` most frequent codes, ties by code."""
    code, times = np.unique(codes, return_counts=True)
    return code[np.argsort(-times, kind="stable")[:count]]


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                   id_col: str = "doc_id", sample: int = SAMPLE_PER_LANGUAGE,
                   length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """Profile of every language in ``lang_col``, from about ``sample``
    documents each, chosen by a hash of the id. Rows without a language or text
    are left out. ``length`` n-grams of each language reach the driver.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    parts = F.greatest(F.lit(1), F.rint(F.count(F.lit(1)) / sample)).cast("long")
    sizes = labelled.groupBy(lang_col).agg(parts.alias("_parts"))
    chosen = (labelled.join(F.broadcast(sizes), lang_col)
              .where(F.pmod(F.xxhash64(id_col), "_parts") == 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            found: dict[str, list] = {}
            for row, data in _texts(batch.column(1)):
                found.setdefault(langs[row], []).append(ngrams(data))
            for lang, codes in found.items():
                code, times = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(code)), pa.array(code.astype(np.int64)),
                     pa.array(times)], ["lang", "code", "times"])

    order = Window.partitionBy("lang").orderBy(F.desc("times"), "code")
    rows = (chosen.select(F.col(lang_col).alias("lang"), text_col)
            .mapInArrow(count, "lang string, code long, times long")
            .groupBy("lang", "code").agg(F.sum("times").alias("times"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "code"))).alias("top"))
            .select("lang", "top.code").collect())
    return {lang: np.array(codes, np.uint32) for lang, codes in rows}


class Classifier:
    """Out-of-place distances to a set of profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH):
        self.langs, self.length = sorted(profiles), length
        sizes = [len(profiles[lang]) for lang in self.langs]
        codes = np.concatenate([profiles[lang] for lang in self.langs])
        # One entry per code of every profile, by code, so that memory grows
        # with the number of languages only.
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.ranks = np.concatenate([np.arange(size) for size in sizes])[order]

    def predict(self, data: np.ndarray) -> tuple[str, float]:
        """Language of a lower-case text's bytes, and 1 minus its distance as a
        share of the largest possible one. Ties go to the first name."""
        own = most_frequent(ngrams(data), self.length)
        first = np.searchsorted(self.codes, own)
        count = np.searchsorted(self.codes, own, "right") - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        apart = np.abs(self.ranks[at] - np.repeat(np.arange(len(own)), count))
        distance = self.length * len(own) - np.bincount(
            self.owners[at], self.length - apart, len(self.langs))
        best = int(np.argmin(distance))
        return self.langs[best], 1.0 - float(distance[best]) / (self.length * len(own))


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``<id>, lang_pred, score`` for every row of ``docs``, from the whole text.

    Texts without a letter, null texts and, without any profile, all texts are
    ``und`` with score 0. Only the id and the text are read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(profiles) if profiles else None
        for batch in batches:
            langs, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            texts = pc.fill_null(batch.column(1), "")
            lettered = pc.match_substring_regex(texts, r"\pL").to_pylist()
            if classifier:
                for row, data in _texts(texts):
                    if lettered[row]:
                        langs[row], scores[row] = classifier.predict(data)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs), pa.array(scores)],
                                             [id_col, "lang_pred", "score"])

    schema = StructType([docs.schema[id_col]]).add("lang_pred", StringType()).add(
        "score", DoubleType())
    return docs.select(id_col, text_col).mapInArrow(predict, schema)
