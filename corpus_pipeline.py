"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept, removes what does
not belong in training data, and hands on the same columns; the last one
returns piece ids. Every stage's result is written, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deposit_analytics.llm import (decontamination, line_dedup, pieces, quality, similarity_join)
from deposit_analytics.sources.working import stored


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that importance resampling selects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_quality(docs, labels)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that at least ten documents share; ``n_chars`` follows the new text."""
    return (line_dedup.drop_repeated_lines(docs)
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word run of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, pieces, scores`` of every document left."""
    return pieces.encode(docs, pieces.model_bytes())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", select_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
