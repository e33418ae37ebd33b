"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
as Parquet and read again as the next one's ``docs``, so a lost executor costs
at most the stage that runs.  All but the last stage return the columns of
``documents``; ``labels`` in ``data_dir`` teach the quality classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstream.llm import exact_dedup, packing, passages, quality, shingle_join
from callstream.llm.text import read_documents
from callstream.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return passages.cut_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
