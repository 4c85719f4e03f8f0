"""Turns raw documents into packed training sequences, one stage after the other.

Every stage takes the session, the documents that the stage before it kept and the
folder of the corpus tables. Its result is written as Parquet and read again
before the next one starts, so a stage that is stopped can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import jaccard_join, line_dedup, packing, quality
from marketframe.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.keep_good(docs)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the lines that a source repeats on its documents."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.keep_one_each(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives every document its place in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("n-gram Jaccard join", different_documents),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
