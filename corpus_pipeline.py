"""From raw documents to training windows: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import exact_copies, language, leaks, near_copies, packing
from fathom.llm.tables import stored
from fathom.tables import read_table


LEAST_KNOWN = 0.2  # texts in a learned language have over half of their n-grams in its filter


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages of labelled documents: those without text or letters, and those of whose n-grams the nearest
    language has less than ``LEAST_KNOWN``.  Without any labelled document there is nothing to tell languages by, and all stay."""
    known = language.fit(docs)
    if not known.languages:
        return docs
    return docs.where(language.language(known, F.col("text"))["known"] >= LEAST_KNOWN)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents connected by a similarity of 0.8 or more, keep the one with the smallest id."""
    gone = near_copies.group_near_copies(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    finder = leaks.fit(docs, read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(leaks.leaked_items(finder, F.col("text"))) == 0)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay out what is left as training windows of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_near_copy),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the pieces of the training windows."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
