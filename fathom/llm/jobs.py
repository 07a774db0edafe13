"""Ready-made corpus jobs over the Parquet tables of a folder, one function for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.tables import read_table

from . import (exact_copies, hash_ring, language, leaks, near_copies, packing, repeated_lines, repeated_passages,
               repeated_spans, url_rules)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after removing lines that ten or more documents share."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def drop_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after removing runs of 13 words that an earlier document has."""
    kept = repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def locate_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat passages of 50 words or more of an earlier document."""
    return repeated_spans.repeated_spans(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out all documents as training windows of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest measures accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = language.fit(docs.where(~held_out))
    found = language.language(known, F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, and how much of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    finder = leaks.fit(docs, read_table(spark, data_dir, "benchmark"))
    found = leaks.leaked_items(finder, F.col("text"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.item_id", "leak.share")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copies.group_near_copies(docs, percent=85)


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which one of its identical copies stays."""
    marked = exact_copies.mark_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("text_digest")).alias("text_sha256"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards with equally many rows."""
    placed = hash_ring.assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
