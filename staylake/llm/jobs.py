"""Corpus jobs over a folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``embeddings``).

Each function takes a session and the folder and returns the job's result for
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    decontaminate, host_rules, html_text, language_id, line_dedup, mixing, near_dups, repeats, secret_scan, sharding, spelling, token_counts, whitening,
)
from staylake.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_dups.near_duplicate_classes(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling decisions that bring sources, languages and topics to their target shares of tokens."""
    return mixing.mix_to_targets(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes."""
    rows = sharding.shard_by_bytes(read_table(spark, folder, "documents"), 8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return secret_scan.scan_documents(read_table(spark, folder, "documents"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when lines shared by many documents go."""
    return line_dedup.line_digests(read_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by greedy longest match."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def drop_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when byte strings found more than once go."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def mark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_digests(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    return host_rules.judge_documents(read_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; the rest, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return language_id.identify_languages(read_table(spark, folder, "documents"), held_out)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, whitened."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with the spelling it is a variant of."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))
