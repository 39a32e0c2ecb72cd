"""The operators applied to whole tables: one function of (spark, tables_dir) per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import byte_bpe, host_rules, identifiers, language_id, line_quality, page_wrappers, sharding, simhash, source_divergence, source_mix, toxicity

SHARDS = 24


def rank_file() -> str:
    """The rank table of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, by wrappers of its host."""
    return page_wrappers.extract_main_text(_table(spark, tables_dir, "pages"), ["page_id", "url"])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, and of its text decoded again."""
    return byte_bpe.token_digests(_table(spark, tables_dir, "documents"), rank_file(), ["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, from all of its lines."""
    return line_quality.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are kept by the base rules and the verdict on their source."""
    judged = host_rules.judge_documents(_table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.toxicity_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.simhash_components(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of every document, after a uniform shuffle with even row counts."""
    placed = sharding.document_sizes(sharding.shard_rows(_table(spark, tables_dir, "documents"), "doc_id", SHARDS), ["doc_id", "shard", "slot"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return source_mix.taken_words(_table(spark, tables_dir, "documents"))


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal identifiers."""
    return identifiers.identifier_report(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    return language_id.language_verdicts(_table(spark, tables_dir, "documents"))


def source_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every source differs in its words from the other sources of its language, and which words it has more often."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))
