"""From raw documents to token ids: a pipeline of five stages.

Each stage is a function of (spark, docs, tables_dir).  All but the last return
the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.llm import byte_bpe, identifiers, queries, simhash, source_mix, toxicity
from sessionlens.runtime import materialize


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def without_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return identifiers.redact_identifiers(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mix.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return byte_bpe.tokenize(docs, queries.rank_file(), ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near duplicates", without_near_duplicates),
    ("personal identifiers", without_identifiers),
    ("source mix", mixed_by_source),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as a table and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
