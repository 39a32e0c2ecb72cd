"""Every operator on null, empty, very long and repeated texts, on extra columns and on empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionlens.llm import byte_bpe, host_rules, identifiers, line_quality, page_wrappers, sharding, simhash, source_mix, toxicity
from sessionlens.llm.queries import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, mix_key string, fingerprint int, `place` int, toxicity double"
PROSE = "The lamp stood by the window and the rain went on. " * 3
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, "word " * 30_000, "x" * 50_000, "@@ 1.2.3 +1 4 \U0001f600"]


def odd_documents(spark, rows=True):
    data = [(i, t, "en", "a" if i % 3 else None, 7, "r", "k", i, None, 0.5) for i, t in enumerate(TEXTS)]
    data += [data[4], (None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(data if rows else [], SCHEMA).repartition(3)


def labels(spark, rows=True):
    return spark.createDataFrame([(4, 1, 0), (6, 0, 1), (7, 0, None)] if rows else [], "doc_id long, quality int, toxic int")


WHOLE_ROWS = {
    "toxic documents": lambda docs, marks: toxicity.drop_toxic(docs, marks),
    "near duplicates": lambda docs, marks: simhash.drop_near_duplicates(docs),
    "identifiers": lambda docs, marks: identifiers.redact_identifiers(docs),
    "mix": lambda docs, marks: source_mix.mixed_documents(docs),
}
ONE_PER_ROW = {
    "quality": lambda docs, marks: line_quality.quality_verdicts(docs, marks),
    "toxicity": lambda docs, marks: toxicity.toxicity_verdicts(docs, marks),
    "hosts": lambda docs, marks: host_rules.judge_documents(docs.withColumn("host", F.lit("h")), ["doc_id", "host"], host="host"),
    "groups": lambda docs, marks: simhash.simhash_components(docs),
    "shards": lambda docs, marks: sharding.shard_rows(docs, "doc_id", 4),
    "mix sizes": lambda docs, marks: source_mix.taken_words(docs),
    "spans": lambda docs, marks: identifiers.identifier_report(docs),
    "tokens": lambda docs, marks: byte_bpe.token_digests(docs, rank_file(), ["doc_id"]),
    "pages": lambda docs, marks: page_wrappers.extract_main_text(docs.select("doc_id", F.col("source").alias("url"), F.col("text").alias("html")), ["doc_id"]),
}


@pytest.mark.parametrize("name", WHOLE_ROWS)
def test_row_operators_keep_all_columns(spark, name):
    docs = odd_documents(spark)
    result = WHOLE_ROWS[name](docs, labels(spark))
    assert result.columns == docs.columns
    assert result.count() > 0
    assert WHOLE_ROWS[name](odd_documents(spark, False), labels(spark, False)).count() == 0


NEEDS_RANKS = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("name", [pytest.param(n, marks=NEEDS_RANKS) if n == "tokens" else n for n in ONE_PER_ROW])
def test_reports_have_a_row_for_every_row(spark, name):
    docs = odd_documents(spark)
    assert ONE_PER_ROW[name](docs, labels(spark)).count() == docs.count()
    assert ONE_PER_ROW[name](odd_documents(spark, False), labels(spark, False)).count() == 0


@NEEDS_RANKS
def test_a_corpus_runs_from_documents_to_tokens(spark):
    """The filters, the mix and the tokenizer one after the other, each on what the one before it kept."""
    docs = odd_documents(spark)
    for step in WHOLE_ROWS.values():
        docs = step(docs, labels(spark))
    tokens = byte_bpe.tokenize(docs, rank_file(), ["doc_id", "row"])
    assert tokens.columns == ["doc_id", "row", "token_ids", "n_tokens", "restored"]
    rows = tokens.collect()
    assert rows and all(r["restored"] and len(r["token_ids"]) == r["n_tokens"] for r in rows)
