"""How the words of each source differ from those of the other sources of its language.

A ``CountVectorizer`` per language turns every document into an exact sparse
vector of term counts; terms of fewer than three documents are left out.  The
vectors are summed per (language, source), as a summariser would, but sparsely:
one row for each term that a source has.

All comparisons are integers.  A term's share p in a group is one plus its
smoothed frequency in parts per billion, and two shares differ by
(p-q)*(p-q)/q, rounded down.  Comparing two sources over a whole vocabulary
needs only the terms that either has: a term that is absent has the same share
everywhere in a source, so absent terms are counted, not listed.

The vocabulary of one language passes through the driver, as it does in any
``CountVectorizer``; nothing else does.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.runtime import materialize, new_output_dir

MIN_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
_NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: Column) -> Column:
    """The terms of a text in order: runs of ASCII letters and all other characters beyond ASCII; only A-Z is lower-cased."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _NO_TERM), "")


def _language_counts(words: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(source, term_id, count) and the vocabulary (term_id, term) of one language's documents."""
    spark = words.sparkSession
    # a space is never a term: three rows of it keep the vocabulary from being empty, which is an error
    padding = spark.range(MIN_DOCUMENTS).select(F.array(F.lit(" ")).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="vector", minDF=MIN_DOCUMENTS, vocabSize=2**31 - 1).fit(words.select("words").union(padding))
    path = new_output_dir(spark, name)
    model.save(path)
    vocabulary = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("term_id", "term")).where(F.col("term") != " ")
    vectors = model.transform(words).select("source", F.unwrap_udt("vector").alias("v"))
    counts = (
        vectors.select("source", F.inline(F.arrays_zip("v.indices", "v.values")).alias("term_id", "count"))
        .groupBy("source", "term_id")
        .agg(F.sum(F.col("count").cast("long")).alias("count"))
    )
    return counts, vocabulary


def term_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tables of groups (lang, source), counts (lang, source, term_id, count) and vocabulary (lang, term_id, term)."""
    spark = docs.sparkSession
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "lang", "source"))
    plain = docs.select(text.alias("text"), lang.alias("lang"), source.alias("source"))
    groups = materialize(plain.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents")), "divergence_groups").select("lang", "source")
    languages = sorted(row["lang"] for row in groups.select("lang").distinct().collect())
    # a folder per language, named by number: a name may be empty or hold any character
    path = new_output_dir(spark, "divergence_words")
    number = F.array_position(F.lit(languages), F.col("lang")) if languages else F.lit(0)
    plain.select("source", terms(F.col("text")).alias("words"), number.alias("language")).write.partitionBy("language").parquet(path)
    counts_path, vocabulary_path = new_output_dir(spark, "divergence_counts"), new_output_dir(spark, "divergence_terms")
    for i, language in enumerate(languages, 1):
        words = spark.read.schema("source string, words array<string>").parquet(f"{path}/language={i}")
        counts, vocabulary = _language_counts(words, "divergence_model")
        for table, to in ((counts, counts_path), (vocabulary, vocabulary_path)):
            table.withColumn("lang", F.lit(language)).write.mode("append").parquet(to)
    if not languages:
        empty = spark.createDataFrame([], "lang string, source string, term_id int, count long, term string")
        return groups, empty.drop("term"), empty.select("lang", "term_id", "term")
    read = spark.read.schema
    return (
        groups,
        read("lang string, source string, term_id int, count long").parquet(counts_path),
        read("lang string, term_id int, term string").parquet(vocabulary_path),
    )


def _share(count: Column, total: Column, size: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + size)), in decimals so that no product overflows; null without a vocabulary."""
    over = F.nullif(total + size, F.lit(0)).cast("decimal(19,0)")
    return 1 + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(BILLION).cast("decimal(10,0)"), over)


def _difference(p: str | Column, q: str | Column) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """(lang, source, item, value): each source against each other one of its language, over the whole vocabulary.

    Starts from all terms absent in both.  Terms of one of the two are added by
    how often they occur, so equal counts are taken together; terms of both are
    then put right one by one.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    none = F.col("size") * _difference("absent", "item_absent")
    base = pairs.select("lang", "source", "item", F.coalesce(none, F.lit(0)).alias("value"))
    tallies = entries.groupBy("lang", "source", "share").agg(F.count(F.lit(1)).alias("terms"))
    own = pairs.join(tallies, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("terms") * (_difference("share", "item_absent") - _difference("absent", "item_absent"))).alias("value")
    )
    others = pairs.join(tallies.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        "lang", "source", "item", (F.col("terms") * (_difference("absent", "share") - _difference("absent", "item_absent"))).alias("value")
    )
    left = entries.select("lang", "term_id", "source", "share", "absent")
    right = entries.select("lang", "term_id", F.col("source").alias("item"), F.col("share").alias("item_share"), F.col("absent").alias("item_absent"))
    shared = left.join(right, ["lang", "term_id"]).where(F.col("source") != F.col("item")).select(
        "lang", "source", "item",
        (_difference("share", "item_share") - _difference("share", "item_absent") - _difference("absent", "item_share") + _difference("absent", "item_absent")).alias("value"),
    )
    return base.union(own).union(others).union(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) group of ``docs``.

    Part ``pair`` ranks all other sources of the language by how much the group
    differs from them.  Part ``term`` ranks the terms that the group has more
    often than its language, up to ``TOP_TERMS``.  Null text, lang and source
    count as empty; repeated rows count each time; an empty table gives no rows.
    A group without terms is compared like any other, and a language without a
    vocabulary has differences of 0.
    """
    groups, counts, vocabulary = term_counts(docs)
    counts = counts.join(vocabulary.select("lang", "term_id"), ["lang", "term_id"], "left_semi")
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    nothing = F.lit(0).cast("long")
    groups = groups.join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["size", "total"])
    groups = materialize(groups.withColumn("absent", _share(nothing, F.col("total"), F.col("size"))), "divergence_totals")
    entries = materialize(
        counts.join(groups, ["lang", "source"]).select("lang", "source", "term_id", "count", "absent", _share(F.col("count"), F.col("total"), F.col("size")).alias("share")),
        "divergence_shares",
    )
    whole = groups.groupBy("lang").agg(F.first("size").alias("size"), F.sum("total").alias("total"))
    usual = entries.groupBy("lang", "term_id").agg(F.sum("count").alias("count")).join(whole, "lang")
    usual = usual.select("lang", "term_id", _share(F.col("count"), F.col("total"), F.col("size")).alias("usual"))
    frequent = entries.join(usual, ["lang", "term_id"]).where(F.col("share") > F.col("usual")).join(vocabulary, ["lang", "term_id"])
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = F.row_number().over(order)
    pairs = _pair_values(groups, entries).select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))
    words = frequent.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("share", "usual").alias("value"))
    return pairs.union(words.withColumn("rank", ranked).where(F.col("rank") <= TOP_TERMS))
