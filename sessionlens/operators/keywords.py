"""Search keyword reports: exact and approximate counts, variants, co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.operators.sessions import aggregate_sessions


def _searches(actions: DataFrame) -> DataFrame:
    kw = F.col("search_keyword")
    return actions.where(kw.isNotNull() & (kw != "")).withColumnRenamed("search_keyword", "keyword")


def keyword_search_counts(actions: DataFrame) -> DataFrame:
    """Searches, sessions and users per exact keyword."""
    return _searches(actions).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


# Size of the HLL sketches: 2^14 buckets, about 0.8% relative standard error.
# The sketch keeps a compact exact list while a group is small, so rare
# keywords and quiet days are counted exactly, and it never holds more than
# 16 KB per group however many values it sees.
SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_keyword_sessions(actions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct sessions per keyword, from an HLL sketch per keyword."""
    # sketches skip empty text, so ids get a prefix
    searches = _searches(actions).withColumn("session", F.concat(F.lit("s"), "session_id"))
    return searches.groupBy("keyword").agg(distinct_estimate("session", lg_k).alias("sessions_estimate"))


def approx_top_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k most searched keywords.

    Counting is a map-side-combined aggregation whose result is one row per
    distinct keyword, and the top k is a ``TakeOrderedAndProject`` that ships
    only k rows per partition to the final merge, so the counts are exact at
    the cost of an approximate method.
    """
    counts = _searches(actions).groupBy("keyword").agg(F.count(F.lit(1)).alias("searches_estimate"))
    return counts.orderBy(F.col("searches_estimate").desc(), F.col("keyword")).limit(k)


def normal_form(keyword: Column) -> Column:
    """A keyword in lower case, without surrounding white space."""
    return F.lower(F.regexp_replace(keyword, r"(?U)^\s+|\s+$", ""))


def keyword_variant_groups(actions: DataFrame) -> DataFrame:
    """Keywords that differ only by letter case or surrounding white space."""
    counts = _searches(actions).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.withColumn("normal_form", normal_form(F.col("keyword")))
        .groupBy("normal_form")
        .agg(F.sort_array(F.collect_list("keyword")).alias("variants"), F.sum("n").cast("bigint").alias("searches"))
        .where(F.size("variants") >= 2)
    )


def keyword_category_pairs(actions: DataFrame) -> DataFrame:
    """Sessions in which a keyword was searched and a category clicked.

    The distinct keywords and categories of a session meet in a join, which
    Spark splits over tasks when one session has very many.
    """
    profiles = aggregate_sessions(actions)
    keywords = profiles.select("session_id", F.explode("search_keywords").alias("keyword"))
    categories = profiles.select("session_id", F.explode("click_category_ids").alias("category_id"))
    return keywords.join(categories, "session_id").groupBy("keyword", "category_id").agg(F.count(F.lit(1)).alias("sessions"))


def top_sessions_by_steps(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k sessions with the most rows (bots and crawlers show up here)."""
    top = (
        aggregate_sessions(actions)
        .select("session_id", "user_id", "step_length", "visit_length")
        .orderBy(F.col("step_length").desc(), F.col("session_id"))
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("step_length").desc(), F.col("session_id")))
    return top.select(rank.alias("rank"), "session_id", "user_id", "step_length", "visit_length")


def approx_daily_users(actions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per log date, from an HLL sketch per date."""
    return actions.groupBy("date").agg(distinct_estimate("user_id", lg_k).alias("users_estimate"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_visit_length_quantiles(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of session duration (rank error 1/accuracy)."""
    profiles = aggregate_sessions(actions).where(F.col("visit_length").isNotNull())
    q = F.percentile_approx("visit_length", list(QUANTILES), accuracy)
    return profiles.agg(q.alias("v")).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"),
                F.col("v").alias("visit_length"),
            )
        )
    ).select(F.col("quantile").cast("double"), F.col("visit_length").cast("bigint"))


def misspelt_keywords(actions: DataFrame, min_length: int = 4) -> DataFrame:
    """Keywords one inserted, deleted or replaced character away from a more searched one.

    Two such keywords have a form in common once a character is taken out of
    one or both.  These forms are the join key, as hashes, so that only close
    keywords meet; the edit distance of a pair is then checked.
    """
    searches = _searches(actions).groupBy(normal_form(F.col("keyword")).alias("word")).agg(F.count(F.lit(1)).alias("searches"))
    words = searches.withColumn("length", F.char_length("word")).where(F.col("length") >= min_length)
    shorter = F.transform(
        F.sequence(F.lit(1), F.col("length")),
        lambda i: F.xxhash64(F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.col("length"))),
    )
    # the word itself, split in the same way after each character, meets those with one character more
    whole = F.transform(
        F.sequence(F.lit(0), F.col("length")),
        lambda i: F.xxhash64(F.substring(F.col("word"), F.lit(1), i), F.substring(F.col("word"), i + 1, F.col("length"))),
    )
    keys = words.select("word", "searches", F.explode(F.array_distinct(F.concat(shorter, whole))).alias("key"))
    left, right = (keys.select("key", F.col("word").alias(f"{x}"), F.col("searches").alias(f"{x}_searches")) for x in ("a", "b"))
    pairs = left.join(right, "key").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).drop("key").distinct()
    a, b = (F.struct(F.col(x).alias("word"), F.col(f"{x}_searches").alias("searches")) for x in ("a", "b"))
    first = F.col("a_searches") >= F.col("b_searches")
    chosen = pairs.select(F.when(first, b).otherwise(a).alias("keyword"), F.when(first, a).otherwise(b).alias("suggestion"))
    return chosen.select(
        F.col("keyword.word").alias("keyword"), F.col("suggestion.word").alias("suggestion"),
        F.col("keyword.searches").alias("keyword_searches"), F.col("suggestion.searches").alias("suggestion_searches"),
    )
