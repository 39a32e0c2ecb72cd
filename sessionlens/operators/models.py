"""Learned session and user models, trained and applied with Spark ML.

Features are built with one aggregation per session (or per user and
category); training runs distributed (k-means and logistic regression iterate
over the partitioned features, ALS factorises block-partitioned ratings), and
only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.functions import action_kind, parse_action_time
from sessionlens.operators.keywords import keyword_category_pairs
from sessionlens.operators.sampling import session_draw
from sessionlens.operators.sequence import dense_index
from sessionlens.runtime import materialize

KINDS = ["search", "click", "order", "pay", "view"]


def session_features(actions: DataFrame) -> DataFrame:
    """Per session: steps, duration, keyword and category variety, and the share of each action kind."""
    ts = parse_action_time("action_time")
    kind = action_kind()
    per = (
        actions.where(F.col("session_id").isNotNull())
        .select("session_id", "user_id", "search_keyword", "click_category_id", kind.alias("kind"), ts.alias("ts"))
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("step_length"),
            (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("visit_length"),
            F.approx_count_distinct("search_keyword").alias("keywords"),
            F.approx_count_distinct("click_category_id").alias("categories"),
            *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS],
        )
    )
    return per.select(
        "*",
        *[(F.col(f"n_{k}") / F.col("step_length")).alias(f"{k}_share") for k in KINDS],
        F.log1p("step_length").alias("log_steps"),
        F.log1p(F.coalesce("visit_length", F.lit(0))).alias("log_duration"),
    )


def session_behaviour_clusters(actions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sessions by duration, step count and action mix (k-means on standardised features).

    Bots and crawlers form their own small cluster of long, search-heavy
    sessions.  Returns each session's cluster with the features that placed it.
    """
    feats = session_features(actions)
    inputs = ["log_steps", "log_duration", *[f"{k_}_share" for k_ in KINDS]]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "session_id",
        "user_id",
        F.col("cluster").cast("int").alias("cluster"),
        "step_length",
        "visit_length",
        *[f"{k_}_share" for k_ in KINDS],
    )


BROWSING = ["search", "click", "view"]
PURCHASE_FEATURES = ["log_steps", "log_duration", "n_search", "n_click", "keywords", "categories", "search_share", "click_share", "view_share"]


def purchase_features(actions: DataFrame) -> DataFrame:
    """Features of every session from its searches, clicks and page views alone, and ``paid``: whether it has a payment.

    Orders and payments tell the answer, so they add neither steps nor time.
    A session without any other row has features of 0.
    """
    kinds = actions.where(F.col("session_id").isNotNull()).withColumn("kind", action_kind())
    sessions = kinds.groupBy("session_id").agg(F.min("user_id").alias("user_id"), F.bool_or(F.col("kind") == "pay").alias("paid"))
    browsed = session_features(kinds.where(F.col("kind").isin(BROWSING))).drop("user_id")
    return sessions.join(browsed, "session_id", "left").fillna(0, PURCHASE_FEATURES)


def predict_session_purchase(actions: DataFrame, users: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Score each session's chance of ending in a payment from its searches and clicks.

    Sessions are split by a hash of their id (so the split is repeatable at
    any partitioning); a logistic regression is trained on the training part
    and every session is scored.
    """
    profile = users.groupBy("user_id").agg(F.min("age").alias("age"))
    data = (
        purchase_features(actions)
        .join(profile, "user_id", "left")
        .withColumn("age_known", F.col("age").isNotNull().cast("double"))
        .withColumn("age", F.coalesce(F.col("age").cast("double"), F.lit(0.0)))
        .withColumn("label", F.col("paid").cast("double"))
        .withColumn("split", F.when(session_draw(F.col("session_id"), seed) < test_fraction, "test").otherwise("train"))
    )
    inputs = [*PURCHASE_FEATURES, "age", "age_known"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select("session_id", "user_id", vector_to_array("probability")[1].alias("purchase_probability"), "paid", "split")


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of purchase scores on the held-out sessions."""
    test = scored.where(F.col("split") == "test").select(
        F.col("purchase_probability").alias("rawPrediction"), F.col("paid").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)


# What a search counts for, where a click counts 1, and how many categories a search or a profile points to.
SEARCH_WEIGHT, POINTS_TO = 0.3, 5


def _leading(counts: DataFrame, key: list[str]) -> DataFrame:
    """Per key the categories with the highest ``n``, with their part of the key's total as ``part``."""
    by = Window.partitionBy(*key)
    total = counts.groupBy(*key).agg(F.sum("n").alias("total"))
    top = counts.withColumn("place", F.row_number().over(by.orderBy(F.col("n").desc(), "category_id"))).where(F.col("place") <= POINTS_TO)
    return top.join(total, key).select(*key, "category_id", (F.col("n") / F.col("total")).alias("part"))


def user_category_signals(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Interest of each user in each category as (user_id, category_id, strength).

    Every click counts 1.  A search points to the categories that are most
    often clicked in sessions with its keyword.  The profile speaks for users
    with neither: it points to what users of the same occupation and sex click
    most.
    """
    clicks = (
        actions.where(F.col("user_id").isNotNull() & F.col("click_category_id").isNotNull())
        .groupBy("user_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).cast("double").alias("strength"))
    )
    meaning = _leading(keyword_category_pairs(actions).withColumnRenamed("sessions", "n"), ["keyword"])
    searched = actions.where(F.col("user_id").isNotNull()).groupBy("user_id", F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("n"))
    searches = searched.join(meaning, "keyword").select("user_id", "category_id", (SEARCH_WEIGHT * F.col("n") * F.col("part")).alias("strength"))

    known = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*[F.coalesce(F.min(c), F.lit("")).alias(c) for c in ("professional", "sex")])
    habits = _leading(clicks.join(known, "user_id").groupBy("professional", "sex", "category_id").agg(F.sum("strength").alias("n")), ["professional", "sex"])
    own = clicks.union(searches).groupBy("user_id", "category_id").agg(F.sum("strength").alias("strength"))
    silent = known.join(own.select("user_id"), "user_id", "left_anti")
    profiles = silent.join(habits, ["professional", "sex"]).select("user_id", "category_id", F.col("part").alias("strength"))
    return own.union(profiles)


def predict_user_category_interest(actions: DataFrame, users: DataFrame, top_n: int = 5, rank: int = 8, seed: int = 7) -> DataFrame:
    """Categories each user is likely to click next, learned from clicks, searches and profiles.

    Every user with a signal gets its ``top_n`` among all categories seen in
    the log, ranked by the preference that implicit-feedback ALS predicts;
    categories the user already clicks are included, since repeat clicks are
    part of the interest.  Scoring is exhaustive for any number of categories:
    blocks of user factors meet blocks of category factors, each pair of blocks
    keeps the best of every user, and these are merged per user.
    """
    signals = materialize(user_category_signals(actions, users), "category_signals")
    # ALS needs int ids; number users and categories densely on the executors
    user_ix = dense_index(signals, "user_id", "u")
    cat_ix = dense_index(signals, "category_id", "c")
    ratings = signals.join(user_ix, "user_id").join(cat_ix, "category_id")
    als = ALS(
        userCol="u",
        itemCol="c",
        ratingCol="strength",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.05,
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    best = model.recommendForAllUsers(top_n).select("u", F.posexplode("recommendations").alias("place", "category"))
    recs = best.select("u", (F.col("place") + 1).alias("rank"), "category.c", F.col("category.rating").cast("double").alias("score"))
    return recs.join(user_ix, "u").join(cat_ix, "c").select("user_id", "rank", "category_id", "score")
