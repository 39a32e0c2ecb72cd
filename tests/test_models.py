"""Learned models recover structure planted in small made-up logs, and score held-out data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.operators import models
from sessionlens.sources import tables


def _row(session, user, minute, kw=None, cat=None, pay=None):
    t = f"2026-05-04 {minute // 60}:{minute % 60:02d}:00"
    return ("2026-05-04", user, session, 1, t, kw, cat, None, None, None, pay, None, None)


def test_clusters_separate_bots_from_shoppers(spark):
    # made-up log: 40 short shopping sessions and 8 long search-only crawler sessions
    rows = []
    for s in range(40):
        rows += [_row(f"shop{s}", s, 10, cat=3), _row(f"shop{s}", s, 11, kw="mug"), _row(f"shop{s}", s, 12, pay="3")]
    for b in range(8):
        rows += [_row(f"bot{b}", 900 + b, m, kw=f"w{m}") for m in range(0, 600, 5)]
    actions = spark.createDataFrame(rows, schemas.ACTIONS)
    out = models.session_behaviour_clusters(actions, k=2).collect()
    bots = {r["cluster"] for r in out if r["session_id"].startswith("bot")}
    shops = {r["cluster"] for r in out if r["session_id"].startswith("shop")}
    assert len(bots) == 1 and len(shops) == 1 and bots != shops


def test_purchase_model_beats_chance_on_held_out_sessions(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    actions = tables.read_actions(spark, os.path.join(d, "visit_actions.parquet"))
    users = tables.read_users(spark, os.path.join(d, "user_profiles.parquet"))
    scored = models.predict_session_purchase(actions, users)
    assert scored.count() == actions.where(F.col("session_id").isNotNull()).select("session_id").distinct().count()
    assert models.held_out_auc(scored) > 0.7


def test_payments_change_no_purchase_feature(spark):
    # made-up log: the same session with and without its order and payment
    browsing = [_row("a", 1, 10, kw="mug"), _row("a", 1, 12, cat=3)]
    with_payment = browsing + [_row("a", 1, 50, pay="3"), _row("b", 1, 5, pay="3")]
    before, after = ({r["session_id"]: r for r in models.purchase_features(spark.createDataFrame(x, schemas.ACTIONS)).collect()} for x in (browsing, with_payment))
    assert [before["a"][c] for c in models.PURCHASE_FEATURES] == [after["a"][c] for c in models.PURCHASE_FEATURES]
    assert not before["a"]["paid"] and after["a"]["paid"] and after["b"]["log_steps"] == 0


def test_category_interest_beats_popularity_for_searchers_and_new_users(spark):
    # made-up log: nurses click 1 and 2 and search "mug", clerks click 8 and search "saw"; most users are nurses
    rows, users = [], []
    for u in range(60):
        nurse = u % 3 != 0
        users.append((u, None, None, 30, "nurse" if nurse else "clerk", None, "male" if u < 50 else None))
        if u < 30:
            rows += [_row(f"s{u}", u, 1, kw="mug" if nurse else "saw"), *[_row(f"s{u}", u, 2 + c, cat=c) for c in ((1, 2) if nurse else (8,))]]
    users.append((70, None, None, 30, None, None, None))
    rows.append(_row("new", 70, 3, kw="saw"))
    recs = models.predict_user_category_interest(spark.createDataFrame(rows, schemas.ACTIONS), spark.createDataFrame(users, schemas.USERS), top_n=1)
    best = {r["user_id"]: r["category_id"] for r in recs.collect()}
    assert set(range(50)) | {70} <= set(best)
    # the most popular category would be right for two of three users only
    assert all(best[u] in ((1, 2) if u % 3 else (8,)) for u in range(50)) and best[70] == 8


def test_category_interest_follows_taste_groups(spark):
    # made-up clicks: users 0-19 click categories 1-3, users 20-39 click 7-9
    rows = []
    for u in range(40):
        cats = (1, 2, 3) if u < 20 else (7, 8, 9)
        for i, c in enumerate(cats):
            if (u + i) % 3 != 0:  # each user misses one category of the group
                rows += [_row(f"s{u}", u, 10 + i, cat=c)] * 3
    actions = spark.createDataFrame(rows, schemas.ACTIONS)
    users = spark.createDataFrame([(u, None, None, 30, None, None, None) for u in range(40)], schemas.USERS)
    recs = models.predict_user_category_interest(actions, users, top_n=3).collect()
    for r in recs:
        group = {1, 2, 3} if r["user_id"] < 20 else {7, 8, 9}
        assert r["category_id"] in group
    assert {r["user_id"] for r in recs} == set(range(40))


def test_category_interest_has_no_limit_of_categories(spark):
    # made-up clicks: every user clicks category 5 often and many others once
    n = 200_500
    clicks = spark.range(n).select((F.col("id") % 4).alias("user_id"), F.col("id").alias("click_category_id"))
    often = spark.range(400).select((F.col("id") % 4).alias("user_id"), F.lit(5).cast("long").alias("click_category_id"))
    users = spark.createDataFrame([(u, None, None, 30, None, None, None) for u in range(4)], schemas.USERS)
    given = clicks.union(often)
    actions = given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ACTIONS])
    recs = models.predict_user_category_interest(actions, users, top_n=3).collect()
    assert sorted((r["user_id"], r["rank"]) for r in recs) == [(u, k) for u in range(4) for k in (1, 2, 3)]
    assert {r["category_id"] for r in recs if r["rank"] == 1} == {5}
