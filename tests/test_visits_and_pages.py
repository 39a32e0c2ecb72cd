"""Ordered and graph reports against plain versions, on small rows made for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np

from sessionlens import schemas
from sessionlens.operators import keywords, page_graph, sequence, visits

START = dt.datetime(2026, 5, 4)


def actions(spark, rows):
    """Action rows from dictionaries; ``t`` gives the time as seconds after ``START``."""
    full = []
    for r in rows:
        at = None if r.get("t") is None else str(START + dt.timedelta(seconds=r["t"]))
        full.append(tuple({"date": "2026-05-04", "action_time": at, **r}.get(c) for c in schemas.ACTION_COLUMNS))
    return spark.createDataFrame(full, schemas.ACTIONS)


def test_running_values_cross_partitions_within_a_hot_key(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaab"), t, rng.choice([None, None, 1, 2, 3])) for t in rng.sample(range(5000), 600)]
    parted = sequence.in_order(spark.createDataFrame(rows, "k string, t int, v int"), "k", ["t"], partitions=7)
    assert parted.where("k = 'a'").select("_part").distinct().count() > 3
    sums = {(r["k"], r["t"]): r["s"] for r in sequence.running_sum(parted, "k", ["t"], "v", "s").collect()}
    latest = {(r["k"], r["t"]): r["x"] for r in sequence.carry_forward(parted, "k", ["t"], "v", "x").collect()}
    for key in "ab":
        total, last = 0, None
        for _, t, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            total, last = total + (v or 0), v if v is not None else last
            assert (sums[key, t] or 0, latest[key, t]) == (total, last)


def test_a_bot_session_is_credited_like_any_other(spark):
    rows = [{"session_id": "bot", "t": 10 * i, "search_keyword": f"w{i}"} if i % 5 == 0 else {"session_id": "bot", "t": 10 * i, "pay_product_ids": "1"} for i in range(500)]
    rows += [{"session_id": "s", "t": 5, "pay_product_ids": "1"}, {"session_id": "s", "t": 5, "search_keyword": "b"}, {"session_id": "s", "t": 5, "search_keyword": "a"}]
    rows += [{"session_id": "early", "t": 1, "pay_product_ids": "1"}, {"session_id": "early", "t": 2, "search_keyword": "late"}, {"session_id": None, "t": 9, "pay_product_ids": "1"}]
    got = {r["keyword"]: (r["payments"], r["sessions"]) for r in visits.keyword_payment_attribution(actions(spark, rows)).collect()}
    assert got == {**{f"w{i}": (4, 1) for i in range(0, 500, 5)}, "a": (1, 1), None: (1, 1)}


def test_longer_gaps_never_add_visits(spark):
    rng = random.Random(2)
    rows = [{"user_id": u, "session_id": rng.choice(["x", "y", None]), "t": rng.randrange(40_000)} for u in (1, 2) for _ in range(200)]
    log = actions(spark, rows)
    counts = [visits.user_visits(log, gap).count() for gap in (0, 60, 600, 50_000)]
    assert counts == sorted(counts, reverse=True) and counts[-1] == 2


def test_page_importance_matches_a_dense_solution(spark):
    rng = random.Random(3)
    rows = [{"session_id": f"s{i % 60}", "t": i, "page_id": min(int(rng.expovariate(0.2)), 29)} for i in range(900)]
    rows += [{"session_id": "end", "t": 1, "page_id": 0}, {"session_id": "end", "t": 2, "page_id": 99}, {"session_id": "alone", "t": 1, "page_id": 98}]
    log = actions(spark, rows)
    steps = Counter()
    for session in {r["session_id"] for r in rows}:
        pages = [p for _, p in sorted((r["t"], r["page_id"]) for r in rows if r["session_id"] == session)]
        steps.update(zip(pages, pages[1:]))
    ids = sorted({r["page_id"] for r in rows})
    moves = np.array([[steps[a, b] for b in ids] for a in ids], float)
    follow = np.array([m / m.sum() if m.sum() else np.full(len(ids), 1 / len(ids)) for m in moves])
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * follow.T, np.full(len(ids), 0.15 / len(ids)))
    got = {r["page_id"]: r["importance"] for r in page_graph.page_importance(log).collect()}
    assert sorted(got) == ids and abs(sum(got.values()) - 1) < 1e-9
    assert np.allclose([got[i] for i in ids], want, rtol=1e-3, atol=0)
    assert page_graph.page_importance(log.limit(0)).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspelt_keywords_match_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé鞋") for _ in range(rng.randint(3, 6))) for _ in range(150)] + ["x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 149]
    rows = [{"search_keyword": rng.choice(["", " "]) + (w.upper() if rng.random() < 0.3 else w)} for w in words for _ in range(rng.randint(1, 4))]
    searches = Counter(r["search_keyword"].strip().lower() for r in rows)
    want = set()
    for a, b in combinations(sorted(w for w in searches if len(w) >= 4), 2):
        if one_apart(a, b):
            keyword, suggestion = (b, a) if searches[a] >= searches[b] else (a, b)
            want.add((keyword, suggestion, searches[keyword], searches[suggestion]))
    got = [tuple(r) for r in keywords.misspelt_keywords(actions(spark, rows)).collect()]
    assert len(want) > 20 and len(got) == len(set(got)) and set(got) == want
