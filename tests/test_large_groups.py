"""Operators stay exact when one group, session or chain is far larger than the rest."""

from __future__ import annotations

import random

from sessionlens.operators.sequence import with_predecessor


def brute_force(rows):
    out = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        prev = None
        for i, (t, v) in enumerate(items, start=1):
            out[(k, t)] = (i, None if prev is None else prev[1], None if prev is None else prev[0])
            prev = (t, v)
    return out


def test_with_predecessor_matches_brute_force(spark):
    rng = random.Random(5)
    # made-up rows: key 0 holds most rows, the others a few each
    rows = [(0, t, f"v{t}") for t in rng.sample(range(100000), 3000)]
    rows += [(k, t, f"w{k}-{t}") for k in range(1, 60) for t in rng.sample(range(1000), rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = with_predecessor(df, "k", ["t"], ["v", "t"], partitions=16).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["position"], r["prev_v"], r["prev_t"]) == want[(r["k"], r["t"])]
    parts_of_hot_key = (
        spark.createDataFrame(rows, "k long, t long, v string")
        .repartitionByRange(16, "k", "t")
        .where("k = 0")
        .rdd.mapPartitions(lambda it: [sum(1 for _ in it)])
        .collect()
    )
    assert sum(1 for n in parts_of_hot_key if n) > 1


def test_keyword_category_pairs_large_and_small_sessions(spark):
    from sessionlens import schemas
    from sessionlens.operators import keywords

    # made-up log: one session with 150 keywords x 80 categories, and small sessions
    rows = [("2026-05-04", 1, "big", 1, "2026-05-04 1:00:00", f"k{i}", None, None, None, None, None, None, None) for i in range(150)]
    rows += [("2026-05-04", 1, "big", 1, "2026-05-04 1:00:00", None, c, None, None, None, None, None, None) for c in range(80)]
    for s in range(30):
        rows += [
            ("2026-05-04", 2, f"s{s}", 1, "2026-05-04 2:00:00", f"k{s % 3}", None, None, None, None, None, None, None),
            ("2026-05-04", 2, f"s{s}", 1, "2026-05-04 2:00:00", None, s % 4, None, None, None, None, None, None),
        ]
    actions = spark.createDataFrame(rows, schemas.ACTIONS)
    got = {(r["keyword"], r["category_id"]): r["sessions"] for r in keywords.keyword_category_pairs(actions).collect()}
    want = {}
    for i in range(150):
        for c in range(80):
            want[(f"k{i}", c)] = 1
    for s in range(30):
        want[(f"k{s % 3}", s % 4)] = want.get((f"k{s % 3}", s % 4), 0) + 1
    assert got == want


def test_dense_index(spark):
    from sessionlens.operators.sequence import dense_index

    values = [10_000_000_000 + 7 * i for i in range(500)] * 2 + [None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r["v"]: r["ix"] for r in dense_index(df, "v", "ix", partitions=7).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(set(x for x in values if x is not None)))}
