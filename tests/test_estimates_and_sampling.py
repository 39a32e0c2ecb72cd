"""Approximate reports stay within their error bounds; sampling is exact and repeatable."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import activity, keywords
from sessionlens.operators.sampling import sample_sessions
from sessionlens.operators.sessions import aggregate_sessions
from sessionlens.sources import tables


@pytest.fixture(scope="module")
def actions(spark, data_root):
    return tables.read_actions(spark, os.path.join(data_root, "sf0.01", "visit_actions.parquet"))


def test_approx_daily_users(actions):
    exact = {r["date"]: r["users"] for r in activity.daily_active_users(actions).collect()}
    est = {r["date"]: r["users_estimate"] for r in keywords.approx_daily_users(actions).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_approx_keyword_sessions(actions):
    exact = {r["keyword"]: r["sessions"] for r in keywords.keyword_search_counts(actions).collect()}
    est = {r["keyword"]: r["sessions_estimate"] for r in keywords.approx_keyword_sessions(actions).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_top_keywords(actions):
    exact = {r["keyword"]: r["searches"] for r in keywords.keyword_search_counts(actions).collect()}
    top = {r["keyword"]: r["searches_estimate"] for r in keywords.approx_top_keywords(actions).collect()}
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c20 = counts[min(20, len(counts)) - 1]
    assert len(top) == min(20, len(exact))
    for k, v in top.items():
        assert abs(v - exact[k]) <= 0.001 * total
        assert exact[k] >= c20 - 0.002 * total
    for k, n in exact.items():
        if n > c20 + 0.002 * total:
            assert k in top


def test_approx_visit_length_quantiles(actions):
    values = sorted(
        r["visit_length"] for r in aggregate_sessions(actions).where(F.col("visit_length").isNotNull()).collect()
    )
    n = len(values)
    got = {r["quantile"]: r["visit_length"] for r in keywords.approx_visit_length_quantiles(actions).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= (q + 0.01) * n
        assert at_or_below >= (q - 0.01) * n


def test_sample_sessions(actions):
    profiles = {r["session_id"]: r for r in aggregate_sessions(actions).collect()}
    f = 0.2
    a = sample_sessions(actions, f, seed=11).collect()
    b = sample_sessions(actions.repartition(7), f, seed=11).collect()
    assert sorted(a) == sorted(b)
    n = len(profiles)
    assert abs(len(a) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    for r in a:
        assert r == profiles[r["session_id"]]
    other = {r["session_id"] for r in sample_sessions(actions, f, seed=12).collect()}
    assert other != {r["session_id"] for r in a}
    assert len(sample_sessions(actions, 1.0, seed=3).collect()) == n
