"""Streaming and incremental jobs end with the batch result, across restarts and re-runs."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest

from sessionlens.operators import activity, keywords, quality
from sessionlens.operators.sessions import aggregate_sessions
from sessionlens.plans import incremental
from sessionlens.sources import tables
from sessionlens.streaming import actions as streams
from tests.conftest import tables_folder


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def source_files(spark, data_root):
    """The sf0.001 action table cut into eight files, shuffled so copies land apart."""
    src = os.path.join(data_root, "sf0.001", "visit_actions.parquet")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    spark.read.parquet(src).repartition(8).write.mode("overwrite").parquet(os.path.join(staged, "parts"))
    parts = sorted(f for f in os.listdir(os.path.join(staged, "parts")) if f.endswith(".parquet"))
    return src, [os.path.join(staged, "parts", f) for f in parts]


def feed(files, upto, folder):
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def run_in_two_parts(start, files):
    """Feed half of the files, run, then the rest and run again (a restart)."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    feed(files, len(files) // 2, folder)
    start(folder, out)
    feed(files, len(files), folder)
    start(folder, out)
    start(folder, out)  # nothing new: a no-op
    return out


def test_stream_counts_match_batch(spark, source_files):
    src, files = source_files
    batch = tables.read_actions(spark, src)
    out = run_in_two_parts(lambda f, o: streams.stream_daily_active_users(spark, f, o, max_files_per_trigger=3), files)
    assert rows(streams.daily_active_users_result(spark, out)) == rows(activity.daily_active_users(batch).select("date", "users", "sessions", "actions"))
    out = run_in_two_parts(lambda f, o: streams.stream_keyword_counts(spark, f, o, max_files_per_trigger=3), files)
    assert rows(streams.keyword_counts_result(spark, out)) == rows(keywords.keyword_search_counts(batch))
    out = run_in_two_parts(lambda f, o: streams.stream_hourly_action_counts(spark, f, o, max_files_per_trigger=3), files)
    assert rows(streams.hourly_action_counts_result(spark, out)) == rows(activity.hourly_action_counts(batch).select("hour", "kind", "actions", "sessions"))


def test_stream_profiles_and_dedupe_match_batch(spark, source_files):
    src, files = source_files
    batch = tables.read_actions(spark, src)
    out = run_in_two_parts(lambda f, o: streams.stream_session_profiles(spark, f, o, max_files_per_trigger=2), files)
    assert rows(streams.session_profiles_result(spark, out)) == rows(aggregate_sessions(batch))
    out = run_in_two_parts(lambda f, o: streams.stream_dedupe_actions(spark, f, o, max_files_per_trigger=2), files)
    assert rows(streams.deduped_actions(spark, out)) == rows(quality.dedupe_actions(batch))


def test_incremental_profiles(spark, data_root):
    actions = tables.read_actions(spark, os.path.join(tables_folder(data_root, "odd"), "visit_actions.parquet"))
    dates = sorted(r["date"] for r in actions.select("date").distinct().collect())
    store = tempfile.mkdtemp(prefix="profiles-")
    early = dates[: len(dates) // 2]
    incremental.update_partials(actions, early, store)
    assert rows(incremental.session_profiles(spark, store)) == rows(aggregate_sessions(actions.where(actions.date.isin(early))))
    incremental.update_partials(actions, dates[len(dates) // 2 :][::-1], store)
    incremental.update_partials(actions, early[:3], store)  # a re-run changes nothing
    assert rows(incremental.session_profiles(spark, store)) == rows(aggregate_sessions(actions))


def test_watermark_closes_hours_and_drops_late_rows(spark):
    from sessionlens import schemas

    def rows(*times):
        return [("2026-05-04", 1, "s", 1, f"2026-05-04 {t}", None, None, None, None, None, None, None, None) for t in times]

    # made-up arrivals: the second file brings rows for an hour that has already closed
    staged = tempfile.mkdtemp(prefix="wm-staged-")
    first = os.path.join(staged, "first")
    second = os.path.join(staged, "second")
    spark.createDataFrame(rows("10:05:00", "10:10:00", "11:05:00", "13:10:00"), schemas.ACTIONS).coalesce(1).write.parquet(first)
    spark.createDataFrame(rows("9:30:00", "10:20:00", "15:20:00"), schemas.ACTIONS).coalesce(1).write.parquet(second)
    folder = tempfile.mkdtemp(prefix="wm-in-")
    out = tempfile.mkdtemp(prefix="wm-out-")
    for i, part in enumerate((first, second)):
        f = next(x for x in os.listdir(part) if x.endswith(".parquet"))
        shutil.copy(os.path.join(part, f), os.path.join(folder, f"part-{i}.parquet"))
        streams.stream_windowed_counts_with_watermark(spark, folder, out, delay="2 hours", max_files_per_trigger=1)
    got = {r["hour_start"].hour: r["actions"] for r in streams.windowed_counts_result(spark, out).collect()}
    assert got.get(10) == 2  # closed before the late 10:20 row arrived, which is dropped
    assert 9 not in got  # a row older than the watermark opens no hour


def test_stream_task_matches_match_batch(spark, source_files):
    from sessionlens.plans import analysis
    from sessionlens.plans.tasks import load_criteria

    src, files = source_files
    d = os.path.dirname(src)
    users = tables.read_users(spark, os.path.join(d, "user_profiles.parquet"))
    for task_id in (7, 12, 22):
        crit = load_criteria(tables.read_tasks(spark, os.path.join(d, "tasks.parquet")), task_id)
        out = run_in_two_parts(
            lambda f, o: streams.stream_task_matches(spark, f, users, crit, o, max_files_per_trigger=3), files
        )
        expected = analysis.session_analysis(tables.read_actions(spark, src), users, crit)
        assert rows(streams.task_matches_result(spark, out)) == rows(expected)
        assert streams.task_match_changes(spark, out).select("batch_id").distinct().count() >= 2
