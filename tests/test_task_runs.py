"""End-to-end task runs report the same counts and previews as the standalone reports."""

from __future__ import annotations

import os
import tempfile

from sessionlens import jobs
from sessionlens.plans import analysis, task_counts
from sessionlens.sources import tables
from tests.small_tables import small_tables


def _tables(spark, root):
    d = os.path.join(root, "sf0.001")
    return (
        tables.read_actions(spark, os.path.join(d, "visit_actions.parquet")),
        tables.read_users(spark, os.path.join(d, "user_profiles.parquet")),
        tables.read_tasks(spark, os.path.join(d, "tasks.parquet")),
        d,
    )


def test_task_report(spark, data_root):
    actions, users, tasks, d = _tables(spark, data_root)
    for task_id in (12, 14, 22):
        out = tempfile.mkdtemp(prefix="task-run-")
        report = analysis.run_task_report(actions, users, tasks, task_id, out)
        counts = jobs.session_counts(spark, d, task_id).first()
        assert (report.sessions_before, report.sessions_after) == (counts["sessions_before"], counts["sessions_after"])
        assert sorted(report.preview.collect()) == sorted(jobs.preview_sessions(spark, d, task_id).collect())
        assert spark.read.parquet(report.selected_path).count() == report.sessions_after


def test_all_tasks_run_reports_rejections(spark, data_root):
    actions, users, tasks, _ = _tables(spark, data_root)
    out = tempfile.mkdtemp(prefix="all-tasks-")
    path = analysis.run_all_tasks(actions, users, tasks, out)
    rejected = {(r["task_id"], r["reason"]) for r in spark.read.parquet(os.path.join(out, "rejected")).collect()}
    assert (1, "missing_date") in rejected and (16, "invalid_params") in rejected and (21, "repeated_id") in rejected
    written = {r["task_id"] for r in spark.read.parquet(path).select("task_id").distinct().collect()}
    assert not written & {t for t, _ in rejected}


def test_salted_date_join_matches_broadcast(spark, data_root):
    actions, _, tasks, _ = _tables(spark, data_root)
    partials = analysis._date_partials(actions).select("date", "session_id", "steps")
    task_dates = analysis._task_dates(tasks, actions).select("task_id", "date")
    broadcast = sorted(analysis.join_on_date(partials, task_dates).collect())
    salted = sorted(analysis.join_on_date(partials, task_dates, max_broadcast_rows=0).select(*broadcast[0].__fields__).collect())
    assert broadcast == salted and len(broadcast) > 0


def test_counts_do_not_depend_on_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(task_counts, "BLOCK_ROWS", 40)
    monkeypatch.setattr(task_counts, "BLOCK_TASKS", 5)
    d = small_tables(spark)
    counts = {r["task_id"]: r[1:] for r in jobs.session_counts_by_task(spark, d).collect()}
    assert len(counts) == 14 and any(after for _, after in counts.values())
    for task_id in range(0, 14, 3):
        assert counts[task_id] == tuple(jobs.session_counts(spark, d, task_id).first())


def test_export_round_trip(spark, data_root):
    from pyspark.sql import functions as F

    from sessionlens.operators import export
    from sessionlens.operators.sessions import aggregate_sessions, enrich_sessions

    actions, users, _, _ = _tables(spark, data_root)
    enriched = enrich_sessions(aggregate_sessions(actions), users)
    clean = enriched.where(
        ~F.exists("search_keywords", lambda k: k.rlike("[|=,]") | (k == "null"))
        & F.col("visit_length").isNotNull()
        & F.col("age").isNotNull()
        & ~F.coalesce(F.col("professional"), F.lit("null")).rlike("[|=]|^null$")
        & ~F.coalesce(F.col("city"), F.lit("null")).rlike("[|=]|^null$")
        & ~F.coalesce(F.col("sex"), F.lit("null")).rlike("[|=]|^null$")
        & F.col("professional").isNotNull() & F.col("city").isNotNull() & F.col("sex").isNotNull()
    )
    out = tempfile.mkdtemp(prefix="export-")
    export.write_session_lines(export.render_sessions(clean), out)
    back = export.unpack_sessions(spark.read.text(out).withColumnRenamed("value", "line"))
    expected = clean.drop("user_id")
    assert clean.count() > 0
    assert sorted(back.collect()) == sorted(expected.select(*back.columns).collect())
