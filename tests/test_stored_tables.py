"""Stored tables: only touched partitions change, and a broken-off run can be repeated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionlens import __main__ as program
from sessionlens import jobs, schemas
from sessionlens.functions.json_text import json_object
from sessionlens.plans import task_log
from sessionlens.sources import erasure
from tests.compare import rows_of_spark
from tests.conftest import tables_folder
from tests.test_plans import plan_of


def files(path):
    return {os.path.relpath(os.path.join(d, f), path) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def log_rows(spark, rows):
    """(date, user, session, time) rows of an action log."""
    values = [tuple(dict(zip(("date", "user_id", "session_id", "action_time"), r)).get(c) for c in schemas.ACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(values, schemas.ACTIONS)


def people(spark, ids):
    return spark.createDataFrame([(i, f"u{i}", None, 30, None, None, None) for i in ids], schemas.USERS)


# User 1 shares session "a" with user 2; rows without a user belong to "a", "b" and no session.
LOG = [
    ("2026-05-01", 1, "a", "x"), ("2026-05-02", None, "a", "x"), ("2026-05-02", 2, "a", "x"), ("2026-05-02", 2, "a", "x"),
    ("2026-05-03", 2, "b", "x"), ("2026-05-03", None, "b", "x"), ("2026-05-04", None, None, "x"), ("2026-05-05", 1, None, None),
]


def test_erasing_rewrites_only_touched_partitions(spark, tmp_path):
    store = str(tmp_path / "store")
    erasure.store_tables(log_rows(spark, LOG), people(spark, [1, 1, 2, 3]), store)
    before = files(store)
    erasure.erase_users(spark, store, [])
    assert files(store) == before
    erasure.erase_users(spark, store, [1, 77])
    kept = [r for r in LOG if r[1] != 1 and r[:3] != ("2026-05-02", None, "a")]
    assert rows_of_spark(erasure.read_log(spark, store)) == rows_of_spark(log_rows(spark, kept))
    assert sorted(r["user_id"] for r in erasure.read_users(spark, store).collect()) == [2, 3]
    untouched = {f for f in before if "2026-05-03" in f or "2026-05-04" in f}
    assert untouched and untouched <= files(store)
    after = files(store)
    erasure.erase_users(spark, store, [1, 77])
    assert files(store) == after


def test_erasing_finds_the_rows_of_erased_users_once(spark, tmp_path, monkeypatch):
    store, write, plans = str(tmp_path / "store"), erasure.replace_partitions, []
    monkeypatch.setattr(erasure, "replace_partitions", lambda df, *rest: (plans.append(plan_of(df)), write(df, *rest)))
    erasure.store_tables(log_rows(spark, LOG), people(spark, [1, 2]), store)
    erasure.erase_users(spark, store, [1])
    nameless, own, profiles = plans
    assert "InMemoryTableScan" in nameless
    for plan in (own, profiles):  # each is rewritten where it is read
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()


def test_a_broken_off_erasure_can_be_repeated(spark, tmp_path, monkeypatch):
    store, write, done = str(tmp_path / "store"), erasure.replace_partitions, []

    def once(*arguments):
        if done:
            raise RuntimeError("lost")
        done.append(write(*arguments))

    erasure.store_tables(log_rows(spark, LOG), people(spark, [1, 2]), store)
    monkeypatch.setattr(erasure, "replace_partitions", once)
    with pytest.raises(RuntimeError):
        erasure.erase_users(spark, store, [1])
    monkeypatch.setattr(erasure, "replace_partitions", write)
    erasure.erase_users(spark, store, [1])
    kept = [r for r in LOG if r[1] != 1 and r[:3] != ("2026-05-02", None, "a")]
    assert rows_of_spark(erasure.read_log(spark, store)) == rows_of_spark(log_rows(spark, kept))


def test_text_after_a_json_object_is_rejected(spark):
    texts = ['{"a": ["b"]}', ' {} ', '{"a": 1}] trailing', '{"a": 1}, {"b": 2}', '{"a": 1}, 0] x', '{"a": 1} x', "[]", "{", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", json_object(F.col("t")).isNotNull().alias("ok"))
    assert [r["i"] for r in rows.orderBy("i").collect() if r["ok"]] == [0, 1]


def test_the_task_log_keeps_other_tasks(spark, data_root, tmp_path):
    folder, log = tables_folder(data_root, "sf0.001"), str(tmp_path)
    actions, users, tasks = jobs._actions(spark, folder), jobs._users(spark, folder), jobs._tasks(spark, folder)
    task_log.log_task_runs(actions, users, tasks, log)
    first, before = {r["task_id"]: r for r in task_log.read_task_log(spark, log).collect()}, files(log)
    counts = {r["task_id"]: r["sessions_after"] for r in jobs.session_counts_by_task(spark, folder).collect()}
    assert set(first) == {r["task_id"] for r in tasks.collect()}
    for task, row in first.items():
        assert (row["task_status"], row["selected_sessions"]) == (("finished", counts[task]) if task in counts else ("failed", None))
        assert row["start_time"] <= row["finish_time"]
    again = next(iter(counts))
    task_log.log_task_runs(actions.limit(0), users, tasks.where(F.col("task_id") == again), log)
    rows = {r["task_id"]: r for r in task_log.read_task_log(spark, log).collect()}
    assert rows[again]["selected_sessions"] == 0
    assert {t: r for t, r in rows.items() if t != again} == {t: r for t, r in first.items() if t != again}
    assert len(before & files(log)) == len(before) - 1


def test_the_task_log_has_few_files_for_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_log, "LOG_FOLDERS", 3)
    tasks = spark.createDataFrame([(i, *[None] * 6, "{}") for i in range(40)], schemas.TASKS)
    task_log.log_task_runs(log_rows(spark, LOG), people(spark, [1, 2]), tasks, str(tmp_path))
    assert len(files(tmp_path)) == 3
    task_log.log_task_runs(log_rows(spark, LOG), people(spark, [1, 2]), tasks.where("task_id in (3, 6)"), str(tmp_path))
    assert len(files(tmp_path)) == 3
    assert sorted(r["task_id"] for r in task_log.read_task_log(spark, str(tmp_path)).collect()) == list(range(40))


def test_the_program_prints_the_report_of_a_folder_or_a_catalog(spark, data_root, capsys):
    folder = tables_folder(data_root, "sf0.001")
    rows = jobs.session_report(spark, folder, 12).orderBy("line_number").collect()
    counts = jobs.session_counts(spark, folder, 12).first()
    numbers = [r["line"] for r in rows if "=" not in r["line"]]
    assert numbers == [str(counts["sessions_before"]), str(counts["sessions_after"])]
    assert [r["line_number"] for r in rows] == list(range(1, len(rows) + 1))
    assert program.main(["12", "--folder", folder]) == 0
    printed = capsys.readouterr().out
    assert printed.splitlines() == [r["line"] for r in rows]
    spark.sql("CREATE DATABASE report_test")
    try:
        for name in ("visit_actions", "user_profiles", "tasks"):
            spark.sql(f"CREATE TABLE report_test.{name} USING parquet LOCATION '{folder}/{name}.parquet'")
        assert program.main(["12", "--database", "report_test"]) == 0
        assert capsys.readouterr().out == printed
    finally:
        spark.sql("DROP DATABASE report_test CASCADE")
    assert program.main(["987654", "--folder", folder]) == 1
    assert "no task with id 987654" in capsys.readouterr().err
