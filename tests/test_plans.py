"""The physical plans have the shape a large cluster needs."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from sessionlens import jobs
from sessionlens.operators.criteria import filter_date_range
from sessionlens.plans import analysis, session_table
from sessionlens.plans.tasks import load_criteria
from sessionlens.sources import tables
from tests.small_tables import small_tables


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_analysis_plan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    actions = tables.read_actions(spark, os.path.join(d, "visit_actions.parquet"))
    users = tables.read_users(spark, os.path.join(d, "user_profiles.parquet"))
    crit = load_criteria(tables.read_tasks(spark, os.path.join(d, "tasks.parquet")), 14)
    plan = plan_of(analysis.session_analysis(actions, users, crit))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-05-14), LessThanOrEqual(date,2026-05-19)" in plan
    for unused in ("page_id", "click_product_id", "order_product_ids", "pay_category_ids", "city_id", "username"):
        assert unused not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # user criteria reach the user scan, below the join
    assert "GreaterThanOrEqual(age,22)" in plan and "EqualTo(sex,male)" in plan
    # one shuffle (the session aggregation, after its partial aggregation); users broadcast
    assert plan.count("Exchange hashpartitioning(session_id") == 1
    assert plan.count("Exchange ") == 1 + plan.count("BroadcastExchange ")
    assert plan.count("BroadcastExchange ") == 1


def test_partition_pruning(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "visit_actions.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="by-date-"), "actions")
    spark.read.parquet(src).write.partitionBy("date").parquet(out)
    actions = tables.read_actions(spark, out)
    plan = plan_of(filter_date_range(actions, "2026-05-10", "2026-05-12"))
    assert "PartitionFilters: [isnotnull(date" in plan


def test_sessions_of_one_date_are_not_shuffled_by_task(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    actions = tables.read_actions(spark, os.path.join(d, "visit_actions.parquet"))
    users = tables.read_users(spark, os.path.join(d, "user_profiles.parquet"))
    task_dates = analysis._task_dates(tables.read_tasks(spark, os.path.join(d, "tasks.parquet")), actions)
    partials = analysis._with_dates(analysis._date_partials(actions))
    assert "hashpartitioning(task_id" not in plan_of(analysis._one_date_flags(partials, users, task_dates))
    assert "hashpartitioning(task_id" in plan_of(analysis._many_date_flags(partials, users, task_dates))


@pytest.mark.parametrize("name", ["filter_selectivity", "session_counts_by_task", "session_length_distribution_by_task"])
def test_counts_by_task_make_no_row_for_a_task_and_session(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, small_tables(spark)))
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(r"hashpartitioning\(task_id#\d+L?, session_id", plan)


def test_log_is_deduplicated_once_for_the_session_table(spark, monkeypatch):
    plans, load = [], session_table.load_actions
    monkeypatch.setattr(session_table, "load_actions", lambda raw, out: (plans.append(plan_of(raw)), load(raw, out)))
    assert jobs.clean_session_table(spark, small_tables(spark)).count() > 0
    assert len(plans) == 1 and "Exchange" not in plans[0]
