"""Hand-built rows that pin the session-analysis rules, including odd rows.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.operators.criteria import Criteria, filter_date_range, filter_sessions
from sessionlens.operators.sessions import aggregate_sessions, enrich_sessions
from sessionlens.plans import analysis
from sessionlens.plans.tasks import TaskNotFound, criteria_from_json, load_criteria

START, END = "2024-03-01", "2024-03-02"

# (session_id, user_id, action_time, search_keyword, click_category_id)
EDGE_ACTIONS = [
    ("s1", 1, "2024-03-01 9:05:00", "hotpot", None),
    ("s1", 1, "2024-03-01 10:00:00", "pot", None),
    ("s1", 1, "2024-03-01 9:00:00", None, 12),
    ("s1", 1, "2024-03-01 9:30:00", None, 1),
    ("s1", 1, "2024-03-01 9:30:00", None, 1),
    ("s2", 2, "2024-03-02 23:59:50", "火锅", None),
    ("s2", 2, "2024-03-03 0:00:10", None, 7),
    ("s3", 3, "2024-03-01 12:00:00", "", None),
    ("s4", 9, "2024-03-01 8:00:00", None, 5),
    ("s5", 4, "2024-03-02 7:00:00", None, 0),
    ("s5", 4, "2024-03-02 07:00:30", "cake,tea", None),
]
EDGE_USERS = [
    (1, 10, "professional1", "city1", "male"),
    (2, 50, "professional2", "city2", "female"),
    (3, 51, "professional1", None, "male"),
    (4, 9, "professional2,professional3", "city1", "male"),
]


@pytest.fixture(scope="module")
def actions(spark):
    rows = [
        (t[:10], u, s, None, t, kw, cat, None, None, None, None, None, None)
        for s, u, t, kw, cat in EDGE_ACTIONS
    ]
    return spark.createDataFrame(rows, schemas.ACTIONS)


@pytest.fixture(scope="module")
def users(spark):
    rows = [(u, f"user{u}", f"name{u}", age, prof, city, sex) for u, age, prof, city, sex in EDGE_USERS]
    return spark.createDataFrame(rows, schemas.USERS)


def test_profiles(actions, users):
    in_range = filter_date_range(actions, START, END)
    got = {r["session_id"]: r for r in enrich_sessions(aggregate_sessions(in_range), users).collect()}
    assert sorted(got) == ["s1", "s2", "s3", "s5"]
    s1 = got["s1"]
    assert s1["search_keywords"] == ["hotpot", "pot"]
    assert s1["click_category_ids"] == [1, 12]
    assert (s1["visit_length"], s1["step_length"]) == (3600, 5)
    assert s1["start_time"] == dt.datetime(2024, 3, 1, 9, 0, 0)
    assert (got["s2"]["search_keywords"], got["s2"]["click_category_ids"], got["s2"]["step_length"]) == (["火锅"], [], 1)
    assert (got["s3"]["search_keywords"], got["s3"]["click_category_ids"], got["s3"]["visit_length"]) == ([], [], 0)
    assert (got["s5"]["search_keywords"], got["s5"]["click_category_ids"], got["s5"]["visit_length"]) == (["cake,tea"], [0], 30)


CASES = [
    ("{}", ["s1", "s2", "s3", "s5"]),
    ('{"startAge":["10"],"endAge":["50"]}', ["s1", "s2"]),
    ('{"startAge":["50"]}', ["s1", "s2", "s3", "s5"]),
    ('{"startAge":["50"],"endAge":["10"]}', []),
    ('{"professionals":["professional2"]}', ["s2", "s5"]),
    ('{"cities":["city1,city2"]}', ["s1", "s2", "s5"]),
    ('{"cities":["city2","city1"]}', ["s2"]),
    ('{"cities":["null"]}', []),
    ('{"sex":["male,female"]}', []),
    ('{"sex":[""],"cities":[]}', ["s1", "s2", "s3", "s5"]),
    ('{"keywords":["pot,火锅"]}', ["s1", "s2"]),
    ('{"keywords":["hot"]}', []),
    ('{"keywords":["tea"]}', ["s5"]),
    ('{"keywords":[","]}', []),
    ('{"categoryIds":["1"]}', ["s1"]),
    ('{"categoryIds":["0"]}', ["s5"]),
    ('{"categoryIds":["01"]}', []),
    ('{"categoryIds":["7"]}', []),
    ('{"startAge":["10"],"endAge":["50"],"sex":["male"]}', ["s1"]),
]


@pytest.mark.parametrize("params,expected", CASES)
def test_filters(spark, actions, users, params, expected):
    crit = criteria_from_json(spark, params)
    enriched = enrich_sessions(aggregate_sessions(filter_date_range(actions, START, END)), users)
    got = sorted(r["session_id"] for r in filter_sessions(enriched, crit).collect())
    assert got == expected


def test_all_tasks_agree_with_single_task(spark, actions, users):
    rows = []
    for i, (params, _) in enumerate(CASES):
        body = params[1:-1]
        sep = "," if body else ""
        rows.append((i, None, None, None, None, None, None, f'{{"startDate":["{START}"],"endDate":["{END}"]{sep}{body}}}'))
    tasks = spark.createDataFrame(rows, schemas.TASKS)
    all_rows = analysis.session_analysis_all_tasks(actions, users, tasks).collect()
    for i, (_, expected) in enumerate(CASES):
        got = sorted(r["session_id"] for r in all_rows if r["task_id"] == i)
        assert got == expected, CASES[i][0]
    counts = {r["task_id"]: (r["sessions_before"], r["sessions_after"]) for r in analysis.session_counts_by_task(actions, users, tasks).collect()}
    assert counts == {i: (4, len(e)) for i, (_, e) in enumerate(CASES)}


def test_two_owners_and_duplicate_profiles(spark, users):
    rows = [
        ("2024-03-01", 2, "x", None, "2024-03-01 1:00:00", None, None, None, None, None, None, None, None),
        ("2024-03-01", 1, "x", None, "2024-03-01 2:00:00", None, None, None, None, None, None, None, None),
    ]
    acts = spark.createDataFrame(rows, schemas.ACTIONS)
    doubled = users.unionByName(users.where("user_id = 1"))
    got = enrich_sessions(aggregate_sessions(acts), doubled).collect()
    assert [r["user_id"] for r in got] == [1, 1]


def test_null_and_malformed_times_count_as_steps(spark):
    rows = [
        ("2024-03-01", 1, "y", None, t, None, None, None, None, None, None, None, None)
        for t in (None, "", "n/a", "2024-03-01T09:00:00", "2024-03-01 9:00", "0000-00-00 00:00:00", "2024-02-30 1:00:00")
    ]
    acts = spark.createDataFrame(rows, schemas.ACTIONS)
    (r,) = aggregate_sessions(acts).collect()
    assert (r["step_length"], r["start_time"], r["visit_length"]) == (7, None, None)


def test_empty_input(spark):
    acts = spark.createDataFrame([], schemas.ACTIONS)
    assert aggregate_sessions(acts).count() == 0


def _tasks(spark, *params):
    return spark.createDataFrame(
        [(i + 1, None, None, None, None, None, None, p) for i, p in enumerate(params)], schemas.TASKS
    )


def test_task_errors(spark):
    tasks = _tasks(
        spark,
        '{"endDate":["2024-03-02"]}',
        '{"startDate":["2024-03-01"],"endDate":["2024/03/02"]}',
        '{"startDate":["2024-03-01"],"endDate":["2024-03-02"],"startAge":["ten"],"endAge":["40"]}',
        '{"startDate":["2024-03-01"],"endDate":["2024-03-02"],"sex":"male"}',
        '{"startDate":["2024-03-01"]',
        '{"startDate":["2024-03-01"],"endDate":["2024-03-02"],"startAge":["ten"]}',
    )
    with pytest.raises(TaskNotFound):
        load_criteria(tasks, 99)
    for task_id in (1, 2, 3, 4, 5):
        with pytest.raises(ValueError):
            load_criteria(tasks, task_id)
    crit = load_criteria(tasks, 6)  # one age bound alone switches the age filter off
    assert crit.predicates() == {}


def test_date_range_is_required(actions):
    with pytest.raises(ValueError):
        filter_date_range(actions, None, END)
    with pytest.raises(ValueError):
        filter_date_range(actions, "2024-03-01", "2024-02-30")
    assert filter_date_range(actions, END, START).count() == 0


def test_invalid_parameter_object(spark):
    with pytest.raises(ValueError):
        criteria_from_json(spark, '{"sex":"male"}')
    with pytest.raises(ValueError):
        criteria_from_json(spark, '{"startAge":["x"],"endAge":["3"]}')
    assert criteria_from_json(spark, "{}") == Criteria()


def test_result_ignores_partitioning(spark, actions, users):
    crit = Criteria(start_date=START, end_date=END)
    a = sorted(analysis.session_analysis(actions, users, crit).collect())
    b = sorted(analysis.session_analysis(actions.repartition(7), users.repartition(3), crit).collect())
    assert a == b
    total = filter_date_range(actions, START, END).count()
    steps = aggregate_sessions(filter_date_range(actions, START, END)).agg(F.sum("step_length")).first()[0]
    assert steps == total
