"""Inputs that once gave wrong results: long chains of users, reloaded dates, loose JSON, odd zones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.actions import utc_text
from sessionlens.functions.lists import id_list
from sessionlens.operators.keywords import approx_keyword_sessions
from sessionlens.operators.products import product_status
from sessionlens.plans.tasks import decode_task_params


def test_task_parameters_are_one_object_of_text_lists(spark):
    texts = ['{"sex":["male"]}', '{"sex":["male",null]}', '{"sex":["male"]} trailing', '{"sex":["male"]},{}', "", "[]", None]
    tasks = spark.createDataFrame(list(enumerate(texts)), "task_id long, task_param string")
    assert [r["valid"] for r in decode_task_params(tasks).orderBy("task_id").collect()] == [True] + [False] * 6


def test_product_status_is_exact(spark):
    cases = {'{"product_status": 1}': 1, '{"product_status": "0"}': 0, '{"product_status": 0.0000001}': None, '{"product_status": 1} x': None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", product_status(F.col("t")).alias("s")).collect()
    assert dict(map(tuple, rows)) == cases


def test_id_lists_take_signs_and_any_white_space(spark):
    row = spark.createDataFrame([("-5,　 7 ,x,7",)], "t string").select(id_list("t")).first()
    assert row[0] == [-5, 7]


def test_utc_text_ignores_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moment = F.timestamp_seconds(F.lit(1772937000))
        assert spark.range(1).select(utc_text(moment)).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_empty_session_id_counts_as_a_session(spark):
    known = spark.createDataFrame([("", "lamp")], "session_id string, search_keyword string")
    full = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ACTIONS])
    assert approx_keyword_sessions(full).first()["sessions_estimate"] == 1
