"""A session profile table kept current as log dates arrive.

Each run summarises the rows of some log dates into partial profiles per
(log date, session) and writes them with dynamic partition overwrite, keyed by
date: re-running a date replaces its partition, and a run stopped half-way is
simply run again.  The profile table is the merge of all partials, so late
rows logged on a later date and sessions crossing midnight fold into their
session exactly once.  Only the sessions a run touches need re-merging; the
merge is an aggregation over partials (about one row per session-day), never
over raw rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.sessions import merge_partials, session_partials
from sessionlens.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA

PARTIALS_SCHEMA = (
    "session_id string, user_id bigint, keywords array<string>, categories array<bigint>, "
    "first_ts timestamp, last_ts timestamp, steps bigint, date string"
)


def update_partials(actions: DataFrame, dates: list[str], store_dir: str) -> None:
    """Summarise the given log dates into the partials table (idempotent per date)."""
    rows = actions.where(F.col("date").cast("string").isin(list(dates)))
    partials = session_partials(rows.withColumn("date", F.col("date").cast("string")), "date")
    (
        partials.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(os.path.join(store_dir, "partials"))
    )


def read_partials(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(PARTIALS_SCHEMA).parquet(os.path.join(store_dir, "partials"))


def session_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current profile table: all partials merged per session."""
    return merge_partials(read_partials(spark, store_dir).drop("date")).select(*PROFILE_COLUMNS)


def touched_profiles(spark: SparkSession, store_dir: str, dates: list[str]) -> DataFrame:
    """Updated profiles of the sessions that have rows on the given dates (the upserted rows)."""
    partials = read_partials(spark, store_dir)
    touched = partials.where(F.col("date").isin(list(dates))).select("session_id").distinct()
    return merge_partials(partials.join(touched, "session_id", "left_semi").drop("date")).select(*PROFILE_COLUMNS)


def publish_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write the current profile table, keyed by session id, to ``store_dir/profiles`` and return it."""
    path = os.path.join(store_dir, "profiles")
    session_profiles(spark, store_dir).sortWithinPartitions("session_id").write.mode("overwrite").parquet(path)
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)
