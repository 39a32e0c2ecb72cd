"""Erasing users from the stored action log and the stored profiles."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens import schemas
from sessionlens.sources.stored import replace_partitions

# Profiles are spread over this many partitions by user.
PROFILE_PARTS = 64
_STORED_USERS = T.StructType([*schemas.USERS.fields, T.StructField("part", T.StringType())])


def _part():
    return F.pmod(F.xxhash64("user_id"), F.lit(PROFILE_PARTS)).cast("string")


def store_tables(actions: DataFrame, users: DataFrame, table_dir: str) -> None:
    """Write the action log partitioned by date and the profiles partitioned by user, every row as it is."""
    actions.select(*schemas.ACTION_COLUMNS).write.partitionBy("date").parquet(os.path.join(table_dir, "log"))
    users.select(*schemas.USER_TABLE_COLUMNS, _part().alias("part")).write.partitionBy("part").parquet(os.path.join(table_dir, "users"))


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ACTIONS).parquet(os.path.join(table_dir, "log")).select(*schemas.ACTION_COLUMNS)


def read_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(_STORED_USERS).parquet(os.path.join(table_dir, "users")).select(*schemas.USER_TABLE_COLUMNS)


def _values(rows: DataFrame, column: str) -> list[str]:
    return [row[0] for row in rows.select(column).distinct().collect()]


def erase_users(spark: SparkSession, table_dir: str, user_ids: Iterable[int]) -> None:
    """Remove the users' action rows and profile rows, rewriting only the partitions that hold any.

    An action row without a user goes too if its session has a row of an erased
    user; rows of other users stay.  Rows without a user are removed first,
    while the rows that tell of their session are all there: a run that breaks
    off can be repeated with the same ids and ends the same.
    """
    # the ids come from the caller, so they fit each task and the log needs no shuffle to meet them
    erased = F.broadcast(spark.createDataFrame([(int(i),) for i in set(user_ids)], "user_id long"))
    path = os.path.join(table_dir, "log")

    log = read_log(spark, table_dir)
    own = log.join(erased, "user_id", "left_semi").select("date", "session_id").distinct().persist()  # in the cache only, as nothing of these users may stay
    try:
        own_dates = _values(own, "date")
        sessions = own.where(F.col("session_id").isNotNull()).select("session_id").distinct()
        nameless = log.where(F.col("user_id").isNull())
        dates = _values(nameless.join(sessions, "session_id", "left_semi"), "date") if own_dates else []
        if dates:
            touched = F.col("date").isin(dates)
            kept = log.where(touched & F.col("user_id").isNotNull()).unionByName(nameless.where(touched).join(sessions, "session_id", "left_anti"))
            replace_partitions(kept, path, "date", dates)
    finally:
        own.unpersist()

    if own_dates:
        log = read_log(spark, table_dir)
        replace_partitions(log.where(F.col("date").isin(own_dates)).join(erased, "user_id", "left_anti"), path, "date", own_dates)

    path = os.path.join(table_dir, "users")
    parts = _values(read_users(spark, table_dir).join(erased, "user_id", "left_semi").select(_part().alias("part")), "part")
    if parts:
        stored = spark.read.schema(_STORED_USERS).parquet(path)
        replace_partitions(stored.where(F.col("part").isin(parts)).join(erased, "user_id", "left_anti"), path, "part", parts)
