"""The log of task runs: when each stored task was last run, how it ended and how many sessions it selected."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.plans.analysis import session_counts_by_task
from sessionlens.runtime import materialize

LOG_SCHEMA = "task_id bigint, task_status string, start_time string, finish_time string, selected_sessions bigint, folder bigint"
# The log's partitions, and so its files, however many tasks there are.
LOG_FOLDERS = 1000


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def log_task_runs(actions: DataFrame, users: DataFrame, tasks: DataFrame, log_dir: str) -> None:
    """Run all ``tasks`` together and put one entry for each id in the log, in place of its earlier one.

    A task that can't run is logged as failed and stops no other.  The log's
    partitions hold the tasks whose ids have the same remainder; those without
    a task that is run again are neither read nor written.
    """
    started = _now()
    counts = materialize(session_counts_by_task(actions, users, tasks), "task_counts")
    finished = _now()
    entries = tasks.select("task_id").distinct().join(counts, "task_id", "left").select(
        "task_id",
        F.when(F.col("sessions_after").isNull(), "failed").otherwise("finished").alias("task_status"),
        F.lit(started).alias("start_time"),
        F.lit(finished).alias("finish_time"),
        F.col("sessions_after").alias("selected_sessions"),
    )
    spark, path = tasks.sparkSession, os.path.join(log_dir, "task_runs")
    entries = materialize(entries.withColumn("folder", F.pmod("task_id", F.lit(LOG_FOLDERS))), "task_entries")
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        kept = log.join(entries.select("folder").distinct(), "folder", "left_semi").join(entries, "task_id", "left_anti")
        entries = materialize(entries.unionByName(kept), "task_entries")
    # a folder's entries meet in one task, so each folder has one file
    folders = entries.repartition(spark.sparkContext.defaultParallelism, "folder")
    folders.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(path)


def read_task_log(spark: SparkSession, log_dir: str) -> DataFrame:
    path = os.path.join(log_dir, "task_runs")
    return spark.read.schema(LOG_SCHEMA).parquet(path).select("task_id", "task_status", "start_time", "finish_time", "selected_sessions")
