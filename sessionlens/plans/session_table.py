"""The session table that reports can rely on, built from the raw logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions import utc_text
from sessionlens.operators.profile_history import current_profiles, user_profile_history
from sessionlens.operators.quality import dedupe_actions
from sessionlens.operators.sessions import aggregate_sessions, enrich_sessions
from sessionlens.runtime import materialize
from sessionlens.schemas import ENRICHED_SCHEMA
from sessionlens.sources.ingest import load_actions, read_accepted_actions


def build_session_table(actions: DataFrame, versions: DataFrame, table_dir: str) -> DataFrame:
    """Clean the actions, describe each session with its owner's current profile, and write both.

    Double-logged rows are folded and rows that can't be used set aside before
    the sessions are built, so ``step_length`` counts what happened.  Everything
    is written under ``table_dir``; a second run replaces it.
    """
    load_actions(materialize(dedupe_actions(actions), "distinct_actions"), table_dir)  # loading reads them several times
    kept = read_accepted_actions(actions.sparkSession, table_dir).withColumn("action_time", utc_text(F.col("action_time")))
    owners = current_profiles(user_profile_history(versions))
    enrich_sessions(aggregate_sessions(kept), owners).write.mode("overwrite").parquet(os.path.join(table_dir, "sessions"))
    return read_session_table(actions.sparkSession, table_dir)


def read_session_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(ENRICHED_SCHEMA).parquet(os.path.join(table_dir, "sessions"))
