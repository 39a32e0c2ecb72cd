"""Data-quality operators: duplicates, bad rows and conflicting profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import parse_action_time
from sessionlens.schemas import ACTION_COLUMNS, USER_TABLE_COLUMNS


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per distinct full action row (nulls equal, text compared exactly)."""
    return actions.select(*ACTION_COLUMNS).distinct()


def action_problem():
    """The first problem of an action row, or null: missing_session, bad_time, missing_user."""
    sid = F.col("session_id")
    return (
        F.when(sid.isNull() | (sid == ""), F.lit("missing_session"))
        .when(parse_action_time("action_time").isNull(), F.lit("bad_time"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
    )


def quarantine_bad_actions(actions: DataFrame) -> DataFrame:
    """Rows that cannot be attributed or timed, unchanged, with the reason."""
    return (
        actions.select(*ACTION_COLUMNS, action_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def duplicate_user_report(users: DataFrame) -> DataFrame:
    """User ids on two or more profile rows, with their count of distinct rows.

    Identical rows are first folded into one row with a multiplicity (a
    group-by over all columns treats nulls as equal), then counted per id.
    """
    folded = users.groupBy(*USER_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        folded.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def distinct_profiles(users: DataFrame) -> DataFrame:
    """Profiles with resent identical rows collapsed; conflicting rows all kept."""
    return users.select(*USER_TABLE_COLUMNS).distinct()


def conflicting_user_ids(users: DataFrame) -> DataFrame:
    """User ids still on more than one row after identical rows are collapsed."""
    return (
        duplicate_user_report(users).where(F.col("distinct_rows") >= 2).select("user_id", "distinct_rows")
    )
