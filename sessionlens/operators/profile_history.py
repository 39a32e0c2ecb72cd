"""Each user's profile history from dated profile rows, and the current profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import parse_action_time
from sessionlens.operators.sequence import with_predecessor
from sessionlens.schemas import USER_TABLE_COLUMNS

FIELDS = [c for c in USER_TABLE_COLUMNS if c != "user_id"]


def undated_versions(versions: DataFrame) -> DataFrame:
    """Profile rows without a valid time, which belong to no history."""
    return versions.where(parse_action_time("updated_at").isNull())


def user_profile_history(versions: DataFrame) -> DataFrame:
    """One row per user and distinct version, with the time from and up to which it was valid.

    Of rows with the same user and time the greatest counts; a row that
    repeats the version before it starts none.  ``valid_to`` is null for the
    current profile.  Versions are compared with their neighbours on
    range-partitioned rows, so that one user with very many is shared by tasks.
    """
    dated = versions.select("user_id", F.unix_seconds(parse_action_time("updated_at")).alias("t"), F.struct(*FIELDS).alias("fields")).where(F.col("t").isNotNull())
    single = dated.groupBy("user_id", "t").agg(F.max("fields").alias("fields"))
    compared = with_predecessor(single, "user_id", ["t"], ["t", "fields"])
    new = F.col("prev_t").isNull() | ~F.col("fields").eqNullSafe(F.col("prev_fields"))
    distinct = compared.where(new).select("user_id", "t", "fields", (-F.col("t")).alias("back"))
    # the version after a row is the one before it in reverse order
    spans = with_predecessor(distinct, "user_id", ["back"], ["t"])
    return spans.select("user_id", "fields.*", F.timestamp_seconds("t").alias("valid_from"), F.timestamp_seconds("prev_t").alias("valid_to"))


def current_profiles(history: DataFrame) -> DataFrame:
    """The current profile of every user: one row each."""
    return history.where(F.col("valid_to").isNull()).select(*USER_TABLE_COLUMNS)
