"""Session profiles: one row per session id, built in a single aggregation.

A session is the set of action rows sharing a client-supplied ``session_id``;
there is no inactivity gap.  The profile is built with one
``groupBy("session_id")`` whose partial aggregation runs before the shuffle,
so even a bot session holding a large share of the log reaches the reducer as
one small partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import parse_action_time, utc_day
from sessionlens.schemas import ENRICHED_COLUMNS, PROFILE_COLUMNS, USER_COLUMNS


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Type the action log: ``action_time`` becomes a UTC timestamp (null if invalid).

    Every row and every other column is kept unchanged.
    """
    return actions.withColumn("action_time", parse_action_time("action_time"))


def _keyword() -> Column:
    kw = F.col("search_keyword")
    return F.when(kw != F.lit(""), kw)


def _visit_length(first: Column, last: Column) -> Column:
    return F.unix_seconds(last) - F.unix_seconds(first)


def aggregate_sessions(actions: DataFrame) -> DataFrame:
    """Collapse action rows into one profile per non-null session id.

    ``user_id`` is the smallest non-null owner; keywords are the distinct
    non-empty search keywords sorted by code point; categories the distinct
    clicked category ids ascending; ``step_length`` counts every row;
    ``start_time`` and ``visit_length`` come from the valid action times only.
    """
    ts = parse_action_time("action_time")
    return (
        actions.where(F.col("session_id").isNotNull())
        .select("session_id", "user_id", "search_keyword", "click_category_id", ts.alias("ts"))
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.sort_array(F.collect_set(_keyword())).alias("search_keywords"),
            F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
            F.count(F.lit(1)).alias("step_length"),
        )
        .select(
            "session_id",
            "user_id",
            "search_keywords",
            "click_category_ids",
            _visit_length(F.col("_first"), F.col("_last")).alias("visit_length"),
            "step_length",
            F.col("_first").alias("start_time"),
        )
    )


def session_keywords(actions: DataFrame) -> DataFrame:
    """Distinct non-empty search keywords of every session, exact and sorted."""
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.sort_array(F.collect_set(_keyword())).alias("search_keywords"))
    )


def session_categories(actions: DataFrame) -> DataFrame:
    """Distinct clicked category ids of every session, ascending."""
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"))
    )


def session_visit_length(actions: DataFrame) -> DataFrame:
    """Start time and seconds from first to last valid action time per session."""
    return (
        actions.where(F.col("session_id").isNotNull())
        .select("session_id", parse_action_time("action_time").alias("ts"))
        .groupBy("session_id")
        .agg(F.min("ts").alias("start_time"), F.max("ts").alias("_last"))
        .select(
            "session_id",
            "start_time",
            _visit_length(F.col("start_time"), F.col("_last")).alias("visit_length"),
        )
    )


def session_step_length(actions: DataFrame) -> DataFrame:
    """Number of action rows of every session, repeated rows included."""
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("step_length"))
    )


# -- partial profiles -------------------------------------------------------
#
# A partial profile summarises the rows of one session within some slice of
# the log (a log date, a micro-batch).  Partials of the same session merge
# into exactly the profile of the union of their rows, which is what lets the
# incremental and streaming jobs, and the all-tasks job, pre-aggregate once
# and combine later.

PARTIAL_COLUMNS = ["session_id", "user_id", "keywords", "categories", "first_ts", "last_ts", "steps"]


def session_partials(actions: DataFrame, *slice_cols: str) -> DataFrame:
    """Partial profiles per session and slice (for example per log date)."""
    ts = parse_action_time("action_time")
    return (
        actions.where(F.col("session_id").isNotNull())
        .select(*slice_cols, "session_id", "user_id", "search_keyword", "click_category_id", ts.alias("ts"))
        .groupBy(*slice_cols, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.collect_set(_keyword()).alias("keywords"),
            F.collect_set("click_category_id").alias("categories"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("steps"),
        )
    )


def merge_partials(partials: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial profiles into session profiles (grouped by ``group_cols`` + session)."""
    return (
        partials.groupBy(*group_cols, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("keywords")))).alias("search_keywords"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("click_category_ids"),
            F.min("first_ts").alias("_first"),
            F.max("last_ts").alias("_last"),
            F.sum("steps").cast("bigint").alias("step_length"),
        )
        .select(
            *group_cols,
            "session_id",
            "user_id",
            "search_keywords",
            "click_category_ids",
            _visit_length(F.col("_first"), F.col("_last")).alias("visit_length"),
            "step_length",
            F.col("_first").alias("start_time"),
        )
    )


# -- joining profiles to users ---------------------------------------------


def enrich_sessions(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Inner-join session profiles to user profiles on ``user_id``.

    Sessions of null or unknown owners drop out and an owner with two profile
    rows yields two rows.  No broadcast hint: Spark broadcasts the user side
    only when its measured size is under the auto-broadcast threshold and
    falls back to a sort-merge join otherwise, with AQE splitting skewed keys.
    """
    user_side = users.select("user_id", *USER_COLUMNS)
    return profiles.join(user_side, "user_id", "inner").select(*ENRICHED_COLUMNS)


def orphan_sessions(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions whose owner is null or matches no profile row (an anti join)."""
    known = users.select("user_id").where(F.col("user_id").isNotNull())
    return profiles.join(known, "user_id", "left_anti").select("session_id", "user_id", "step_length")


def multi_user_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose rows carry two or more distinct user ids."""
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.sort_array(F.collect_set("user_id")).alias("user_ids"),
            F.count(F.lit(1)).alias("step_length"),
        )
        .where(F.size("user_ids") >= 2)
    )


def cross_day_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose valid action times fall on two or more UTC days."""
    day = utc_day(parse_action_time("action_time"))
    return (
        actions.where(F.col("session_id").isNotNull())
        .select("session_id", day.alias("day"))
        .groupBy("session_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.size(F.collect_set("day")).alias("days"),
            F.count(F.lit(1)).alias("step_length"),
        )
        .where(F.col("days") >= 2)
    )


__all__ = [
    "PROFILE_COLUMNS",
    "aggregate_sessions",
    "cross_day_sessions",
    "enrich_sessions",
    "merge_partials",
    "multi_user_sessions",
    "normalize_actions",
    "orphan_sessions",
    "session_categories",
    "session_keywords",
    "session_partials",
    "session_step_length",
    "session_visit_length",
]
