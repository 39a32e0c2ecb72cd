"""Activity metrics over the raw action log: per date, kind, hour, city and user.

All of these are single aggregations.  Distinct counts (sessions, users) are
exact; Spark plans them with an Expand plus two-level aggregation, so a hot
date or city is pre-aggregated on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import action_kind, parse_action_time, utc_day, utc_hour
from sessionlens.operators.sessions import aggregate_sessions


def _distinct(col: str):
    return F.count_distinct(F.col(col))


def action_kind_counts(actions: DataFrame) -> DataFrame:
    """Rows, sessions and users per log date and action kind."""
    return (
        actions.select("date", "session_id", "user_id", action_kind().alias("kind"))
        .groupBy("date", "kind")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            _distinct("session_id").alias("sessions"),
            _distinct("user_id").alias("users"),
        )
    )


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Distinct users and sessions, and rows, per log date (late rows count when logged)."""
    return actions.groupBy("date").agg(
        _distinct("user_id").alias("users"),
        _distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
    )


def city_action_counts(actions: DataFrame) -> DataFrame:
    """Rows, sessions and users per request city id (null is one group)."""
    return actions.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("actions"),
        _distinct("session_id").alias("sessions"),
        _distinct("user_id").alias("users"),
    )


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Rows and sessions per UTC hour of action time and kind; invalid times skipped."""
    ts = parse_action_time("action_time")
    return (
        actions.select("session_id", action_kind().alias("kind"), utc_hour(ts).alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "kind")
        .agg(F.count(F.lit(1)).alias("actions"), _distinct("session_id").alias("sessions"))
    )


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per user: sessions, rows, rows of each kind, first and last valid action time."""
    kind = action_kind()
    ts = parse_action_time("action_time")
    return (
        actions.where(F.col("user_id").isNotNull())
        .select("user_id", "session_id", kind.alias("kind"), ts.alias("ts"))
        .groupBy("user_id")
        .agg(
            _distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("kind") == "search").alias("searches"),
            F.count_if(F.col("kind") == "click").alias("clicks"),
            F.count_if(F.col("kind") == "order").alias("orders"),
            F.count_if(F.col("kind") == "pay").alias("pays"),
            F.min("ts").alias("first_time"),
            F.max("ts").alias("last_time"),
        )
    )


FUNNEL_STAGES = ["all", "searched", "clicked", "ordered", "paid", "clicked_ordered_paid"]


def session_funnel(actions: DataFrame) -> DataFrame:
    """Sessions reaching each shopping stage, and their share of all sessions."""
    kind = action_kind()
    per_session = (
        actions.where(F.col("session_id").isNotNull())
        .select("session_id", kind.alias("kind"))
        .groupBy("session_id")
        .agg(
            F.max((F.col("kind") == "search").cast("int")).alias("s"),
            F.max((F.col("kind") == "click").cast("int")).alias("c"),
            F.max((F.col("kind") == "order").cast("int")).alias("o"),
            F.max((F.col("kind") == "pay").cast("int")).alias("p"),
        )
    )
    totals = per_session.agg(
        F.count(F.lit(1)).alias("all"),
        F.sum("s").alias("searched"),
        F.sum("c").alias("clicked"),
        F.sum("o").alias("ordered"),
        F.sum("p").alias("paid"),
        F.count_if((F.col("c") == 1) & (F.col("o") == 1) & (F.col("p") == 1)).alias("clicked_ordered_paid"),
    )
    stages = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("sessions")) for s in FUNNEL_STAGES]
    )
    return totals.select(F.col("all").alias("_all"), F.inline(stages)).select(
        "stage", "sessions", F.try_divide(F.col("sessions"), F.col("_all")).cast("double").alias("share")
    )


def session_stat_summary(actions: DataFrame) -> DataFrame:
    """One row: session count, total steps, range and mean of duration and steps."""
    profiles = aggregate_sessions(actions)
    return profiles.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("step_length").cast("bigint").alias("total_steps"),
        F.min("visit_length").alias("min_visit_length"),
        F.max("visit_length").alias("max_visit_length"),
        F.avg("visit_length").alias("mean_visit_length"),
        F.min("step_length").alias("min_step_length"),
        F.max("step_length").alias("max_step_length"),
        F.avg("step_length").alias("mean_step_length"),
    )


def late_action_report(actions: DataFrame) -> DataFrame:
    """Rows whose log date differs from the UTC day of their action time."""
    action_date = utc_day(parse_action_time("action_time"))
    log_day = F.try_to_date(F.col("date").cast("string"), "yyyy-MM-dd")
    return (
        actions.select("date", "session_id", action_date.alias("action_date"), log_day.alias("_log_day"))
        .where(F.col("action_date").isNotNull() & (F.col("action_date") != F.col("_log_day")))
        .groupBy("date", "action_date")
        .agg(F.count(F.lit(1)).alias("rows"), _distinct("session_id").alias("sessions"))
        .select(
            "date",
            "action_date",
            F.datediff(F.try_to_date(F.col("date").cast("string"), "yyyy-MM-dd"), F.col("action_date")).alias("days_late"),
            "rows",
            "sessions",
        )
    )


def daily_new_users(actions: DataFrame) -> DataFrame:
    """Per UTC day: users seen for the first time, and returning users.

    One shuffle by user: each user's active days are collected as a set
    (bounded by the number of calendar days), the first is the minimum, and
    the days are exploded back out for the per-day count.
    """
    day = utc_day(parse_action_time("action_time"))
    per_user = (
        actions.where(F.col("user_id").isNotNull())
        .select("user_id", day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set("day").alias("days"))
    )
    return (
        per_user.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
        .groupBy("day")
        .agg(
            F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
            F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
        )
    )
