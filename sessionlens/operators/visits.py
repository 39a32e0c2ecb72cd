"""What happened when: credited payments, visits parted by pauses, sessions open at once, returning users.

Ordered questions are answered on rows that are range-partitioned by (key,
time), see ``sequence``, so the rows of one bot or heavy user are shared by
many tasks.  Rows of one second are folded into one first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.functions import action_kind, parse_action_time, utc_day
from sessionlens.operators.sequence import add_predecessor, carry_forward, in_order, running_sum
from sessionlens.operators.sessions import session_visit_length
from sessionlens.runtime import materialize

HOUR = 3600


def _seconds():
    return F.unix_seconds(parse_action_time("action_time"))


def keyword_payment_attribution(actions: DataFrame) -> DataFrame:
    """Payments and paying sessions by the search keyword that led to them.

    A payment is credited to the latest search of its session at or before it;
    of several in that second, to the smallest keyword.  Payments without such
    a search are credited to null.
    """
    rows = actions.where(F.col("session_id").isNotNull()).select(
        "session_id", _seconds().alias("t"), F.nullif(F.col("search_keyword"), F.lit("")).alias("keyword"), (action_kind() == "pay").alias("pays")
    )
    moments = (
        rows.where(F.col("t").isNotNull() & (F.col("keyword").isNotNull() | F.col("pays")))
        .groupBy("session_id", "t")
        .agg(F.min("keyword").alias("searched"), F.count_if("pays").alias("payments"))
    )
    credited = carry_forward(in_order(moments, "session_id", ["t"]), "session_id", ["t"], "searched", "keyword")
    return (
        credited.where(F.col("payments") > 0)
        .groupBy("keyword", "session_id")
        .agg(F.sum("payments").alias("payments"))
        .groupBy("keyword")
        .agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("sessions"))
    )


def user_visits(actions: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Each user's actions parted into visits wherever more than ``max_gap`` seconds pass, whatever the session ids."""
    steps = (
        actions.select("user_id", _seconds().alias("t"), "session_id")
        .where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
        .groupBy("user_id", "t", "session_id")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    order = ["t", "session_id"]
    follows = add_predecessor(in_order(steps, "user_id", order), "user_id", order, ["t"])
    starts = F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > max_gap)
    marked = materialize(follows.select("user_id", *order, "actions", "_part", starts.cast("int").alias("starts")), "visit_starts")
    numbered = running_sum(marked, "user_id", order, "starts", "visit_number")
    ends = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")]
    return (
        numbered.select("user_id", "visit_number", "session_id", F.col("t").alias("first"), F.col("t").alias("last"), "actions")
        .groupBy("user_id", "visit_number", "session_id")
        .agg(*ends)
        .groupBy("user_id", "visit_number")
        .agg(*ends, F.count("session_id").alias("sessions"))
        .select(
            "user_id",
            F.col("visit_number").cast("int").alias("visit_number"),
            F.timestamp_seconds("first").alias("start_time"),
            F.timestamp_seconds("last").alias("end_time"),
            "actions",
            "sessions",
        )
    )


def peak_concurrent_sessions(actions: DataFrame) -> DataFrame:
    """The most sessions open in one second of each hour, and the first second with that many.

    Sessions count up at their first second and down after their last one.
    Each hour that a session reaches into gets a moment at its start, so that
    sessions from earlier hours count in it.  The moments, at most one a
    second, carry a running sum.
    """
    spans = session_visit_length(actions).where(F.col("start_time").isNotNull())
    spans = spans.select(F.unix_seconds("start_time").alias("first"), (F.unix_seconds("start_time") + F.col("visit_length")).alias("last"))
    next_hour = (F.floor(F.col("first") / HOUR) + 1) * HOUR
    hours = F.when(next_hour <= F.col("last"), F.sequence(next_hour, F.col("last"), F.lit(HOUR).cast("long")))
    ends = F.array(F.struct(F.col("first").alias("t"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("t"), F.lit(-1).alias("change")))
    changes = spans.select(F.inline(ends)).union(spans.select(F.explode(hours).alias("t"), F.lit(0)))
    moments = changes.groupBy("t").agg(F.sum("change").alias("change")).withColumn("log", F.lit(0))
    counted = running_sum(in_order(moments, "log", ["t"]), "log", ["t"], "change", "open")
    peaks = (
        counted.where(F.col("open") > 0)
        .groupBy((F.floor(F.col("t") / HOUR) * HOUR).alias("hour"))
        .agg(F.max(F.struct("open", (-F.col("t")).alias("before"))).alias("peak"))
    )
    return peaks.select(
        F.timestamp_seconds("hour").alias("hour"), F.col("peak.open").alias("peak_sessions"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_time")
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many come back each number of days later.

    One shuffle brings a user's distinct days together; they are at most as
    many as the log has days.
    """
    days = (
        actions.select("user_id", utc_day(parse_action_time("action_time")).alias("day"))
        .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set("day").alias("days"))
    )
    returns = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = returns.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max("users").over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_after", cohort.alias("cohort_users"), "users", (F.col("users") / cohort).alias("share"))
