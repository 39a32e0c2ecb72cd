"""Sessions that look automated, and how to leave them out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import parse_action_time

MAX_RATE = 10.0
MAX_KEYWORD_LENGTH = 100


def bot_sessions(actions: DataFrame, max_rate: float = MAX_RATE, max_keyword_length: int = MAX_KEYWORD_LENGTH) -> DataFrame:
    """Sessions with more than ``max_rate`` steps a minute or a keyword of more than ``max_keyword_length`` characters.

    A visit of under a minute counts as one minute; without any valid time
    there is no rate.  Only sums and bounds are kept per session, so a bot's
    many long keywords are never gathered.
    """
    sessions = (
        actions.where(F.col("session_id").isNotNull())
        .select("session_id", "user_id", F.char_length("search_keyword").alias("length"), F.unix_seconds(parse_action_time("action_time")).alias("t"))
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("step_length"),
            (F.max("t") - F.min("t")).alias("seconds"),
            F.coalesce(F.max("length"), F.lit(0)).alias("longest_keyword"),
        )
    )
    minutes = F.when(F.col("seconds").isNotNull(), F.greatest("seconds", F.lit(60)) / 60)
    rated = sessions.select("session_id", "user_id", "step_length", (F.col("step_length") / minutes).alias("steps_per_minute"), "longest_keyword")
    return rated.where((F.col("steps_per_minute") > max_rate) | (F.col("longest_keyword") > max_keyword_length))


def without_bots(actions: DataFrame, bots: DataFrame | None = None) -> DataFrame:
    """The rows of all sessions but the flagged ones; rows without a session stay."""
    bots = bot_sessions(actions) if bots is None else bots
    return actions.join(bots.select("session_id"), "session_id", "left_anti")
