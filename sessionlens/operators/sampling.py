"""Seeded session sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.sessions import aggregate_sessions

_SCALE = float(2**53)


def session_draw(session_id: Column, seed: int) -> Column:
    """A uniform number in [0, 1) derived from the seed and the session id only."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), session_id)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_SCALE)


def sample_sessions(actions: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each session kept independently with probability ``fraction``, with its exact profile.

    The draw filters the grouping key, so Catalyst applies it to the raw rows
    below the aggregation: only sampled sessions are aggregated, and each is
    aggregated over all of its rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    keep = actions.where(F.col("session_id").isNotNull() & (session_draw(F.col("session_id"), seed) < F.lit(fraction)))
    return aggregate_sessions(keep)
