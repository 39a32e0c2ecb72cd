"""Expressions over comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"


def split_tokens(text: Column) -> Column:
    """Split text on commas and drop empty tokens; null text stays null.

    Tokens are otherwise kept exactly (no trimming, case kept), so ``","``
    gives an empty list, which is different from no list at all.
    """
    return F.filter(F.split(text, ","), lambda t: t != F.lit(""))


def id_list(text: str | Column) -> Column:
    """Parse an id list such as ``"12, 7,"`` into distinct bigint ids.

    Tokens are trimmed of white space; empty or non-integer tokens are
    dropped, and an id repeated within one list is kept once.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.transform(F.split(t, ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    digits = F.filter(trimmed, lambda x: x.rlike(_INTEGER))
    ids = F.transform(digits, lambda x: x.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
