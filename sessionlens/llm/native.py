"""Column expressions shared by the operators that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it as a variable in ``body``, also inside nested lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def random_key(seed: int, *columns: Column) -> Column:
    """A seeded 62-bit number per row, the same in every run."""
    return F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), *columns), F.lit(2))
