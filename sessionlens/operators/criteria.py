"""Session selection criteria: age range, occupations, cities, sex, keywords, categories.

Every predicate takes its parameters as Columns, so one definition serves a
single task (parameters are literals, which Catalyst folds and pushes below
the join where they touch only user columns) and the all-tasks job
(parameters are columns of the joined task row).

Matching rules: list parameters are split on commas with empty tokens
dropped; an empty token list is an active filter that matches nothing.  List
data (occupation, city, each keyword) is split on commas too, so occupation
``sales,marketing`` matches ``sales``.  Comparison is exact: case-sensitive,
untrimmed.  A null data value fails an active filter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.lists import split_tokens

_INT = re.compile(r"^[+-]?[0-9]+$")


def is_integer_text(value: str | None) -> bool:
    return value is not None and bool(_INT.match(value)) and -(2**31) <= int(value) < 2**31


def integer_text(col: Column) -> Column:
    """True where text is a 32-bit integer in plain decimal."""
    return col.rlike(_INT.pattern) & col.try_cast("int").isNotNull()


def tokens_literal(text: str | None) -> Column | None:
    """Token list of a parameter text as an ``array<string>`` literal; None if inactive."""
    if text is None or text == "":
        return None
    tokens = [t for t in text.split(",") if t != ""]
    return F.array(*[F.lit(t) for t in tokens]).cast("array<string>")


# -- predicates over enriched profiles ---------------------------------------


# Predicates are null where the data value is null; a WHERE clause and
# ``count_if`` both treat that as failing.  Kept in this plain form, the age
# and sex tests reach the Parquet scan as pushed filters.


def age_between(start: Column, end: Column) -> Column:
    return F.col("age").between(start, end)


def occupation_in(tokens: Column) -> Column:
    return F.arrays_overlap(F.split(F.col("professional"), ","), tokens)


def city_in(tokens: Column) -> Column:
    return F.arrays_overlap(F.split(F.col("city"), ","), tokens)


def sex_is(value: Column) -> Column:
    return F.col("sex") == value


def searched_any(tokens: Column, keywords: Column | None = None) -> Column:
    """Some keyword, split on commas, equals a token.  Overlap distributes over
    unions, so this can be evaluated on partial keyword sets and OR-ed."""
    kws = F.col("search_keywords") if keywords is None else keywords
    words = F.flatten(F.transform(kws, lambda k: F.split(k, ",")))
    return F.coalesce(F.arrays_overlap(words, tokens), F.lit(False))


def clicked_any(tokens: Column, categories: Column | None = None) -> Column:
    cats = F.col("click_category_ids") if categories is None else categories
    ids = F.transform(cats, lambda c: c.cast("string"))
    return F.coalesce(F.arrays_overlap(ids, tokens), F.lit(False))


# -- one set of criteria -----------------------------------------------------


@dataclass(frozen=True)
class Criteria:
    """The decoded parameters of one task; None means "not given"."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: str | None = None
    end_age: str | None = None
    professionals: str | None = None
    cities: str | None = None
    sex: str | None = None
    keywords: str | None = None
    category_ids: str | None = None

    def age_active(self) -> bool:
        """Both bounds given (non-empty); then both must be integers."""
        if not self.start_age or not self.end_age:
            return False
        for bound in (self.start_age, self.end_age):
            if not is_integer_text(bound):
                raise ValueError(f"age bound is not an integer: {bound!r}")
        return True

    def predicates(self) -> dict[str, Column]:
        """The active criteria as named predicates over enriched profiles."""
        out: dict[str, Column] = {}
        if self.age_active():
            out["age"] = age_between(F.lit(int(self.start_age)), F.lit(int(self.end_age)))
        for name, text, pred in (
            ("professionals", self.professionals, occupation_in),
            ("cities", self.cities, city_in),
            ("keywords", self.keywords, searched_any),
            ("categories", self.category_ids, clicked_any),
        ):
            tokens = tokens_literal(text)
            if tokens is not None:
                out[name] = pred(tokens)
        if self.sex:
            out["sex"] = sex_is(F.lit(self.sex))
        return out

    def predicate(self) -> Column:
        preds = list(self.predicates().values())
        return reduce(and_, preds, F.lit(True))


def filter_age_range(enriched: DataFrame, start_age: str | None, end_age: str | None) -> DataFrame:
    """Keep rows with ``start_age <= age <= end_age``; off unless both bounds are given."""
    return filter_sessions(enriched, Criteria(start_age=start_age, end_age=end_age))


def filter_professionals(enriched: DataFrame, professionals: str | None) -> DataFrame:
    return filter_sessions(enriched, Criteria(professionals=professionals))


def filter_cities(enriched: DataFrame, cities: str | None) -> DataFrame:
    return filter_sessions(enriched, Criteria(cities=cities))


def filter_sex(enriched: DataFrame, sex: str | None) -> DataFrame:
    return filter_sessions(enriched, Criteria(sex=sex))


def filter_keywords(enriched: DataFrame, keywords: str | None) -> DataFrame:
    return filter_sessions(enriched, Criteria(keywords=keywords))


def filter_categories(enriched: DataFrame, category_ids: str | None) -> DataFrame:
    return filter_sessions(enriched, Criteria(category_ids=category_ids))


def filter_sessions(enriched: DataFrame, criteria: Criteria) -> DataFrame:
    """Keep rows passing every active criterion; inactive ones are skipped."""
    preds = list(criteria.predicates().values())
    if not preds:
        return enriched
    return enriched.where(reduce(and_, preds))


# -- criteria held in columns (one row per task) ------------------------------


def column_predicates(prefix: str = "") -> dict[str, tuple[Column, Column]]:
    """(active, passes) per criterion, reading decoded task columns.

    The task columns are those of ``decode_task_params``: text ages and sex,
    token arrays for the list criteria (null when inactive).
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    age_on = (
        c("start_age").isNotNull() & (c("start_age") != "") & c("end_age").isNotNull() & (c("end_age") != "")
    )
    checks = {
        "age": (age_on, age_between(c("start_age").try_cast("int"), c("end_age").try_cast("int"))),
        "professionals": (c("professionals").isNotNull(), occupation_in(c("professionals"))),
        "cities": (c("cities").isNotNull(), city_in(c("cities"))),
        "sex": (c("sex").isNotNull() & (c("sex") != ""), sex_is(c("sex"))),
        "keywords": (c("keywords").isNotNull(), searched_any(c("keywords"))),
        "categories": (c("category_ids").isNotNull(), clicked_any(c("category_ids"))),
    }
    return {name: (active, F.coalesce(passes, F.lit(False))) for name, (active, passes) in checks.items()}


def column_predicate(prefix: str = "") -> Column:
    """All active criteria of the task columns, ANDed."""
    parts = [~active | passes for active, passes in column_predicates(prefix).values()]
    return reduce(and_, parts)


__all__ = [
    "Criteria",
    "column_predicate",
    "column_predicates",
    "filter_age_range",
    "filter_categories",
    "filter_cities",
    "filter_keywords",
    "filter_professionals",
    "filter_sessions",
    "filter_sex",
    "split_tokens",
]


# -- the date range, applied to raw actions before grouping -------------------

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def check_date(value: str | None, name: str) -> str:
    """Return a real ``yyyy-MM-dd`` date text or raise ValueError."""
    import datetime

    if value is None or not _DATE.match(value):
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {value!r}")
    try:
        datetime.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real date: {value!r}") from exc
    return value


def real_date_text(col: Column) -> Column:
    """True where text is a real ``yyyy-MM-dd`` date."""
    return col.rlike(_DATE.pattern) & F.try_to_date(col, "yyyy-MM-dd").isNotNull()


def filter_date_range(actions: DataFrame, start_date: str | None, end_date: str | None) -> DataFrame:
    """Keep action rows whose log ``date`` lies in ``[start_date, end_date]``.

    The test reads the log date only, never ``action_time``, so a late row
    counts on the day it was logged and a session crossing a bound is cut.
    Both bounds are required and validated; they reach the scan as literal
    predicates (and as partition filters on a date-partitioned table).
    """
    lo = check_date(start_date, "start_date")
    hi = check_date(end_date, "end_date")
    date_type = dict(actions.dtypes).get("date")
    if date_type == "date":
        return actions.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return actions.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
