"""How many sessions each stored task finds, counted on blocks of sessions.

Stored tasks grow in number with the log, so the pairs of a task and a session
grow with its square.  They never become rows: sessions are dealt into blocks,
every block meets the tasks' criteria once, and a task's sessions in a block
are told apart by masks over whole columns.  Only counts leave a block.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.criteria import column_predicates
from sessionlens.operators.sessions import session_partials
from sessionlens.plans.tasks import runnable_tasks
from sessionlens.schemas import USER_COLUMNS

CRITERIA = ["age", "professionals", "cities", "sex", "keywords", "categories"]
COUNTS = ["sessions_before", *[f"kept_{name}" for name in CRITERIA], "sessions_after"]

# Most session-dates of a block, and most tasks that meet it at once.
BLOCK_ROWS = 200_000
BLOCK_TASKS = 100_000

_NO_AGE = 1 << 40
_NO_TIME = np.iinfo(np.int64).max


def _numbers(column: pa.Array, null: int = 0) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(null).to_numpy(zero_copy_only=False)


def _encoded(column: pa.Array, split: bool = True) -> tuple[np.ndarray, dict[str, list[int]], int]:
    """A number for each value, the numbers of the values that hold each comma token, and the number for null."""
    found = column.dictionary_encode()
    values, holding = found.dictionary.to_pylist(), defaultdict(list)
    for number, value in enumerate(values):
        for token in set(str(value).split(",")) if split else [value]:
            holding[token].append(number)
    return _numbers(found.indices, len(values)), holding, len(values)


class _Listed:
    """The sessions that have a value in a list column, by value and date."""

    def __init__(self, lists: pa.Array, date: np.ndarray, session: np.ndarray, days: int):
        rows = _numbers(pc.list_parent_indices(lists))
        numbers, self.holding, _ = _encoded(pc.list_flatten(lists))
        places = numbers * days + date[rows]
        order = np.argsort(places, kind="stable")
        self.places, self.sessions, self.days = places[order], session[rows[order]], days

    def having(self, tokens: list[str], low: int, high: int, n: int) -> np.ndarray:
        """Which of the ``n`` sessions have any of the tokens on the dates from ``low`` to before ``high``."""
        hit = np.zeros(n, bool)
        starts = np.array([v for t in tokens for v in self.holding.get(t, ())], np.int64) * self.days
        for a, b in zip(np.searchsorted(self.places, starts + low), np.searchsorted(self.places, starts + high)):
            hit[self.sessions[a:b]] = True
        return hit


def _range_numbers(values: np.ndarray, ranges: list) -> np.ndarray:
    """The place of each value's range in ``ranges``; ``_NO_TIME`` stands for an unknown value."""
    out = np.full(len(values), len(ranges))
    for i, (_, low, high) in enumerate(ranges):
        known = values != _NO_TIME
        out[~known if low is None else known & (values >= low) & (values <= (_NO_TIME if high is None else high))] = i
    return out


def _count_block(parts: pa.Table, tasks: pa.Table, measures: Sequence) -> dict[str, list[int]]:
    """The counts of each task over one block of (date, session) partials, each with its owner's profiles."""
    out = {name: [] for name in ["task_id", *COUNTS, *[f"{m}:{r[0]}" for m, ranges in measures for r in ranges]]}
    if not (len(parts) and len(tasks)):
        return out
    # A session belongs to the smallest of its owners in a task's range: the first of its rows there.
    parts = parts.combine_chunks().sort_by([("session_id", "ascending"), ("user_id", "ascending")])  # nulls last
    column = {name: pa.concat_arrays(parts[name].chunks) for name in parts.column_names}
    sessions = column["session_id"].dictionary_encode()
    session, n = _numbers(sessions.indices), len(sessions.dictionary)
    found = column["date"].dictionary_encode()
    days = sorted(found.dictionary.to_pylist())
    date = np.array([days.index(d) for d in found.dictionary.to_pylist()])[_numbers(found.indices)]
    listed = {name: _Listed(column[source], date, session, len(days)) for name, source in (("keywords", "keywords"), ("categories", "categories"))}
    row, profile = _numbers(pc.list_parent_indices(column["profiles"])), pc.list_flatten(column["profiles"])
    age, copies = _numbers(profile.field("age"), _NO_AGE), _numbers(profile.field("copies")).astype(float)
    texts = {name: _encoded(profile.field(source), name != "sex") for name, source in (("professionals", "professional"), ("cities", "city"), ("sex", "sex"))}
    first, last, steps = _numbers(column["first"], _NO_TIME), _numbers(column["last"], -_NO_TIME), _numbers(column["steps"])

    by_range = defaultdict(list)
    for task in tasks.to_pylist():
        by_range[bisect_left(days, task["start_date"]), bisect_right(days, task["end_date"])].append(task)
    for (low, high), same in by_range.items():
        rows = np.flatnonzero((date >= low) & (date < high))
        if not len(rows):
            continue
        starts = np.flatnonzero(np.diff(session[rows], prepend=-1))
        owned = np.zeros(len(date), bool)
        owned[rows[starts]] = True
        seen = np.flatnonzero(owned[row])
        who, ages, weight = session[row[seen]], age[seen], copies[seen]
        numbers = {name: encoded[0][seen] for name, encoded in texts.items()}
        lengths = {}
        if measures:
            begun, ended = np.minimum.reduceat(first[rows], starts), np.maximum.reduceat(last[rows], starts)
            values = {"visit_length": np.where(begun == _NO_TIME, _NO_TIME, ended - np.where(begun == _NO_TIME, 0, begun)), "step_length": np.add.reduceat(steps[rows], starts)}
            for measure, ranges in measures:
                of_session = np.zeros(n, np.int64)
                of_session[session[rows[starts]]] = _range_numbers(values[measure], ranges)
                lengths[measure] = of_session[who]
        for task in same:
            passes = np.ones(len(seen), bool)
            out["task_id"].append(task["task_id"])
            out["sessions_before"].append(int(weight.sum()))
            for name in CRITERIA:
                wanted, kept = task[name], None
                if wanted is None:
                    out[f"kept_{name}"].append(0)
                    continue
                if name == "age":
                    kept = (ages >= wanted[0]) & (ages <= wanted[1])
                elif name in listed:
                    kept = listed[name].having(wanted, low, high, n)[who]
                else:
                    _, holding, null = texts[name]
                    allowed = np.zeros(null + 1, bool)
                    allowed[[v for token in wanted for v in holding.get(token, ())]] = True
                    kept = allowed[numbers[name]]
                out[f"kept_{name}"].append(int(kept @ weight))
                passes &= kept
            out["sessions_after"].append(int(passes @ weight))
            for measure, ranges in measures:
                sums = np.bincount(lengths[measure][passes], weight[passes], len(ranges))
                for (label, _, _), count in zip(ranges, sums):
                    out[f"{measure}:{label}"].append(int(count))
    return out


def _wanted(tasks: DataFrame) -> DataFrame:
    """The runnable tasks with their criteria; those that aren't active are null."""
    active = {name: on for name, (on, _) in column_predicates().items()}
    ages = F.array(F.col("start_age").try_cast("int"), F.col("end_age").try_cast("int"))
    values = {"age": ages, "professionals": F.col("professionals"), "cities": F.col("cities"), "sex": F.array("sex"), "keywords": F.col("keywords"), "categories": F.col("category_ids")}
    runnable = runnable_tasks(tasks).where(F.col("reason").isNull())
    return runnable.select("task_id", "start_date", "end_date", *[F.when(active[name], values[name]).alias(name) for name in CRITERIA])


def task_counts(actions: DataFrame, users: DataFrame, tasks: DataFrame, measures: Sequence = ()) -> DataFrame:
    """Per runnable task with a joined session in its range: the sessions before its criteria, kept by each alone, and after all.

    ``measures`` names lengths (``visit_length``, ``step_length``) with their
    ranges; a column ``measure:label`` then counts the selected sessions in each.
    """
    dated = actions.where(F.col("session_id").isNotNull()).withColumn("date", F.col("date").cast("string"))
    size = dated.agg(F.approx_count_distinct(F.xxhash64("date", "session_id"))).first()[0]
    wanted = _wanted(tasks)
    blocks, shares = max(1, ceil(size / BLOCK_ROWS)), max(1, ceil(wanted.count() / BLOCK_TASKS))

    profiles = users.groupBy("user_id", *USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    profiles = profiles.groupBy("user_id").agg(F.collect_list(F.struct(*USER_COLUMNS, "copies")).alias("profiles"))
    parts = session_partials(dated, "date").join(profiles, "user_id", "left").select(
        F.pmod(F.xxhash64("session_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        "date", "session_id", "user_id", "keywords", "categories", "steps",
        F.unix_seconds("first_ts").alias("first"), F.unix_seconds("last_ts").alias("last"), "profiles",
    )
    spread = wanted.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("task_id"), F.lit(shares)).cast("int").alias("share"),
        *wanted.columns,
    )
    names = ["task_id", *COUNTS, *[f"{m}:{r[0]}" for m, ranges in measures for r in ranges]]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(_count_block(left, right, measures), schema=schema)

    counted = parts.groupBy("block", "share").cogroup(spread.groupBy("block", "share")).applyInArrow(count, ", ".join(f"`{name}` bigint" for name in names))
    return counted.groupBy("task_id").agg(*[F.sum(f"`{name}`").alias(name) for name in names[1:]])
