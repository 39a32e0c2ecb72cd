"""Session analysis for stored tasks.

One task: date range on the raw log -> session profiles -> join to users ->
task criteria.  The plan is one lazy DataFrame; with a small user table it has
a single shuffle (the session aggregation) and a broadcast join.

All tasks: instead of re-running that plan per task, the log is summarised
once into partial profiles per (log date, session).  Each runnable task is
expanded into the log dates it covers.  A session with rows on one date only is
tested against the tasks of that date in place; only sessions of several dates
are merged per (task, session), so that every task sees exactly the sessions
cut to its own range.  Where only counts are asked for, ``task_counts`` finds them
without a row for each task and session.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.operators.criteria import (
    Criteria,
    column_predicates,
    filter_date_range,
    filter_sessions,
)
from sessionlens.operators.sessions import (
    aggregate_sessions,
    enrich_sessions,
    session_partials,
)
from sessionlens.operators.products import category_action_counts
from sessionlens.plans.task_counts import CRITERIA, task_counts
from sessionlens.plans.tasks import load_criteria, runnable_tasks
from sessionlens.runtime import BROADCAST_MAX_ROWS, fits_broadcast, materialize
from sessionlens.schemas import ENRICHED_COLUMNS, USER_COLUMNS


def enriched_in_range(actions: DataFrame, users: DataFrame, criteria: Criteria) -> DataFrame:
    """Joined session profiles built from the rows of the task's date range only."""
    in_range = filter_date_range(actions, criteria.start_date, criteria.end_date)
    return enrich_sessions(aggregate_sessions(in_range), users)


def session_analysis(actions: DataFrame, users: DataFrame, criteria: Criteria) -> DataFrame:
    """The joined session profiles of the task's range that meet its criteria."""
    return filter_sessions(enriched_in_range(actions, users, criteria), criteria)


def run_task(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int) -> DataFrame:
    """Look up a stored task and return its selected sessions.

    Fails with TaskNotFound for an unknown id and ValueError for unreadable
    parameters, bad dates or a non-integer age pair, before reading actions.
    """
    return session_analysis(actions, users, load_criteria(tasks, task_id))


def session_counts(actions: DataFrame, users: DataFrame, criteria: Criteria) -> DataFrame:
    """Joined sessions in range before and after the criteria, in one pass."""
    enriched = enriched_in_range(actions, users, criteria)
    return enriched.agg(
        F.count(F.lit(1)).alias("sessions_before"),
        F.count_if(criteria.predicate()).alias("sessions_after"),
    )


PREVIEW_ORDER = ["session_id", "age", "professional", "city", "sex"]


def preview_sessions(actions: DataFrame, users: DataFrame, criteria: Criteria, n: int = 10) -> DataFrame:
    """The first ``n`` joined profiles by session id, before ('all') and after ('selected').

    Each stage is a top-n (``TakeOrderedAndProject``), so only n rows per task
    reach the final merge.
    """
    enriched = enriched_in_range(actions, users, criteria)
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    before = enriched.orderBy(*order).limit(n).select(F.lit("all").alias("stage"), *ENRICHED_COLUMNS)
    after = (
        filter_sessions(enriched, criteria)
        .orderBy(*order)
        .limit(n)
        .select(F.lit("selected").alias("stage"), *ENRICHED_COLUMNS)
    )
    return before.unionByName(after)


def selected_rows(actions: DataFrame, users: DataFrame, criteria: Criteria) -> DataFrame:
    """The task's in-range action rows that belong to its selected sessions (a semi join)."""
    in_range = filter_date_range(actions, criteria.start_date, criteria.end_date)
    chosen = session_analysis(actions, users, criteria).select("session_id")
    return in_range.join(chosen, "session_id", "left_semi")


def top_categories(actions: DataFrame, users: DataFrame, criteria: Criteria, k: int = 10) -> DataFrame:
    """The k hottest categories of the selected sessions: clicks, then orders, then payments."""
    counts = category_action_counts(selected_rows(actions, users, criteria))
    order = [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def top_sessions_per_category(actions: DataFrame, users: DataFrame, criteria: Criteria, k: int = 10) -> DataFrame:
    """For each of the k hottest categories, the k selected sessions that clicked it most.

    The category list has at most k rows, so joining it is a bounded
    broadcast.  The per-category ranking filters ``row_number() <= k``, which
    Spark turns into a partial per-group limit before the shuffle, so a
    category clicked by very many sessions sends only k candidates per task.
    """
    rows = selected_rows(actions, users, criteria)
    cats = top_categories(actions, users, criteria, k).select(F.col("category_id").alias("click_category_id"))
    clicks = (
        rows.join(F.broadcast(cats), "click_category_id", "inner")
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy(F.col("clicks").desc(), F.col("session_id"))
    return (
        clicks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", "rank", "session_id", "clicks")
    )


def sessions_by_profile_segment(selected: DataFrame) -> DataFrame:
    """Selected sessions per (occupation, sex), with mean duration and steps."""
    return selected.groupBy("professional", "sex").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("visit_length").alias("mean_visit_length"),
        F.avg("step_length").alias("mean_step_length"),
    )


# -- every runnable task in one job -------------------------------------------


def _task_dates(tasks: DataFrame, dated: DataFrame) -> DataFrame:
    """(task, log date) for every date of each runnable task's range that the log can hold.

    Ranges are clipped to the log's first and last date (one small
    aggregation), so a task asking for years costs no more than one covering
    the whole log.  Dates without rows simply find no partner in the later
    equi-join on date.
    """
    runnable = runnable_tasks(tasks).where(F.col("reason").isNull()).drop("reason", "valid")
    span = dated.agg(F.min(F.col("date").cast("string")).alias("lo"), F.max(F.col("date").cast("string")).alias("hi")).first()
    if span is None or span["lo"] is None:
        return runnable.withColumn("date", F.lit(None).cast("string")).limit(0)
    start = F.greatest(F.to_date("start_date"), F.to_date(F.lit(span["lo"])))
    end = F.least(F.to_date("end_date"), F.to_date(F.lit(span["hi"])))
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    # decoded once: several steps read this small table
    return materialize(runnable.withColumn("date", F.explode(F.transform(days, lambda d: d.cast("string")))), "task_dates")


# Number of salt values used when the (task, date) table is too large to broadcast.
DATE_SALTS = 64


def join_on_date(partials: DataFrame, task_dates: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join (date, session) partials to (task, date) rows on the log date.

    Dates are few, so a shuffle join on date alone would give each date to
    one task.  The (task, date) side holds at most tasks x log days rows: when
    a count proves it small it is broadcast; otherwise both sides get a salt
    (partials by a hash of the session, task dates replicated once per salt)
    and are joined on (date, salt).
    """
    if fits_broadcast(task_dates, max_broadcast_rows):
        return partials.join(F.broadcast(task_dates), "date", "inner")
    salted = partials.withColumn("_salt", F.pmod(F.xxhash64("session_id"), F.lit(DATE_SALTS)))
    spread = task_dates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(DATE_SALTS - 1)).cast("array<bigint>")))
    return salted.join(spread, ["date", "_salt"], "inner").drop("_salt")


def _date_partials(actions: DataFrame) -> DataFrame:
    return session_partials(actions.withColumn("date", F.col("date").cast("string")), "date")


def _with_dates(partials: DataFrame) -> DataFrame:
    """The partials spread evenly by session, with the number of log dates of their session.

    The number of partitions is given, as each partial is about to meet many
    tasks: merged into few partitions for their size now, they would leave most
    of the cluster idle.
    """
    n = int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partials.repartition(n, "session_id").withColumn("dates", F.count(F.lit(1)).over(Window.partitionBy("session_id")))


def _words(keywords: str):
    """The comma tokens of the keywords."""
    return F.array_distinct(F.flatten(F.transform(keywords, lambda k: F.split(k, ","))))


def _hits(words: str, categories: str, prefix: str):
    """Whether a listed keyword and a listed category occur; null where the task lists none."""
    return [
        F.when(F.col(wanted).isNotNull(), F.coalesce(F.arrays_overlap(found, wanted), F.lit(False))).alias(name)
        for found, wanted, name in ((words, f"{prefix}keywords", "kw_hit"), (categories, f"{prefix}category_ids", "cat_hit"))
    ]


def _with_flags(joined: DataFrame) -> DataFrame:
    """Add ``pass_*`` and ``active_*`` per criterion, and ``passes``: whether all active ones pass."""
    checks = column_predicates("t_")
    flags = {
        "age": checks["age"],
        "professionals": checks["professionals"],
        "cities": checks["cities"],
        "sex": checks["sex"],
        "keywords": (checks["keywords"][0], F.col("kw_hit")),
        "categories": (checks["categories"][0], F.col("cat_hit")),
    }
    cols = [F.col(c) for c in joined.columns]
    for name, (active, passes) in flags.items():
        cols.append(passes.alias(f"pass_{name}"))
        cols.append(active.alias(f"active_{name}"))
    every = reduce(and_, [~F.col(f"active_{n}") | F.col(f"pass_{n}") for n in flags])
    return joined.select(*cols).withColumn("passes", every)


def _named_criteria(task_dates: DataFrame) -> DataFrame:
    return task_dates.select(*[F.col(c).alias(c if c in ("task_id", "date") else f"t_{c}") for c in task_dates.columns])


def _one_date_flags(partials: DataFrame, users: DataFrame, task_dates: DataFrame) -> DataFrame:
    """Flags of the sessions with rows on one log date only, by far the most.

    Such a session is the same for every task covering its date, so it is
    tested against the tasks where it lies: nothing is shuffled by task.
    """
    own = partials.where(F.col("dates") == 1).select(
        "date",
        "session_id",
        "user_id",
        F.col("first_ts").alias("start_time"),
        (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")).alias("visit_length"),
        F.col("steps").alias("step_length"),
        "keywords",
        "categories",
        _words("keywords").alias("words"),
        F.transform("categories", lambda c: c.cast("string")).alias("cat_text"),
    )
    joined = join_on_date(own.join(users.select("user_id", *USER_COLUMNS), "user_id"), _named_criteria(task_dates))
    return _with_flags(joined.select(*joined.columns, *_hits("words", "cat_text", "t_")).drop("words", "cat_text"))


def _many_date_flags(partials: DataFrame, users: DataFrame, task_dates: DataFrame) -> DataFrame:
    """Flags of the sessions on several log dates, which each task cuts to its own range.

    Keyword and category criteria are decided on each (date, session) partial
    before merging, because "any listed value occurs" holds for a union
    exactly when it holds for one of its parts.  The merge then carries only
    flags, counts and bounds, never the keyword and category arrays.
    """
    parts = partials.where(F.col("dates") > 1).select(
        "date",
        "session_id",
        "user_id",
        "first_ts",
        "last_ts",
        "steps",
        _words("keywords").alias("words"),
        F.transform("categories", lambda c: c.cast("string")).alias("cat_text"),
    )
    covering = task_dates.select("task_id", "date", F.col("keywords").alias("_keywords"), F.col("category_ids").alias("_category_ids"))
    per_part = join_on_date(parts, covering).select(
        "task_id", "session_id", "user_id", "first_ts", "last_ts", "steps", *_hits("words", "cat_text", "_")
    )
    merged = per_part.groupBy("task_id", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_ts").alias("start_time"),
        (F.unix_seconds(F.max("last_ts")) - F.unix_seconds(F.min("first_ts"))).alias("visit_length"),
        F.sum("steps").cast("bigint").alias("step_length"),
        F.coalesce(F.bool_or("kw_hit"), F.lit(False)).alias("kw_hit"),
        F.coalesce(F.bool_or("cat_hit"), F.lit(False)).alias("cat_hit"),
    )
    crit = _named_criteria(task_dates).drop("date").dropDuplicates(["task_id"])
    # one row per runnable task: broadcast it when measured small, else let AQE split hot tasks
    crit_side = F.broadcast(crit) if fits_broadcast(crit) else crit
    return _with_flags(merged.join(users.select("user_id", *USER_COLUMNS), "user_id").join(crit_side, "task_id"))


def session_analysis_all_tasks(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Selected sessions of every runnable task, keyed by ``task_id``.

    Sessions of one log date are complete when they are tested.  Those of
    several dates are selected on flags first; the keyword and category arrays
    are then merged only for the selected (task, session) pairs.
    """
    # The partials feed several passes; materialise them once in the
    # checkpoint folder instead of aggregating the log again.
    partials = materialize(_with_dates(_date_partials(actions)), "task_partials")
    task_dates = _task_dates(tasks, partials)
    complete = (
        _one_date_flags(partials, users, task_dates)
        .where("passes")
        .withColumn("search_keywords", F.sort_array("keywords"))
        .withColumn("click_category_ids", F.sort_array("categories"))
        .select("task_id", *ENRICHED_COLUMNS)
    )
    chosen = materialize(
        _many_date_flags(partials, users, task_dates)
        .where("passes")
        .select("task_id", *[c for c in ENRICHED_COLUMNS if c not in ("search_keywords", "click_category_ids")]),
        "task_selected",
    )
    # Only selected (task, session) pairs need arrays: expand them to the
    # task's dates and fetch just those partials.
    dates_side = task_dates.select("task_id", "date")
    dates_side = F.broadcast(dates_side) if fits_broadcast(dates_side) else dates_side
    needed = chosen.select("task_id", "session_id").distinct().join(dates_side, "task_id")
    arrays = (
        partials.where(F.col("dates") > 1)
        .select("date", "session_id", "keywords", "categories")
        .join(needed, ["date", "session_id"], "inner")
        .groupBy("task_id", "session_id")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("keywords")))).alias("search_keywords"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("categories")))).alias("click_category_ids"),
        )
    )
    merged = chosen.join(arrays, ["task_id", "session_id"], "inner").select("task_id", *ENRICHED_COLUMNS)
    return complete.unionByName(merged)


def task_rejections(tasks: DataFrame) -> DataFrame:
    """Tasks that cannot run, with the reason (the side report of the all-tasks job)."""
    return runnable_tasks(tasks).where(F.col("reason").isNotNull()).select("task_id", "reason").distinct()


def session_counts_by_task(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Joined sessions before and after the criteria, per runnable task.

    Runnable tasks whose range holds no joined session appear with zeros.
    """
    counts = task_counts(actions, users, tasks).select("task_id", "sessions_before", "sessions_after")
    ids = runnable_tasks(tasks).where(F.col("reason").isNull()).select("task_id")
    return ids.join(counts, "task_id", "left").select(
        "task_id",
        F.coalesce("sessions_before", F.lit(0)).cast("bigint").alias("sessions_before"),
        F.coalesce("sessions_after", F.lit(0)).cast("bigint").alias("sessions_after"),
    )


def filter_selectivity(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per runnable task and active criterion: joined sessions kept by that criterion alone."""
    counts = task_counts(actions, users, tasks)
    runnable = runnable_tasks(tasks).where(F.col("reason").isNull())
    active = runnable.select(
        "task_id",
        F.explode(
            F.filter(
                F.array(*[F.when(active, F.lit(name)) for name, (active, _) in column_predicates().items()]),
                lambda x: x.isNotNull(),
            )
        ).alias("criterion"),
    )
    kept = F.coalesce(*[F.when(F.col("criterion") == n, F.col(f"kept_{n}")) for n in CRITERIA], F.lit(0))
    return active.join(counts, "task_id", "left").select(
        "task_id",
        "criterion",
        F.coalesce("sessions_before", F.lit(0)).cast("bigint").alias("sessions_before"),
        kept.cast("bigint").alias("sessions_kept"),
    )


__all__ = [
    "enriched_in_range",
    "filter_selectivity",
    "preview_sessions",
    "run_task",
    "session_analysis",
    "session_analysis_all_tasks",
    "session_counts",
    "session_counts_by_task",
    "task_rejections",
    "TaskReport",
    "run_all_tasks",
    "run_task_report",
]


# -- end-to-end runs that write their outputs ------------------------------------


@dataclass
class TaskReport:
    """What one run of a stored task produced."""

    task_id: int
    criteria: Criteria
    sessions_before: int
    sessions_after: int
    preview: DataFrame
    selected_path: str


def run_task_report(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int, out_dir: str) -> TaskReport:
    """Run one stored task end to end and write its selected profiles.

    The joined profiles of the range are materialised once (a checkpoint in
    the shared folder), then counted before and after the criteria in one
    pass, previewed (ten rows per stage) and the selected rows are written
    as a Parquet table under ``out_dir/selected``.
    """
    criteria = load_criteria(tasks, task_id)
    enriched = materialize(enriched_in_range(actions, users, criteria), "task_profiles")
    counts = enriched.agg(
        F.count(F.lit(1)).alias("before"), F.count_if(criteria.predicate()).alias("after")
    ).first()
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    preview = (
        enriched.orderBy(*order).limit(10).select(F.lit("all").alias("stage"), *ENRICHED_COLUMNS)
        .unionByName(
            filter_sessions(enriched, criteria).orderBy(*order).limit(10).select(F.lit("selected").alias("stage"), *ENRICHED_COLUMNS)
        )
    )
    path = os.path.join(out_dir, "selected")
    filter_sessions(enriched, criteria).write.mode("overwrite").parquet(path)
    return TaskReport(task_id, criteria, int(counts["before"]), int(counts["after"]), preview, path)


def run_all_tasks(actions: DataFrame, users: DataFrame, tasks: DataFrame, out_dir: str) -> str:
    """Run every stored task; write results keyed by task id and a report of rejected tasks.

    Returns the folder of the results table (``out_dir/selected``), sorted by
    ``task_id`` within each file so readers of one task skip the other row
    groups; rejected tasks and their reasons go to ``out_dir/rejected``.
    Sorting within partitions, rather than partitioning the output folder by
    task, keeps the file count independent of the number of tasks.
    """
    task_rejections(tasks).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    path = os.path.join(out_dir, "selected")
    (
        session_analysis_all_tasks(actions, users, tasks)
        .sortWithinPartitions("task_id", "session_id")
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


# -- length distribution of selected sessions ---------------------------------------

# Visit-length ranges in seconds and step-count ranges, as (label, low, high)
# with inclusive bounds; no high means unbounded, and no low an unknown length.
VISIT_LENGTH_RANGES = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
    ("0s", 0, 0),
    ("unknown", None, None),
]
STEP_LENGTH_RANGES = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def _in_range(col: str, low: int | None, high: int | None):
    c = F.col(col)
    if low is None:
        return c.isNull()
    return (c >= low) if high is None else c.between(low, high)


def _length_counts(measures):
    aggs = [F.count(F.lit(1)).alias("_all")]
    for col, ranges in measures:
        aggs += [F.count_if(_in_range(col, lo, hi)).alias(f"{col}:{label}") for label, lo, hi in ranges]
    return aggs


def _length_entries(measures):
    return F.array(
        *[
            F.struct(
                F.lit(col).alias("measure"),
                F.lit(label).alias("bucket"),
                F.lit(i + 1).alias("bucket_order"),
                F.col(f"`{col}:{label}`").alias("sessions"),
            )
            for col, ranges in measures
            for i, (label, _, _) in enumerate(ranges)
        ]
    )


_MEASURES = [("visit_length", VISIT_LENGTH_RANGES), ("step_length", STEP_LENGTH_RANGES)]


def session_length_distribution_by_task(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """The length distribution of every runnable task's selected sessions, in one job.

    The lengths are counted where the sessions are tested.  Tasks selecting
    nothing do not appear.
    """
    counts = task_counts(actions, users, tasks, _MEASURES).where(F.col("sessions_after") > 0)
    return counts.select("task_id", F.col("sessions_after").alias("_all"), F.inline(_length_entries(_MEASURES))).select(
        "task_id",
        "measure",
        "bucket",
        "bucket_order",
        "sessions",
        F.try_divide(F.col("sessions"), F.col("_all")).cast("double").alias("share"),
    )


def session_length_distribution(selected: DataFrame) -> DataFrame:
    """Share of selected sessions in each visit-length and step-count range.

    One aggregation counts every range at once.  Sessions with one action time
    last 0 seconds and those without a valid one have no known length; both have
    ranges of their own, so the shares of each measure add up to 1.
    """
    counts = selected.agg(*_length_counts(_MEASURES))
    return counts.select("_all", F.inline(_length_entries(_MEASURES))).select(
        "measure",
        "bucket",
        "bucket_order",
        "sessions",
        F.try_divide(F.col("sessions"), F.col("_all")).cast("double").alias("share"),
    )
