"""Structured Streaming jobs over the action log.

The action log arrives as files in a folder (or any path or glob the file
source accepts); each job reads it with the declared schema and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
and no row is counted twice.

Counting jobs use ``foreachBatch`` with an idempotent write per micro-batch:
each batch is pre-aggregated and written to its own ``batch_id`` partition
with overwrite, so a batch replayed after a failure replaces its own output.
Results are merged when read, which keeps state out of the stream (and out of
executor memory) however many keys there are.  Distinct counts stay exact:
batches store their distinct (key, value) pairs, deduplicated again at read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens import schemas
from sessionlens.functions import action_kind, parse_action_time, utc_hour
from sessionlens.operators.criteria import Criteria
from sessionlens.operators.sessions import merge_partials, session_partials
from sessionlens.schemas import ENRICHED_COLUMNS, PROFILE_COLUMNS
from sessionlens.sources.ingest import ACCEPTED_ACTIONS, QUARANTINE, split_actions


def read_action_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str, once: bool = True):
    """Start a streaming write; with ``once`` process what is available and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _batch_writer(out: str, build: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            build(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return write


# -- validated ingestion ---------------------------------------------------------


def stream_ingest_actions(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Append accepted rows to ``actions`` (partitioned by date) and rejects to ``quarantine``.

    Two file-sink queries share the source; the file sink's own log makes
    each append exactly-once across restarts.
    """
    stream = read_action_stream(spark, source, max_files_per_trigger)
    accepted, rejected = split_actions(stream)
    q1 = _run(
        accepted.writeStream.format("parquet").partitionBy("date").option("path", os.path.join(out_dir, "actions")),
        os.path.join(out_dir, "_checkpoints", "actions"),
        once,
    )
    q2 = _run(
        rejected.writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine")),
        os.path.join(out_dir, "_checkpoints", "quarantine"),
        once,
    )
    return q1, q2


def ingested_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ACCEPTED_ACTIONS).parquet(os.path.join(out_dir, "actions")).select(*schemas.ACTION_COLUMNS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(os.path.join(out_dir, "quarantine"))


# -- deduplication ------------------------------------------------------------------


def stream_dedupe_actions(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Pass each distinct full row once, even when copies arrive in different batches.

    ``dropDuplicates`` keeps the seen rows in the checkpointed state store.
    """
    stream = read_action_stream(spark, source, max_files_per_trigger).dropDuplicates(schemas.ACTION_COLUMNS)
    return _run(
        stream.writeStream.format("parquet").option("path", os.path.join(out_dir, "distinct")),
        os.path.join(out_dir, "_checkpoints", "distinct"),
        once,
    )


def deduped_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ACTIONS).parquet(os.path.join(out_dir, "distinct"))


# -- counts with exact distincts ------------------------------------------------------


def _count_partials(rows: DataFrame, keys: list[str], distinct_cols: list[str]) -> DataFrame:
    """Per batch: row counts per key, and the distinct (key, column, value) triples."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, F.lit("*").alias("what"), F.lit(None).cast("string").alias("value"), "n"
    )
    parts = [counts]
    for c in distinct_cols:
        parts.append(
            rows.where(F.col(c).isNotNull())
            .select(*keys, F.lit(c).alias("what"), F.col(c).cast("string").alias("value"))
            .distinct()
            .withColumn("n", F.lit(None).cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _merge_counts(spark: SparkSession, path: str, keys: list[str], count_name: str, distinct: dict[str, str], schema: str) -> DataFrame:
    stored = spark.read.schema(schema).parquet(path)
    aggs = [F.sum(F.when(F.col("what") == "*", F.col("n"))).cast("bigint").alias(count_name)]
    for col, name in distinct.items():
        aggs.append(F.count_distinct(F.when(F.col("what") == col, F.col("value"))).alias(name))
    return stored.groupBy(*keys).agg(*aggs)


def _stream_counts(spark, source, out_dir, prepare, keys, distinct_cols, max_files_per_trigger, once):
    stream = read_action_stream(spark, source, max_files_per_trigger)
    path = os.path.join(out_dir, "partials")
    return _run(
        stream.writeStream.foreachBatch(_batch_writer(path, lambda b: _count_partials(prepare(b), keys, distinct_cols))),
        os.path.join(out_dir, "_checkpoints", "partials"),
        once,
    )


def stream_daily_active_users(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Per log date: distinct users and sessions, and rows, maintained over the stream."""
    return _stream_counts(spark, source, out_dir, lambda b: b, ["date"], ["user_id", "session_id"], max_files_per_trigger, once)


def daily_active_users_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "date string, what string, value string, n bigint, batch_id bigint"
    df = _merge_counts(spark, os.path.join(out_dir, "partials"), ["date"], "actions", {"user_id": "users", "session_id": "sessions"}, schema)
    return df.select("date", "users", "sessions", "actions")


def _searches(b: DataFrame) -> DataFrame:
    kw = F.col("search_keyword")
    return b.where(kw.isNotNull() & (kw != "")).withColumnRenamed("search_keyword", "keyword")


def stream_keyword_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Per keyword: searches, distinct sessions and users, maintained over the stream."""
    return _stream_counts(spark, source, out_dir, _searches, ["keyword"], ["session_id", "user_id"], max_files_per_trigger, once)


def keyword_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "keyword string, what string, value string, n bigint, batch_id bigint"
    df = _merge_counts(spark, os.path.join(out_dir, "partials"), ["keyword"], "searches", {"session_id": "sessions", "user_id": "users"}, schema)
    return df.select("keyword", "searches", "sessions", "users")


def _hourly(b: DataFrame) -> DataFrame:
    hour = utc_hour(parse_action_time("action_time"))
    return b.select("session_id", action_kind().alias("kind"), hour.alias("hour")).where(F.col("hour").isNotNull())


def stream_hourly_action_counts(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Per UTC hour and kind: rows and distinct sessions; late rows still update their hour."""
    return _stream_counts(spark, source, out_dir, _hourly, ["hour", "kind"], ["session_id"], max_files_per_trigger, once)


def hourly_action_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "hour timestamp, kind string, what string, value string, n bigint, batch_id bigint"
    df = _merge_counts(spark, os.path.join(out_dir, "partials"), ["hour", "kind"], "actions", {"session_id": "sessions"}, schema)
    return df.select("hour", "kind", "actions", "sessions")


# -- session profiles and task matches --------------------------------------------------

_CHANGES = T.StructType(
    [*schemas.ENRICHED_SCHEMA.fields, T.StructField("matched", T.BooleanType()), T.StructField("batch_id", T.LongType())]
)

_PARTIALS = (
    "session_id string, user_id bigint, keywords array<string>, categories array<bigint>, "
    "first_ts timestamp, last_ts timestamp, steps bigint, batch_id bigint"
)


def stream_session_profiles(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, once: bool = True):
    """Partial session profiles per micro-batch; the profile table merges them by session."""
    stream = read_action_stream(spark, source, max_files_per_trigger)
    path = os.path.join(out_dir, "partials")
    return _run(
        stream.writeStream.foreachBatch(_batch_writer(path, lambda b: session_partials(b))),
        os.path.join(out_dir, "_checkpoints", "partials"),
        once,
    )


def session_profiles_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current profiles: all stored partials merged per session."""
    partials = spark.read.schema(_PARTIALS).parquet(os.path.join(out_dir, "partials")).drop("batch_id")
    return merge_partials(partials).select(*PROFILE_COLUMNS)


def publish_session_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the current profiles as a table keyed by session id (``out_dir/profiles``) and return it."""
    path = os.path.join(out_dir, "profiles")
    session_profiles_result(spark, out_dir).sortWithinPartitions("session_id").write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.PROFILE_SCHEMA).parquet(path)


def stream_task_matches(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    criteria: Criteria,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Sessions matching one task, kept current as rows arrive.

    The in-range rows feed a streaming aggregation per session, whose state
    store holds each session's profile so far; in update mode every batch
    sees only the sessions that changed.  Those are joined to the static user
    table and appended to a ``changes`` log with their current ``matched``
    flag (false too when the owner has no profile, so an earlier match is
    withdrawn).  Writes are keyed by batch id, so a replayed batch replaces
    its own output.
    """
    from sessionlens.operators.criteria import filter_date_range
    from sessionlens.operators.sessions import aggregate_sessions

    changes_path = os.path.join(out_dir, "changes")
    predicate = criteria.predicate()
    user_side = users.select("user_id", "age", "professional", "city", "sex").withColumn("_known", F.lit(True))

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.join(user_side, "user_id", "left")
            .select(*ENRICHED_COLUMNS, F.coalesce(F.col("_known") & predicate, F.lit(False)).alias("matched"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changes_path)
        )

    stream = read_action_stream(spark, source, max_files_per_trigger)
    profiles = aggregate_sessions(filter_date_range(stream, criteria.start_date, criteria.end_date))
    return _run(
        profiles.writeStream.outputMode("update").foreachBatch(write),
        os.path.join(out_dir, "_checkpoints", "profiles"),
        once,
    )


def task_match_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log of match states: one set of rows per changed session and batch."""
    return spark.read.schema(_CHANGES).parquet(os.path.join(out_dir, "changes"))


def task_matches_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current matching sessions: each session's rows from its latest batch that match."""
    changes = task_match_changes(spark, out_dir)
    latest = changes.groupBy("session_id").agg(F.max("batch_id").alias("batch_id"))
    return changes.join(latest, ["session_id", "batch_id"]).where("matched").select(*ENRICHED_COLUMNS)


# -- event-time windows with a watermark ------------------------------------------------


def stream_windowed_counts_with_watermark(
    spark: SparkSession,
    source: str,
    out_dir: str,
    delay: str = "2 hours",
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Rows per hour of action time, each hour emitted once the watermark passes it.

    Rows arriving after their hour has closed are dropped by the watermark;
    rows with invalid times have no event time and are skipped.
    """
    stream = read_action_stream(spark, source, max_files_per_trigger)
    counts = (
        stream.select(parse_action_time("action_time").alias("ts"))
        .where(F.col("ts").isNotNull())
        .withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("actions"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "actions")
    )
    return _run(
        counts.writeStream.outputMode("append").format("parquet").option("path", os.path.join(out_dir, "hours")),
        os.path.join(out_dir, "_checkpoints", "hours"),
        once,
    )


def windowed_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("hour_start timestamp, hour_end timestamp, actions bigint").parquet(os.path.join(out_dir, "hours"))
