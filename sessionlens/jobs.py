"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

``tables_dir`` holds one Parquet file (or folder) per table: ``visit_actions``,
``user_profiles``, ``products``, ``tasks`` and ``session_records``.  Jobs that
take parameters default to the example task and example criteria below; pass
other values to analyse something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.operators import activity, bots, criteria, export, identity, keywords, models, page_graph, paths, products, profile_history, quality, sampling, sessions, visits
from sessionlens.operators.criteria import Criteria
from sessionlens.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from sessionlens.plans import analysis
from sessionlens.plans import incremental, report, session_table, task_log
from sessionlens.plans import tasks as task_plans
from sessionlens.runtime import materialize, new_output_dir
from sessionlens.sources import erasure, ingest, tables
from sessionlens.streaming import actions as stream_actions

# The stored task the task-driven jobs run by default: an eight-day range
# with an age range and four occupations, plus an empty sex ([""]) and an
# empty city list ([]), which both mean "no filter".
EXAMPLE_TASK_ID = 7

# Example criteria for the single-filter jobs.  They include a zero category,
# a zero-padded id that must not match, and text values with accents and CJK.
EXAMPLE_CRITERIA = Criteria(
    start_date="2026-05-14",
    end_date="2026-05-19",
    start_age="22",
    end_age="50",
    professionals="nurse,sales,engineer",
    cities="Suar Falls,Vevo,São Ostost",
    sex="female",
    keywords="nive,veha,金云山",
    category_ids="834,0,997,07",
)

# Example parameter object for the combined filter job, in stored-task form.
EXAMPLE_PARAMS = (
    '{"startAge":["18"],"endAge":["60"],"professionals":["teacher,nurse,sales"],'
    '"sex":["female"],"categoryIds":["834,997,447,0"]}'
)


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_actions(spark, tables.table_path(tables_dir, "visit_actions"))


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_users(spark, tables.table_path(tables_dir, "user_profiles"))


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_products(spark, tables.table_path(tables_dir, "products"))


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_tasks(spark, tables.table_path(tables_dir, "tasks"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_profile_versions(spark, tables.table_path(tables_dir, "profile_versions"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_session_records(spark, tables.table_path(tables_dir, "session_records"))


def _enriched_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.enrich_sessions(sessions.aggregate_sessions(_actions(spark, tables_dir)), _users(spark, tables_dir))


# -- scans and session profiles ------------------------------------------------


def scan_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_actions(spark, tables.table_path(tables_dir, "visit_actions"))


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_users(spark, tables.table_path(tables_dir, "user_profiles"))


def normalize_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.normalize_actions(_actions(spark, tables_dir))


def filter_date_range(spark: SparkSession, tables_dir: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    lo = start_date or EXAMPLE_CRITERIA.start_date
    hi = end_date or EXAMPLE_CRITERIA.end_date
    return criteria.filter_date_range(_actions(spark, tables_dir), lo, hi)


def aggregate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.aggregate_sessions(_actions(spark, tables_dir))


def session_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_keywords(_actions(spark, tables_dir))


def session_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_categories(_actions(spark, tables_dir))


def session_visit_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_visit_length(_actions(spark, tables_dir))


def session_step_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_step_length(_actions(spark, tables_dir))


def enrich_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched_all(spark, tables_dir)


def orphan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.orphan_sessions(sessions.aggregate_sessions(_actions(spark, tables_dir)), _users(spark, tables_dir))


def multi_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.multi_user_sessions(_actions(spark, tables_dir))


def cross_day_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.cross_day_sessions(_actions(spark, tables_dir))


# -- single filters over all joined profiles ------------------------------------


def filter_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = EXAMPLE_CRITERIA
    return criteria.filter_age_range(_enriched_all(spark, tables_dir), c.start_age, c.end_age)


def filter_professionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria.filter_professionals(_enriched_all(spark, tables_dir), EXAMPLE_CRITERIA.professionals)


def filter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria.filter_cities(_enriched_all(spark, tables_dir), EXAMPLE_CRITERIA.cities)


def filter_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria.filter_sex(_enriched_all(spark, tables_dir), EXAMPLE_CRITERIA.sex)


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria.filter_keywords(_enriched_all(spark, tables_dir), EXAMPLE_CRITERIA.keywords)


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria.filter_categories(_enriched_all(spark, tables_dir), EXAMPLE_CRITERIA.category_ids)


def filter_sessions(spark: SparkSession, tables_dir: str, params: str = EXAMPLE_PARAMS) -> DataFrame:
    crit = task_plans.criteria_from_json(spark, params)
    return criteria.filter_sessions(_enriched_all(spark, tables_dir), crit)


# -- stored tasks ----------------------------------------------------------------


def decode_task_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_plans.decode_task_params(_tasks(spark, tables_dir))


def lookup_task(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    return task_plans.lookup_task(_tasks(spark, tables_dir), task_id)


def task_param_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_plans.task_param_validation(_tasks(spark, tables_dir))


def session_analysis(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID, out_dir: str | None = None) -> DataFrame:
    """Run a stored task end to end: counts and previews are printed, selected profiles written and returned."""
    out = out_dir or new_output_dir(spark, "session_analysis")
    report = analysis.run_task_report(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir), task_id, out)
    print(f"task {task_id}: {report.sessions_before} joined sessions in range, {report.sessions_after} selected")
    report.preview.show(20, truncate=False)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(report.selected_path)


def session_counts(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    crit = task_plans.load_criteria(_tasks(spark, tables_dir), task_id)
    return analysis.session_counts(_actions(spark, tables_dir), _users(spark, tables_dir), crit)


def preview_sessions(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    crit = task_plans.load_criteria(_tasks(spark, tables_dir), task_id)
    return analysis.preview_sessions(_actions(spark, tables_dir), _users(spark, tables_dir), crit)


def session_analysis_all_tasks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stored task; results are written by task id, rejected tasks listed beside them."""
    out = out_dir or new_output_dir(spark, "session_analysis_all_tasks")
    path = analysis.run_all_tasks(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir), out)
    schema = T.StructType([*ENRICHED_SCHEMA.fields, T.StructField("task_id", T.LongType())])
    return spark.read.schema(schema).parquet(path).select("task_id", *ENRICHED_COLUMNS)


def session_report(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    """The printed report of a stored task, one row per entry; ``python -m sessionlens`` prints it."""
    return report.session_report(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir), task_id)


def task_run_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Run every stored task and return the log of the latest runs."""
    out = log_dir or new_output_dir(spark, "task_run_log")
    task_log.log_task_runs(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir), out)
    return task_log.read_task_log(spark, out)


def session_counts_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.session_counts_by_task(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir))


def filter_selectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.filter_selectivity(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir))


def top_categories_for_task(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    crit = task_plans.load_criteria(_tasks(spark, tables_dir), task_id)
    return analysis.top_categories(_actions(spark, tables_dir), _users(spark, tables_dir), crit)


def top_sessions_per_category(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    crit = task_plans.load_criteria(_tasks(spark, tables_dir), task_id)
    return analysis.top_sessions_per_category(_actions(spark, tables_dir), _users(spark, tables_dir), crit)


def sessions_by_profile_segment(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    selected = session_analysis(spark, tables_dir, task_id)
    return analysis.sessions_by_profile_segment(selected)


def session_length_distribution(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    crit = task_plans.load_criteria(_tasks(spark, tables_dir), task_id)
    selected = analysis.session_analysis(_actions(spark, tables_dir), _users(spark, tables_dir), crit)
    return analysis.session_length_distribution(selected)


def session_length_distribution_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.session_length_distribution_by_task(_actions(spark, tables_dir), _users(spark, tables_dir), _tasks(spark, tables_dir))


# -- activity, keywords, products --------------------------------------------------


def action_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.action_kind_counts(_actions(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(_actions(spark, tables_dir))


def city_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.city_action_counts(_actions(spark, tables_dir))


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_action_counts(_actions(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_activity_summary(_actions(spark, tables_dir))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_funnel(_actions(spark, tables_dir))


def session_stat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_stat_summary(_actions(spark, tables_dir))


def late_action_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_action_report(_actions(spark, tables_dir))


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_new_users(_actions(spark, tables_dir))


def keyword_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_search_counts(_actions(spark, tables_dir))


def approx_keyword_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.approx_keyword_sessions(_actions(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.approx_top_keywords(_actions(spark, tables_dir))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.approx_daily_users(_actions(spark, tables_dir))


def approx_visit_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.approx_visit_length_quantiles(_actions(spark, tables_dir))


def keyword_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_variant_groups(_actions(spark, tables_dir))


def keyword_category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_category_pairs(_actions(spark, tables_dir))


def top_sessions_by_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.top_sessions_by_steps(_actions(spark, tables_dir))


def category_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_action_counts(_actions(spark, tables_dir))


def order_to_pay_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.order_to_pay_conversion(_actions(spark, tables_dir))


def product_pair_co_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_pair_co_orders(_actions(spark, tables_dir))


def product_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_click_counts(_actions(spark, tables_dir), _products(spark, tables_dir))


def products_never_clicked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.products_never_clicked(_actions(spark, tables_dir), _products(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.related_products(_actions(spark, tables_dir))


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.unpaid_orders(_actions(spark, tables_dir), _products(spark, tables_dir))


def misspelt_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.misspelt_keywords(_actions(spark, tables_dir))


# -- visits and visitors -------------------------------------------------------------


def bot_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bots.bot_sessions(_actions(spark, tables_dir))


def keyword_payment_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.keyword_payment_attribution(_actions(spark, tables_dir))


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.user_visits(_actions(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.peak_concurrent_sessions(_actions(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.user_retention(_actions(spark, tables_dir))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.frequent_page_paths(_actions(spark, tables_dir))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_graph.page_importance(_actions(spark, tables_dir))


# -- data quality ------------------------------------------------------------------


def dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_actions(_actions(spark, tables_dir))


def quarantine_bad_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_bad_actions(_actions(spark, tables_dir))


def duplicate_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_user_report(_users(spark, tables_dir))


# -- export ------------------------------------------------------------------------


def render_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render every joined profile as a line, once, and write the lines as a text folder."""
    lines = materialize(export.render_sessions(_enriched_all(spark, tables_dir)), "session_lines")
    export.write_session_lines(lines, out_dir or new_output_dir(spark, "render_sessions"))
    return lines


def unpack_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.unpack_sessions(_records(spark, tables_dir))


# -- paths, identities, sampling ---------------------------------------------------

# Example page flow for the conversion job: the five most visited pages in order.
EXAMPLE_PAGE_FLOW = [1, 2, 3, 4, 5]
EXAMPLE_SAMPLE_FRACTION = 0.1
EXAMPLE_SAMPLE_SEED = 7


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.page_transitions(_actions(spark, tables_dir))


def page_flow_conversion(spark: SparkSession, tables_dir: str, flow: list[int] | None = None) -> DataFrame:
    return paths.page_flow_conversion(_actions(spark, tables_dir), flow or EXAMPLE_PAGE_FLOW)


def user_session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.user_session_gaps(_actions(spark, tables_dir))


def user_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.user_identity_clusters(_actions(spark, tables_dir))


def sample_sessions(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = EXAMPLE_SAMPLE_FRACTION,
    seed: int = EXAMPLE_SAMPLE_SEED,
) -> DataFrame:
    return sampling.sample_sessions(_actions(spark, tables_dir), fraction, seed)


# -- loading tables ------------------------------------------------------------------
#
# Loading jobs write into a new folder under the session's checkpoint folder
# (spark.checkpoint.dir, a shared location on a cluster) unless given one.


def ingest_visit_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "ingest_visit_actions")
    return ingest.ingest_visit_actions(spark, tables.table_path(tables_dir, "visit_actions"), out)


def ingest_user_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "ingest_user_profiles")
    return ingest.ingest_user_profiles(spark, tables.table_path(tables_dir, "user_profiles"), out)


def ingest_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "ingest_products")
    return ingest.ingest_products(spark, tables.table_path(tables_dir, "products"), out)


# Users that the erasure job removes unless given others: two with very many actions, and one that doesn't exist.
EXAMPLE_ERASED_USERS = [10000000003, 10000000006, 1]


def erase_users(spark: SparkSession, tables_dir: str, user_ids: list[int] | None = None) -> DataFrame:
    """Store the log and the profiles, erase users from both, and return the log that is left."""
    out = new_output_dir(spark, "erase_users")
    erasure.store_tables(_actions(spark, tables_dir), _users(spark, tables_dir), out)
    erasure.erase_users(spark, out, EXAMPLE_ERASED_USERS if user_ids is None else user_ids)
    return erasure.read_log(spark, out)


def user_profile_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profile history of every user; the current profiles and the rows without a valid time are written beside it."""
    out = out_dir or new_output_dir(spark, "user_profile_history")
    versions = _versions(spark, tables_dir)
    history = materialize(profile_history.user_profile_history(versions), "profile_history")
    profile_history.current_profiles(history).write.mode("overwrite").parquet(f"{out}/current")
    profile_history.undated_versions(versions).write.mode("overwrite").parquet(f"{out}/undated")
    return history


def clean_session_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the session table without bad or double-logged actions, each session once with its owner's current profile."""
    out = out_dir or new_output_dir(spark, "clean_session_table")
    return session_table.build_session_table(_actions(spark, tables_dir), _versions(spark, tables_dir), out)


def incremental_session_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the profile table date by date, in batches of a few dates.

    The log dates are processed in three runs, newest third first, then the
    first run is repeated; the table must come out as if built in one pass.
    """
    out = out_dir or new_output_dir(spark, "incremental_session_profiles")
    actions = _actions(spark, tables_dir)
    dates = [r["date"] for r in actions.select(F.col("date").cast("string").alias("date")).distinct().orderBy("date").collect()]
    third = max(1, len(dates) // 3)
    runs = [dates[2 * third :], dates[:third], dates[third : 2 * third], dates[2 * third :]]
    for run in runs:
        if run:
            incremental.update_partials(actions, run, out)
    return incremental.publish_profiles(spark, out)


# -- streaming -------------------------------------------------------------------------
#
# Each streaming job reads the action table as a file stream, processes what
# is there (a restart resumes from the checkpoint) and returns its result.


def _stream_source(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "visit_actions*")


def stream_ingest_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_ingest_actions")
    stream_actions.stream_ingest_actions(spark, _stream_source(tables_dir), out)
    return stream_actions.ingested_actions(spark, out)


def stream_dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_dedupe_actions")
    stream_actions.stream_dedupe_actions(spark, _stream_source(tables_dir), out)
    return stream_actions.deduped_actions(spark, out)


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_daily_active_users")
    stream_actions.stream_daily_active_users(spark, _stream_source(tables_dir), out)
    return stream_actions.daily_active_users_result(spark, out)


def stream_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_keyword_counts")
    stream_actions.stream_keyword_counts(spark, _stream_source(tables_dir), out)
    return stream_actions.keyword_counts_result(spark, out)


def stream_hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_hourly_action_counts")
    stream_actions.stream_hourly_action_counts(spark, _stream_source(tables_dir), out)
    return stream_actions.hourly_action_counts_result(spark, out)


def stream_session_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_session_profiles")
    stream_actions.stream_session_profiles(spark, _stream_source(tables_dir), out)
    return stream_actions.publish_session_profiles(spark, out)


def stream_task_matches(spark: SparkSession, tables_dir: str, task_id: int = EXAMPLE_TASK_ID) -> DataFrame:
    crit = task_plans.load_criteria(_tasks(spark, tables_dir), task_id)
    users = _users(spark, tables_dir)
    out = new_output_dir(spark, "stream_task_matches")
    stream_actions.stream_task_matches(spark, _stream_source(tables_dir), users, crit, out)
    return stream_actions.task_matches_result(spark, out)


def stream_windowed_counts_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_windowed_counts_with_watermark")
    stream_actions.stream_windowed_counts_with_watermark(spark, _stream_source(tables_dir), out)
    return stream_actions.windowed_counts_result(spark, out)


# -- learned models ----------------------------------------------------------------


def session_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.session_behaviour_clusters(_actions(spark, tables_dir))


def predict_session_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.predict_session_purchase(_actions(spark, tables_dir), _users(spark, tables_dir))


def predict_user_category_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.predict_user_category_interest(_actions(spark, tables_dir), _users(spark, tables_dir))
