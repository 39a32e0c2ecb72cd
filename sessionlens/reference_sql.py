"""Reference SQL for DuckDB that states what each query returns.

Each ``.sql`` file sits beside the code of its query and is named after it.
It reads the tables as views named ``visit_actions``, ``user_profiles``,
``profile_versions``, ``products``, ``tasks`` and ``session_records``.  Queries that take
parameters use ``:name`` placeholders, filled here with the jobs' defaults.
The test suite runs these against the Spark jobs on the same tables.
"""

from __future__ import annotations

from importlib import resources

from sessionlens import jobs

_PACKAGES = ("sessionlens.operators", "sessionlens.plans", "sessionlens.sources")

# Jobs that must return exactly what another query's SQL states: streaming and
# incremental versions end with the batch result, the streamed task matches
# with the single-task analysis.
SAME_RESULT_AS = {
    "incremental_session_profiles": "aggregate_sessions",
    "stream_session_profiles": "aggregate_sessions",
    "stream_daily_active_users": "daily_active_users",
    "stream_keyword_counts": "keyword_search_counts",
    "stream_hourly_action_counts": "hourly_action_counts",
    "stream_dedupe_actions": "dedupe_actions",
    "stream_ingest_actions": "ingest_visit_actions",
    "stream_task_matches": "session_analysis",
}


def _parameters() -> dict[str, str]:
    c = jobs.EXAMPLE_CRITERIA

    def q(v: str | None) -> str:
        return "NULL" if v is None else "'" + v.replace("'", "''") + "'"

    return {
        ":task_id": str(jobs.EXAMPLE_TASK_ID),
        ":start_date": q(c.start_date),
        ":end_date": q(c.end_date),
        ":start_age": q(c.start_age),
        ":end_age": q(c.end_age),
        ":professionals": q(c.professionals),
        ":cities": q(c.cities),
        ":sex": q(c.sex),
        ":keywords": q(c.keywords),
        ":category_ids": q(c.category_ids),
        ":params": q(jobs.EXAMPLE_PARAMS),
        ":erased": "[" + ", ".join(map(str, jobs.EXAMPLE_ERASED_USERS)) + "]::BIGINT[]",
        ":flow": "[" + ", ".join(str(p) for p in jobs.EXAMPLE_PAGE_FLOW) + "]::BIGINT[]",
    }


def reference_sql(name: str) -> str | None:
    """The reference SQL of one query with parameters filled, or None."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            text = f.read_text(encoding="utf-8")
            for key, value in sorted(_parameters().items(), key=lambda kv: -len(kv[0])):
                text = text.replace(key, value)
            return text
    return None


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                name = f.name[: -len(".sql")]
                out[name] = reference_sql(name)
    for name, same in SAME_RESULT_AS.items():
        out[name] = reference_sql(same)
    return out
