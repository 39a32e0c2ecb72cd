"""The printed report of one stored task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.criteria import filter_sessions
from sessionlens.operators.export import render_sessions
from sessionlens.plans.analysis import PREVIEW_ORDER, enriched_in_range
from sessionlens.plans.tasks import load_criteria
from sessionlens.runtime import materialize

PREVIEWED = 10


def report_lines(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int) -> list[str]:
    """The number of sessions and the first of them, in the task's range and again after its criteria.

    The task is read once and its sessions are built once, so all entries
    belong together.
    """
    criteria = load_criteria(tasks, task_id)
    sessions = materialize(enriched_in_range(actions, users, criteria), "report_sessions")
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    lines = []
    for stage in (sessions, filter_sessions(sessions, criteria)):
        lines.append(str(stage.count()))
        lines += [row["line"] for row in render_sessions(stage.orderBy(*order).limit(PREVIEWED)).collect()]
    return lines


def session_report(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int) -> DataFrame:
    """The report as rows (line_number, line), printed entries in order."""
    lines = report_lines(actions, users, tasks, task_id)
    return actions.sparkSession.createDataFrame(list(enumerate(lines, 1)), "line_number int, line string")
