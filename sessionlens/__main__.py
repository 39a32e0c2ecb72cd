"""Run one stored task and print its report.

    spark-submit --py-files sessionlens.zip sessionlens/__main__.py TASK_ID --folder /data/clicklog
    python -m sessionlens TASK_ID --folder /data/clicklog
    python -m sessionlens TASK_ID --database shop
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sessionlens.plans.report import report_lines
from sessionlens.plans.tasks import TaskNotFound
from sessionlens.sources import tables


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sessionlens", description="Run one stored session analysis and print its report.")
    parser.add_argument("task_id", type=int)
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--folder", help="folder with a Parquet table for each name")
    place.add_argument("--database", help="catalog database with the tables")
    options = parser.parse_args(arguments)

    def source(name: str) -> str:
        return tables.table_path(options.folder, name) if options.folder else f"{options.database}.{name}"

    spark = SparkSession.builder.appName(f"sessionlens task {options.task_id}").getOrCreate()
    actions, users, tasks = (
        read(spark, source(name))
        for read, name in ((tables.read_actions, "visit_actions"), (tables.read_users, "user_profiles"), (tables.read_tasks, "tasks"))
    )
    try:
        lines = report_lines(actions, users, tasks, options.task_id)
    except (TaskNotFound, ValueError) as problem:
        print(f"sessionlens: {problem}", file=sys.stderr)
        return 1
    print("\n".join(lines))
    return 0


if __name__ == "__main__":
    sys.exit(main())
