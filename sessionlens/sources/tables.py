"""Table readers.

Each reader accepts a path to a Parquet file or folder, a catalog table name,
or an existing DataFrame, and returns the declared columns selected by name in
the declared order and types.  Selecting by name (not position) lets Catalyst
prune every column a later step does not use, right down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens import schemas



def _load(spark: SparkSession, source, schema: T.StructType) -> DataFrame:
    if isinstance(source, DataFrame):
        df = source
    elif isinstance(source, str) and (
        "/" in source or source.endswith(".parquet") or os.path.exists(source)
    ):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    """Path of one table inside a folder holding one Parquet file per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_actions(spark: SparkSession, source) -> DataFrame:
    """The action log with its 13 declared columns."""
    return _load(spark, source, schemas.ACTIONS)


def read_users(spark: SparkSession, source) -> DataFrame:
    """User profiles with their 7 declared columns."""
    return _load(spark, source, schemas.USERS)


def read_profile_versions(spark: SparkSession, source) -> DataFrame:
    """Dated profile rows with their 8 declared columns."""
    return _load(spark, source, schemas.PROFILE_VERSIONS)


def read_products(spark: SparkSession, source) -> DataFrame:
    return _load(spark, source, schemas.PRODUCTS)


def read_tasks(spark: SparkSession, source) -> DataFrame:
    return _load(spark, source, schemas.TASKS)


def read_session_records(spark: SparkSession, source) -> DataFrame:
    return _load(spark, source, schemas.SESSION_RECORDS)


def scan_actions(spark: SparkSession, source) -> DataFrame:
    """Every action row, repeated rows kept, declared columns by name."""
    return read_actions(spark, source)


def scan_users(spark: SparkSession, source) -> DataFrame:
    """Every profile row, repeated and conflicting rows kept."""
    return read_users(spark, source)


def read_tasks_jdbc(spark: SparkSession, url: str, table: str = "task", **options) -> DataFrame:
    """Stored tasks from a relational database through Spark's JDBC source."""
    df = spark.read.jdbc(url, table, properties=options)
    return _load(spark, df, schemas.TASKS)
