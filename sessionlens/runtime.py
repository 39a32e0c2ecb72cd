"""Session-level helpers: where to put checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Where a local session without ``spark.checkpoint.dir`` keeps the folder
# made for it (the core setting itself cannot change once a session runs).
LOCAL_FOLDER_KEY = "sessionlens.local.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already
    set on the SparkContext).  Only a local-mode session may fall back to a
    fresh folder of its own; on a cluster a machine-local folder would be lost
    with its executor, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get(LOCAL_FOLDER_KEY, None)
        or sc.getCheckpointDir()
    )
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="sessionlens-checkpoint-")
        spark.conf.set(LOCAL_FOLDER_KEY, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.join(root, "sessionlens", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and read it back.

    Like ``checkpoint()`` this cuts the lineage and freezes non-deterministic
    values (such as a partition assignment), so a lost executor never forces a
    recomputation that could differ; as a columnar table it is cheaper to
    write and read than serialised rows.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Largest table that a job broadcasts after measuring it.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Measure a small side, up to ``max_rows + 1`` rows of it, to prove that it can be broadcast."""
    size = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    rows, length = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return rows <= max_rows and length <= max_bytes
