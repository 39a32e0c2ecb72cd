"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that is kept from training; decided by its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], folds: int, fold: int) -> tuple[DataFrame, dict[int, int]]:
    """(doc_id, text, label) of at most ``most[value]`` labelled documents per label value, and how many there are of each.

    Rows of the held-out fold and rows without a label are left out.  The
    sample is the same in each run: the rows with the lowest hash of the key.
    """
    usable = labels.where(~held_out("doc_id", folds, fold) & F.col(label).isin(list(most))).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = dict(usable.groupBy("label").count().collect())
    parts = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for value, n in most.items()]
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.union(part)
    # the sample is bounded, so it may be sent to every executor
    return docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id"), counts
