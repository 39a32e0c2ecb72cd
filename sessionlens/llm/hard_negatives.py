"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector is stored with its norm and its angles to a few reference
directions.  For two vectors the triangle inequality on angles bounds the angle
between them, by |a-b| from below and a+b from above, for each reference.  The
tightest bounds, as cosines times both norms and widened by the rounding error,
enclose the score.  Only vectors whose interval overlaps a wanted range of
scores are scored, and then exactly, in integers.

The anchors are taken in blocks of bounded size, each sent to all executors;
a block passes over the stored vectors twice, first for the anchors' positives,
then for the negatives near them.  Each task keeps the best few of each anchor
and range, so what is merged doesn't grow with the vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.runtime import materialize, new_output_dir

# Components are multiplied by this and rounded down.
SCALE = 256
REFERENCES = 8
# Vectors from which the references are made, and anchors in a block.
REFERENCE_ROWS = 2000
BLOCK_ANCHORS, BLOCK_NUMBERS = 4096, 1 << 22
# Rounding error of a cosine that went through angles, and the most that floating-point sums of integers hold exactly.
ERROR, EXACT = 1e-7, 2.0**53

_FOUND = "anchor_id long, target long, id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of equal length; a shorter vector ends in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    numbers = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=0)), numbers.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = numbers
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms, norms, 1)


def reference_directions(sample: np.ndarray, count: int = REFERENCES, rounds: int = 5) -> np.ndarray:
    """Unit vectors in the middle of groups of the sample; any directions give right results, close ones leave less to score."""
    rows = _unit(sample)
    centres = rows[:count]
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def store_vectors(df: DataFrame, anchors: Column, key: str, label: str, vector: str) -> DataFrame:
    """A written table (id, label, anchor, parts, norm, angles) of the rows that take part."""
    number = F.col(vector).cast("array<double>")
    whole = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
    parts = F.transform(number, lambda x: F.floor(x * SCALE)).cast("array<long>")
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), parts.alias("parts"))
    sample = rows.select("id", "parts").orderBy(F.xxhash64("id"), "id").limit(REFERENCE_ROWS).toArrow()
    references = reference_directions(_matrix(sample["parts"].combine_chunks()).astype(float)) if len(sample) else np.zeros((0, 0))

    def measure(batches):
        for batch in batches:
            x = _matrix(batch.column("parts")).astype(float)
            wide = np.zeros((len(x), max(x.shape[1], references.shape[1])))
            wide[:, : x.shape[1]] = x
            known = np.zeros((len(references), wide.shape[1]))
            known[:, : references.shape[1]] = references
            angles = np.arccos(np.clip(_unit(wide) @ known.T, -1, 1))
            flat = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, max(len(references), 1), dtype=np.int32)[: len(x) + 1], angles.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.linalg.norm(x, axis=1)), flat], [*batch.schema.names, "norm", "angles"])

    stored = rows.mapInArrow(measure, "id long, label string, anchor boolean, parts array<long>, norm double, angles array<double>")
    return materialize(stored, "vectors")


class _Best:
    """The highest scores of one range, ties by smaller id; an id counts once."""

    def __init__(self, low: float, high: float, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> float:
        """What a score must reach to enter."""
        return self.low if len(self.ids) < self.keep else max(self.low, self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))
            _, first = np.unique(ids[order], return_index=True)
            order = order[np.sort(first)[: self.keep]]
            self.scores, self.ids = scores[order], ids[order]


def _search(stored: DataFrame, anchors: list[Row], ranges: list[dict[int, tuple[float, float]]], wanted: Callable, keep: int) -> DataFrame:
    """Per anchor and range of scores (``target``: (low, high)), the best rows that ``wanted(labels, label)`` allows, of each task."""
    sent = stored.sparkSession.sparkContext.broadcast([(a["id"], a["label"], np.array(a["parts"]), a["norm"], np.array(a["angles"]), r) for a, r in zip(anchors, ranges) if r])

    def search(batches):
        own = [(*rest, {t: _Best(*r, keep) for t, r in targets.items()}) for *rest, targets in sent.value]
        for batch in batches:
            parts, norms, ids = _matrix(batch.column("parts")), batch.column("norm").to_numpy(), batch.column("id").to_numpy()
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            angles = _matrix(batch.column("angles")).T
            cosines, sines, numbers = np.cos(angles), np.sin(angles), parts.astype(float)
            of_label = {label: np.flatnonzero(wanted(labels, label)) for label in {a[1] for a in own}}
            for anchor, label, vector, norm, angle, best in own:
                rows = of_label[label]
                near, far = np.cos(angle)[:, None] * cosines[:, rows], np.sin(angle)[:, None] * sines[:, rows]
                size = norm * norms[rows]
                error = ERROR * size + 1e-6
                upper = size * (near + far).min(axis=0, initial=1) + error
                lower = size * (near - far).max(axis=0, initial=-1) - error
                overlap = np.zeros(len(rows), bool)
                for b in best.values():
                    overlap |= (upper >= b.least()) & (lower <= b.high)
                rows = rows[overlap & (ids[rows] != anchor)]
                width = min(len(vector), parts.shape[1])
                if size.max(initial=0) < EXACT:
                    scores = (numbers[rows, :width] @ vector[:width].astype(float)).astype(np.int64)
                else:
                    scores = parts[rows, :width] @ vector[:width]
                for b in best.values():
                    b.add(scores, ids[rows])
        found = [(anchor, t, i, s) for anchor, *_, best in own for t, b in best.items() for i, s in zip(b.ids.tolist(), b.scores.tolist())]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "target", "id", "score"])

    found = stored.select("id", "label", "parts", "norm", "angles").mapInArrow(search, _FOUND)
    single = found.groupBy("anchor_id", "target", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor_id", "target").orderBy(F.col("score").desc(), "id")
    return single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, key: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score nearly as high.

    A row's score is its integer inner product with the anchor.  A negative
    scores from ``percent`` per cent of the positive's score up to that score.
    Higher scores come first, ties by smaller id.

    Rows with a null id, label, vector or component, or with a component that
    is not finite, take no part.  Repeated rows count once.  A shorter vector
    counts as one that ends in zeros; a zero vector scores 0.  An empty table,
    or one without anchors, gives no rows.
    """
    spark = df.sparkSession
    stored = store_vectors(df, anchors, key, label, vector)
    candidates = stored.where("anchor").select("id", "label", "parts", "norm", "angles")
    path, last = new_output_dir(spark, "hard_negatives"), None
    size = BLOCK_ANCHORS
    while True:
        following = candidates if last is None else candidates.where(F.col("id") > last)
        width = following.agg(F.max(F.size("parts"))).first()[0]
        if width is None:
            break
        size = max(min(BLOCK_ANCHORS, BLOCK_NUMBERS // max(width, 1)), 1)
        block = following.groupBy("id").agg(F.min(F.struct("label", "parts", "norm", "angles")).alias("a")).select("id", "a.*").orderBy("id").limit(size).collect()
        last = block[-1]["id"]
        everything = [{0: (-np.inf, np.inf)}] * len(block)
        close: dict[int, dict[int, int]] = {a["id"]: {} for a in block}
        for row in _search(stored, block, everything, lambda labels, own: labels == own, positives).collect():
            close[row["anchor_id"]][row["id"]] = row["score"]
        ranges = [{i: (-(-percent * s // 100), s) for i, s in close[a["id"]].items() if s >= 0} for a in block]
        scores = spark.createDataFrame([(a, i, s) for a, found in close.items() for i, s in found.items()], "anchor_id long, target long, positive_score long")
        result = _search(stored, block, ranges, lambda labels, own: labels != own, negatives).join(F.broadcast(scores), ["anchor_id", "target"])
        result.select(
            "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(_RESULT).parquet(path) if last is not None else spark.createDataFrame([], _RESULT)
