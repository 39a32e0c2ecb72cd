"""Mix sources to target weights by repeating and sampling whole documents.

A word budget is poured over the sources in proportion to their weights.  A
source holds at most ``max_epochs`` times its own size; what it can't hold is
shared among the others by weight, and so on until none overflows.  The level
at which this settles follows from one ordered pass over the sources: those
with the least room per unit of weight fill up first.

A source's documents are then taken whole as often as fits, and once more in
seeded random order as far as the rest of the target reaches.  The place in
that order where the target is met is found from sums over 1,024 ranges of the
random key and the rows of a single range, so no source passes through one
task, and the copies of a document follow from its key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.llm.native import random_key, words
from sessionlens.runtime import materialize

WEIGHTS = (5.0, 2.0, 1.0)
RANGE_BITS = 10
KEY_BITS = 62


def source_targets(sizes: DataFrame, budget_share: float, max_epochs: float, weights: tuple = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size); weights repeat over the sources in order, null last."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    room = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(max_epochs))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    left = F.lit(budget_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = room.withColumn("level", left / open_weight)
    settled = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("settled", settled).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("settled") * F.col("weight"), F.col("cap"))).alias("target")
    )


def mixing_plan(sized: DataFrame, budget_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """From rows (source, size, mix_key): per source its size, target, whole repetitions and ``last_key``.

    Documents whose key is at most ``last_key`` are taken once more.
    """
    piece = F.shiftright("mix_key", KEY_BITS - RANGE_BITS)
    ranges = sized.groupBy("source", piece.alias("piece")).agg(F.sum("size").alias("piece_size"))
    sizes = ranges.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    targets = source_targets(sizes, budget_share, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    same_source = F.col("t.source").eqNullSafe(F.col("r.source"))
    before = F.sum("piece_size").over(Window.partitionBy("source").orderBy("piece")) - F.col("piece_size")
    crossing = (
        ranges.withColumn("before", before).alias("r").join(targets.alias("t"), same_source)
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("piece_size")))
        .select("r.source", "r.piece", "before", "rest")
    )
    in_range = sized.withColumn("piece", piece).alias("s").join(
        crossing.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.piece") == F.col("c.piece"))
    )
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("c.source").orderBy("mix_key"))
    steps = in_range.select("c.source", "mix_key", "rest", reached.alias("reached")).union(
        crossing.select("source", F.shiftleft("piece", KEY_BITS - RANGE_BITS) - 1, "rest", "before")
    )
    last = steps.groupBy("source").agg(F.min_by("mix_key", F.struct(F.abs(F.col("reached") - F.col("rest")), "mix_key")).alias("last_key"))
    plan = targets.alias("t").join(last.alias("r"), same_source, "left").select(
        "t.source", "source_size", "target", "whole", F.coalesce("last_key", F.lit(-1)).alias("last_key")
    )
    # as a table of known size, Spark can send it to the rows instead of dealing the rows out by source
    return materialize(plan, "mixing_plan")


def mix_key(df: DataFrame, seed: int, key: str, text: str) -> Column:
    return random_key(seed, df[key], df[text])


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mix_sizes(df: DataFrame, seed: int = 17, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(key, source, size, mix_key) of every row, written once because several steps read it."""
    return materialize(
        df.select(F.col(key), F.col(source).alias("source"), word_count(df[text]).alias("size"), mix_key(df, seed, key, text).alias("mix_key")),
        "mix_sizes",
    )


def copies(row: str = "d", plan: str = "p") -> Column:
    return F.col(f"{plan}.whole") + F.when(F.col(f"{row}.mix_key") <= F.col(f"{plan}.last_key"), 1).otherwise(0)


def taken_words(df: DataFrame, **columns) -> DataFrame:
    """What the mix takes of every row: key, size, source_size, target (its source's), copies and taken.

    Null and empty texts have size 0 and take nothing; null is a source of its
    own; repeated rows share a key and are taken together.
    """
    sized = mix_sizes(df, **columns)
    key = sized.columns[0]
    return (
        sized.alias("d").join(mixing_plan(sized).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select(f"d.{key}", "size", "source_size", "target", copies().cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(df: DataFrame, seed: int = 17, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``df``, each as many times as the mix takes it.  Only the small plan is joined, so texts aren't shuffled."""
    plan = mixing_plan(mix_sizes(df, seed, key, source, text))
    keyed = df.select(F.struct(*df.columns).alias("row"), df[source].alias("source"), mix_key(df, seed, key, text).alias("mix_key")).alias("d")
    joined = keyed.join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), copies().cast("int")))).select("row.*")
