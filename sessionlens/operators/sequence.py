"""Position and predecessor of each row within its group, safe for huge groups.

A window partitioned by the group key would put a whole group in one task,
and one user or session can own a large share of the data.  Here the rows are
range-partitioned on (key, order columns), which splits a hot key over many
partitions; the assignment is frozen by writing it to the checkpoint folder.  Windows then run per
(key, partition), which is bounded, and the few boundaries are stitched from
a summary with one row per (key, partition): how many rows of the key precede
each partition, and which row of the key comes last before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.runtime import materialize


def _range_parted(df: DataFrame, cols, partitions: int | None) -> DataFrame:
    """Range-partition on ``cols``.  Without an explicit count, AQE may merge
    adjacent small partitions (order is kept); large ones, such as the
    pieces of a hot key, stay apart."""
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def in_order(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """The rows written as a table that is ordered by (key, order) from partition to partition; ``_part`` numbers these."""
    return materialize(
        _range_parted(df, [F.col(key), *[F.col(c) for c in order]], partitions).withColumn("_part", F.spark_partition_id()),
        "ordered",
    )


def add_predecessor(parted: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """``with_predecessor`` for rows that are ``in_order``; ``_part`` stays."""
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    summary = parted.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    across = Window.partitionBy(key).orderBy("_part")
    summary = summary.select(
        key,
        "_part",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_carry_in"),
    )
    within = Window.partitionBy(key, "_part").orderBy(*order)
    local = parted.select(
        *parted.columns,
        F.row_number().over(within).alias("_local"),
        *[F.lag(c).over(within).alias(f"_prev_{c}") for c in carry],
    )
    joined = local.join(summary, [key, "_part"], "inner")
    return joined.select(
        *parted.columns,
        (F.col("_offset") + F.col("_local")).alias("position"),
        *[
            F.when(F.col("_local") > 1, F.col(f"_prev_{c}")).otherwise(F.col("_carry_in")[c]).alias(f"prev_{c}")
            for c in carry
        ],
    )


def with_predecessor(df: DataFrame, key: str, order: list[str], carry: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based within ``key`` in ``order``) and ``prev_<c>`` for each carry column.

    ``order`` must make rows of a key distinct; the first row of a key gets
    null predecessors.
    """
    return add_predecessor(in_order(df, key, order, partitions), key, order, carry).drop("_part")


def running_sum(parted: DataFrame, key: str, order: list[str], column: str, name: str) -> DataFrame:
    """Add the sum of ``column`` over each row and those before it within ``key``, for rows that are ``in_order``; null adds 0."""
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parted.groupBy(key, "_part").agg(F.sum(column).alias("_sum"))
    sums = sums.select(key, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    local = parted.withColumn("_own", F.sum(column).over(within))
    total = F.col("_before") + F.coalesce("_own", F.lit(0))
    return local.join(sums, [key, "_part"]).select(*parted.columns, total.alias(name))


def carry_forward(parted: DataFrame, key: str, order: list[str], column: str, name: str) -> DataFrame:
    """Add the latest non-null ``column`` of each row and those before it within ``key``, for rows that are ``in_order``."""
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    given = F.when(F.col(column).isNotNull(), F.struct(*order, F.col(column).alias("_value")))
    latest = parted.groupBy(key, "_part").agg(F.max(given)["_value"].alias("_latest"))
    latest = latest.select(key, "_part", F.last("_latest", ignorenulls=True).over(before).alias("_before"))
    local = parted.withColumn("_own", F.last(column, ignorenulls=True).over(within))
    return local.join(latest, [key, "_part"]).select(*parted.columns, F.coalesce("_own", "_before").alias(name))


def dense_index(df: DataFrame, col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 1..N in ascending order, as int ``name``.

    The values are range-partitioned, numbered within each partition, and
    shifted by the sizes of the partitions before them (a table with one row
    per partition), so no single task sees all values.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    parted = materialize(_range_parted(values, [F.col(col)], partitions).withColumn("_part", F.spark_partition_id()), "dense_index")
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    local = parted.select(col, "_part", F.row_number().over(Window.partitionBy("_part").orderBy(col)).alias("_local"))
    return local.join(F.broadcast(offsets), "_part").select(col, (F.col("_offset") + F.col("_local")).cast("int").alias(name))
