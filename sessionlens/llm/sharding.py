"""A uniform shuffle of all rows into shards whose row counts differ by at most one.

The rows are first dealt into cells by a hash.  How many rows go from each
cell to each shard is then drawn, as a uniform shuffle of all rows would have
it: a matrix of counts whose rows add up to the cells and whose columns add up
to the shards.  Each cell is put in random order and cut by its row of the
matrix, the pieces change places, and each shard is put in random order again.
Only cell counts reach the driver.  Cells and shards are sorted in parts whose
number follows the size of the table, so no step needs all rows of one in a task.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.llm.native import random_key
from sessionlens.runtime import materialize

# Cells and shards are sorted in parts of about so many rows, however large the table is.
ROWS_SORTED_AT_ONCE = 4000

def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good`` + ``bad`` without putting back are good.

    Adds up probabilities from the likeliest count outwards until they pass a
    random number, so it takes about as many steps as the counts scatter.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    up = down = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - up
    above = below = mode
    while left > 0 and (up > 1e-300 or down > 1e-300):
        up = up * (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1)) if above < high else 0.0
        above = min(above + 1, high)
        left -= up
        if left <= 0:
            return above
        down = down * below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1)) if below > low else 0.0
        below = max(below - 1, low)
        left -= down
        if left <= 0:
            return below
    return mode


def exchange_counts(cells: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each cell, how many of its rows go to each shard."""
    rng = random.Random(seed)
    total = sum(cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for cell in cells:
        row, left, open_room = [], cell, sum(room)
        for s in range(shards):
            open_room -= room[s]
            sent = hypergeometric(rng, room[s], open_room, left)
            row.append(sent)
            left -= sent
            room[s] -= sent
        matrix.append(row)
    return matrix


def shard_rows(df: DataFrame, key: str, shards: int, seed: int = 29, cells: int = 512, sorted_at_once: int = ROWS_SORTED_AT_ONCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    The order is random but the same in each run for the same rows.  Rows that
    agree in every column change places freely, as nobody can tell them apart.
    An empty table stays empty; columns that are named shard or slot already
    are replaced.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    everything = [F.col("row")[c] for c in columns]
    rows = df.count()

    def block(order: Column, groups: int) -> Column:
        """One of as many parts of a group as keep each near ``sorted_at_once`` rows."""
        return F.pmod(F.shiftright(order, 32), F.lit(1 + rows // (groups * sorted_at_once)))

    cell = F.pmod(random_key(seed, F.col("row")[key], *everything), F.lit(cells)).cast("int")
    dealt = (
        df.select(F.struct(*columns).alias("row"))
        .select("row", cell.alias("shard_cell"), random_key(seed + 1, *everything).alias("shard_order"))
        .withColumn("shard_block", block(F.col("shard_order"), cells))
    )
    sizes = materialize(dealt.groupBy("shard_cell", "shard_block").agg(F.count(F.lit(1)).alias("n")), "shard_cells")
    counts = dict(sizes.groupBy("shard_cell").agg(F.sum("n")).collect())
    matrix = exchange_counts([counts.get(c, 0) for c in range(cells)], shards, seed)
    ends = [(c, [sum(row[: s + 1]) for s in range(shards)]) for c, row in enumerate(matrix)]
    cuts = spark.createDataFrame(ends, "shard_cell int, shard_ends array<bigint>")
    shard = F.size(F.filter("shard_ends", lambda end: end < F.col("shard_place")))
    order = random_key(seed + 2, *everything)
    exchanged = materialize(
        _placed(dealt, sizes, "shard_cell").join(cuts, "shard_cell")
        .select("row", shard.alias("shard"), order.alias("shard_order"))
        .withColumn("shard_block", block(F.col("shard_order"), shards)),
        "shards",
    )
    sizes = exchanged.groupBy("shard", "shard_block").agg(F.count(F.lit(1)).alias("n"))
    return _placed(exchanged, sizes, "shard").select("row.*", "shard", (F.col("shard_place") - 1).alias("slot"))


def _placed(df: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """Add ``shard_place``, from 1 in each group, by block and then by order; only blocks are sorted, and ``sizes`` says where each starts."""
    start = F.sum("n").over(Window.partitionBy(group).orderBy("shard_block")) - F.col("n")
    starts = sizes.select(group, "shard_block", start.alias("shard_start"))
    within = F.row_number().over(Window.partitionBy(group, "shard_block").orderBy("shard_order"))
    return df.withColumn("shard_within", within).join(starts, [group, "shard_block"]).withColumn("shard_place", F.col("shard_start") + F.col("shard_within"))


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write every row to the folder of its shard, ordered by slot."""
    placed = shard_rows(df, key, shards)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_sizes(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns, size and text_crc32: UTF-8 bytes of the text plus 8 for the key, and the text's checksum; null counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    return df.select(*keep, (F.octet_length(value) + 8).cast("long").alias("size"), F.crc32(value.cast("binary")).alias("text_crc32"))
