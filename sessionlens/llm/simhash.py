"""Near-duplicate groups by SimHash, found with pigeonring filtering.

Fingerprints of 64 bits are cut into five segments laid in a ring.  If two
fingerprints differ in at most four bits, then from some segment on every
chain of segments stays within its share of the budget: no differing bit in
the first, at most one in the first two, two in three, and three in four.  The
first two steps serve as the join key: one side offers its bits in two
neighbouring segments, the other also every version of them with one bit of
the second segment turned over.  The longer chains prune candidates before the
full distance is taken.

Fingerprints that meet under a key are first compared with the smallest of
them; two that are both near it are in one group already, and are not paired.
Equal texts have equal fingerprints and take part once, however many they are.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.python_map import map_text, text_function
from sessionlens.operators.components import connected_components
from sessionlens.runtime import materialize

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
SEED = 42
# First bit of each segment, and the end.
SEGMENTS = (0, 13, 26, 39, 52, 64)
_LANES = np.uint64(0x0101010101010101)


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first.

    Eight bits, one in each byte, are summed at once over up to 255 hashes.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: str) -> int:
    """Signed 64-bit SimHash of the word shingles of a text, A-Z in lower case; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - SHINGLE_WORDS + 1, 1)
    stops = ends[SHINGLE_WORDS - 1 :] if len(words) >= SHINGLE_WORDS else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())], np.uint64, last)
    bits = 2 * _set_bits(hashes) > last
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    return map_text(df, keep, text, lambda value: (fingerprint(value),), "fingerprint long")


def _mask(first: int, length: int) -> int:
    """The bits of ``length`` segments of the ring from ``first`` on, as a signed number."""
    bits = 0
    for segment in (i % 5 for i in range(first, first + length)):
        bits |= (1 << SEGMENTS[segment + 1]) - (1 << SEGMENTS[segment])
    return bits - (1 << 64) if bits >> 63 else bits


def _probes() -> list[tuple[int, int, int]]:
    """(first segment, mask of it and the next, bit to turn over or 0)."""
    out = []
    for first in range(5):
        second = (first + 1) % 5
        flips = [0, *(1 << bit for bit in range(SEGMENTS[second], SEGMENTS[second + 1]))]
        out += [(first, _mask(first, 2), flip - (1 << 64) if flip >> 63 else flip) for flip in flips]
    return out


def _keys(fingerprints: DataFrame, probes: list[tuple[int, int, int]]) -> DataFrame:
    table = ", ".join(f"named_struct('first', {a}, 'mask', {b}L, 'flip', {c}L)" if c != -(1 << 63) else f"named_struct('first', {a}, 'mask', {b}L, 'flip', bigint('{c}'))" for a, b, c in probes)
    return fingerprints.select("fingerprint", F.expr(f"inline(array({table}))")).select(
        "fingerprint", "first", ((F.col("fingerprint").bitwiseAND(F.col("mask"))).bitwiseXOR(F.col("flip"))).alias("bits")
    )


def _distance(a: str, b: str, mask: int = -1) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(mask)))


def _first_chain(a: str, b: str) -> Column:
    """The first segment from which all chains stay within their share, or null."""
    chains = []
    for first in range(5):
        within = _distance(a, b, _mask(first, 1)) == 0
        for length in range(2, 5):
            within &= _distance(a, b, _mask(first, length)) <= MAX_DISTANCE * length // 5
        chains.append(F.when(within, first))
    return F.coalesce(*chains)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, enough to connect all that differ in at most four bits.

    Each fingerprint has 69 keys, which Spark's size estimates don't count.  The
    joins are therefore told to merge: a small table of fingerprints would
    otherwise be broadcast with all its keys, through the driver's memory.
    """
    exact = _keys(fingerprints, [p for p in _probes() if p[2] == 0])
    probing = _keys(fingerprints, _probes())
    lowest = exact.groupBy("first", "bits").agg(F.min("fingerprint").alias("lowest"))
    near = _distance("fingerprint", "lowest") <= MAX_DISTANCE
    exact, probing = (x.join(lowest.hint("merge"), ["first", "bits"]).withColumn("near", near) for x in (exact, probing))
    stars = probing.where(F.col("near") & (F.col("fingerprint") != F.col("lowest"))).select(F.col("fingerprint").alias("a"), F.col("lowest").alias("b"))
    left = exact.select("first", "bits", F.col("fingerprint").alias("a"), F.col("near").alias("a_near"))
    right = probing.select("first", "bits", F.col("fingerprint").alias("b"), F.col("near").alias("b_near"))
    pairs = left.join(
        right.hint("merge"),
        (left["first"] == right["first"]) & (left["bits"] == right["bits"]) & (F.col("a") < F.col("b"))
        & ~(F.col("a_near") & F.col("b_near")) & (_distance("a", "b") <= MAX_DISTANCE) & (_first_chain("a", "b") == left["first"]),
    ).select("a", "b")
    return stars.union(pairs)


def near_duplicate_groups(prints: DataFrame, key: str) -> DataFrame:
    """From rows (key, fingerprint): per distinct fingerprint the smallest key of all that are linked to it, directly or not."""
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    components = connected_components(fingerprint_links(firsts.select("fingerprint")), "a", "b")
    rooted = firsts.join(components, firsts["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id")


def simhash_components(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint as 16 hex digits, component_id) of every row.

    Null and empty texts have the fingerprint zero and are linked like any
    other; an empty table gives an empty result.
    """
    prints = materialize(with_fingerprint(df, [key], text), "simhash")
    groups = near_duplicate_groups(prints, key)
    return prints.join(groups, "fingerprint").select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group, the one with the smallest key; of repeated rows also just one.

    Null and empty texts are one group, as they have the same fingerprint; a
    null key comes before all others.
    """
    number = F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    numbered = df.select(F.struct(*df.columns).alias("row"), number.alias("id"), text_function(fingerprint, "long")(text).alias("fingerprint"))
    prints = materialize(numbered, "simhash_rows")
    groups = near_duplicate_groups(prints, "id")
    return prints.join(groups, "fingerprint").where(F.col("id") == F.col("component_id")).select("row.*")
