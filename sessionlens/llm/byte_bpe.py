"""Byte-level BPE encoding and decoding with a given rank table.

A text is cut by the split pattern, and each piece is merged on its own.  The
pairs of a short piece are few, so the leftmost one of lowest rank is looked
for again after each merge.  For a long piece a segment tree over its byte
positions keeps that pair at its root.  A merge changes three leaves (the
merged pair, its left neighbour and the position that vanishes), each in
logarithmic time, so even a piece of a million bytes takes n log n steps.

Common words repeat a lot, so the ids of short stretches of text are cached in
each Python worker.  The cache is small: a worker keeps it for as long as it
lives, also while it does other work.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import regex
from pyspark.sql import DataFrame

from sessionlens.llm.python_map import map_text, text_function

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space before a visible character always starts a new piece.
_STRETCH = re.compile(r"(?= \S)")
_CACHED = 300_000
_CACHED_LENGTH = 40
# Up to this many bytes a piece is merged without a tree.
_SHORT = 64
_NONE = 1 << 62
_NOTHING: dict[int, int] = {}


class _Stretches(dict):
    """The encoded short stretches of text met lately; others are encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, stretch: str) -> bytes:
        ids = self.encode(stretch)
        if len(stretch) <= _CACHED_LENGTH:
            if len(self) >= _CACHED:
                self.clear()
            self[stretch] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one rank table, given as the text of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = [self.ranks.get(bytes([value])) for value in range(256)]
        # the token that each token makes with the one after it
        self.joined = defaultdict(dict)
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.joined[left][right] = rank
        self.joined = {rank: self.joined.get(rank, _NOTHING) for rank in self.tokens}
        self.pieces = regex.compile(PATTERN)
        self.stretches = _Stretches(self._encode_stretch)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ids = [*map(self.bytes.__getitem__, piece)]
        return self._merge_short(ids) if len(piece) <= _SHORT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        joined = self.joined
        ranks = [joined[left].get(right, _NONE) for left, right in pairwise(ids)]
        while ranks and (rank := min(ranks)) != _NONE:
            i = ranks.index(rank)
            ids[i] = rank
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = joined[ids[i - 1]].get(rank, _NONE)
            if i < len(ranks):
                ranks[i] = joined[rank].get(ids[i + 1], _NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        n = len(ids)
        joined = self.joined
        after, before = list(range(1, n + 1)), list(range(-1, n))
        size = 1 << (n - 1).bit_length()
        # a leaf holds rank and position in one number, so that min() is also leftmost
        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            rank = joined[ids[i]].get(ids[i + 1])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NONE:
            rank, i = tree[1] >> 32, tree[1] & 0xFFFFFFFF
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], after[i], before[right] = rank, right, i
            changed = [(gone, None), (i, joined[rank].get(ids[right]) if right < n else None)]
            if left >= 0:
                changed.append((left, joined[ids[left]].get(rank)))
            for position, rank in changed:
                node = size + position
                low = _NONE if rank is None else rank << 32 | position
                while tree[node] != low:
                    tree[node] = low
                    if node == 1:
                        break
                    beside = tree[node ^ 1]
                    node >>= 1
                    low = low if low < beside else beside
        out, i = [], 0
        while i < n:
            out.append(ids[i])
            i = after[i]
        return out

    def _encode_stretch(self, stretch: str) -> bytes:
        ids = array("I")
        for piece in self.pieces.findall(stretch):
            ids.extend(self.merge(piece.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> array:
        """The ids of a text, without special tokens."""
        ids = array("I")
        ids.frombytes(b"".join(map(self.stretches.__getitem__, _STRETCH.split(text))))
        return ids

    def decode(self, ids) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _rank_table(df: DataFrame, path: str):
    """The rank table, read where the job starts and sent to each executor once; a vocabulary is of fixed size."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def little_endian(ids: array) -> bytes:
    if array("I", [1]).tobytes()[0] == 0:
        ids = ids[:]
        ids.byteswap()
    return ids.tobytes()


def token_digests(df: DataFrame, rank_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return counts and digests.

    Adds ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (the decoded bytes).  Null is the empty
    text: no tokens, and the digests of nothing.
    """
    ranks = _rank_table(df, rank_path)

    def digest(value: str) -> tuple:
        coder = _coder(ranks.value)
        ids = coder.encode(value)
        return len(ids), hashlib.sha256(little_endian(ids)).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    return map_text(df, keep, text, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize(df: DataFrame, rank_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int), ``n_tokens`` and ``restored``: whether decoding gives the text's bytes back.

    Null and empty texts have no tokens; repeated rows have the same.
    """
    ranks = _rank_table(df, rank_path)

    def encode(value: str) -> dict:
        coder = _coder(ranks.value)
        ids = coder.encode(value)
        return {"token_ids": ids, "n_tokens": len(ids), "restored": coder.decode(ids) == value.encode()}

    tokens = text_function(encode, "token_ids array<int>, n_tokens long, restored boolean")
    return df.select(*keep, tokens(text).alias("tokens")).select(*keep, "tokens.*")
