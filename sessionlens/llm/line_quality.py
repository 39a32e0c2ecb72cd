"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field sees simple measures of the line and of
its two neighbours (symbols, capitals, repeated words, repeated lines) and how
likely a good line follows a bad one.  Only documents have labels, so the lines
of a document first take its label; then lines of bad documents that look good
to the fitted field are relabelled, and it is fitted again.  A document's
quality is the mean probability of its lines to be good, weighted by their
lengths and brought to scale with the document labels.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.labelled import held_out, training_sample
from sessionlens.llm.python_map import map_text

FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.7
# Most labelled rows used for fitting, by label.  All of their lines are used.
TRAINING_ROWS = {1: 1500, 0: 1500}
# The chain is fitted on successive pieces of so many lines, so that long texts need no padding in short ones.
PIECE_LINES = 20
_MEASURES = 10

_CLASS = np.zeros(256, np.uint8)
_CLASS[[ord(c) for c in "#*$%&|<>{}~^=_@\\/"]] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[ord("!")] = 4


def line_measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of measures for each line that has a word, and the lines' lengths; a text without words is one empty line."""
    rows, lengths, earlier = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        raw = line.encode()
        kinds = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=5) / len(raw)
        echoes = sum(map(str.__eq__, words, words[1:])) / n
        few = max(0.0, 0.5 - len(set(words)) / n) if n >= 8 else 0.0
        rows.append((4 * kinds[1], kinds[2], 2 * kinds[3], 4 * kinds[4], echoes, few, min(math.log1p(n) / 5, 1.5), float(line in earlier), float(words[-1][-1] in ".!?\"'"), 1.0))
        lengths.append(len(line))
        earlier.add(line)
    if not rows:
        return np.zeros((1, _MEASURES)), np.ones(1)
    return np.array(rows), np.array(lengths, float)


def with_neighbours(measures: np.ndarray) -> np.ndarray:
    """The measures of each line, of the line before and of the line after (zeros at the ends)."""
    edge = np.zeros((1, measures.shape[1]))
    return np.hstack([measures, np.vstack([edge, measures[:-1]]), np.vstack([measures[1:], edge])])


class LineField:
    """Two-state chain: ``unary`` weighs a line's measures for "good", ``moves[a, b]`` a step from state a to b."""

    def __init__(self, unary: np.ndarray, moves: np.ndarray, scale: tuple[float, float] = (4.0, -2.0)):
        self.unary, self.moves, self.scale = unary, moves, scale

    def marginals(self, x: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line of each text, and expected moves; ``x`` is texts by lines by measures, ``used`` marks real lines."""
        texts, lines = used.shape
        state = np.stack([np.zeros((texts, lines)), x @ self.unary], axis=2) * used[:, :, None]
        forward, backward = np.zeros((texts, lines, 2)), np.zeros((texts, lines, 2))
        forward[:, 0] = state[:, 0]
        for t in range(1, lines):
            step = np.logaddexp(forward[:, t - 1, :1] + self.moves[0], forward[:, t - 1, 1:] + self.moves[1]) + state[:, t]
            forward[:, t] = np.where(used[:, t, None], step, forward[:, t - 1])
        for t in range(lines - 2, -1, -1):
            ahead = backward[:, t + 1] + state[:, t + 1]
            step = np.logaddexp(ahead[:, :1] + self.moves[:, 0], ahead[:, 1:] + self.moves[:, 1])
            backward[:, t] = np.where(used[:, t + 1, None], step, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        good = np.exp(np.minimum(forward[:, :, 1] + backward[:, :, 1] - total[:, None], 0)) * used
        pairs = forward[:, :-1, :, None] + self.moves + (state + backward)[:, 1:, None, :] - total[:, None, None, None]
        moves = (np.exp(np.minimum(pairs, 0)) * used[:, 1:, None, None]).sum(axis=(0, 1))
        return good, moves

    def good_lines(self, measures: np.ndarray) -> list[float]:
        """P(good) of each line of one text: the forward and backward passes of ``marginals`` on odds, in plain numbers."""
        (bb, bg), (gb, gg) = np.exp(self.moves - self.moves.max()).tolist()
        odds = np.exp(np.clip(with_neighbours(measures) @ self.unary, -60, 60)).tolist()
        ahead, now = [], 1.0
        for t, own in enumerate(odds):
            now = own * ((bg + gg * now) / (bb + gb * now) if t else 1.0)
            now = min(max(now, 1e-60), 1e60)
            ahead.append(now)
        out, later = [], 1.0
        for t in range(len(odds) - 1, -1, -1):
            both = ahead[t] * later
            out.append(both / (1 + both))
            own = odds[t] * later
            later = (gb + gg * own) / (bb + bg * own)
        return out[::-1]

    def quality(self, text: str) -> float:
        """Probability of label 1 for a text, from all of its lines."""
        measures, lengths = line_measures(text)
        return self.scaled(float(np.dot(self.good_lines(measures), lengths) / lengths.sum()))

    def scaled(self, share: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.scale[0] * share + self.scale[1]))))


def _fit_chain(x: np.ndarray, used: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineField:
    """Maximum likelihood with a ridge penalty, by gradient steps scaled to their running size."""
    field = LineField(np.zeros(x.shape[2]), np.zeros((2, 2)))
    onehot = np.stack([1 - y, y], axis=2) * used[:, :, None]
    seen = np.einsum("nta,ntb->ab", onehot[:, :-1], onehot[:, 1:])
    mean, size, n = 0.0, 0.0, used.sum()
    for i in range(1, rounds + 1):
        good, moves = field.marginals(x, used)
        slope = np.concatenate([np.einsum("ntd,nt->d", x, (y - good) * used), (seen - moves).ravel()]) / n
        slope -= 1e-4 * np.concatenate([field.unary, field.moves.ravel()])
        mean, size = 0.9 * mean + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        step = rate * (mean / (1 - 0.9**i)) / (np.sqrt(size / (1 - 0.99**i)) + 1e-8)
        field = LineField(field.unary + step[: x.shape[2]], field.moves + step[x.shape[2] :].reshape(2, 2))
    return field


def _fit_scale(share: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the share of good text into the probability of label 1."""
    x, w = np.column_stack([share, np.ones(len(share))]), np.zeros(2)
    weight = np.where(label == 1, 0.5 / max((label == 1).sum(), 1), 0.5 / max((label == 0).sum(), 1)) * len(label)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, x.T @ (weight * (label - p)) - 0.05 * w), -5, 5)
    return float(w[0]), float(w[1])


def fit_texts(measured: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> LineField:
    """Fit the field to the measures and lengths of all lines of some texts with labels 0 and 1."""
    pieces = [(doc, start) for doc, (_, lengths) in enumerate(measured) for start in range(0, len(lengths), PIECE_LINES)]
    owner = np.array([doc for doc, _ in pieces])
    longest = min(PIECE_LINES, max(len(lengths) for _, lengths in measured))
    x, used, weight = np.zeros((len(pieces), longest, 3 * _MEASURES)), np.zeros((len(pieces), longest), bool), np.zeros((len(pieces), longest))
    at = 0
    for measures, lengths in measured:
        rows = with_neighbours(measures)
        for start in range(0, len(lengths), PIECE_LINES):
            n = min(PIECE_LINES, len(lengths) - start)
            x[at, :n], used[at, :n], weight[at, :n] = rows[start : start + n], True, lengths[start : start + n]
            at += 1
    own = label[owner][:, None]
    y = np.repeat(own, longest, axis=1).astype(float)
    field = _fit_chain(x, used, y)
    for _ in range(2):
        good, _ = field.marginals(x, used)
        lowest = np.full(len(measured), 2.0)
        np.minimum.at(lowest, owner, np.where(used, good, 2).min(axis=1))
        # a bad document keeps at least its worst line
        y = np.where((own == 0) & (good > 0.5) & (good != lowest[owner][:, None]), 1.0, own)
        field = _fit_chain(x, used, y)
    good, _ = field.marginals(x, used)
    field.scale = _fit_scale(np.bincount(owner, (good * weight).sum(axis=1)) / np.bincount(owner, weight.sum(axis=1)), label)
    return field


def fit(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field to all lines of a bounded sample of labelled documents.

    Without labels of both kinds a fixed field decides, which dislikes
    symbols, capitals and repetition.
    """
    sample, _ = training_sample(docs, labels, "quality", TRAINING_ROWS, FOLDS, HELD_OUT_FOLD)

    def measured(text: str) -> tuple:
        measures, lengths = line_measures(text)
        return measures.astype("<f4").tobytes(), lengths.astype("<f4").tobytes()

    rows = map_text(sample, ["label"], "text", measured, "measures binary, lengths binary").distinct().collect()
    label = np.array([row["label"] for row in rows])
    if not len(label) or label.min() == label.max():
        dislikes = np.zeros(3 * _MEASURES)
        dislikes[:_MEASURES] = (-8, -6, 0, -8, -8, -8, 0, -2, 0, 3)
        return LineField(dislikes, np.array([[1.0, 0.0], [0.0, 1.0]]), (8.0, -4.0))
    return fit_texts([(np.frombuffer(row["measures"], "<f4").reshape(-1, _MEASURES), np.frombuffer(row["lengths"], "<f4")) for row in rows], label)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; null and empty texts are one empty line."""
    field = fit(docs, labels)
    return map_text(docs, ["doc_id"], "text", lambda text: (field.quality(text),), "score double").select(
        "doc_id",
        F.coalesce(held_out("doc_id", FOLDS, HELD_OUT_FOLD), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
