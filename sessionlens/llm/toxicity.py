"""Toxicity scores by weak supervision.

Many simple voters each look for one sign of abuse: a word of an insult
lexicon, a word or word beginning that labelled toxic texts have far more often
than clean ones, several different words with such a beginning, or a pattern
such as an insult aimed at "you".  The given labels, which may be wrong, only
choose the voters.  From the votes alone a generative label model learns how
accurate each voter is and which of them vote together; votes of voters that
merely repeat each other count less.  Its posterior labels train a linear
classifier over the same signs, which then scores every whole text.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Callable, Collection, Container

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.labelled import held_out, training_sample
from sessionlens.llm.python_map import map_text, text_function

FOLDS, HELD_OUT_FOLD = 3, 1
THRESHOLD = 0.7
# Most labelled rows used for fitting, by label.
TRAINING_ROWS = {1: 2500, 0: 5000}
# A sign of abuse is this much likelier in toxic texts (as log odds), and surely so (in standard errors).
MIN_ODDS = 3.5
MIN_BEGINNING_ODDS = 4.5
MIN_Z = 2.5

# Log odds that a vote counts for before the voter's accuracy is known.
FIRST_TRUST = 2.0
# Voters repeat each other from this correlation within a class; less is common to all words of one language.
REPEATED = 0.7
# Rows or voters that are held as floating-point numbers at a time.
BLOCK = 256

INSULTS = (
    "bastard clown creep cretin disgusting dumb dumbass filth freak idiot idiotic imbecile jerk loser lowlife moron "
    "moronic pathetic retard scum scumbag stupid trash vermin worthless"
).split()
PATTERNS = {
    "you_are": re.compile(r"\byou(?:'re| are)? (?:an? |such an? |all )?(?:" + "|".join(INSULTS) + r")\b"),
    "threat": re.compile(r"\b(?:kill yourself|go die|drop dead|hope you die)\b"),
    "shouting": re.compile(r"!!"),
}
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)
# Different words with the same beginning count as a sign of its own from this share of a text's different words.
FAMILY_SHARE = 0.01


def signs(text: str) -> set[str]:
    """The distinct words of a text in lower case, and the names of the patterns it matches."""
    lower = text.lower()
    return set(_WORD.findall(lower)) | {f"={name}" for name, pattern in PATTERNS.items() if pattern.search(lower)}


def features(found: Collection[str], known: Container[str] | None = None, size: int | None = None) -> set[str]:
    """What the signs of a text say: each sign itself, ``abcd*`` for a word that begins so, ``abcd**`` for a family of such words.

    Beginnings let inflected and new forms count.  One word may share its
    beginning with an insult by chance; several different ones seldom do.  With
    ``known`` only those are given; ``size`` is the number of all signs, where
    ``found`` holds only some.
    """
    begun = Counter(f"{sign[:n]}*" for sign in found if sign[0] != "=" for n in _BEGINNINGS if len(sign) > n)
    family = max(2, FAMILY_SHARE * (len(found) if size is None else size))
    out = {*found, *begun, *(f"{beginning}*" for beginning, words in begun.items() if words >= family)}
    return out if known is None else {f for f in out if f in known}


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _shared(together: np.ndarray, fired: np.ndarray, rates: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How many voters each voter stands for: its correlations with those that repeat it, itself included.

    Correlations are those of the residuals, votes less their expected value in
    the row's class.  They follow from the joint counts, a block of voters at a time.
    """
    n = len(together)
    inner = rates.T @ classes
    variance = together.diagonal() - 2 * (fired * rates.T).sum(axis=1) + (inner * rates.T).sum(axis=1)
    spread = np.sqrt(np.maximum(variance, 1e-9))
    shared = np.empty(n)
    for start in range(0, n, BLOCK):
        part = slice(start, start + BLOCK)
        products = together[part] - fired[part] @ rates - rates.T[part] @ fired.T + inner[part] @ rates
        correlation = products / spread[part, None] / spread
        shared[part] = np.where(correlation > REPEATED, correlation, 0).sum(axis=1)
    return np.maximum(shared, 1)


def label_model(votes: np.ndarray, prior: float, rounds: int = 15) -> np.ndarray:
    """Posterior probability of label 1 for each row of 0/1 votes, by expectation maximisation.

    At first every voter is trusted alike.  Each round estimates how often a
    voter fires in either class, and the correlation of the voters' residuals
    within the classes.  A voter's evidence is divided by the correlation it
    shares with the others, so that voters who repeat each other count once.
    """
    n, voters = votes.shape
    row, voter = votes.nonzero()
    together = np.zeros((voters, voters), np.float32)
    for start in range(0, n, BLOCK):
        part = votes[start : start + BLOCK].astype(np.float32)
        together += part.T @ part
    q = np.where(votes.any(axis=1), 0.95, 0.05)
    for i in range(rounds):
        classes = np.column_stack([q, 1 - q])
        fired = np.column_stack([np.bincount(voter, c[row], voters) for c in classes.T])
        on, off = ((fired + 0.1) / (classes.sum(axis=0) + 1)).T
        shared = _shared(together, fired, np.stack([on, off]), classes.T @ classes)
        evidence = (np.log(on / off) if i else FIRST_TRUST) / shared
        q = _logistic(np.bincount(row, evidence[voter], n) + math.log(prior / (1 - prior)))
    return q


def _fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the bias.

    Newton steps, each solved by conjugate gradients, so memory grows with the
    features that occur and not with their square.
    """
    n, size = len(x), x.shape[1] + 1
    row, column = x.nonzero()
    penalty = np.append(np.full(size - 1, ridge), 1e-3)

    def forward(v: np.ndarray) -> np.ndarray:
        return np.bincount(row, v[column], n) + v[-1]

    def backward(u: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, u[row], size - 1), u.sum())

    weights = np.zeros(size)
    for _ in range(rounds):
        p = _logistic(forward(weights))
        curve = p * (1 - p)
        scale = backward(curve) + penalty
        left = backward(target - p) - penalty * weights
        step, ready = np.zeros(size), left / scale
        way, product = ready, left @ ready
        enough = 1e-12 * product
        for _ in range(200):
            if product <= enough:
                break
            bent = backward(curve * forward(way)) + penalty * way
            length = product / (way @ bent)
            step, left = step + length * way, left - length * bent
            ready = left / scale
            before, product = product, left @ ready
            way = ready + product / before * way
        weights += step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_signs(rows: list[tuple[int, Collection[str]]], prior: float) -> tuple[dict[str, float], float]:
    """Feature weights and bias of the classifier, from (label, signs) of distinct texts.

    Without rows of both labels the insult lexicon alone decides.
    """
    y = np.array([label for label, _ in rows])
    if not len(y) or y.min() == y.max():
        return dict.fromkeys(INSULTS, 5.0), -3.0
    seen = {0: Counter(), 1: Counter()}
    for label, found in rows:
        seen[label].update(features(found))
    totals = np.bincount(y, minlength=2)
    strength = {}
    for feature in seen[1]:
        clean, toxic = seen[0][feature] + 0.5, seen[1][feature] + 0.5
        odds = math.log(toxic / (totals[1] - toxic + 1)) - math.log(clean / (totals[0] - clean + 1))
        z = odds / math.sqrt(1 / toxic + 1 / clean)
        if (odds >= (MIN_BEGINNING_ODDS if feature[-1] == "*" else MIN_ODDS) and z >= MIN_Z) or feature in INSULTS:
            strength[feature] = z
    ranked = sorted(strength, key=lambda f: (-strength[f], f))
    column = {f: i for i, f in enumerate(ranked)}
    x = np.zeros((len(y), len(ranked)), np.uint8)
    for i, (_, found) in enumerate(rows):
        x[i, [column[f] for f in features(found, column)]] = 1
    weights = _fit_linear(x, label_model(x, min(max(prior, 0.01), 0.99)))
    return {f: float(w) for f, w in zip(ranked, weights)}, float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Fit the classifier to a bounded sample of labelled documents."""
    sample, counts = training_sample(docs, labels, "toxic", TRAINING_ROWS, FOLDS, HELD_OUT_FOLD)
    found = map_text(sample, ["doc_id", "label"], "text", lambda text: (sorted(signs(text)),), "signs array<string>")
    # equal texts count once, and each word is held once
    rows = {tuple(map(sys.intern, row["signs"])): row["label"] for row in found.orderBy("doc_id").toLocalIterator()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    return fit_signs([(label, own) for own, label in rows.items()], share)


def _scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], float]:
    """The fitted classifier as a function of a text."""
    weights, bias = fit(docs, labels)

    shortest = min(_BEGINNINGS)
    stems = {f[:shortest] for f in weights}

    def score(text: str) -> float:
        found = signs(text)
        likely = [sign for sign in found if sign[:shortest] in stems]
        return float(_logistic(bias + sum(weights[f] for f in sorted(features(likely, weights, len(found))))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``toxicity`` (0 to 1) of every row; null and empty texts get the score of no signs."""
    score = _scorer(docs, labels)
    return map_text(docs, keep, "text", lambda text: (score(text),), "toxicity double")


def toxicity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return score_toxicity(docs, labels, ["doc_id"]).select(
        "doc_id",
        F.coalesce(held_out("doc_id", FOLDS, HELD_OUT_FOLD), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score stays under the threshold.

    Null and empty texts stay, unless most labelled texts are toxic; repeated
    rows stay or go together; an empty table stays empty.
    """
    toxicity = text_function(_scorer(docs, labels), "double")
    scored = docs.select(F.struct(*docs.columns).alias("row"), toxicity("text").alias("toxicity"))
    return scored.where(F.col("toxicity") < THRESHOLD).select("row.*")
