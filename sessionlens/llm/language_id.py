"""Language of a text by hierarchical discrimination.

A linear classifier first names the language family.  Languages of one family
resemble each other, so within it every two languages have a linear support
vector machine of their own, and the language that wins most of these duels is
the answer.

Features are three-byte sequences of the lower-cased text, hashed to a fixed
number of places; everything but letters counts as a space.  The square root of
their shares makes every text a vector of length one, however long it is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.llm.labelled import held_out
from sessionlens.llm.python_map import map_text

FOLDS, HELD_OUT_FOLD = 5, 0
# Most documents used for fitting, shared equally by the languages.
TRAINING_ROWS = 6000
PLACES_BITS = 14
UNKNOWN = "und"

# Languages by family, as ISO 639 codes.  A language that is not listed is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr uz",
    "uralic": "et fi hu",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}

# ASCII bytes other than letters become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def family(language: str) -> str:
    return _FAMILY.get(language.lower().replace("_", "-").split("-")[0], language)


def places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's three-byte sequences and the square roots of their shares, the squares of which add up to 1."""
    data = np.frombuffer(f" {text.lower()} ".encode(errors="replace").translate(_LETTERS), np.uint8)
    counts = np.zeros(1 << PLACES_BITS, np.int64)
    # a piece at a time, so that a very long text needs little memory
    for start in range(0, len(data) - 2, 1 << 16):
        part = data[start : start + (1 << 16) + 2].astype(np.uint32)
        code = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        code = code[code != 0x202020]
        counts += np.bincount(code * np.uint32(2654435761) >> np.uint32(32 - PLACES_BITS), minlength=len(counts))
    found = np.flatnonzero(counts)
    return found, np.sqrt(counts[found] / max(counts.sum(), 1))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, cost: float = 10.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``sides`` are 1 and -1.

    Dual coordinate descent over rows of length one; the last weight is the bias.
    """
    weights, alpha = np.zeros((1 << PLACES_BITS) + 1), np.zeros(len(rows))
    # both sides weigh the same, however many rows they have
    share = np.where(sides > 0, (sides > 0).mean(), (sides < 0).mean())
    slack = 0.5 / cost * (2 * share)
    rng = np.random.default_rng(7)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            gradient = sides[i] * (weights[at] @ values + weights[-1]) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - gradient / (2 + slack[i]), 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * sides[i]
                weights[at] += step * values
                weights[-1] += step
                alpha[i] = new
    return weights


class LanguageModel:
    """One machine for each family against the rest, and one for every two languages of a family."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], languages: list[str]):
        own = np.array(languages, dtype=object)
        groups = np.array([family(x) for x in languages], dtype=object)
        self.members = {g: sorted(set(own[groups == g])) for g in sorted(set(groups))}
        machines = []
        if len(self.members) > 1:
            machines += [fit_machine(rows, np.where(groups == g, 1.0, -1.0)) for g in self.members]
        self.duels = [pair for names in self.members.values() for pair in combinations(names, 2)]
        for first, second in self.duels:
            chosen = np.flatnonzero((own == first) | (own == second))
            machines.append(fit_machine([rows[i] for i in chosen], np.where(own[chosen] == first, 1.0, -1.0)))
        self.weights = np.column_stack(machines).astype(np.float32) if machines else np.zeros(((1 << PLACES_BITS) + 1, 0), np.float32)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a score from 0 to 1 that grows with the narrowest margin on the way to it."""
        if not self.members or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, values = places(text)
        margins = values.astype(np.float32) @ self.weights[at] + self.weights[-1]
        names, narrowest = list(self.members), np.inf
        if len(names) > 1:
            order = np.argsort(-margins[: len(names)], kind="stable")
            narrowest = float(margins[order[0]] - margins[order[1]]) / 2
            chosen, margins = names[order[0]], margins[len(names) :]
        else:
            chosen = names[0]
        won = {name: [] for name in self.members[chosen]}
        for (first, second), margin in zip(self.duels, margins.tolist()):
            if first in won:
                won[first].append(margin)
                won[second].append(-margin)
        best = max(won, key=lambda name: (sum(m > 0 for m in won[name]), sum(won[name])))
        narrowest = min([narrowest, *won[best]])
        return best, float(1 / (1 + np.exp(-2 * np.clip(narrowest, -15, 15))))


def fit(docs: DataFrame) -> LanguageModel:
    """Fit to a bounded sample of the documents with a language, without those of the held-out fold."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id", FOLDS, HELD_OUT_FOLD))
    known = known.select("doc_id", "lang", "text")
    languages = known.select("lang").distinct().count()
    # the rows with the lowest hashes: the same in each run
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= max(TRAINING_ROWS // max(languages, 1), 1))
    sample = known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang").dropDuplicates(["doc_id"])), "doc_id")

    def features(text: str) -> tuple:
        at, values = places(text)
        return at.astype("<u2").tobytes(), values.astype("<f4").tobytes()

    rows, names = [], []
    for row in map_text(sample, ["doc_id", "lang"], "text", features, "places binary, shares binary").orderBy("doc_id").toLocalIterator():
        if row["places"]:
            rows.append((np.frombuffer(row["places"], "<u2"), np.frombuffer(row["shares"], "<f4")))
            names.append(row["lang"])
    return LanguageModel(rows, names)


def predict_languages(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` of every row, learned from the rows of ``docs`` that have a language.

    Null and empty texts, and texts without a letter, get ``und`` and 0; so does
    every row if no language can be learned.  Repeated rows get the same answer.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs))
    return map_text(docs, keep, "text", lambda text: model.value.predict(text), "lang_pred string, score double")


def language_verdicts(docs: DataFrame) -> DataFrame:
    return predict_languages(docs, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out("doc_id", FOLDS, HELD_OUT_FOLD), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
