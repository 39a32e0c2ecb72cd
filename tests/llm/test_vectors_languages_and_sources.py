"""Hard negatives, language identification and the source audit against plain versions and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import hard_negatives, language_id, source_divergence

VECTORS = "vec_id long, label int, embedding array<float>, anchor_id int, score string, parts string"


def plain_negatives(rows, scale=256):
    """By scoring every anchor (ids divisible by 4) against every row."""
    usable = {i: (label, np.floor(np.array(v, np.float32).astype(float) * scale).astype(int)) for i, label, v in rows if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()}

    def score(a, b):
        n = min(len(a), len(b))
        return int(a[:n] @ b[:n])

    out = set()
    for i, (label, vector) in usable.items():
        if i % 4:
            continue
        ranked = sorted((-score(vector, v), j) for j, (_, v) in usable.items() if j != i)
        for p, positive in [(s, j) for s, j in ranked if usable[j][0] == label][:5]:
            near = [(s, j) for s, j in ranked if usable[j][0] != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(i, positive, k, j, -p, -s) for k, (s, j) in enumerate(near, 1)}
    return out


def vector_rows(width, n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=width) * rng.choice([0.01, 0.5])).tolist()) for i in range(n)]
    # ties, zero and shorter vectors, large components, and rows that take no part
    rows += [(n + k, k % 3, rows[k][2]) for k in range(12)] + [(500, 0, [0.0] * width), (501, 1, [1.0, 2.0]), (504, 1, []), (508, 2, [3.0e6] * width)]
    return rows + [(600, None, [1.0] * width), (604, 1, None), (608, 1, [None] + [1.0] * (width - 1)), (612, 1, [float("nan")] * width), (616, 0, [float("inf")] * width), (None, 1, [1.0] * width)]


@pytest.mark.parametrize("width", [3, 24])
def test_negatives_match_scoring_every_row(spark, width, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    rows = vector_rows(width, 300, width)
    df = spark.createDataFrame([(*r, 1, "s", "p") for r in rows + rows[:50]], VECTORS).repartition(5)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 4 == 0)
    rows_of = [tuple(r) for r in got.collect()]
    assert len(rows_of) == len(set(rows_of)) and set(rows_of) == plain_negatives(rows)


def test_few_vectors_are_scored_where_groups_are_tight(spark):
    """The bounds enclose every score, and leave out most rows of far groups."""
    rng = np.random.default_rng(1)
    centres = np.eye(6)
    rows = np.round(256 * np.concatenate([c + rng.normal(size=(50, 6)) * 0.01 for c in centres]))
    directions = hard_negatives.reference_directions(rows[::7], 6)
    norms = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows / norms[:, None] @ directions.T, -1, 1))
    apart = np.abs(angles[:, None] - angles[None]).max(axis=2)
    upper = np.outer(norms, norms) * (np.cos(apart) + hard_negatives.ERROR)
    scores = rows @ rows.T
    assert (scores <= upper).all()
    assert (upper >= 0.8 * 256**2).mean() < 0.4


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 4 == 0).count() == 0
    some = spark.createDataFrame([(1, 1, [1.0], 1, "s", "p")], VECTORS)
    assert hard_negatives.mine_hard_negatives(some, F.lit(None).cast("boolean")).count() == 0


# Words made up for the test; the languages of a family share half of their syllables.
SYLLABLES = {"en": "tha wer ing dor", "de": "tha wer sch eit", "fr": "ell oue tré ain", "es": "ell oue ció ñar", "xx": "жук лом пир сад"}
DOCUMENTS = "doc_id long, text string, lang string, source string, score string, lang_pred int, held_out string"


def spoken(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts_are_found(spark):
    rng = random.Random(3)
    rows = [(i, spoken(rng, lang, rng.randint(8, 60)), lang) for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(400, None, "en"), (401, "", "fr"), (402, "12 + 3!", "de"), (403, spoken(rng, "es", 40_000), None), (404, rows[0][1], "en"), (None, rows[0][1], None)]
    docs = spark.createDataFrame([(*r, "s", "x", 1, "h") for r in rows], DOCUMENTS).repartition(3)
    got = {r["doc_id"]: r for r in language_id.language_verdicts(docs).collect()}
    assert len(got) == len(rows)
    assert [got[i]["lang_pred"] for i in (400, 401, 402, 403)] == ["und", "und", "und", "es"]
    held = [r for r in rows[:400] if got[r[0]]["held_out"]]
    assert len(held) > 40 and sum(got[i]["lang_pred"] == lang for i, _, lang in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got.values())


@pytest.mark.parametrize("languages", [[], ["en"]])
def test_languages_with_little_to_learn_from(spark, languages):
    rows = [(i, "tha wer dor", lang, "s", "x", 1, "h") for lang in languages for i in range(9)]
    docs = spark.createDataFrame(rows + [(99, "tha", None, "s", "x", 1, "h")], DOCUMENTS)
    assert {r["lang_pred"] for r in language_id.language_verdicts(docs).collect()} == set(languages or ["und"])
    assert language_id.language_verdicts(docs.limit(0)).count() == 0


def plain_audit(rows):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        within = Counter(w for d in own for w in set(d[2]))
        kept = {w for w, n in within.items() if n >= 3}
        counts = {s: Counter() for s in {d[1] for d in own}}
        for _, source, words in own:
            counts[source].update(w for w in words if w in kept)
        every = sum(counts.values(), Counter())

        def share(counter, word):
            return 1 + 10**9 * (counter[word] + 1) // (counter.total() + len(kept))

        def value(a, b, words):
            return sum((share(a, w) - share(b, w)) ** 2 // share(b, w) for w in words)

        for source, counter in counts.items():
            pairs = [(t, value(counter, c, kept)) for t, c in counts.items() if t != source]
            words = [(w, value(counter, every, [w])) for w in counter if counter[w] and share(counter, w) > share(every, w)]
            for part, items, most in (("pair", pairs, None), ("term", words, source_divergence.TOP_TERMS)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, source, part, item, v, k) for k, (item, v) in enumerate(ranked, 1)}
    return out


def test_source_audit_matches_a_dense_comparison(spark):
    rng = random.Random(4)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)] + ["Été", "Eté", "żółć", "\U0001f600"]
    rows = [(" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 60))), rng.choice(["en", "fr"]), rng.choice("abcde")) for _ in range(300)]
    rows += [(None, "en", "empty"), ("", None, None), ("1 2 3", None, "a"), ("only once", "/ xx", "a"), ("same WORDS", "a=b", "q"), ("same words", "a=b", "r"), ("same words", "a=b", "r")]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "text string, lang string, source string, term_id int, words string").repartition(4)
    got = [tuple(r) for r in source_divergence.audit_sources(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
