"""Document fingerprints by consistent weighted sampling, in Spark's own functions.

The terms of a text are its shingles of five words, weighted by one plus the
logarithm of their count.  Terms fall into 128 bins by hash.  In each bin a
gamma-based draw per term, fixed by the term's hash, gives a position on the
scale of its weight and a sampling value; the term with the lowest value stands
for the bin.  Two texts agree in a bin with the probability of their
generalised Jaccard similarity there: the sum of the smaller weights over the
sum of the larger ones.  The share of agreeing bins, among those that either
text fills, estimates it for the whole texts.

One draw per term and text makes the work proportional to the text, not to
text times signature length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.llm.native import let, words

SHINGLE_WORDS = 5
BINS = 128
# A sample is a bin (7 bits) and a short hash of the term drawn there (9 bits).
SAMPLE_BITS = 9


def _bits(x: Column, skip: int, count: int) -> Column:
    return F.call_function("shiftrightunsigned", x, F.lit(skip)).bitwiseAND(F.lit((1 << count) - 1))


def _uniform(x: Column, skip: int, count: int) -> Column:
    """A number between 0 and 1 from ``count`` bits of a hash."""
    return (_bits(x, skip, count) + F.lit(0.5)) / F.lit(float(1 << count))


def _draw(term: Column, weight: Column | None = None) -> Column:
    """The draw of a term, packed as bin, sampling value and name, so that the lowest of a bin is its sample.

    Without a weight the term weighs one, whose logarithm is zero.
    """
    more = F.xxhash64(term)
    rate = -F.log(_uniform(term, 0, 21) * _uniform(term, 21, 21))
    scale = -F.log(_uniform(more, 0, 21) * _uniform(more, 21, 21))
    shift = _uniform(term, 42, 15)
    step = F.lit(0).cast("long") if weight is None else F.floor(F.log(weight) / rate + shift)
    value = F.log(scale) - rate * (step - shift + 1)
    ranked = ((value + 128) * F.lit(float(1 << 38))).cast("long")
    name = _bits(term + step * 7919 if weight is not None else term, 0, SAMPLE_BITS)
    at = F.call_function("shiftleft", _bits(term, 57, 7), F.lit(57))
    return at.bitwiseOR(F.call_function("shiftleft", ranked, F.lit(SAMPLE_BITS))).bitwiseOR(name)


def _shingles(w: Column) -> Column:
    """Hashes of the shingles of a word list; fewer words than a shingle has make one."""
    n = F.size(w)
    full = F.transform(
        F.slice(w, 1, F.greatest(n - SHINGLE_WORDS + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]),
    )
    return F.when((n > 0) & (n < SHINGLE_WORDS), F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(full)


def _draws(terms: Column) -> Column:
    """Draws of a sorted list of term hashes, where a term's count is the length of its run."""
    run_ends = F.array_compact(F.transform(terms, lambda x, i: F.when(F.get(terms, i + 1) == x, None).otherwise(i + 1)))
    weighted = let(
        run_ends,
        lambda ends: F.transform(ends, lambda end, k: _draw(F.get(terms, end - 1), 1 + F.log((end - F.coalesce(F.get(ends, k - 1), F.lit(0))).cast("double")))),
    )
    all_once = F.size(F.array_distinct(terms)) == F.size(terms)
    return F.when(all_once, F.transform(terms, lambda x: _draw(x))).otherwise(weighted)


def signature(text: Column) -> Column:
    """The samples of a text's filled bins, in order of bin; null and empty texts fill none."""

    def samples(draws: Column) -> Column:
        firsts = F.filter(draws, lambda x, i: F.coalesce(_bits(F.get(draws, i - 1), 57, 7) != _bits(x, 57, 7), F.lit(True)))
        return F.transform(firsts, lambda x: (_bits(x, 57, 7) * (1 << SAMPLE_BITS) + _bits(x, 0, SAMPLE_BITS)).cast("int"))

    return let(words(text), lambda w: let(F.sort_array(_shingles(w)), lambda terms: let(F.sort_array(_draws(terms)), samples)))


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing bins among those filled in either signature; 1 for two empty ones."""
    bins = [F.transform(x, lambda sample: F.shiftright(sample, SAMPLE_BITS)) for x in (a, b)]
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(*bins))), F.lit(1.0))


def as_text(sig: Column) -> Column:
    """A signature as hexadecimal text, four digits a sample."""
    return F.array_join(F.transform(sig, lambda sample: F.lpad(F.hex(sample), 4, "0")), "")
