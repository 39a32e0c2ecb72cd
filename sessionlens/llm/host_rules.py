"""Quality rules judged per host: a document stands or falls with the place it comes from.

Each document is tested against simple rules.  The failures of each rule are
counted per host, and a host's failure rate is drawn towards the rate of all
hosts by a beta prior fitted to the hosts themselves, so that a host with few
documents isn't judged by chance.  A host whose drawn-in rate passes
``MAX_FAILURE_RATE`` for any rule is rejected with all its documents; the base
rules also reject single documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.native import WORD, let, words
from sessionlens.runtime import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PERCENT = 10
MAX_DUPLICATE_LINES_PERCENT = 30
MAX_FAILURE_RATE = 0.5


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Window hashes carry their position in the low bits; after sorting, equal
    windows are neighbours.  The windows found then cover the words from their
    position on, three each, overlaps counted once.
    """

    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))

        def window(word: Column, i: Column) -> Column:
            mixed = F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))
            return F.call_function("shiftleft", mixed, bits).bitwiseOR(i.cast("long"))

        def same(x: Column, y: Column) -> Column:
            return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0, F.lit(False))

        windows = F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), window))
        repeated = let(windows, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
        covered = let(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, k + 1) - x, F.lit(3).cast("long")))))
        return F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(word_list, count)


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its counts: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        words(value),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    line_counts = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", "")).cast("long")
    return df.withColumns({"_words": counts, "_lines": line_counts, "n_symbols": symbols}).select(
        *[c for c in df.columns if c != text], "_words.*", "_lines.*", "n_symbols"
    )


# Rules counted per host.  The first two also reject a document by themselves.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": f"100 * n_symbols > {MAX_SYMBOLS_PERCENT} * word_chars",
    "duplicate_lines": f"100 * n_dup_lines > {MAX_DUPLICATE_LINES_PERCENT} * n_lines",
}


def host_verdicts(counts: DataFrame, host: str) -> DataFrame:
    """One row per host (null is a host of its own): documents, highest drawn-in failure rate, and ``host_kept``.

    The prior of each rule is the beta distribution with the mean and variance
    of the hosts' failure rates.  Hosts that all fail alike say that the
    common rate is sure, so single hosts then follow it closely.
    """
    failures = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    per_host = counts.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n"), *failures)
    by_rule = per_host.select("host", "n", F.explode(F.create_map(*[x for r in RULES for x in (F.lit(r), F.col(r))])).alias("rule", "failed"))
    rate = F.col("failed") / F.col("n")
    prior = by_rule.groupBy("rule").agg((F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("variance"))
    strength = F.greatest(F.try_divide(F.col("mean") * (1 - F.col("mean")), F.greatest("variance", F.lit(1e-6))) - 1, F.lit(1.0))
    drawn = (F.col("failed") + F.col("mean") * strength) / (F.col("n") + strength)
    return (
        by_rule.join(prior, "rule")
        .groupBy("host")
        .agg(F.first("n").alias("host_documents"), F.max(drawn).alias("host_failure_rate"))
        .withColumn("host_kept", F.col("host_failure_rate") <= MAX_FAILURE_RATE)
    )


def judge_documents(df: DataFrame, keep: list[str], host: str = "source", text: str = "text") -> DataFrame:
    """``keep`` columns, the text counts, ``base_failed``, the host's figures and ``kept`` for every row.

    Null and empty texts have no words and fail; repeated rows are judged
    alike; an empty table gives an empty result.
    """
    counts = materialize(text_counts(df.select(*keep, F.col(host).alias("_host"), F.col(text).alias("_text")), "_text"), "text_counts")
    # as a table of known size, Spark can send it to the rows instead of dealing the rows out by host
    verdicts = materialize(host_verdicts(counts, "_host").withColumnRenamed("host", "_judged"), "host_verdicts")
    base_failed = F.expr(f"({RULES['short']}) OR ({RULES['repetitive']})")
    return (
        counts.join(verdicts, F.col("_host").eqNullSafe(F.col("_judged")))
        .drop("_host", "_judged")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
    )
