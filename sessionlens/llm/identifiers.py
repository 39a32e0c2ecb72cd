"""Personal identifiers: fixed rules first, then more of the same found by bootstrapping.

The rules find e-mail addresses, IP addresses, card and phone numbers.  These
seeds teach lexical patterns: how an identifier is written, digit for digit, and
which word stands before or after it.  Other strings near digits and @ signs
that could be identifiers, but that the rules missed (national phone numbers,
addresses with "(at)", two numbers in a row that run into one), share such
patterns.  Spark scores the graph of patterns and strings in rounds: a pattern
is as good as the share of its strings that are identifiers, a string as good
as its best pattern.  A word alone is a pattern too; it is held against all
numbers and addresses that stand beside it, so that "call" counts and "the"
does not.  Strings that end above the threshold are identifiers too.
"""

from __future__ import annotations

import ipaddress
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.python_map import map_text, text_function
from sessionlens.runtime import materialize

KINDS = ("email", "ip", "card", "phone")
THRESHOLD = 0.75
ROUNDS = 3
# Most digits of a number that a guess may span: those of the longest card number.
MAX_DIGITS = 19
# Strings without a label that a pattern is held to have besides its own: a lone word needs more seeds than a form.
FORM_DOUBT, WORD_DOUBT = 1, 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]")
_LOOSE_EMAIL = re.compile(r"(?<![^\s<(\[\"':;,])[^\s@<>()\[\]\"':;,]{1,64}(?:@| ?[(\[] ?at ?[)\]] ?)[^\W_](?:[\w.-]{0,250}[^\W_])?", re.I)
_IPV6 = re.compile(r"[0-9A-Fa-f:]{2,39}")
_AT = re.compile(r"[(\[] ?at ?[)\]]", re.I)
_GAP = re.compile(r"\s[().-]?\s?")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")

SPAN = "struct<kind:string, start:int, stop:int>"
GUESS = "struct<kind:string, start:int, stop:int, value:string, patterns:array<string>>"


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def _valid(kind: str, value: str) -> bool:
    """Whether a string that is written like an identifier of this kind can be one."""
    if kind == "ip":
        return all(int(part[-9:]) <= 255 and (len(part) < 10 or not part[:-9].strip("0")) for part in value.split("."))
    digits = _digits(value)
    return 12 <= len(digits) <= 19 and _passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str):
    """Matches around each @ sign: as much before it as an address allows, and a domain with a dot after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of what the fixed rules find, ordered by start, then kind."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def patterns(text: str, start: int, stop: int) -> list[str]:
    """The lexical patterns of a string in its place: its own form, and its rough form with the word before or after it."""
    form = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", text[start:stop]))
    rough = re.sub(r"9+", "9", form)
    before, after = text[max(0, start - 40) : start].split(), text[stop : stop + 40].split()
    form = rough if "@" in form else form
    return [form, *(f"{w[0].lower()} {rough}" for w in [before[-1:]] if w), *(f"{rough} {w[0].lower()}" for w in [after[:1]] if w)]


def words_beside(text: str, start: int, stop: int) -> list[str]:
    """The words right before and after a string as patterns of their own; none where another number stands, as the string may be a part."""
    before, after = text[max(0, start - 40) : start].split()[-1:], text[stop : stop + 40].split()[:1]
    words = [w.strip("\"'<>()[]{},;:.!?").lower() for w in (*before, *after)]
    if any(_MARK.search(w) for w in words):
        return []
    return [p for p, w in zip([f"{w} _" for w in words[: len(before)]] + [f"_ {w}" for w in words[len(before) :]], words) if w]


def _tokens(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or an @ sign; only the text around such characters is looked at."""
    out, done = [], 0
    while mark := _MARK.search(text, done):
        head = text[done : mark.start()]
        start = done + len(head) - len(head.split()[-1]) if head and not head[-1].isspace() else mark.start()
        end = _SPACE.search(text, mark.end())
        done = end.start() if end else len(text)
        out.append((start, done))
    return out


def _ipv6(value: str) -> bool:
    try:
        return value.count(":") > 1 and ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def guesses(text: str, known: list[tuple[str, int, int]]) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """Strings that could be an identifier, outside of the known ones: tokens in a row with as many digits as a number may have, and addresses.

    A phone number within a country may be shorter than the rules ask for.
    Also all free tokens, which show what else stands beside a word.
    """
    taken = sorted((a, b) for _, a, b in known)

    def outside(spans):
        at = 0
        for start, stop in spans:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= stop:
                yield start, stop

    free = list(outside(_tokens(text)))
    digits = [sum(map(text[a:b].count, "0123456789")) for a, b in free]
    out = [("email", a, b) for a, b in outside(m.span() for m in _LOOSE_EMAIL.finditer(text))] if "@" in text or _AT.search(text) else []
    for i, (start, _) in enumerate(free):
        total = 0
        for j in range(i, len(free)):
            total += digits[j]
            if total > MAX_DIGITS or not digits[j] or (j > i and not _GAP.fullmatch(text, free[j - 1][1], free[j][0])):
                break
            value = text[start : free[j][1]]
            a, b = start + len(value) - len(value.lstrip("\"'<[{,;:")), start + len(value.rstrip("\"'>]},;:.!?"))
            value = text[a:b]
            for kind, written in (("ip", _IP), ("card", _CARD), ("phone", _LOOSE_PHONE)):
                if written.fullmatch(value) and (_valid(kind, value) or (kind == "phone" and 7 <= len(_digits(value)) <= 15)):
                    out.append((kind, a, b))
            if i == j and _IPV6.fullmatch(value) and _ipv6(value):
                out.append(("ip", a, b))
    return out, free


def scan(text: str) -> tuple:
    """Spans found by rule, with values and patterns, guesses of the same form, and other numbers with the words beside them."""
    known = rule_spans(text)
    guessed, free = guesses(text, known)

    def described(spans):
        return [
            {
                "kind": k, "start": a, "stop": b, "value": _digits(text[a:b]) if k in ("card", "phone") else text[a:b].lower(),
                "patterns": [*(f"{k}: {p}" for p in patterns(text, a, b)), *words_beside(text, a, b)],
            }
            for k, a, b in spans
        ]

    whole = {(a, b) for _, a, b in guessed}
    others = [{"kind": "other", "start": a, "stop": b, "value": text[a:b][:40].lower(), "patterns": words_beside(text, a, b)} for a, b in free if (a, b) not in whole]
    return described(known), described(guessed), others


def score_strings(found: DataFrame) -> DataFrame:
    """(kind, value) of the guessed strings that the graph of patterns and strings takes for identifiers."""

    def edges(column: str, seed: float) -> DataFrame:
        return found.select(F.explode(column).alias("s")).select("s.kind", "s.value", F.explode("s.patterns").alias("pattern"), F.lit(seed).alias("seed"))

    graph = materialize(edges("known", 1.0).union(edges("guessed", 0.0)).union(edges("others", 0.0)).groupBy("kind", "value", "pattern").agg(F.max("seed").alias("seed")), "pattern_graph")
    doubt = F.when(F.col("pattern").rlike(f"^({'|'.join(KINDS)}): "), FORM_DOUBT).otherwise(WORD_DOUBT)
    # a word has strings of several kinds, and is a pattern of each kind by its share
    strings = graph.groupBy("pattern").agg((F.count(F.lit(1)) + F.first(doubt)).alias("strings"))
    graph, strings = graph.where(F.col("kind") != "other"), materialize(strings, "pattern_sizes")
    scores = graph.groupBy("kind", "value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        sums = graph.join(scores, ["kind", "value"]).groupBy("kind", "pattern").agg(F.sum("score").alias("sum"))
        quality = sums.join(strings, "pattern").select("kind", "pattern", (F.col("sum") / F.col("strings")).alias("quality"))
        best = graph.join(quality, ["kind", "pattern"]).groupBy("kind", "value").agg(F.greatest(F.max("seed"), F.max("quality")).alias("score"))
        scores = materialize(best, "string_scores")
    return scores.where(F.col("score") >= THRESHOLD).select("kind", "value")


def _apart(spans: Column) -> Column:
    """Spans in order without those that overlap an earlier one; of equal starts the longest stays."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["stop"]).alias("until"), s["kind"].alias("kind"))))
    free = F.aggregate(
        ordered,
        F.array().cast("array<struct<start:int, until:int, kind:string>>"),
        lambda kept, s: F.when((F.size(kept) > 0) & (-F.element_at(kept, -1)["until"] > s["start"]), kept).otherwise(F.concat(kept, F.array(s))),
        lambda kept: kept,
    )
    return F.transform(free, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), (-s["until"]).alias("stop")))


def find_identifiers(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns, ``known`` (spans found by rule) and ``added`` (spans found by bootstrapping) of every row.

    Null and empty texts have none; repeated rows have the same.
    """
    found = materialize(map_text(df, keep, text, scan, f"known array<{GUESS}>, guessed array<{GUESS}>, others array<{GUESS}>").withColumn("row_number", F.monotonically_increasing_id()), "identifiers")
    some = found.where(F.size("guessed") > 0).select("row_number", F.explode("guessed").alias("s")).select("row_number", "s.kind", "s.start", "s.stop", "s.value")
    added = some.join(score_strings(found), ["kind", "value"]).groupBy("row_number").agg(F.collect_list(F.struct("kind", "start", "stop")).alias("added"))
    bare = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    nothing = F.array().cast(f"array<{SPAN}>")
    return found.join(added, "row_number", "left").select(*keep, bare.alias("known"), F.coalesce(_apart(F.col("added")), nothing).alias("added"))


def _listed(spans: Column) -> Column:
    """kind:start:stop by start, then kind in the order of ``KINDS``, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def identifier_report(df: DataFrame) -> DataFrame:
    """Per document: how many identifiers of each kind the rules find, a digest of their places, and all spans."""
    found = find_identifiers(df, ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("known", "added")).alias("spans"),
        F.size("added").alias("n_added"),
    )


def _redact(text: str, spans: str) -> str:
    out, done = [], 0
    for span in spans.split(",") if spans else []:
        kind, start, stop = span.split(":")
        if int(start) >= done:
            out += [text[done : int(start)], f"[{kind.upper()}]"]
        done = max(done, int(stop))
    return "".join([*out, text[done:]])


def redact_identifiers(df: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``df`` with its identifiers replaced by their kind in brackets, and ``n_chars``, if there is one, counted anew.

    Null and empty texts, and texts without identifiers, stay as they are.
    """
    row = df.select(F.struct(*df.columns).alias("row"), text)
    spans = find_identifiers(df.select(F.struct(F.xxhash64(text), F.length(text)).alias("place"), text), ["place"], text)
    listed = spans.select("place", _listed(F.concat("known", "added")).alias("spans")).where(F.col("spans") != "").dropDuplicates(["place"])
    marked = row.withColumn("place", F.struct(F.xxhash64(text), F.length(text))).join(listed, "place", "left")
    changed = F.col("spans").isNotNull()
    clean = marked.select("row", "spans", text_function(_redact, "string")(F.when(changed, F.col(text)), "spans").alias("clean"))
    columns = [
        F.when(changed, F.col("clean")).otherwise(F.col("row")[c]).alias(c) if c == text
        else F.when(changed, F.char_length("clean").cast(df.schema[c].dataType)).otherwise(F.col("row")[c]).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c)
        for c in df.columns
    ]
    return clean.select(*columns)
