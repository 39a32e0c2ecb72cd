"""Operators against short plain versions, exact round trips and held-out labels."""

from __future__ import annotations

import base64
import itertools
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sessionlens.llm import byte_bpe, host_rules, identifiers, line_quality, page_wrappers, queries, sharding, simhash, source_mix, toxicity, weighted_minhash

WORDS = "lamp rain window stone river cloud table green quiet seven paper light bread north glass".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, sources[i % len(sources)]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_match_the_reference_encoder():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        raw = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    other = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteBpe(raw)
    rng = random.Random(5)
    texts = ["", "  a  b ", "a\n \nb", "it's  we'll 'S", "a" * 5000, " " * 300 + "x", "\x1c \x1d\x1e a", "é́ \U0001f600 　z", "<|endoftext|>"]
    texts += ["".join(rng.choice("ab 's\n\t1é!") for _ in range(200)) for _ in range(50)]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == other.encode_ordinary(text), text
        assert own.decode(ids) == text.encode()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_short_and_long_pieces_merge_alike_and_the_cache_stays_small(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = byte_bpe.ByteBpe(file.read())
    rng = random.Random(8)
    # made-up words
    words = ["".join(rng.choices("aeinorst é金'", k=rng.randint(1, 20))) for _ in range(3000)]
    for word in words:
        single = [coder.bytes[byte] for byte in word.encode()]
        assert coder._merge_short(list(single)) == (coder._merge_long(list(single)) if len(single) > 1 else single)
    text = " ".join(words)
    ids = coder.encode(text)
    monkeypatch.setattr(byte_bpe, "_CACHED", 100)
    coder.stretches.clear()
    assert coder.encode(text) == ids and coder.decode(ids) == text.encode()
    assert len(coder.stretches) <= 100


def test_text_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [prose(rng, n) for n in (0, 1, 2, 3, 4, 60, 400)] + ["a b a b a b", "x\nx\n\n y \nx", "a|b $ <c>", "a a a a"]
    rows = {r["doc_id"]: r for r in host_rules.text_counts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        want = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert want == tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), text


def test_a_failing_host_goes_and_a_small_one_is_not_judged_by_chance(spark):
    rng = random.Random(2)
    good = [" ".join(f"{w}{k}" for k, w in enumerate(prose(rng, 80).split())) for _ in range(60)]
    rows = [(i, t, f"host{i % 6}") for i, t in enumerate(good)]
    rows += [(100 + i, "* # * " * 60 + t, "junk") for i, t in enumerate(good[:20])] + [(200, "short", "small")]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id", "source"])
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[100 + i] for i in range(20)) and not kept[200]


def test_groups_match_all_pairs_of_fingerprints(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(150)]
    prints = base + [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 5))) for b in base for _ in range(3)]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    groups = simhash.near_duplicate_groups(spark.createDataFrame(signed, "doc_id long, fingerprint long"), "doc_id")
    got = {r["fingerprint"]: r["component_id"] for r in groups.collect()}
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if root[j] < root[i] and (a ^ b).bit_count() <= 4:
                    root[i], changed = root[j], True
    assert [got[p] for _, p in signed] == root


def test_keys_of_fingerprints_are_never_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "prints")))
    # the table itself is small, but each row has 69 keys
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_bits_are_majorities():
    text = "The Lamp  stood\tby the window and the Rain went on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == want


def test_likeness_follows_generalised_jaccard(spark):
    rng = random.Random(4)
    pairs = []
    for keep in (0, 150, 300, 400):
        a = prose(rng, 400).split()
        pairs.append((" ".join(a), " ".join(a[:keep] + prose(rng, 400 - keep).split())))

    def terms(text):
        words = text.split()
        return {k: 1 + math.log(n) for k, n in Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)).items()}

    sig = weighted_minhash.signature
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", weighted_minhash.likeness(sig(F.col("a")), sig(F.col("b"))).alias("near")).collect()
    for row in rows:
        x, y = terms(row["a"]), terms(row["b"])
        exact = sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y) / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)
        assert abs(row["near"] - exact) < 0.17


def test_shards_are_even_and_gapless(spark):
    placed = sharding.shard_rows(spark.range(1001).withColumnRenamed("id", "doc_id"), "doc_id", 7, cells=16).collect()
    for shard in range(7):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(1001 // 7 + (shard < 1001 % 7)))


def test_shards_sorted_in_parts_are_as_even_and_well_mixed(spark):
    placed = sharding.shard_rows(spark.range(6000).withColumnRenamed("id", "doc_id"), "doc_id", 3, cells=4, sorted_at_once=100).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(6000))
    assert sorted((r["shard"], r["slot"]) for r in placed) == [(shard, slot) for shard in range(3) for slot in range(2000)]
    # the mean place of the first thousand ids is that of all, within five standard errors
    assert abs(np.mean([r["slot"] for r in placed if r["doc_id"] < 1000]) - 999.5) < 5 * 577 / 1000**0.5


def test_whole_documents_change_places(spark, tmp_path, monkeypatch):
    documents(spark, [f"text {i}" for i in range(50)] + [None]).write.parquet(str(tmp_path / "documents.parquet"))
    sharded, plain = [], sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda df, *rest: sharded.append(df.columns) or plain(df, *rest))
    rows = {r["doc_id"]: r for r in queries.document_shards(spark, str(tmp_path)).collect()}
    assert sharded == [["doc_id", "text", "source"]]
    assert all((rows[i]["size"], rows[i]["text_crc32"]) == (len(f"text {i}") + 8, zlib.crc32(f"text {i}".encode())) for i in range(50))
    assert (rows[50]["size"], rows[50]["text_crc32"]) == (8, 0)


def test_exchange_counts_add_up_and_draws_have_the_right_mean():
    matrix = sharding.exchange_counts([10, 0, 35, 7], 5, seed=1)
    assert [sum(row) for row in matrix] == [10, 0, 35, 7] and [sum(c) for c in zip(*matrix)] == [11, 11, 10, 10, 10]
    rng = random.Random(6)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(sum(draws) / 4000 - 6) < 0.15 and abs(sum((d - 6) ** 2 for d in draws) / 4000 - 20 * 0.3 * 0.7 * 80 / 99) < 0.4


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    docs = documents(spark, [prose(rng, rng.randint(1, 60)) for _ in range(600)], ("a", "b", "c", None))
    rows = source_mix.taken_words(docs).collect()
    sizes = {r["source_size"]: r["target"] for r in rows}
    total = sum(sizes)
    assert abs(sum(sizes.values()) - 1.5 * total) < 1e-6 * total and all(t <= 2 * s + 1e-6 for s, t in sizes.items())
    for size, target in sizes.items():
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 60
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert source_mix.mixed_documents(docs).count() == sum(r["copies"] for r in rows)


def test_identifiers_run_together_are_found_by_their_patterns(spark):
    # the numbers below are made up for this test
    def card(n):
        body = f"4{n:014d}"
        return next(body + str(d) for d in range(10) if identifiers._passes_luhn(body + str(d)))

    texts = [f"pay {card(i * 7919)} now, call +1 (555) 555-{i:04d} soon" for i in range(20)]
    texts.append(f"both +1 (555) 555-7777 {card(99)} here, not 1234567890 or 1.2.3")
    last = {r["doc_id"]: r for r in identifiers.identifier_report(documents(spark, texts)).collect()}[20]
    assert (last["n_card"], last["n_phone"]) == (0, 0)
    assert last["spans"] == "phone:5:22,card:23:39"
    clean = {r["doc_id"]: r["text"] for r in identifiers.redact_identifiers(documents(spark, texts)).collect()}
    assert clean[20] == "both [PHONE] [CARD] here, not 1234567890 or 1.2.3"


def found_strings(spark, texts):
    rows = identifiers.identifier_report(documents(spark, texts)).collect()
    return {r["doc_id"]: [(k, texts[r["doc_id"]][int(a) : int(b)]) for k, a, b in (s.split(":") for s in r["spans"].split(",") if s)] for r in rows}


def test_words_beside_identifiers_reveal_other_forms(spark):
    # the numbers and addresses below are made up for this test
    texts = [f"please call +1 (555) 555-{i:04d} today or mail user{i}@example.org about the {i} lamps" for i in range(20)]
    texts += ["please call (555) 123-4567 soon", "please call 22 33 44 55.", "or mail jane.doe(at)example.org", "or mail root@localhost", "about the 123456789 lamps"]
    found = found_strings(spark, texts)
    assert [found[i] for i in range(20, 25)] == [
        [("phone", "(555) 123-4567")], [("phone", "22 33 44 55")], [("email", "jane.doe(at)example.org")], [("email", "root@localhost")], [],
    ]


def test_numbers_in_many_groups_are_found_whole(spark):
    # the numbers below are made up for this test
    texts = [f"call +33 6 12 34 5{i % 10} {i + 10} soon" for i in range(20)]
    texts += ["call 06 12 34 56 78 soon", "it was +33 6 12 34 56 78 20240101 then"]
    found = found_strings(spark, texts)
    assert found[20] == [("phone", "06 12 34 56 78")] and found[21] == [("phone", "+33 6 12 34 56 78")]


def test_wrappers_align_pages_and_leave_the_frame_out():
    page = (
        "<html><body><header><a href=/>Home</a></header><div class='cookie-notice'>We use cookies</div><div class=content><h2>T{0}</h2><p>one <b>b</b>old{0}"
        "<p>A &amp; B{0}<br>z</p>{1}</div><div>Same everywhere</div><div id=sidebar><p>{0}</p></div><div class=comments><p>hi {0}</p></div><form>q</form></body>"
    )
    pages = [page.format(i, "<ul><li>x</li></ul>" * (i == 1)) for i in range(3)]
    wrapper = page_wrappers.page_wrapper(pages[0])
    for other in pages[1:]:
        wrapper = page_wrappers.align(wrapper, page_wrappers.page_wrapper(other))
    assert "<p>#text</>+" in page_wrappers.expression(wrapper) and "</>?" in page_wrappers.expression(wrapper)
    assert page_wrappers.main_text(pages[2], "\n".join(page_wrappers.article_paths(wrapper))) == "T2 one bold2 A & B2 z"


def host_texts(pages):
    wrapper = page_wrappers.page_wrapper(pages[0])
    for other in pages[1:]:
        wrapper = page_wrappers.align(wrapper, page_wrappers.page_wrapper(other))
    paths = "\n".join(page_wrappers.article_paths(wrapper))
    return [page_wrappers.main_text(page, paths) for page in pages]


def test_every_template_of_a_host_keeps_its_text():
    frame = "<body><nav>Home</nav>{}<div>Same everywhere</div></body>"
    articles = [frame.format(f"<article><p>story {i}</p></article>") for i in range(3)]
    plain = [frame.format(f"<div class=content><h2>Note {i}</h2><p>body {i}</p></div>") for i in range(2)]
    single = [frame.format("<section><p>only one</p></section>")]
    copies = [frame.format("<div class=print><p>printed twice</p></div>")] * 2
    empty = [frame.format("<article><p></p></article>")]
    want = ["story 0", "story 1", "story 2", "Note 0 body 0", "Note 1 body 1", "only one", "printed twice", "printed twice", ""]
    assert host_texts(articles + plain + single + copies + empty) == want


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'><main><p>{0}</p></main>{1}</div>",
        "<div class='layout has-sidebar'><article><p>{0}</p></article>{1}</div>",
        "<div class='content-sidebar-wrap'><article><p>{0}</p></article>{1}</div>",
        "<main><div class='content-sidebar-wrap'><article><p>{0}</p></article>{1}</div></main>",
        "<article><div class='share-frame'><p>{0}</p></div></article>{1}",
        "<form id=page><div class='page-header-fixed'><div class=text><p>{0}</p></div>{1}</div></form>",
        "<header class=top><ul class=main><li>Menu</ul></header><div id=main class='sidebar-left'><p>{0}</p>{1}</div>",
        "<div class=text><p>{0}</p></div>{1}",
    ],
)
def test_a_layout_named_after_boilerplate_keeps_its_article(layout):
    beside = "<div class=sidebar><p>aside {0}</p></div><div class=comments><article><p>{1}</p></article></div>"
    stories = [f"story {i} goes on for a while" for i in range(3)]
    pages = ["<body>" + layout.format(story, beside.format(i, f"long reply {i} " * 20)) + "</body>" for i, story in enumerate(stories)]
    assert host_texts(pages) == stories
    assert host_texts(pages[:1]) == stories[:1]


FRAME = "<body><div class=top><a href=/>Home</a> <a href=/all>All pages</a></div>{}<div>Same everywhere</div></body>"


def test_lists_of_links_and_sentences_on_all_pages_stay_in_the_article():
    def reading(i):
        return "".join(f"<li><a href=/{i}/{k}>Book {i} {k}</a></li>" for k in range(5))

    def books(i):
        return " ".join(f"Book {i} {k}" for k in range(5))

    lists = [FRAME.format(f"<div class=content><ul>{reading(i)}</ul></div>") for i in range(3)]
    assert host_texts(lists) == [books(i) for i in range(3)]
    stories = [f"Story {i} is told at some length, from its start to its end." for i in range(4)]
    mixed = [FRAME.format(f"<div class=content><p>{s}</p><h2>Sources</h2><p>Written by our own staff.</p></div>") for s in stories]
    want = [f"{s} Sources Written by our own staff." for s in stories]
    assert host_texts(mixed + lists[:1]) == [*want, books(0)]
    elsewhere = FRAME.format(f"<div class=books><ul>{reading(7)}</ul></div>") + FRAME.format("")
    assert host_texts([*mixed, elsewhere, elsewhere.replace("Book 7", "Book 8")])[4:] == [books(7), books(8)]


def test_names_made_for_one_page_add_no_paths(spark):
    def page(i):
        key = "".join(chr(97 + (i >> 4 * k) % 16) for k in range(3))
        return FRAME.format(f"<div id=n{key} class=content><p id=p{key}>Story {i} goes on for a while.</p></div><div class='comments-{key}'><p>a reply {i}</p></div>")

    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(600)], "page_id long, url string, html string")
    texts = page_wrappers.extract_main_text(pages, ["page_id"]).collect()
    assert {(r["page_id"], r["text"]) for r in texts} == {(i, f"Story {i} goes on for a while.") for i in range(600)}
    hosted = pages.selectExpr("'a' AS host", "html")
    names = page_wrappers.shared_names(hosted)
    assert [r["names"] for r in names.collect()] == ["\ncontent\ntop"]
    (wrapper,) = page_wrappers.infer_wrappers(hosted.join(names, "host")).collect()
    assert len(wrapper["paths"].split("\n")) < 20


def test_classifiers_hold_on_unseen_rows(spark):
    rng = random.Random(8)
    texts, marks = [], []
    for i in range(400):
        words, toxic, junk = prose(rng, 60).split(), i % 5 == 0, i % 4 == 1
        if toxic:  # invented insults for this test
            words[10:10] = rng.sample(["grobnak", "grobnul", "snivek"], 2)
        text = " ".join(words)
        texts.append("Fine start.\n" + "\n".join("$$$ " + w.upper() + "!! " + w for w in text.split()[:30]) if junk else text + ".\n" + prose(rng, 20) + ".")
        marks.append((i, int(not junk), int(toxic)))
    docs, labels = documents(spark, texts), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    for verdicts, at in ((line_quality.quality_verdicts(docs, labels), 1), (toxicity.toxicity_verdicts(docs, labels), 2)):
        unseen = [r for r in verdicts.collect() if r["held_out"]]
        right = sum(r["predicted"] == marks[r["doc_id"]][at] for r in unseen)
        assert right >= 0.95 * len(unseen)


def test_line_probabilities_match_all_labellings():
    rng = np.random.default_rng(5)
    field = line_quality.LineField(rng.normal(size=30), rng.normal(size=(2, 2)))
    measures = rng.normal(size=(7, 10)) / 3
    scores = line_quality.with_neighbours(measures) @ field.unary
    total, good = 0.0, np.zeros(7)
    for labelling in itertools.product((0, 1), repeat=7):
        weight = math.exp(np.dot(labelling, scores) + sum(field.moves[a, b] for a, b in itertools.pairwise(labelling)))
        total += weight
        good += weight * np.array(labelling)
    assert np.allclose(field.good_lines(measures), good / total)
    assert np.allclose(field.marginals(line_quality.with_neighbours(measures)[None], np.ones((1, 7), bool))[0][0], good / total)


def test_bad_lines_far_down_a_text_are_learned():
    rng = random.Random(4)
    clean = ["\n".join(prose(rng, 9) + "." for _ in range(90)) for _ in range(40)]
    # made-up junk lines for this test
    junk = "\n".join("### ||| $$$ " + prose(rng, 2).upper() for _ in range(40))
    texts = [text + "\n" + junk if i % 2 else text for i, text in enumerate(clean)]
    field = line_quality.fit_texts([line_quality.line_measures(t) for t in texts], np.array([1 - i % 2 for i in range(40)]))
    assert all((field.quality(text) > 0.5) == (i % 2 == 0) for i, text in enumerate(texts))
    assert field.quality(junk) < 0.1


def test_toxic_signs_are_fitted_in_little_memory():
    # invented words for this test
    rng = random.Random(9)
    rows = [(1, {f"xx{rng.randrange(1400)}q" for _ in range(40)}) for _ in range(2500)] + [(0, {f"yy{i}", "lamp"}) for i in range(5000)]
    tracemalloc.start()
    weights, _ = toxicity.fit_signs(rows, 0.3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(weights) > 1300 and peak < 160e6
    assert (toxicity.TRAINING_ROWS[1], toxicity.TRAINING_ROWS[0]) == (2500, 5000)


def test_toxic_labels_are_recovered_from_votes_alone():
    """Voters of four languages, some that repeat others, and one that fires at random."""
    rng = np.random.default_rng(3)
    truth, language = rng.random(4000) < 0.1, rng.integers(0, 4, 4000)
    own = [(truth & (language == k % 4) & (rng.random(4000) < 0.5)) | (rng.random(4000) < 0.0002) for k in range(32)]
    votes = np.column_stack([*own, *own[:8], rng.random(4000) < 0.03]).astype(np.uint8)
    posterior = toxicity.label_model(votes, 0.1)
    assert (posterior[truth] > 0.5).mean() > 0.95
    assert (posterior[~truth] > 0.5).mean() < 0.01


def test_only_several_words_make_a_family():
    # invented words for this test
    assert toxicity.features({"grobnak"}) == {"grobnak", "grob*", "grobn*", "grobna*"}
    assert toxicity.features({"grobnak", "grobul", "lamp"}, {"grob*", "grob**", "grobn**", "lamp"}) == {"grob*", "grob**", "lamp"}
    assert "grob**" not in toxicity.features({"grobnak", "grobul"}, size=1000)


def test_stray_quotes_hide_no_text_and_take_no_time():
    pages = {"<p class=x'>one</p><p title='a>b' \">two</p><p alt=\"c>three</p>": ["one", "two", "three"], "<p 'a>one<p b=\"1\"'>two": ["one", "two"]}
    for source, texts in pages.items():
        assert [text for _, text, _ in page_wrappers.texts_by_path(source) if text] == texts
    start = time.perf_counter()
    assert sum(text == "a" for _, text, _ in page_wrappers.texts_by_path("<p class=x'>a</p>" * 60_000)) == 60_000
    assert any(text == "a" for _, text, _ in page_wrappers.texts_by_path("<p class='x>a</p>" * 60_000))
    assert time.perf_counter() - start < 20
