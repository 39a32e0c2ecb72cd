"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of tags and texts.  Streams of one host are aligned,
one after the other, into a union-free regular expression: where texts differ,
the wrapper gets a text slot; a tag that some pages lack becomes optional; a
tag, or a run of tags, that comes again becomes a repeated group.  Every tag
thus stands once in the group of its parent, so a wrapper grows with the
variety of a host's pages, not with their number or length.

The wrapper then says which slots hold the article: those in an article
element, or in the innermost element that holds most of a page's text.  Where
there is neither, they are all that are not navigation, boilerplate by name,
mostly links, or the same on every page.

Classes and ids that hardly any page of a host shares, such as one made for
each page, say nothing of its templates.  They are left out before pages are
aligned, so a wrapper has as many paths for a million pages as for a hundred.
Partial wrappers are merged per host in two steps, so no task reads all pages
of a host.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.python_map import map_text
from sessionlens.runtime import materialize

SLICES = 64
# A class or id belongs to a template if at least two pages, and one in so many pages of the host, have it.
SHARED_BY = 1000

# A quote opens a value only after an equals sign; elsewhere it is a character like others, so a stray one doesn't hide the end of its tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|svg|iframe|textarea|select|object|canvas)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?/][^>]*>|<[a-z!/?][^<]*\Z|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag on the left ends an open element of a kind on the right.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    **dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), {"p"}),
}
_BOILERPLATE_TAGS = frozenset("head nav footer aside form button menu dialog input".split())
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[-_ .])(?:ads?|adverts?|advertisements?|adsense|banner|breadcrumbs?|byline-share|comments?|commentlist|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promos?|recommended|related|replies|respond|"
    r"search|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|subscription|toolbar|widgets?)(?:$|[-_ .])"
)
# Names of texts beside the article, however long; the other boilerplate names may also stand on a layout around it.
_BESIDE_NAMES = re.compile(
    r"(?:^|[-_ .])(?:ads?|adverts?|advertisements?|adsense|comments?|commentlist|consent|cookies?|disqus|gdpr|login|modal|newsletter|notices?|popup|"
    r"promos?|recommended|related|replies|respond|signup|sponsor(?:ed)?|subscribe|subscription)(?:$|[-_ .])"
)
# Names that say what a layout has, not what the element is: has-sidebar, comments-open.
_STATES = re.compile(r"(?<![^ .])(?:(?:has|with|no|without)-[^ .]+|[^ .]+-(?:open|closed))(?![^ .])")
_ARTICLE_NAMES = re.compile(r"(?:^|[ .])(?:articlebody|main)(?:$|[ .])")
# Blocks of text; an element around them can be the one that holds the article.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table figure figcaption details address hr".split())
_LINKS = 0.6
OR_ELSE = "|"


def _split_names(attributes: str) -> list[str]:
    return re.sub(r"\d+", "", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()).split()


def page_names(source: str) -> list[str]:
    """The distinct classes and ids of a page, without digits."""
    return sorted(set(_split_names(source)))


@lru_cache(maxsize=4096)
def _general(name: str) -> str:
    """What a name that no template shares still says: the word for boilerplate or for the article in it."""
    name = _STATES.sub("", name)
    found = _BESIDE_NAMES.search(name) or _BOILERPLATE_NAMES.search(name) or _ARTICLE_NAMES.search(name)
    return found[0].strip("-_ .") if found else ""


def texts_by_path(source: str, shared: frozenset[str] | None = None):
    """Blocks of a page in order: (path of tags, text, length of its links).  Inline tags don't part a block.

    Of classes and ids, only those in ``shared`` (None: all) are part of a path.
    """
    path, words, linked, in_link = [], [], 0, 0

    def block():
        nonlocal words, linked
        text, links = " ".join("".join(words).split()), linked
        words, linked = [], 0
        return (tuple(path), text, links) if text else None

    for token in _TOKEN.finditer(source):
        text, name = token["text"], token["name"]
        if text is not None:
            text = html.unescape(text)
            words.append(text)
            linked += len(text) if in_link else 0
            continue
        if name is None:
            continue
        name, closing = name.lower(), bool(token["close"])
        if name in _INLINE:
            in_link = int(not closing) if name == "a" else in_link
            continue
        if done := block():
            yield done
        if closing:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(".")[0] == name), None)
            if at is not None:
                del path[at:]
            in_link = 0
            continue
        if path and path[-1].split(".")[0] in _ENDS.get(name, ()):
            path.pop()
        if name not in _EMPTY:
            names = _split_names(token["attributes"])
            if shared is not None:
                names = [n for n in (n if n in shared else _general(n) for n in names) if n]
            path.append(".".join([name, *names]))
            yield tuple(path), None, 0
    if done := block():
        yield done


def new_node() -> dict:
    """A tag of a wrapper: how often it occurs, in how many parents and pages, its text (None, a constant, or True for a slot), and its groups of tags."""
    return {"n": 0, "in": 0, "pages": 1, "text": None, "chars": 0, "links": 0, "kids": {}, "groups": []}


def _enter(node: dict, key: str, last: int) -> int:
    """The group of ``key`` among a node's tags, when the last tag seen was in group ``last``.

    A new tag gets a group of its own after that.  A tag that comes again, or
    out of order, makes one repeated group of all groups in between.
    """
    groups = node["groups"]
    at = next((i for i, (_, keys) in enumerate(groups) if key in keys), None)
    if at is None:
        groups.insert(last + 1, [False, [key]])
        return last + 1
    if at <= last:
        keys = [k for _, own in groups[at : last + 1] for k in own]
        groups[at : last + 1] = [[True, keys]]
    return at


def _unify(node: dict, text) -> None:
    if text is not None:
        node["text"] = text if node["text"] is None else node["text"] if node["text"] == text else True


def page_wrapper(source: str, shared: frozenset[str] | None = None) -> dict:
    """The wrapper of a single page; its own repeated tags are aligned with each other."""
    root = new_node()
    root["n"] = 1
    open_nodes, names, last, seen = [root], [], [-1], [set()]
    for path, text, links in texts_by_path(source, shared):
        if text is None:
            depth = len(path) - 1
            del open_nodes[depth + 1 :], names[depth:], last[depth + 1 :], seen[depth + 1 :]
            parent, key = open_nodes[depth], path[-1]
            last[depth] = _enter(parent, key, last[depth])
            node = parent["kids"].setdefault(key, new_node())
            node["n"] += 1
            node["in"] += key not in seen[depth]
            seen[depth].add(key)
            open_nodes.append(node)
            names.append(key)
            last.append(-1)
            seen.append(set())
        else:
            node = open_nodes[min(len(path), len(open_nodes) - 1)]
            _unify(node, text if len(text) < 200 else hashlib.sha256(text.encode()).hexdigest())
            node["chars"] += len(text)
            node["links"] += links
    return root


def align(a: dict, b: dict) -> dict:
    """Align wrapper ``b`` with ``a``, in place: the expression that both match."""
    for count in ("n", "in", "pages", "chars", "links"):
        a[count] += b[count]
    _unify(a, b["text"])
    last = -1
    for repeated, keys in b["groups"]:
        first = None
        for key in keys:
            last = _enter(a, key, last if first is None or repeated is False else last)
            first = last if first is None else min(first, last)
            a["kids"][key] = align(a["kids"][key], b["kids"][key]) if key in a["kids"] else b["kids"][key]
        if repeated and first is not None:
            low, high = min(first, last), max(first, last)
            a["groups"][low : high + 1] = [[True, [k for _, own in a["groups"][low : high + 1] for k in own]]]
            last = low
    return a


def expression(node: dict) -> str:
    """The wrapper as a regular expression: ``#text`` is a slot, ``?`` optional, ``+`` repeated."""
    parts = ["#text"] if node["text"] is True else [json.dumps(node["text"], ensure_ascii=False)] if node["text"] else []
    for repeated, keys in node["groups"]:
        inner = []
        for key in keys:
            kid = node["kids"][key]
            times = "+" if kid["n"] > kid["in"] and len(keys) == 1 else ""
            inner.append(f"<{key}>{expression(kid)}</>{times}{'?' if kid['in'] < node['n'] else ''}")
        parts.append(f"({' '.join(inner)})+" if repeated and len(keys) > 1 else " ".join(inner))
    return " ".join(parts)


def _total(node: dict, field: str) -> int:
    return node[field] + sum(_total(kid, field) for kid in node["kids"].values())


def _has_slot(node: dict) -> bool:
    return node["text"] is True or any(map(_has_slot, node["kids"].values()))


def _names(key: str) -> str:
    return _STATES.sub("", key.partition(".")[2]).replace(".", " ")


def _boilerplate(key: str, in_article: bool) -> bool:
    tag = key.partition(".")[0]
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    return tag not in ("html", "body", "main") and bool(_BOILERPLATE_NAMES.search(_names(key)))


def _beside(key: str, in_article: bool) -> bool:
    """Whether a boilerplate element can't be a layout around the article; a form around a whole page can."""
    tag = key.partition(".")[0]
    return tag != "form" and (tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)) or bool(_BESIDE_NAMES.search(_names(key)))


def _main(key: str) -> bool:
    tag, _, names = key.partition(".")
    return tag == "main" or bool(_ARTICLE_NAMES.search(names))


def _holds_main(key: str, node: dict) -> bool:
    """Whether the main element is somewhere in an element; a menu or footer has none, whatever its parts are called."""
    if key.partition(".")[0] in (_BOILERPLATE_TAGS | {"header"}) - {"form"}:
        return False
    return any((_main(name) and not _boilerplate(name, False)) or _holds_main(name, kid) for name, kid in node["kids"].items())


def _weight(node: dict, in_article: bool, links: bool = False) -> int:
    """Length of the texts that differ between pages, without what is surely beside the article and, unless asked for, links."""
    own = node["chars"] - (0 if links else node["links"]) if node["text"] is True or node["pages"] == 1 else 0
    return own + sum(_weight(kid, in_article, links) for key, kid in node["kids"].items() if not _beside(key, in_article))


def _cores(node: dict, path: tuple, most: float, links: bool) -> list[tuple]:
    """Paths of the innermost elements whose text, on a page that has them, is longer than ``most``.

    Blocks of text and repeated elements are parts of such an element.
    """
    out = []
    for key, kid in node["kids"].items():
        tag = key.partition(".")[0]
        if tag in _BLOCKS or kid["n"] > kid["in"] or _beside(key, False) or _weight(kid, False, links) <= most * kid["pages"]:
            continue
        out += _cores(kid, (*path, key), most, links) or ([] if tag in ("html", "body") else [(*path, key)])
    return out


def article_paths(wrapper: dict) -> list[str]:
    """Paths of the slots and texts that make up the article, in lists parted by ``OR_ELSE``.

    A host's pages may follow several templates, so each page takes the first
    list of which it has an element: the article elements, then those in a
    layout with a boilerplate name, then the slots, then texts that only some
    pages have, then lists of links.  An element with a boilerplate name is a
    layout if it holds the main element or most of the text.  Within an article
    element, or an element that holds most of a page's text, lists of links and
    texts that all pages share belong to the article.
    """

    def layout(key: str, kid: dict, around: dict, sure: bool, by_page: bool) -> bool:
        if _holds_main(key, kid):
            return True
        own, whole = _weight(kid, sure), _weight(around, sure)
        if by_page:
            own, whole = own / kid["pages"], whole / around["pages"]
        return not _beside(key, sure) and 2 * own > whole

    def roots(node: dict, path: tuple, layouts: bool) -> list[tuple]:
        out = []
        for key, kid in node["kids"].items():
            if _boilerplate(key, False) and not (layout(key, kid, wrapper, False, True) if layouts else _holds_main(key, kid)):
                continue
            if key.partition(".")[0] == "article" or _main(key):
                inner = roots(kid, (*path, key), layouts) if key.partition(".")[0] == "main" else []
                out += inner or [((*path, key), kid)]
            else:
                out += roots(kid, (*path, key), layouts)
        return out

    def kept(node: dict, path: tuple, around: dict, sure: bool, frame: int, by_page: bool = False) -> list[str]:
        # a text that is the same on at least ``frame`` pages belongs to the frame
        out = []
        constant = node["text"] not in (None, True) and node["pages"] >= frame
        if node["text"] is not None and (sure or not (constant or node["links"] > _LINKS * node["chars"])):
            out.append("/".join(path))
        for key, kid in node["kids"].items():
            below = (*path, key)
            mostly_links = below not in on_the_way and _total(kid, "links") > _LINKS * max(_total(kid, "chars"), 1)
            if (sure or not mostly_links) and (not _boilerplate(key, sure) or layout(key, kid, around, sure, by_page)):
                out += kept(kid, below, around, sure or below in cores, frame, by_page)
        return out

    def links_alone(node: dict, path: tuple) -> list[str]:
        own = ["/".join(path)] if node["text"] is True else []
        return own + [p for key, kid in node["kids"].items() if not _boilerplate(key, False) for p in links_alone(kid, (*path, key))]

    pages = wrapper["pages"]
    only_links = not _weight(wrapper, False)
    cores = set(_cores(wrapper, (), _weight(wrapper, False, only_links) / pages / 2, only_links))
    on_the_way = {core[:end] for core in cores for end in range(1, len(core) + 1)}
    lists = [[p for path, node in roots(wrapper, (), layouts) for p in kept(node, path, node, True, pages + 1)] for layouts in (False, True)]
    some, all_pages = (2, max(pages, 2)) if _has_slot(wrapper) else (pages + 1, pages + 1)
    lists += [kept(wrapper, (), wrapper, False, some), kept(wrapper, (), wrapper, False, all_pages, True)]
    lists.append(links_alone(wrapper, ()))
    return [p for paths in lists if paths for p in (OR_ELSE, *paths)][1:]


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def _merge(wrappers: DataFrame, keys: list[str]) -> DataFrame:
    def merged(table: pa.Table) -> pa.Table:
        total = None
        for text in table.column("wrapper"):
            wrapper = json.loads(text.as_py())
            total = wrapper if total is None else align(total, wrapper)
        return table.select(keys).slice(0, 1).append_column("wrapper", pa.array([json.dumps(total, ensure_ascii=False)]))

    return wrappers.groupBy(*keys).applyInArrow(merged, wrappers.select(*keys, "wrapper").schema)


def shared_names(pages: DataFrame) -> DataFrame:
    """(host, names) from rows (host, html): the classes and ids that belong to a host's templates, one a line.

    A name needs a share of the pages, so a host has at most ``SHARED_BY``
    times as many of them as a page.
    """
    named = map_text(pages, ["host"], "html", lambda source: (["", *page_names(source)],), "names array<string>")
    counts = materialize(named.select("host", F.explode("names").alias("name")).groupBy("host", "name").agg(F.count(F.lit(1)).alias("n")), "name_counts")
    # every page has the empty name, which thus counts the pages
    total = counts.where(F.col("name") == "").select("host", F.col("n").alias("pages"))
    enough = F.greatest(F.least(F.lit(2), F.col("pages")), F.col("pages") / SHARED_BY)
    shared = counts.join(total, "host").where(F.col("n") >= enough)
    return shared.groupBy("host").agg(F.array_join(F.array_sort(F.collect_list("name")), "\n").alias("names"))


@lru_cache(maxsize=256)
def _lines(text: str) -> frozenset[str]:
    return frozenset(text.split("\n"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, expression, paths) from rows (host, html, names): each host's wrapper and where its article is."""

    def partial(batches):
        for batch in batches:
            hosts: dict[str, dict] = {}
            for host, source, names in zip(*batch.columns):
                wrapper = page_wrapper(source.as_py() or "", _lines(names.as_py() or ""))
                host = host.as_py()
                hosts[host] = align(hosts[host], wrapper) if host in hosts else wrapper
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array([json.dumps(w, ensure_ascii=False) for w in hosts.values()], pa.string())], ["host", "wrapper"])

    parts = pages.select("host", "html", "names").mapInArrow(partial, "host string, wrapper string")
    sliced = _merge(parts.withColumn("slice", F.spark_partition_id() % SLICES), ["host", "slice"])

    def described(text: str) -> tuple:
        wrapper = json.loads(text)
        return expression(wrapper), "\n".join(article_paths(wrapper))

    return map_text(_merge(sliced.drop("slice"), ["host"]), ["host"], "wrapper", described, "expression string, paths string")


def main_text(source: str, paths: str, shared: frozenset[str] | None = None) -> str:
    """The texts at the article's paths, in page order, joined by one space."""
    blocks = [("/".join(path), text) for path, text, _ in texts_by_path(source, shared)]
    for wanted in map(_lines, paths.split(f"\n{OR_ELSE}\n")):
        if any(path in wanted for path, _ in blocks):
            return " ".join(text for path, text in blocks if text is not None and path in wanted)
    return ""


def extract_main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``text`` (the article's whole text) and ``n_chars`` of every row of ``pages`` (url, html).

    A null page is empty and has an empty text.  Pages without a host share a
    wrapper.  Repeated rows give repeated results.
    """
    hosted = pages.select(*keep, host_of(pages["url"]).alias("page_host"), pages["html"].alias("page_html"))
    sources = hosted.select(F.col("page_host").alias("host"), F.col("page_html").alias("html"))
    names = materialize(shared_names(sources), "page_names")
    wrappers = infer_wrappers(sources.join(names, "host", "left"))
    paths = materialize(wrappers.join(names, "host").select(F.col("host").alias("page_host"), F.col("paths").alias("article_paths"), F.col("names").alias("page_names")), "wrappers")
    joined = hosted.join(paths, "page_host", "left")

    def extract(source: str, wanted: str, shared: str) -> tuple:
        text = main_text(source, wanted, _lines(shared))
        return text, len(text)

    return map_text(joined, keep, ["page_html", "article_paths", "page_names"], extract, "text string, n_chars long")
