"""Main text of web pages by consensus of each host's pages.

Pages of one host share templates. Every page votes for the lowest container
around all its text outside of links and asides, by its path with numbers in
class names generalised. Short text that other pages of the host repeat, such
as a copyright line, does not widen the choice. Votes are counted per host in
Spark, and the text is then taken from the winning paths. So a page whose own
best guess is wrong, such as one with a short article beside a long list of
teasers, is read like its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import map_rows, text_key
from starloom.sources.warehouse import stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBER = re.compile(r"[0-9]+")
_NAME_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr img".split()
)
CONTAINERS = frozenset("body article main section div td".split())
#: Elements that never belong to an article.
ASIDE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark an element beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related respond search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words before one of these that say an article has, or lacks, such an element.
ABOUT_OTHERS = frozenset("has have no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of a page's text that may be left out of its vote if the host's pages repeat it.
STRAY = 0.1
#: Pages that must hold the same stray text for it to count as repeated.
REPEATED = 3


def _label(tag: str, attributes: str, by_name: bool) -> tuple[str, bool]:
    """Tag with its class names, numbers generalised; and whether the element stands beside the article.

    The names of an ``article`` or ``main`` element tell its topic, not its place.
    """
    by_name = by_name and tag not in ("body", "article", "main")
    aside, classes = tag in ASIDE_TAGS, ""
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        for part in value.split():
            words = _NAME_WORD.findall(part)
            aside = aside or by_name and not ASIDE_WORDS.isdisjoint(words) and ABOUT_OTHERS.isdisjoint(words)
        if name.lower() == "class":
            classes = "".join(f".{c}" for c in sorted(set(_NUMBER.sub("0", value).split())))
    return tag + classes, aside


def pieces(html: str) -> list[tuple[str, str, bool, bool]]:
    """``(container path, text, in a link, in a heading)`` of all text outside of asides.

    If nothing but links and headings is outside of elements named like asides,
    the page's layout or topic bears such a name, and names don't count.
    """
    found = list(_pieces(html))
    if any(text.strip() and not linked and not heading for _, text, linked, heading in found):
        return found
    return list(_pieces(html, by_name=False))


def _pieces(html: str, by_name: bool = True) -> Iterator[tuple[str, str, bool, bool]]:
    """Text outside of elements that stand beside the article, by their tag and, if ``by_name``, by class, id or role.

    A break between blocks is a single space. Elements left open are closed by
    the end of one around them. A page's title often links to the page itself,
    so text in an ``h1`` element does not count as in a link.
    """
    stack: list[tuple[str, str, bool]] = []  # tag, container path, beside the article
    path, skipped, links, heading, at = "", False, 0, "", 0
    for m in _MARKUP.finditer(html):
        if m.start() > at and not skipped:
            yield path, unescape(html[at : m.start()]), links > 0 and heading != "h1", heading != ""
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE and not skipped:
            yield path, " ", False, False
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag in HEADINGS:
            heading = "" if m["end"] else tag
        elif tag in CONTAINERS or tag == "p":
            heading = ""
        if tag in VOID or tag in INLINE:
            continue
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag == "p" or stack[i][0] in CONTAINERS and tag not in CONTAINERS and tag not in ASIDE_TAGS:
                    break
        elif tag in CONTAINERS or tag in ASIDE_TAGS or m["attributes"]:
            label, aside = _label(tag, m["attributes"], by_name)
            inside = f"{path}/{label}" if tag in CONTAINERS else path
            if stack and stack[-1][0] == tag and tag not in CONTAINERS:
                stack.pop()  # a paragraph or list item ends where the next begins
                skipped = bool(stack) and stack[-1][2]
            if not m["attributes"].endswith("/"):
                stack.append((tag, inside, skipped or aside))
        elif stack and stack[-1][0] == tag:
            stack.pop()
        path, skipped = (stack[-1][1], stack[-1][2]) if stack else ("", False)
    if not skipped:
        yield path, unescape(html[at:]), links > 0 and heading != "h1", heading != ""


def _around(paths: list[str]) -> str:
    """Path of the lowest container that holds all of ``paths``."""
    shared = commonprefix([min(paths), max(paths)])
    if all(p == shared or p.startswith(shared + "/") for p in paths):
        return shared
    return shared.rpartition("/")[0]


def _semantic(path: str, tag: str) -> str | None:
    """Path of the outermost ``tag`` element on ``path``."""
    steps = path.split("/")
    for i, step in enumerate(steps):
        if step.partition(".")[0] == tag:
            return "/".join(steps[: i + 1])
    return None


def _choices(found: list[tuple[str, str, bool, bool]]) -> tuple[str, str | None, int | None]:
    """``(path, inner path, hash of the stray text)`` of a page's pieces.

    The path is that of the lowest container around all text outside of links.
    The inner one leaves out stray text: the shortest texts without a heading,
    ``STRAY`` of the page at most. If ``article`` or else ``main`` elements
    hold most of the text, they stand for the page and nothing is stray.
    """
    sizes: dict[str, int] = {}
    headed = set()
    for path, text, linked, heading in found:
        if text and not linked and not text.isspace():
            sizes[path] = sizes.get(path, 0) + len(text)
            if heading:
                headed.add(path)
    if not sizes:
        return "", None, None
    total = sum(sizes.values())
    for tag in ("article", "main"):
        inside = {p: _semantic(p, tag) for p in sizes if f"/{tag}" in p}
        if 2 * sum(sizes[p] for p, element in inside.items() if element) >= total:
            return _around([element for element in inside.values() if element]), None, None
    whole = _around(list(sizes))
    stray, left = set(), STRAY * total
    for path in sorted(sizes.keys() - headed, key=lambda p: (sizes[p], p)):
        left -= sizes[path]
        if left < 0:
            break
        stray.add(path)
    inner = _around([p for p in sizes if p not in stray])
    if inner == whole:
        return whole, None, None
    stray = {p for p in stray if p != inner and not p.startswith(inner + "/")}
    outside = [f"{p} {' '.join(t.split())}" for p, t, linked, _ in found if p in stray and not linked]
    return whole, inner, xxhash.xxh64_intdigest(_NUMBER.sub("0", "\n".join(outside)).encode("utf-8", "replace")) - 2**63


def best_path(html: str) -> str:
    """Path of the lowest container that holds all text outside of links and asides.

    If ``article`` or ``main`` elements hold most of it, the path leads to them.
    """
    return _choices(pieces(html))[0]


def _text(found: list[tuple[str, str, bool, bool]], paths: list[str]) -> str:
    for wanted in paths:
        below = wanted + "/"
        text = " ".join("".join(t for p, t, *_ in found if p == wanted or p.startswith(below)).split())
        if text:
            return text
    return ""


def text_at(html: str, paths: list[str]) -> str:
    """Text of the first of ``paths`` that holds any, blocks joined and white space collapsed to single spaces."""
    return _text(pieces(html), paths)


def extract_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_votes: float = 0.1
) -> DataFrame:
    """``(id, url, text)`` for each row of ``pages``.

    The host is taken from the address; pages without one share a host. Paths
    with at least ``least_votes`` of a host's votes, and more than one, win, so
    hosts may have several templates. A page is read at its own best path if
    that is among them, else at the first of them that it fills, else at its
    own best path all the same. Null or empty pages have empty text and no vote, and
    copies of a page vote once. Other columns of ``pages`` are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    read = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html")
    )

    def vote(on_host, page_hash, html):
        if html:
            yield on_host, page_hash, *_choices(pieces(html))

    votes = map_rows(
        read.select("host", text_key("html"), "html"), vote, "host string, page long, path string, inner string, stray long"
    )
    counted = votes.distinct().groupBy("host", "path", "inner", "stray").agg(F.count(F.lit(1)).alias("votes"))
    repeated = F.isnotnull("inner") & (F.col("votes") >= REPEATED)
    counted = counted.groupBy("host", F.when(repeated, F.col("inner")).otherwise(F.col("path")).alias("path")).agg(
        F.sum("votes").alias("votes")
    )
    counted = stored(counted, "html-votes")
    totals = counted.groupBy("host").agg(F.sum("votes").alias("total"))
    winners = (
        counted.join(totals, "host")
        .where((F.col("votes") >= least_votes * F.col("total")) & (F.col("votes") > 1))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))["path"].alias("paths"))
    )
    winners = stored(winners, "html-paths")

    def extract(page_id, url, html, paths):
        found = pieces(html or "")
        whole, inner, _ = _choices(found)
        agreed = [p for p in (whole, inner) if p in (paths or [])]
        yield page_id, url, _text(found, [*agreed, *(paths or []), whole])

    id_type = pages.schema[id_col].dataType.simpleString()
    joined = read.join(winners, "host", "left").select("id", "url", "html", "paths")
    return map_rows(joined, extract, f"id {id_type}, url string, text string", at_once=2000)
