"""Personal data: exact formats, then bootstrapped contextual extraction.

Four formats are matched exactly: e-mail and IP addresses, card numbers and
phone numbers. These sure finds are the seeds. The words before a find form a
lexical pattern; patterns and the values found beside them make a graph, which
Spark scores in rounds: a pattern is trusted as far as its values are known to
be of one kind, and a new value as far as its patterns are trusted. Patterns
trusted in the end mark identifiers that no format caught, such as a phone
number written without its country code after "call me on".
"""

from __future__ import annotations

import re
from bisect import bisect_right

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import keyed, map_rows, text_key
from starloom.sources.warehouse import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and a look-behind keep each search linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Digits that a value of each kind found by its context must have; e-mail addresses need an at sign instead.
CONTEXT_DIGITS = {"ip": (4, 12), "card": (12, 19), "phone": (7, 15)}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every exact match, by kind in the order of ``KINDS``, then by start.

    Matches of one kind do not overlap; those of different kinds may.
    """
    spans = []
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            spans.append((0, start, m.end()))
            last = m.end()
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_DIGIT.findall(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int, int, int, int, bool]]:
    """``(pattern, value, kind, start, end, digits, at_sign)`` of every identifier-like value and its context.

    The pattern is the two words before the value, in lower case. Besides the
    given spans, runs of words with a digit or an at sign are values, with
    kind -1. ``value`` is a hash of the characters, ``digits`` their number of
    digits, and ``at_sign`` tells whether one is an at sign. The first word of
    a text has no context and is left out.
    """
    if not spans and not _DIGIT.search(text) and "@" not in text:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    starts = [w[0] for w in words]
    found = [(k, a, b) for k, a, b in spans]
    covered = sorted((a, b) for _, a, b in spans)
    reach, at = 0, 0
    open_run = None
    for a, b in words:
        while at < len(covered) and covered[at][0] < b:
            reach = max(reach, covered[at][1])
            at += 1
        word = text[a:b]
        if reach <= a and ("@" in word or _DIGIT.search(word)):
            open_run = (open_run[0] if open_run else a, b)
        elif open_run:
            found.append((-1, *open_run))
            open_run = None
    if open_run:
        found.append((-1, *open_run))
    out = []
    for kind, a, b in found:
        while kind < 0 and a < b and not text[a].isalnum() and text[a] not in "+(":
            a += 1
        while kind < 0 and a < b and not text[b - 1].isalnum():
            b -= 1
        i = bisect_right(starts, a) - 1
        if i > 0 and a < b:
            before = " ".join(text[x:y] for x, y in words[max(0, i - 2) : i]).lower()
            value = text[a:b]
            key = xxhash.xxh64_intdigest(value.encode()) - 2**63
            out.append((before, key, kind, a, b, len(_DIGIT.findall(value)), "@" in value))
    return out


def _trusted_patterns(edges: DataFrame, rounds: int, precision: float, support: int) -> DataFrame:
    """``(pattern, kind)`` of patterns whose values are of one kind with at least the given precision.

    ``edges`` has each ``(pattern, value, kind)`` once. Seeds count fully for
    their own kind. Other values count as far as the best of their other
    patterns is trusted, so trust spreads from round to round to patterns with
    few seeds, but no pattern vouches for itself.
    """
    seeds = edges.where("kind >= 0").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("known"))
    values = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    open_edges = edges.where("kind < 0").select("pattern", "value")
    believed = None
    for _ in range(rounds):
        known = seeds if believed is None else seeds.unionByName(believed)
        trust = stored(
            known.groupBy("pattern", "kind").agg(F.sum("known").alias("known"))
            .join(values, "pattern")
            .where(F.col("known") >= support)
            .select("pattern", "kind", (F.col("known") / F.col("n")).alias("trust")),
            "pii-patterns",
        )
        claims = open_edges.join(trust, "pattern")
        best = claims.groupBy("value", "kind").agg(F.max(F.struct("trust", "pattern")).alias("best"))
        second = claims.join(best, ["value", "kind"]).where(F.col("pattern") != F.col("best.pattern"))
        second = second.groupBy("value", "kind").agg(F.max("trust").alias("second"))
        belief = open_edges.join(best.join(second, ["value", "kind"], "left"), "value")
        other = F.when(F.col("pattern") == F.col("best.pattern"), F.col("second")).otherwise(F.col("best.trust"))
        believed = belief.groupBy("pattern", "kind").agg(F.sum(other).alias("known")).where("known > 0")
    best = trust.where(F.col("trust") >= precision).groupBy("pattern").agg(F.max(F.struct("trust", "kind")).alias("best"))
    return best.select("pattern", F.col("best.kind").alias("kind"))


def _fits(kind: Column, digits: Column, at_sign: Column) -> Column:
    """Whether a value could be of the kind its context suggests."""
    fits = (kind == 0) & at_sign
    for name, (low, high) in CONTEXT_DIGITS.items():
        fits = fits | ((kind == KINDS.index(name)) & digits.between(low, high))
    return fits


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
    precision: float = 0.7,
    support: int = 5,
) -> DataFrame:
    """``(id, text_hash, base, found)`` for each row of ``docs``: spans by format, and spans added by context.

    A span is ``(kind, start, end)`` with the kind's place in ``KINDS`` and
    offsets in characters, end exclusive; spans are sorted. Null text is
    empty and has no spans. Repeated rows each keep their row and count once as
    evidence. A pattern is trusted from ``support`` values of one kind on, if
    they are the share ``precision`` of all its values. Other columns of
    ``docs`` are not read.
    """

    def row(key, text_hash, text):
        text = text or ""
        spans = format_spans(text)
        yield key, text_hash, spans, mentions(text, spans)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(
        map_rows(
            docs.select(F.col(id_col), text_key(text_col), F.col(text_col)),
            row,
            f"id {id_type}, text_hash long, base array<struct<kind: int, start: int, end: int>>, seen array<"
            "struct<pattern: string, value: long, kind: int, start: int, end: int, digits: int, at_sign: boolean>>",
        ),
        "pii-spans",
    )
    seen = rows.where(F.size("seen") > 0).select("id", "text_hash", F.explode("seen").alias("m")).select("id", "text_hash", "m.*")
    edges = stored(seen.select("pattern", "value", "kind").distinct(), "pii-graph")
    patterns = stored(
        _trusted_patterns(edges, rounds, precision, support).withColumnRenamed("kind", "as_kind"), "pii-trusted"
    )
    added = (
        seen.where("kind < 0")
        .join(patterns, "pattern")
        .where(_fits(F.col("as_kind"), F.col("digits"), F.col("at_sign")))
        .groupBy(F.struct("id", "text_hash").alias("_key"))
        .agg(F.array_sort(F.collect_set(F.struct(F.col("as_kind").alias("kind"), "start", "end"))).alias("found"))
    )
    added = stored(added, "pii-added")
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return (
        rows.withColumn("_key", F.struct("id", "text_hash"))
        .join(added, "_key", "left")
        .select("id", "text_hash", "base", F.coalesce("found", none).alias("found"))
    )


def mask(text: str, spans: list) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, end = [], 0
    for start, stop, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind].upper()}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def mask_personal_data(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data of its texts masked; columns and all other rows unchanged."""
    marked = spans.select(F.struct("id", "text_hash").alias("_key"), F.concat("base", "found").alias("_spans"))
    marked = stored(marked.where(F.size("_spans") > 0).groupBy("_key").agg(F.first("_spans").alias("_spans")), "pii-mask")

    @F.udf("string", useArrow=True)
    def masked(text, found):
        return None if found is None else mask(text, found)

    rows = keyed(docs, id_col, text_col).join(marked, "_key", "left")
    text = F.coalesce(masked(F.when(F.isnotnull("_spans"), F.col("_doc")[text_col]), "_spans"), F.col("_doc")[text_col])
    return rows.withColumn("_masked", text).select(
        *[F.col("_masked").alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns]
    )
