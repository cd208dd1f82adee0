"""Quality rules: repetition inside a document and line frequency across the documents of a host.

Navigation, licence notes and templates repeat line by line over a host's
documents. Normalised lines are hashed, the distinct documents holding each
line are counted per host, and lines above the limit are taken out. A document
that loses most of its words this way has no text of its own and is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import map_rows, text_key
from starloom.sources.warehouse import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

_FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_NUMBER = re.compile(rb"[0-9]+")


def repeated_words(words: list) -> int:
    """Words that lie in a window of three consecutive words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def line_key(parts: list[bytes]) -> int:
    """Hash of a normalised line, given as its words."""
    return xxhash.xxh64_intdigest(_NUMBER.sub(b"0", b" ".join(parts).lower())) - 2**63


def without_lines(text: str, keys: set[int]) -> str:
    """``text`` without the lines whose :func:`line_key` is among ``keys``; all others stay as they are."""
    if not keys:
        return text
    lines = ((line, line.encode().split()) for line in text.split("\n"))
    return "\n".join(line for line, parts in lines if not parts or line_key(parts) not in keys)


def document_features(text: str) -> tuple[tuple[int, ...], list[tuple[int, int]]]:
    """The figures named in ``_FEATURES``, and ``(hash, words)`` of each distinct normalised line.

    Normalising lower-cases ASCII letters, joins words by one space and reads
    every number as 0. Lines without a word are left out; ``words`` sums over
    repeats of the line.
    """
    words = text.encode().split()
    symbols = sum(text.count(s) for s in SYMBOLS)
    chars = len(text) - sum(text.count(s) for s in SPACES)
    seen, lines, repeats = set(), {}, 0
    for line in text.encode().split(b"\n"):
        parts = line.split()
        if parts:
            repeats += line in seen
            seen.add(line)
            key = line_key(parts)
            lines[key] = lines.get(key, 0) + len(parts)
    return (len(words), chars, symbols, repeats, repeated_words(words)), list(lines.items())


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    least_documents: int = 20,
    own_words: float = 0.3,
) -> DataFrame:
    """``(id, text_hash, features, base_failed, n_common_words, kept, own_text)`` for each row of ``docs``.

    ``base_failed`` holds for fewer than 50 words, or with over half of the
    words in repeated windows. A line is common if more than
    ``least_documents`` distinct texts of its host hold it, however large the
    host is, since a large host may have many templates. Copies of a text
    count once, so being copied does not make a text common, but copies with
    small changes count each. A document is kept if it passes and at least
    ``own_words`` of its words are outside common lines. ``own_text`` is the
    text without its common lines, also where the document is rejected. Null
    text is empty; a null host is a host of its own; repeated rows each get
    the same verdict. Other columns of ``docs`` are not read.
    """

    def row(key, text_hash, host, text):
        features, lines = document_features(text or "")
        yield key, text_hash, host, *features, lines

    id_type, host_type = (docs.schema[c].dataType.simpleString() for c in (id_col, host_col))
    rows = stored(
        map_rows(
            docs.select(F.col(id_col), text_key(text_col), F.col(host_col), F.col(text_col)),
            row,
            f"id {id_type}, text_hash long, host {host_type}, {_FEATURES}, lines array<struct<line: long, words: long>>",
        ),
        "quality-lines",
    )
    texts = rows.select("host", "text_hash", "lines.line").dropDuplicates(["host", "text_hash"])
    counts = texts.select("host", F.explode("line").alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("documents")
    )
    common = stored(
        counts.where(F.col("documents") > least_documents).select(F.struct("host", "line").alias("_line")), "quality-common"
    )
    lost = (
        rows.select("id", "text_hash", "host", F.explode("lines").alias("l"))
        .select(F.struct("id", "text_hash", "host").alias("_key"), F.struct("host", "l.line").alias("_line"), "l.words")
        .join(common, "_line")
        .groupBy("_key", "_line").agg(F.first("words").alias("words"))
        .groupBy("_key").agg(F.sum("words").alias("n_common_words"), F.collect_list("_line.line").alias("common"))
    )
    lost = stored(lost, "quality-lost")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    n_common = F.coalesce("n_common_words", F.lit(0).cast("long"))
    verdicts = (
        rows.drop("lines")
        .withColumn("_key", F.struct("id", "text_hash", "host"))
        .dropDuplicates(["_key"])
        .join(lost, "_key", "left")
        .select(
            "_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), n_common.alias("n_common_words"),
            (~failed & (F.col("n_words") - n_common >= own_words * F.col("n_words"))).alias("kept"), "common",
        )
    )
    key = F.struct(F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"), F.col(host_col).alias("host"))
    texts = docs.select(key.alias("_key"), F.col(text_col).alias("_text")).join(verdicts, "_key")

    def own_text(*values):
        *figures, common, text = values
        yield *figures, without_lines(text or "", set(common or ()))

    return map_rows(
        texts.select("_key.id", "_key.text_hash", *verdicts.drop("_key", "common").columns, "common", "_text"),
        own_text,
        f"id {id_type}, text_hash long, {_FEATURES}, base_failed boolean, n_common_words long, kept boolean, own_text string",
    )
