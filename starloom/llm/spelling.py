"""Spelling variants: words of a corpus that differ by one letter, each led to its usual form.

Every word is closed by a terminator and turned round to begin at each of its
letters (permuterm rotations). Seen from an edited letter, the rest of a word is
then one unbroken piece: rotations of two words that agree in all but their last
letter belong to words with one letter replaced, and a whole rotation that
equals another one without its last letter belongs to a word with one letter
less. So all rotations are sorted, and neighbours stand together.

A rotation travels as a 128-bit polynomial hash, which gives every rotation of a
word in one pass, and a word as its rank by frequency. A word of ``n`` letters
thus costs ``n`` short rows, not ``n`` copies of itself, and the best neighbour
is the one with the smallest rank. As two words of a group differ in one letter
only, no group is larger than the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import map_rows
from starloom.sources.warehouse import stored

#: A word: a run of letters from ASCII and Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_PRIME = (1 << 127) - 1
_BASE = 0x5D588B656C078965_9E3779B97F4A7C15 % _PRIME
_TERMINATOR = 0x110000  # no letter has this code
_WORDS_AT_ONCE = 200_000

WHOLE, FIRST_OF_RUN, IN_RUN = 0, 1, 2


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``(word, n)``: how often each word occurs in the texts of ``docs``, A-Z read as a-z. Null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, counts = re.compile(pattern), Counter()

        def flush() -> pa.RecordBatch:
            found = [w.translate(_LOWER) for w in counts]  # spellings that differ in case meet in the sum below
            out = pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                # A very long text is read word by word, so its words are never all in memory.
                counts.update(word.findall(text) if len(text) < 1 << 20 else (m.group() for m in word.finditer(text)))
                if len(counts) > _WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> list[tuple[bytes, int]]:
    """``(hash, kind)`` of each rotation: WHOLE ones, and those without their last letter.

    The letter left out is the FIRST_OF_RUN or IN_RUN: removing any letter of
    ``ll`` gives the same word, so only the first counts as a removal.
    """
    codes = [ord(c) for c in word]
    n = len(codes)
    before, power = [0], [1]
    for c in codes:
        before.append((before[-1] * _BASE + c) % _PRIME)
        power.append(power[-1] * _BASE % _PRIME)
    out = []
    for i in range(n + 1):
        # The letters from i on, the terminator, the letters before i.
        head = (before[n] - before[i] * power[n - i]) % _PRIME
        out.append((((head * _BASE + _TERMINATOR) * power[i] + before[i]) % _PRIME, WHOLE))
        if i < n:
            head = (before[n] - before[i + 1] * power[n - i - 1]) % _PRIME
            kind = IN_RUN if i and codes[i] == codes[i - 1] else FIRST_OF_RUN
            out.append((((head * _BASE + _TERMINATOR) * power[i] + before[i]) % _PRIME, kind))
    return [(key.to_bytes(16, "big"), kind) for key, kind in out]


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each word with enough letters and occurrences.

    ``words`` has one row per word: ``word`` and its count ``n``. ``n_near`` is
    the number of words that one inserted, removed or replaced letter leads to.
    ``form`` is the most frequent of them (the first by code point on a tie),
    if it is at least ``ratio`` times as frequent as the word, else null.
    ``root`` is where the forms end: the word itself if it has none. Null words
    are left out, and other columns are not read.
    """
    known = words.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n")
    order = [F.desc("n"), F.asc("word")]
    # Row numbers of sorted partitions ascend over all of them: the more frequent a word, the smaller its rank.
    ranked = stored(
        known.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id()), "ranked-words"
    )

    def turned(rank, word):
        yield rank, rotations(word)

    turns = map_rows(
        ranked.select("rank", "word"), turned, "rank long, turns array<struct<key: binary, kind: int>>", at_once=4096
    ).select("rank", F.inline("turns"))

    group = Window.partitionBy("key")
    by_rank = group.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shorter, cut, first = F.col("kind") == WHOLE, F.col("kind") != WHOLE, F.col("kind") == FIRST_OF_RUN

    def smallest(which, place=1):
        return F.nth_value(F.when(which, F.col("rank")), place, ignoreNulls=True).over(by_rank)

    def number(which):
        return F.count(F.when(which, 1)).over(by_rank)

    scanned = turns.select(
        "rank", "kind", number(cut).alias("n_cut"), number(first).alias("n_first"), smallest(shorter).alias("shorter"),
        smallest(first).alias("best_first"), smallest(cut).alias("best"), smallest(cut, 2).alias("second"),
    )
    one_less = F.when(first, F.col("shorter"))  # the word that this one becomes without its letter
    replaced = F.when(F.col("best") == F.col("rank"), F.col("second")).otherwise(F.col("best"))
    near = scanned.select(
        "rank",
        F.when(shorter, F.col("n_first")).otherwise(F.col("n_cut") - 1 + one_less.isNotNull().cast("long")).alias("n_near"),
        F.when(shorter, F.col("best_first")).otherwise(F.least(replaced, one_less)).alias("best"),
    ).where("n_near > 0")
    near = near.groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))

    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = stored(
        ranked.join(near, "rank", "left").join(best, "best", "left").select(
            "rank", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            *[F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("best", "form", "form_n")],
        ),
        "near-words",
    )
    ends = _ends(found.where("best IS NOT NULL").select("rank", F.col("best").alias("end")))
    roots = ends.join(ranked.select(F.col("rank").alias("end"), F.col("word").alias("root")), "end").select("rank", "root")
    return found.join(roots, "rank", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )


def _ends(links: DataFrame) -> DataFrame:
    """``links`` (``rank, end``) followed to their ends. Each round doubles the steps, and counts double with each step."""
    while True:
        further = links.select(F.col("rank").alias("end"), F.col("end").alias("next"))
        joined = stored(links.join(further, "end", "left"), "word-links")
        links = joined.select("rank", F.coalesce("next", "end").alias("end"))
        if joined.where("next IS NOT NULL").isEmpty():
            return links
