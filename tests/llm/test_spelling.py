"""Neighbours, forms and roots equal those of comparing every word with every other. All words are made up for the test."""

from __future__ import annotations

import random

from starloom.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, removed or replaced letter makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared(words: dict[str, int]) -> dict[str, tuple]:
    form, count = {}, {}
    for w, n in words.items():
        beside = [v for v in words if near(v, w)]
        best = min(beside, key=lambda v: (-words[v], v), default=None)
        count[w], form[w] = len(beside), best if best and words[best] >= 2 * n else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n, count[w], form[w], words.get(form[w]), root)
    return out


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 8))): rng.choice([3, 4, 6, 12, 30, 80, 500]) for _ in range(400)}
    chain = {"chain" + "x" * i: 3 * 2**i for i in range(12)}  # each the form of the one before
    long = {"ab" * 3000 + end: n for end, n in (("", 9), ("c", 3), ("d", 4))}
    words |= chain | long | {"alone": 5, "hello": 10, "helo" + "o": 3, "helllo": 3}
    rows = [*words.items(), ("tiny", 99), ("seldom", 2), (None, 9)]
    table = spark.createDataFrame([(w, n, 0) for w, n in rows], "word string, n long, rank int").repartition(5)
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(table).collect()}
    assert got == compared(words)
    assert got["chain"][4] == "chain" + "x" * 11


def test_words_are_counted_over_whole_texts(spark):
    long = "Alpha beta " * 120_000
    rows = [(1, "Alpha, ALPHA-alphä É é don't"), (2, None), (3, ""), (4, long), (4, long)]
    docs = spark.createDataFrame(rows, "word int, text string")
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert got == {"alpha": 240_002, "beta": 240_000, "alphä": 1, "É": 1, "é": 1, "don": 1, "t": 1}


def test_empty_table(spark):
    words = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert words.count() == 0
    assert spelling.spelling_variants(words).count() == 0
