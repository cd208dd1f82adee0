"""Repeated passages against a plain scan of all windows. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from starloom.llm import passages


def plain(rows, window):
    seen, out = {}, {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.setdefault(run, (key, i))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[key] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    rng = random.Random(11)
    words = ["the", "of", "é", "ab"] + [f"w{i}" for i in range(300)]

    def prose(n):
        return rng.choices(words, k=n)

    shared, exact = prose(60), prose(20)
    texts = [prose(rng.randrange(5, 120)) for _ in range(40)]
    texts += [prose(30) + shared[rng.randrange(0, 20) : rng.randrange(35, 60)] + prose(10) for _ in range(12)]
    texts += [prose(7) + exact + prose(3), exact, exact[1:], exact + exact, ["a"] * 70, prose(15) * 4]
    texts += [texts[3], texts[3], shared]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, (900, None), (901, ""), (902, "  nbsp joined")]


@pytest.mark.parametrize("shard", [500, 1 << 21])
def test_matches_plain_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD_CHARS", shard)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, rows[0]]], "doc_id long, text string, start int")
    got = passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r["id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == plain(rows, 20)


def test_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    got = {r["id"]: r["n_removed"] for r in passages.remove_repeated_passages(docs).collect()}
    assert got == {None: 0, 5: 30}
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
