"""Source mixing: targets by hand, copies near them, and odd rows."""

from __future__ import annotations

import math

import pytest

from starloom.llm import mixing


def corpus(spark, n=400):
    rows = [(i, "w " * (1 + i * 7 % 90), "abc"[i % 3] if i % 7 else None, 0) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def plain_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_and_copies(spark):
    mix = mixing.mix_sources(corpus(spark)).collect()
    docs = {r["doc_id"]: r for r in corpus(spark).collect()}
    sizes, taken, target = {}, {}, {}
    for r in mix:
        source = docs[r["id"]]["source"]
        assert r["size"] == len(docs[r["id"]]["text"].split()) and 0 <= r["copies"] <= 2
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["size"] * r["copies"]
        target[source] = r["target"]
    assert target == pytest.approx(plain_targets(sizes, [5, 2, 1], 1.5, 2))
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    assert sorted(map(tuple, mix)) == sorted(map(tuple, mixing.mix_sources(corpus(spark)).collect()))


def even_rates(sizes, target, most):
    """Copies of each document by size, by bisection: the most even rates that meet the target."""
    low, high = -1.0, 1.0  # per word
    for _ in range(200):
        m = (low + high) / 2
        rates = {z: most / (1 + math.exp(max(-700, min(700, -m * z)))) for z in sizes}
        low, high = (m, high) if sum(z * rates[z] for z in sizes) < target else (low, m)
    return rates


def test_rates_equal_a_plain_solver(spark):
    rows = [(i, "w " * (1 + i * i % 97 + (5000 if i == 30 else 0)), "abc"[i % 3]) for i in range(600)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), most=3).collect()
    source = {i: s for i, _, s in rows}
    for name in "abc":
        docs = [r for r in mix if source[r["id"]] == name]
        target = docs[0]["target"]
        assert sum(r["size"] for r in docs) == docs[0]["source_size"]
        rates = even_rates([r["size"] for r in docs], target, 3)
        # Systematic sampling gives each document its rate, rounded down or up, and each run of sizes its sum.
        assert all(math.floor(rates[r["size"]] - 0.01) <= r["copies"] <= math.ceil(rates[r["size"]] + 0.01) for r in docs)
        expected = got = 0.0
        for r in sorted(docs, key=lambda r: -r["size"]):
            expected, got = expected + rates[r["size"]], got + r["copies"]
            assert abs(expected - got) < 1.1


def test_taken_rows_follow_the_decisions(spark):
    docs = corpus(spark, 60)
    mix = mixing.mix_sources(docs)
    mixed = mixing.take_copies(docs, mix)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r["id"]: r["copies"] for r in mix.collect() if r["copies"]}


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (2, "", "a"), (None, "a b", "a"), (3, "a b c", "b"), (3, "a b c", "b")],
        "doc_id long, text string, source string",
    )
    mix = mixing.mix_sources(docs)
    assert mix.count() == 5 and mix.where("size = 0").count() == 2
    mixing.take_copies(docs, mix).collect()
    empty = docs.limit(0)
    assert mixing.take_copies(empty, mixing.mix_sources(empty)).count() == 0
