"""Top-k search against a brute-force scan."""

from __future__ import annotations

import random

import pytest

from starloom.llm import topk


def brute(rows, queries, k):
    out = set()
    for q, a in queries.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows.items() if i != q and len(a) == len(b))
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("block", [7, 4096])
def test_matches_brute_force_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    rng = random.Random(1)
    rows = {i: [rng.randrange(-2, 3) for _ in range(4)] for i in range(150)}
    rows |= {200: [2**40, 1, 0, 0], 201: [2**20, 3, 0, 0], 300: [1, 2]}
    table = spark.createDataFrame([*rows.items(), (None, [1, 1, 1, 1]), (301, None), (302, [1, None, 1, 1]), (3, rows[3])], "id long, vector array<long>")
    queries = {i: v for i, v in rows.items() if i % 10 == 0}
    asked = table.where("id % 10 = 0")
    got = {tuple(r) for r in topk.top_k_search(table.selectExpr("id", "vector", "0 AS score"), asked, 5).collect()}
    assert got == brute(rows, queries, 5)


def test_few_candidates_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k_search(table, table.where("id = 0"), 5).collect()] == [(0, 1, 1, 2)]
    assert topk.top_k_search(table.limit(0), table.limit(0), 5).count() == 0
