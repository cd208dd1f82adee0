"""Roots and paths equal those of hashing the whole tree in one place. All rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from starloom.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climbed(nodes: list[str]) -> tuple[str, list[str]]:
    """Root over ``nodes``, and for each of them the digests beside its way up."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            beside[i] += "".join(n for j, n in enumerate(nodes[run : run + 3], run) if j != place)
            at[i] = place // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows) -> list[tuple]:
    def first_null(value):
        return value is not None, value or 0

    def source(row):
        return row[1] is not None, (row[1] or "").encode()

    groups = [sorted(g, key=lambda r: (first_null(r[0]), leaf(r))) for _, g in groupby(sorted(rows, key=source), key=source)]
    inner = [climbed([leaf(r) for r in g]) for g in groups]
    root, upper = climbed([subroot for subroot, _ in inner])
    return sorted(
        repr((r[0], leaf(r), subroot, root, path + above))
        for g, (subroot, paths), above in zip(groups, inner, upper) for r, path in zip(g, paths)
    )


def rows(sizes: dict) -> list[tuple]:
    return [(i, source, f"text {i} of {source}") for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("table", [
    rows({"a": 1}), rows({"a": 2}), rows({"a": 28, None: 1, "b": 9, "é": 10, "": 4, "c": 83}), rows({f"s{i}": 1 + i % 3 for i in range(29)}),
    [(1, "a", None), (1, "a", None), (1, "a", ""), (None, "a", "x"), (None, None, None), (2, "a", "é\n" * 9000)],
])
def test_manifest_equals_one_tree(spark, table):
    docs = spark.createDataFrame([(*r, "clash") for r in table], "doc_id long, source string, text string, path string").repartition(4)
    got = merkle.dataset_manifest(docs, FIELDS, block_levels=1)
    checked = got.select("id", "leaf", "subroot", "root", merkle.path_text("path").alias("beside"), merkle.fold("leaf", "path").alias("up"))
    found = checked.collect()
    assert sorted(repr(tuple(r)[:5]) for r in found) == expected(table)
    assert all(r["up"] == r["root"] for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(rows({"a": 40, "b": 5}), "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("text"))
    got = merkle.dataset_manifest(docs, FIELDS, received=merkle.row_digest("doc_id", "source", changed))
    assert {r["id"] for r in got.where(merkle.fold("received", "path") != F.col("root")).collect()} == {3}


def test_empty_table(spark):
    assert merkle.dataset_manifest(spark.createDataFrame([], "doc_id long, source string, text string"), FIELDS).count() == 0
