"""Splitting giant documents must give the ids of the whole text. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from starloom.llm import sentencepiece as sp
from starloom.llm.jobs import tokenizer_model


@pytest.fixture(scope="module")
def model():
    return tokenizer_model()


def texts():
    rng = random.Random(7)
    unbroken = "".join(rng.choices("aeinrstthlo", k=900))
    spaced = " ".join("".join(rng.choices("abcdeinrst", k=rng.randrange(1, 12))) for _ in range(300))
    return [
        spaced, unbroken, unbroken[:70] + "  " + spaced[:400] + "\n\n" + unbroken[:333], " " * 500 + "x" + " " * 90,
        "é😀漢字" * 80, "a" * 700, "aaab" * 200, "\n" * 200, "ends in spaces   " * 30, "exactly" * 9 + "!",
    ]


@pytest.mark.parametrize("chunk", [40, 64, 301])
def test_split_documents_equal_whole_ones(spark, model, chunk):
    coder = sp.codec(model)
    rows = [(i, t, 5) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, ids int")
    got = sp.encode_documents(docs, model, chunk=chunk).collect()
    assert len(got) == len(rows) + 1
    assert {r["id"]: r["ids"] for r in got} == {i: coder.model.encode(t) for i, t, _ in rows}
    assert all(r["restored"] for r in got)


def test_round_trip_odd_rows_and_empty_table(spark, model):
    rows = [(1, None), (2, ""), (3, " a  b "), (None, "x\ty\r\n"), (4, "</s><unk>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = sp.encode_documents(docs, model)
    back = {r["id"]: r["text"] for r in sp.decode_documents(ids, model).collect()}
    assert back == {i: t or "" for i, t in rows}
    assert sp.encode_documents(docs.limit(0), model).count() == 0
