"""Documents encoded in parts have the ids of the whole text. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starloom.llm import bytepair
from starloom.llm.jobs import tokenizer_model

TOKENIZER = tokenizer_model(name="byte_bpe_50k.json")


def texts():
    rng = random.Random(5)
    unbroken = "".join(rng.choices("aeinrstthlo", k=3000))
    spaced = " ".join("".join(rng.choices("abcdeinrst'", k=rng.randrange(1, 12))) for _ in range(300))
    return [
        spaced, unbroken, unbroken[:500] + "  " + spaced[:400] + "\n\n" + unbroken[:333], " " * 500 + "x" + " " * 90,
        "é😀漢字" * 200, "a" * 1700, "aaab" * 200, "\n" * 400, "'s're" * 150, "<|endoftext|>" * 60, "x<|endoftext|>'" * 50,
        "!'" * 300 + "s" + unbroken[:300], "1234567890" * 60, " 　" * 200,
    ]


@pytest.mark.parametrize("chunk", [7, 64, 301])
def test_documents_in_parts_equal_whole_ones(spark, chunk):
    coder = bytepair.codec(TOKENIZER)
    rows = [(i, t, 5) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, ids int")
    got = bytepair.encode_documents(docs, TOKENIZER, chunk=chunk).collect()
    assert len(got) == len(rows) + 1
    assert {r["id"]: r["ids"] for r in got} == {i: coder.encode(t) for i, t, _ in rows}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "the", "'", "s", "re", " ", "\n", "1", "!", "é", "漢", "<|endoftext|>", "<|end", "Z", "　"]), max_size=300), st.integers(0, 900))
def test_any_two_texts_join(pieces, cut):
    text, coder = "".join(pieces), bytepair.codec(TOKENIZER)
    left, right = text[:cut], text[cut:]
    assert coder.join(coder.encode(left), coder.encode(right)) == coder.encode(text)


def test_round_trip_odd_rows_and_empty_table(spark):
    rows = [(1, None), (2, ""), (3, " a  b "), (None, "x\ty\r\n"), (4, "<|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = bytepair.encode_documents(docs, TOKENIZER)
    assert {r["id"]: r["text"] for r in bytepair.decode_documents(ids, TOKENIZER).collect()} == {i: t or "" for i, t in rows}
    assert bytepair.encode_documents(docs.limit(0), TOKENIZER).count() == 0
