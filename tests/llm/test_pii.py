"""Personal data. All addresses and numbers here are made up for the test."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import pii

CARD = "4111 1111 1111 1111"


def plain_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, c in enumerate(reversed(digits(s))):
            d = int(c) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", "+", " ", "(", ")", "1", "25", "300", "é", "\n", CARD, "10.0.0.1", "x@y.zz", "+1 (555) 010-9999"]), max_size=25))
def test_formats_match_their_patterns(parts):
    text = "".join(parts)
    assert pii.format_spans(text) == plain_spans(text)


def test_formats_stay_linear():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "+1" + "(" * 300_000, "1." * 150_000, "a@b." * 75_000):
        pii.format_spans(text)


def corpus(spark):
    rows = [(i, f"word {i} please ring me on +1 (555) 010-{1000 + i} today", "z") for i in range(20)]
    rows += [(100 + i, f"then ring me on 555-01{i}-77 again", "z") for i in range(3)]
    rows += [(200 + i, f"chapter {i} has figure number 555-{i}000-12", "z") for i in range(9)]
    rows += [(300, None, None), (301, "", None), (None, "ring me on 555-0199-55", None), (302, "mail ab@c.example or x@y", None)]
    return spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, found string")


def test_contexts_add_unseen_identifiers(spark):
    docs = corpus(spark)
    found = pii.find_personal_data(docs)
    got = found.collect()
    assert len(got) == docs.count()
    added = {r["id"]: [tuple(s) for s in r["found"]] for r in got if r["found"]}
    assert added == {100: [(3, 16, 26)], 101: [(3, 16, 26)], 102: [(3, 16, 26)], None: [(3, 11, 22)]}
    masked = pii.mask_personal_data(docs, found)
    assert masked.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert texts[100] == "then ring me on <PHONE> again" and texts[200] == "chapter 0 has figure number 555-0000-12"
    assert texts[302] == "mail <EMAIL> or x@y" and texts[300] is None and texts[301] == ""


def test_a_pattern_does_not_vouch_for_itself(spark):
    rows = [(i, f"word {i} please call with +1 (555) 010-{1000 + i} today") for i in range(5)]
    rows += [(100 + i, f"please call with 77-{i}000-123{i} about the order") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert not [r for r in pii.find_personal_data(docs).collect() if r["found"]]


def test_long_values_are_judged_whole(spark):
    rows = [(i, f"word {i} please ring me on +1 (555) 010-{1000 + i} today") for i in range(20)]
    rows += [(100 + i, f"item {i} was sent to ab{i}@c.example today") for i in range(20)]
    words = " ".join(f"part{i % 10}" for i in range(40))
    late = "x1" * 40 + "@host"
    rows += [(200, f"then ring me on {words} again"), (201, f"it was sent to {late} again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    added = {r["id"]: [tuple(s) for s in r["found"]] for r in pii.find_personal_data(docs).collect() if r["found"]}
    assert added == {201: [(0, 15, 15 + len(late))]}


def test_empty_table(spark):
    docs = corpus(spark).limit(0)
    assert pii.mask_personal_data(docs, pii.find_personal_data(docs)).count() == 0
