"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from starloom.llm import simhash


def plain_fingerprint(text, words=3):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    codes = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    return {r[0]: min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i, r in enumerate(rows)}


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(12):
        base = rng.choices(words, k=300)
        out.append(" ".join(base))
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(300)] = "changed"
            out.append("  ".join(copy).upper() + "\n")
    return out + [None, "", " \t\n", "one", "one two", "ONE two", "É é nbsp joined", "a " * 5000]


def test_groups_match_brute_force(spark):
    rows = [(100 - i, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, code int, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert {r["id"]: r["fingerprint"] % 2**64 for r in got} == {i: plain_fingerprint(t) for i, t in rows}
    assert {r["id"]: r["component_id"] for r in got} == plain_groups(rows)
    kept = simhash.keep_first(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_groups(rows).values()))


def test_index_finds_every_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 50), dtype=np.uint64)
    codes = np.unique(np.concatenate((centres, (centres[:, None] ^ flips).ravel())))
    a, b = simhash.GrayIndex(codes[::2]), simhash.GrayIndex(codes[1::2])
    found = {(int(a.codes[i]), int(b.codes[j])) for l, r in simhash.linked(a, b, 2) for i, j in zip(l, r)}
    assert found == {
        (int(x), int(y)) for x in codes[::2] for y in codes[1::2] if (int(x) ^ int(y)).bit_count() <= 2
    }


def test_sharded_links_join_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)
    rows = [(i, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()} == plain_groups(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "x y z"), (None, None)], "doc_id long, text string")
    groups = simhash.near_duplicates(docs)
    assert groups.count() == 4
    assert sorted(map(repr, simhash.keep_first(docs, groups).collect())) == sorted(
        map(repr, docs.distinct().collect())
    )
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
