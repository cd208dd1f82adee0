"""SimHash near-duplicate detection over a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint in which similar texts differ in few
bits. Distinct fingerprints are sorted by Gray rank, so that neighbours in the
order share bit patterns, and grouped into a hierarchy: an upper node holds the
bits its members share. Two nodes are compared by the bits they hold so far;
once these differ in more bits than allowed, all their members are ruled out
together. What remains links fingerprints, and linked fingerprints form groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import keyed, map_rows, text_key
from starloom.operators.components import connected_components
from starloom.sources.warehouse import stored

#: Fingerprints that a shard of the index should hold.
SHARD_SIZE = 1 << 15
#: Bits by which each level of the hierarchy extends its nodes' patterns.
LEVEL_BITS = 4
#: Pairs of nodes compared at once, which bounds the memory of a comparison.
FRONTIER = 1 << 20


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of all shingles of ``words`` words, as a signed 64-bit integer.

    ASCII letters are lower-cased. A bit is set if it is set in over half of
    the shingles' hashes, repeats included. A text with fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    flat = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), ends[min(words, len(parts)) - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(flat[a:b], 42) for a, b in spans), dtype="<u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over distinct fingerprints in Gray order.

    Level ``d`` has a node for each distinct pattern of the first ``d`` bits;
    the members of a node are neighbours in the order, as are its children.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(_gray_rank(codes))]
        self.levels = []
        first = np.zeros(1, dtype=np.int64)
        for depth in range(LEVEL_BITS, 65, LEVEL_BITS):
            pattern = self.codes >> np.uint64(64 - depth)
            starts = np.flatnonzero(np.concatenate(([True], pattern[1:] != pattern[:-1])))
            # children of upper node i are the nodes from begin[i] to begin[i + 1]
            begin = np.append(np.searchsorted(starts, first), len(starts))
            self.levels.append((begin, pattern[starts] & np.uint64((1 << LEVEL_BITS) - 1)))
            first = starts


def linked(a: GrayIndex, b: GrayIndex, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``a.codes`` and ``b.codes`` that differ in at most ``distance`` bits, in blocks.

    Pairs of nodes go down the hierarchy together with the differences found
    so far. A node has few partners at any level, however many members they
    have, since only few patterns lie within the distance of its own.
    """
    zero = np.zeros(1, dtype=np.int64)
    stack = [(0, zero, zero, np.zeros(1, dtype=np.uint8))]
    while stack:
        level, left, right, found = stack.pop()
        if level == len(a.levels):
            yield left, right
            continue
        (begin_a, bits_a), (begin_b, bits_b) = a.levels[level], b.levels[level]
        n_a, n_b = begin_a[left + 1] - begin_a[left], begin_b[right + 1] - begin_b[right]
        n = n_a * n_b
        if len(left) > 1 and n.sum() > FRONTIER:
            half = len(left) // 2
            stack.append((level, left[:half], right[:half], found[:half]))
            stack.append((level, left[half:], right[half:], found[half:]))
            continue
        pair = np.repeat(np.arange(len(left)), n)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        new_left = begin_a[left][pair] + at // n_b[pair]
        new_right = begin_b[right][pair] + at % n_b[pair]
        total = found[pair] + np.bitwise_count(bits_a[new_left] ^ bits_b[new_right])
        near = total <= distance
        if near.any():
            stack.append((level + 1, new_left[near], new_right[near], total[near]))


def _spanning(distance: int):
    """Links of one pair of shards, reduced to one link for each fingerprint that is not the first of its group."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        codes, side = tile["code"].to_numpy().view(np.uint64), tile["side"].to_numpy()
        a, b = GrayIndex(codes[side == 0]), GrayIndex(codes[side == 1]) if (side == 1).any() else None
        both = a.codes if b is None else np.concatenate((a.codes, b.codes))
        shift = 0 if b is None else len(a.codes)
        root = np.arange(len(both))

        def top(x: np.ndarray) -> np.ndarray:
            while (root[x] != x).any():
                root[x] = root[root[x]]
                x = root[x]
            return x

        if len(a.codes):
            for left, right in linked(a, b or a, distance):
                right = right + shift
                while len(left):
                    x, y = top(left), top(right)
                    apart = x != y
                    left, right, x, y = left[apart], right[apart], x[apart], y[apart]
                    np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        member = np.arange(len(both))
        head = top(member)
        rest = head != member
        return pd.DataFrame({"a": both[member[rest]].view(np.int64), "b": both[head[rest]].view(np.int64)})

    return run


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """``(a, b)``: links that join all fingerprints of ``codes.code`` within ``distance`` bits, directly or by chains.

    The first bits of the Gray order split the fingerprints into shards, the
    top nodes of the hierarchy. Two shards are compared only where their
    patterns differ in at most ``distance`` bits, so the share of pairs that
    meet shrinks as the table grows.
    """
    depth = max(0, math.ceil(math.log2(max(1, codes.count()) / SHARD_SIZE)))
    shard = F.shiftrightunsigned("code", 64 - depth) if depth else F.lit(0).cast("long")
    flips = [0]
    for _ in range(min(distance, depth)):
        flips = sorted({x ^ (1 << k) for x in flips for k in range(depth)} | set(flips))
    other = F.explode(F.array(*[F.lit(x).cast("long") for x in flips]))
    met = (
        codes.select("code", shard.alias("shard"), other.alias("flip"))
        .withColumn("with", F.col("shard").bitwiseXOR(F.col("flip")))
        .select(
            "code", F.least("shard", "with").alias("low"), F.greatest("shard", "with").alias("high"),
            (F.col("shard") > F.col("with")).cast("int").alias("side"),
        )
    )
    return met.groupBy("low", "high").applyInPandas(_spanning(distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2
) -> DataFrame:
    """``(id, text_hash, fingerprint, component_id)``: one row for each row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``distance`` bits. Null and empty texts have fingerprint
    0 and are linked like any other. Rows without an id take part; a group
    with no id at all has a null ``component_id``. Other columns are not read.
    """
    def row(key, text_hash, text):
        yield key, text_hash, fingerprint(text, words)

    id_type = docs.schema[id_col].dataType.simpleString()
    marked = map_rows(
        docs.select(F.col(id_col), text_key(text_col), F.col(text_col)), row, f"id {id_type}, text_hash long, code long"
    )
    rows = stored(marked, "simhash-codes")
    codes = stored(rows.groupBy("code").agg(F.min("id").alias("first")), "simhash-distinct")
    groups = connected_components(near_links(codes.select("code"), distance), "a", "b")
    named = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "first", F.coalesce("component", "code").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(named.join(smallest, "component").select("code", "component_id"), "simhash-groups")
    return rows.join(labels, "code").select("id", "text_hash", F.col("code").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, columns unchanged: the row with the group's smallest id.

    Of several rows with that id, the one with the smallest text hash stays.
    Where a group has no id at all, one row of each fingerprint stays.
    """
    heads = groups.where(F.col("id").eqNullSafe(F.col("component_id")))
    nameless = F.when(F.isnull("component_id"), F.col("fingerprint")).alias("nameless")
    rows = heads.groupBy("component_id", nameless, "text_hash").agg(F.count(F.lit(1)).alias("n"))
    kept = rows.groupBy("component_id", "nameless").agg(F.min(F.struct("text_hash", "n")).alias("row"))
    key = F.struct(F.col("component_id").alias("id"), F.col("row.text_hash").alias("text_hash"))
    kept = stored(kept.select(key.alias("_key"), F.col("row.n").alias("_n")), "simhash-kept")
    found = keyed(docs, id_col, text_col).join(kept, "_key")
    if kept.where("_n > 1").isEmpty():
        return found.select("_doc.*")
    # Only rows that are repeated in full need another shuffle, to leave one of each.
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    repeated = found.where("_n > 1").withColumn("_nth", nth).where("_nth = 1")
    return found.where("_n = 1").select("_doc.*").unionAll(repeated.select("_doc.*"))
