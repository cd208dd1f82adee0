"""Removal of passages that repeat across or within documents, found by repeated-phrase automata.

1. Confirm recurring phrases. Every window of words has one landmark, the
   six-word phrase in it with the smallest hash. Equal windows have equal
   landmarks, so a window can only recur if its landmark does. Landmarks are
   counted over the whole corpus.
2. Compile automata. Each shard of documents gets an Aho-Corasick automaton of
   the recurring phrases it may hold, and its documents are streamed through it
   to locate every occurrence.
3. Compare the windows around the occurrences, and remove every word that lies
   in a window seen earlier in the corpus.

The work grows with the corpus: no document meets the phrases of another shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import keyed, map_rows, text_key
from starloom.sources.warehouse import stored

#: Words in a landmark phrase.
PHRASE = 6
#: Bits of the table of recurring phrases that every task holds (32 MB). If it fills up, more windows are compared.
TABLE_BITS = 1 << 28
#: Characters of text that share an automaton.
SHARD_CHARS = 1 << 21

_BASE = 0x9E3779B97F4A7C15


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Polynomial hash of every run of ``n`` hashed words, built up by doubling."""
    total, done, power, size = None, 0, words, 1
    while size <= n:
        if n & size:
            if total is None:
                total = power
            else:
                count = len(words) - done - size + 1
                total = total[:count] * np.uint64(pow(_BASE, size, 2**64)) + power[done : done + count]
            done += size
        if 2 * size <= n:
            power = power[: len(power) - size] * np.uint64(pow(_BASE, size, 2**64)) + power[size:]
        size *= 2
    return total ^ (total >> np.uint64(29))


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def landmarks(hashed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Landmark phrases of all windows of ``window`` words: first window of each, place, and hash.

    Successive windows share a landmark; together they are a segment.
    """
    phrases = window_hashes(hashed, PHRASE)
    inside = window - PHRASE + 1
    lowest = np.lib.stride_tricks.sliding_window_view(phrases, inside).argmin(axis=1) + np.arange(len(hashed) - window + 1)
    first = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    return first, lowest[first], phrases[lowest[first]]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(1)) & np.uint64(TABLE_BITS - 1)


def _recurring_table(docs: DataFrame, window: int) -> np.ndarray:
    """Bit table, of fixed size, of the hashes of all landmarks that occur more than once."""

    def row(text):
        words = (text or "").encode().split()
        if len(words) >= window:
            yield from ((h,) for h in landmarks(_hashed(words), window)[2].view(np.int64).tolist())

    counts = map_rows(docs, row, "phrase long").groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    slot = F.shiftrightunsigned("phrase", 1).bitwiseAND(F.lit(TABLE_BITS - 1))
    filled = counts.where("n > 1").withColumn("slot", slot).selectExpr(
        "int(slot >> 5) AS at", "shiftleft(1L, int(slot & 31)) AS bit"
    )
    rows = filled.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 32, dtype=np.uint32)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return table


def _segments(table, window: int):
    """Segments whose landmark recurs: ``(segment, id, text_hash, start, windows)``.

    ``windows`` has the hash of each window of the segment. These overlap, so
    the first, the last and their number tell the segment's words; ``segment``
    is a hash of the three.
    """

    def shard(documents: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        automaton, read = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), []
        for key, text_hash, text in documents:
            words = text.split()
            hashed = _hashed(words)
            first, places, phrases = landmarks(hashed, window)
            slots = _slot(phrases)
            known = (table.value[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & np.uint32(1)
            for p in places[known == 1].tolist():
                automaton.add_word(" " + b" ".join(words[p : p + PHRASE]).decode() + " ")
            read.append((key, text_hash, words, hashed, first, places))
        keys, columns = [], [[np.empty(0, t)] for t in (np.int64, np.int64, np.int32, np.int32, np.int64)]
        if len(automaton):
            automaton.make_automaton()
        for key, text_hash, words, hashed, first, places in read if len(automaton) else ():
            line = " " + b" ".join(words).decode() + " "
            ends = np.fromiter((end for end, _ in automaton.iter(line)), dtype=np.int64)
            spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), dtype="<u4") == 32)
            found = np.isin(places, np.searchsorted(spaces, ends) - PHRASE)
            if found.any():
                hashes = window_hashes(hashed, window)
                sizes = np.diff(first, append=len(hashes))
                last = hashes[first + sizes - 1]
                segment = (hashes[first] * np.uint64(_BASE) ^ last) * np.uint64(_BASE) + sizes.astype(np.uint64)
                keys += [key] * int(found.sum())
                parts = (
                    segment[found].view(np.int64), np.full(int(found.sum()), text_hash), first[found], sizes[found],
                    hashes[np.repeat(found, sizes)].view(np.int64),
                )
                for column, part in zip(columns, parts):
                    column.append(part)
        segment, text_hash, start, size, hashes = (np.concatenate(c) for c in columns)
        offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        arrays = [
            pa.array(segment), pa.array(keys, id_type), pa.array(text_hash), pa.array(start.astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes)),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=["segment", "id", "text_hash", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, chars = [], 0
        for batch in batches:
            id_type = batch.column(0).type
            for key, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                if len(data.split(None, window - 1)) == window:
                    waiting.append((key, text_hash, data))
                    chars += len(data)
                if chars >= SHARD_CHARS:
                    yield shard(waiting, id_type)
                    waiting, chars = [], 0
        if waiting:
            yield shard(waiting, id_type)

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """``(id, text_hash, n_words, n_removed, kept, kept_sha256)`` for each row of ``docs``.

    A word is removed if a window of ``window`` words around it also starts
    earlier: in a document with a smaller id, or earlier in the same one.
    Windows are compared as they are in the input, by 64-bit hashes. ``kept``
    is the words left, joined by single spaces. Null text has no words. Rows
    equal in id and text are one document; of different texts with one id, the
    one with the smaller text hash is earlier. Null ids come first. Other
    columns of ``docs`` are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(_recurring_table(docs.select(text_col), window))
    id_type = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = stored(
        read.mapInArrow(
            _segments(table, window), f"segment long, id {id_type}, text_hash long, start int, windows array<long>"
        ),
        "passages-segments",
    )
    place = F.struct("id", "text_hash", "start")
    # A segment seen before repeats as a whole. Only the first of its kind is compared window by window.
    firsts = stored(
        found.groupBy("segment").agg(F.min(F.struct("id", "text_hash", "start", "windows")).alias("first"))
        .select("segment", "first.*"),
        "passages-firsts",
    )
    known = firsts.select("segment", place.alias("first"))
    whole = (
        found.select("segment", "id", "text_hash", "start", F.size("windows").alias("n"))
        .join(known, "segment").where(F.col("first") < place)
        .select("id", "text_hash", "start", "n")
    )
    windows = firsts.select("id", "text_hash", "start", F.posexplode("windows").alias("at", "hash")).select(
        "hash", "id", "text_hash", (F.col("start") + F.col("at")).alias("start")
    )
    earliest = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earliest = stored(earliest.where("first < last").select("hash", "first"), "passages-repeated")
    single = windows.join(earliest, "hash").where(F.col("first") < place).select("id", "text_hash", "start", F.lit(1).alias("n"))
    repeats = stored(
        whole.unionByName(single).groupBy(F.struct("id", "text_hash").alias("_key"))
        .agg(F.collect_list("start").alias("_starts"), F.collect_list("n").alias("_sizes")),
        "passages-repeats",
    )

    def cut(key, text_hash, text, starts, sizes):
        words = (text or "").encode().split()
        kept = words
        if starts:
            gone = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.asarray(starts) + np.asarray(sizes) + window - 1, -1)
            kept = [w for w, n in zip(words, gone.cumsum().tolist()) if not n]
        line = b" ".join(kept)
        yield key, text_hash, len(words), len(words) - len(kept), line.decode(), hashlib.sha256(line).hexdigest()

    joined = keyed(docs, id_col, text_col).join(repeats, "_key", "left")
    return map_rows(
        joined.select("_key.id", "_key.text_hash", F.col("_doc")[text_col].alias("text"), "_starts", "_sizes"), cut,
        f"id {id_type}, text_hash long, n_words long, n_removed long, kept string, kept_sha256 string", at_once=1000,
    )
