"""Exact top-k search by inner product: tiled matrix products and a merge tree.

Vectors are packed into blocks of rows. Query blocks and shard blocks meet on
a grid, so that every pair of blocks is multiplied once, as one matrix
product, and no task holds more than a few blocks. Each product keeps only the
best k of every query, and a tree of merges reduces these lists to the final
one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.warehouse import stored

#: Vectors in a block, blocks of one side in a grid cell, and lists joined by one merge.
BLOCK_ROWS, CELL_BLOCKS, FAN_IN = 4096, 8, 16

_BLOCK = "dim int, ids binary, rows binary"
_TOP = "query_id long, vec_id long, score long, shard long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``BLOCK_ROWS`` vectors of one length, in order of id."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

    def block(dim: int) -> pa.RecordBatch:
        rows = sorted(waiting.pop(dim), key=lambda r: r[0])
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        matrix = np.stack([r[1] for r in rows]) if dim else np.empty((len(rows), 0), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([dim], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())],
            names=["dim", "ids", "rows"],
        )

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            row = vector.values.to_numpy(zero_copy_only=False).astype(np.int64)
            waiting.setdefault(len(row), []).append((vec_id, row))
            if len(waiting[len(row)]) == BLOCK_ROWS:
                yield block(len(row))
    for dim in list(waiting):
        yield block(dim)


def _scores(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point while every sum fits its 53 bits, else in integers."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
    return queries @ shard.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to the earlier column, best first."""
    n = scores.shape[1]
    if n > k and float(np.abs(scores).max(initial=0)) < 2**62 / n:
        ranked = scores * n + np.arange(n - 1, -1, -1)  # one number orders by score, then by column
        part = np.argpartition(ranked, n - k, axis=1)[:, n - k :]
        inner = np.argsort(-np.take_along_axis(ranked, part, axis=1), axis=1)
        return np.take_along_axis(part, inner, axis=1)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def _multiply(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, q_ids, q_rows, shard_no, s_ids, s_rows in zip(*(c.to_pylist() for c in batch.columns)):
                queries, shard = np.frombuffer(q_ids, np.int64), np.frombuffer(s_ids, np.int64)
                scores = _scores(
                    np.frombuffer(q_rows, np.int64).reshape(len(queries), dim),
                    np.frombuffer(s_rows, np.int64).reshape(len(shard), dim),
                )
                # One place more than asked for, since a query may meet its own row.
                best = _best(scores, k + 1)
                query = np.repeat(queries, best.shape[1])
                found = shard[best].ravel()
                other = query != found
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(query[other]),
                        pa.array(found[other]),
                        pa.array(np.take_along_axis(scores, best, axis=1).ravel()[other]),
                        pa.array(np.full(int(other.sum()), shard_no)),
                    ],
                    names=["query_id", "vec_id", "score", "shard"],
                )

    return run


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of each query, ties to the smaller id.

    Both tables have ``id long`` and ``vector array<long>``; products must fit
    64 bits. Vectors that are null or hold a null take no part, nor do rows
    without an id. A row with the query's own id is never its result, and a
    repeated id counts once, with its smallest vector. Only vectors of equal
    length are compared. Fewer than k candidates are all returned; with none,
    the query has no row.
    """

    def blocks(df: DataFrame, name: str) -> DataFrame:
        whole = df.where(F.col("id").isNotNull() & ~F.exists("vector", F.isnull))
        packed = whole.groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(_pack, _BLOCK)
        return stored(packed.withColumn("no", F.monotonically_increasing_id()), name)

    q, s = blocks(queries.select("id", "vector"), "topk-queries"), blocks(vectors.select("id", "vector"), "topk-shards")
    n_shards = s.count()
    rows, cols = (max(1, -(-n // CELL_BLOCKS)) for n in (q.count(), n_shards))
    # Query blocks are copied to every column of the grid and shard blocks to every row; each pair meets in one cell.
    q = q.select(
        "dim", F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), F.pmod(F.xxhash64("no"), rows).alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cols - 1).cast("long"))).alias("col"),
    )
    s = s.select(
        "dim", F.col("no").alias("shard"), F.col("ids").alias("s_ids"), F.col("rows").alias("s_rows"),
        F.pmod(F.xxhash64("no"), cols).alias("col"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long"))).alias("row"),
    )
    tiles = q.join(s, ["row", "col", "dim"]).select("dim", "q_ids", "q_rows", "shard", "s_ids", "s_rows")
    top = tiles.mapInArrow(_multiply(k), _TOP)

    groups = n_shards
    order = [F.desc("score"), F.asc("vec_id")]
    while groups > FAN_IN:
        groups = -(-groups // FAN_IN)
        top = top.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(groups)))
        merged = Window.partitionBy("query_id", "shard").orderBy(*order)
        top = top.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k).drop("rank")
    final = Window.partitionBy("query_id").orderBy(*order)
    return (
        top.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
