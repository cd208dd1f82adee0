"""Incremental merge primitives: insert-if-absent, first and last row per key, surrogate keys.

Parquet has no ``ON CONFLICT`` or identity column, so each is a join:

* insert-if-absent is a left anti join of the candidates against the target;
* an upsert is the last row per key over a log of all rows, nulls included;
* a surrogate key is the packed position of the row that first stored the
  natural key: ``load_id * 2**32 + line_no``. It needs no shuffle, no
  sequence and no driver state, is unique because one source line stores at
  most one key per table, and is the same however the loads are split into
  steps or restarted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BITS = 32


def origin_key(load_id: Column | str, line_no: Column | str) -> Column:
    """64-bit key of a source line: ``load_id << 32 | line_no``.

    Valid for ``0 <= line_no < 2**32`` and ``0 <= load_id < 2**31``; the loaders
    check these bounds before writing.
    """
    load_id = F.col(load_id) if isinstance(load_id, str) else load_id
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.shiftleft(load_id.cast("bigint"), LINE_BITS).bitwiseOR(line_no.cast("bigint"))


def origin_in_range(load_id: Column | str, line_no: Column | str) -> Column:
    """True when :func:`origin_key` is defined for these values."""
    load_id = F.col(load_id) if isinstance(load_id, str) else load_id
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    return load_id.between(0, 2**31 - 1) & line_no.between(0, 2**LINE_BITS - 1)


def insert_if_absent(candidates: DataFrame, target: DataFrame | None, keys: list[str]) -> DataFrame:
    """Candidates whose key the target does not hold yet (existing rows never change)."""
    if target is None:
        return candidates
    return candidates.join(target.select(*keys), on=_null_safe(candidates, target, keys), how="left_anti")


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def first_by_order(df: DataFrame, key: str | list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the first row in ``order``, plus the order columns.

    A ``min`` over a struct led by the order columns: Spark runs it as a partial
    aggregate on each task before the shuffle, so a hot key costs one row per
    task, not one row per line.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.min(F.struct(*[F.col(c) for c in order + values])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + values])


def last_by_order(df: DataFrame, key: str | list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the last row in ``order`` (latest wins)."""
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_last")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + values])
