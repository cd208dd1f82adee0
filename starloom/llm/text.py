"""Shared helpers: word pattern, row keys, and Arrow passes over text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A word: a run of characters other than ASCII white space. ``bytes.split()`` finds the same words.
WORD = r"[^\x20\x09-\x0D]+"


def text_key(text: str) -> Column:
    """64-bit hash of a text; with the row's id it names a row, and copies of a row share it."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_key, _doc)``: each whole row beside its key of id and text hash, whatever its columns are called.

    The key is a struct, in which a null id equals a null id.
    """
    key = F.struct(F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"))
    return docs.select(key.alias("_key"), F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))


def word_count(text: str) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Join condition: equal in ``names``, null equal to null."""
    condition = left[names[0]].eqNullSafe(right[names[0]])
    for name in names[1:]:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition


def map_rows(df: DataFrame, row: Callable[..., Iterator[tuple]], schema: str, at_once: int = 20_000) -> DataFrame:
    """Apply ``row(*values)``, which yields output tuples, to each row of ``df``.

    Columns travel as Arrow batches. Output leaves once ``at_once`` rows are
    ready, so one input batch may yield any number of rows.
    """
    out_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out_schema)

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            rows: list[tuple] = []
            for values in zip(*(c.to_pylist() for c in batch.columns)):
                rows.extend(row(*values))
                if len(rows) >= at_once:
                    yield pack(rows)
                    rows = []
            if rows:
                yield pack(rows)

    return df.mapInArrow(run, out_schema)
