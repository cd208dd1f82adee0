"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb


def duck(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    """Run reference SQL in DuckDB over the source tables of ``data_dir``."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
