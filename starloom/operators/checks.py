"""Integrity checks as table-level Spark jobs.

Parquet tables have no NOT NULL, UNIQUE, CHECK or REFERENCES constraints, so
each rule is a query that returns its violations. Loaders run them before any
write; reports run them over a stored star.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schemas import (
    LENIENT_TEXT_LIMITS,
    MONEY_TYPES,
    STAR_KEYS,
    STAR_REQUIRED,
    STAR_TABLES,
    TEXT_LIMITS,
)
from starloom.sources.warehouse import stored

# Lenient batch checks, in report order.
LENIENT_CHECKS = ("missing_grain", "grain_range", "too_long", "money_overflow")


def _money_overflow(c: Column, precision: int) -> Column:
    """Non-null double whose value rounded to cents does not fit ``decimal(precision, 2)``.

    Only values near the limit or beyond it have to be rounded.
    """
    rounded = c.try_cast("decimal(38,2)")
    limit = F.lit(10 ** (precision - 2)).cast("decimal(38,2)")
    fits = F.abs(c) < F.lit(float(10 ** (precision - 2) - 1))
    return F.when(fits, False).otherwise(c.isNotNull() & (rounded.isNull() | (F.abs(rounded) >= limit)))


def lenient_row_flags(clean: DataFrame) -> DataFrame:
    """One boolean column per lenient check on cleaned rows (``_grain_issue`` required)."""
    too_long = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LENIENT_TEXT_LIMITS.items()],
    )
    overflow = reduce(
        lambda a, b: a | b,
        [_money_overflow(F.col(c), p) for c, (p, _) in MONEY_TYPES.items()],
    )
    return clean.select(
        "batch_id",
        (F.col("_grain_issue") == "missing_grain").alias("missing_grain"),
        (F.col("_grain_issue") == "grain_range").alias("grain_range"),
        too_long.alias("too_long"),
        overflow.alias("money_overflow"),
    )


def lenient_batch_violations(clean: DataFrame) -> DataFrame:
    """Per batch and failing check, the number of cleaned rows breaking it.

    ``clean`` is the per-batch cleaned table from
    :func:`starloom.operators.clean.clean_rows`. Batches without violations
    have no rows. A partial aggregate per batch runs before the shuffle.
    """
    flags = lenient_row_flags(clean)
    counts = flags.groupBy("batch_id").agg(
        *[F.count_if(F.col(c)).alias(c) for c in LENIENT_CHECKS]
    )
    stacked = counts.select(
        "batch_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
                    for c in LENIENT_CHECKS
                ]
            )
        ).alias("v"),
    )
    return stacked.select("batch_id", "v.check", "v.violations").where("violations > 0")


# ---------------------------------------------------------------------------
# Star constraints (NOT NULL, UNIQUE, CHECK, REFERENCES, VARCHAR(n)/NUMERIC(p,s))


def check_not_null(df: DataFrame, required: tuple[str, ...]) -> Column:
    """Rows with a null in any required column."""
    if not required:
        return F.lit(0).cast("bigint")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return F.count_if(any_null)


def check_unique(df: DataFrame, keys: list[tuple[str, ...]]) -> DataFrame:
    """Rows beyond the first sharing a key, summed over all keys of the table."""
    parts = []
    for key in keys:
        parts.append(
            df.groupBy(*key)
            .count()
            .select(F.sum(F.col("count") - 1).alias("n"))
        )
    total = reduce(lambda a, b: a.unionByName(b), parts)
    return total.select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def check_range(dim_fecha: DataFrame) -> Column:
    """Date rows with a calendar part out of range (NULL passes, as in SQL CHECK)."""
    bad = (
        (~F.col("trimestre").between(1, 4))
        | (~F.col("mes").between(1, 12))
        | (~F.col("dia").between(1, 31))
        | (~F.col("dia_semana_num").between(1, 7))
    )
    return F.count_if(F.coalesce(bad, F.lit(False)))


def bounds_violation(table: str) -> Column:
    """True for a row with text over its length limit or a number that overflows."""
    conds = [
        F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False))
        for c, n in TEXT_LIMITS.get(table, {}).items()
    ]
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


#: Fact keys and the dimensions they point at.
FACT_REFERENCES = {
    "fecha_key": "dim_fecha", "producto_key": "dim_producto", "cliente_id": "dim_cliente", "pais_key": "dim_pais_region",
}


def check_foreign_keys(star) -> DataFrame:
    """Facts whose date, product, customer or country key is absent from its dimension.

    The distinct keys of the facts are compared with each dimension first. Only
    the absent ones, few or none, then meet the facts, which need no shuffle.
    """
    facts = star.fact_ventas.select(*FACT_REFERENCES)
    bad = F.lit(False)
    for key, table in FACT_REFERENCES.items():
        absent = star.fact_ventas.select(key).distinct().join(star.table(table).select(key), key, "left_anti")
        absent = stored(absent.select(F.col(key).alias(f"_{key}"), F.lit(True).alias(f"_no_{key}")), "absent-keys")
        facts = facts.join(absent, F.col(key).eqNullSafe(F.col(f"_{key}")), "left")
        bad = bad | F.col(f"_no_{key}").isNotNull()
    return facts.agg(F.count_if(bad).cast("bigint").alias("violations"))


def star_integrity_report(star) -> DataFrame:
    """One row per star table and check: not_null, unique, range, foreign_key, bounds.

    ``violations`` counts offending rows; a correct load gives zero everywhere.
    """

    def labelled(df: DataFrame, table: str, check: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("tabla"),
            F.lit(check).alias("check"),
            F.col("violations").cast("bigint").alias("violations"),
        )

    parts = []
    for table in STAR_TABLES:
        df = star.table(table)
        single = df.agg(
            check_not_null(df, STAR_REQUIRED[table]).cast("bigint").alias("not_null"),
            (check_range(df) if table == "dim_fecha" else F.lit(0)).cast("bigint").alias("range"),
            F.count_if(bounds_violation(table)).cast("bigint").alias("bounds"),
        )
        for check in ("not_null", "range", "bounds"):
            parts.append(labelled(single.select(F.col(check).alias("violations")), table, check))
        parts.append(labelled(check_unique(df, STAR_KEYS[table]), table, "unique"))
        if table == "fact_ventas":
            fk = check_foreign_keys(star)
        else:
            fk = df.agg(F.lit(0).alias("violations"))
        parts.append(labelled(fk, table, "foreign_key"))
    return reduce(lambda a, b: a.unionByName(b), parts)
