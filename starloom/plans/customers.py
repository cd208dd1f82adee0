"""Customers of the stored star: near-identical keys, and numbers of active customers over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.star import Star
from starloom.sources.warehouse import numbered, stored

#: Customers whose rests one task makes: a few seconds of work.
CUSTOMERS_PER_TASK = 2000

#: Sketches of 2**12 registers estimate distinct counts with a standard error of 1.6 %.
SKETCH_BITS = 12


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of what is left of it without any one or two characters."""
    n = F.length(text)

    def without(t: Column, i: Column) -> Column:
        return F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1))

    def positions(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    one = F.transform(positions(F.lit(1), n), lambda i: F.xxhash64(without(text, i)))
    # The second removal is at or after the first, so no pair of places comes twice.
    two = F.flatten(F.transform(positions(F.lit(1), n), lambda i: F.transform(positions(i, n - 1), lambda j: F.xxhash64(without(without(text, i), j)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), one, two))


def similar_customers(star: Star) -> DataFrame:
    """Pairs of customers whose keys are one or two edits apart, with the order lines of each.

    Two texts that near have a common rest after at most two removals from
    each. Customers meet only where such a rest is equal, so a popular city or
    name brings nobody together, and the distance of those who meet is checked.
    A key of ``n`` characters has about ``n * n / 2`` rests, so rests carry the
    number of their customer, not its text.
    """
    lines = star.fact_ventas.groupBy("cliente_id").agg(F.count(F.lit(1)).alias("lines"))
    keys = stored(numbered(star.dim_cliente.select("cliente_id").distinct(), "number", 0), "customer-numbers")
    dealt = keys.repartition(keys.count() // CUSTOMERS_PER_TASK + 1, "number")
    rests = stored(dealt.select("number", F.explode(shortened(F.col("cliente_id"))).alias("rest")), "customer-rests")
    one, other = rests.withColumnRenamed("number", "one"), rests.withColumnRenamed("number", "other")
    pairs = one.join(other, "rest").where("one < other").select("one", "other").distinct()
    for side in ("one", "other"):
        pairs = pairs.join(keys.select(F.col("number").alias(side), F.col("cliente_id").alias(f"{side}_id")), side)
    pairs = pairs.select(F.least("one_id", "other_id").alias("customer_a"), F.greatest("one_id", "other_id").alias("customer_b"))
    near = pairs.withColumn("edits", F.levenshtein("customer_a", "customer_b", 2)).where("edits BETWEEN 1 AND 2")
    for side in "ab":
        counts = lines.select(F.col("cliente_id").alias(f"customer_{side}"), F.col("lines").alias(f"lines_{side}"))
        near = near.join(counts, f"customer_{side}", "left")
    return near.select("customer_a", "customer_b", "edits", *[F.coalesce(f"lines_{s}", F.lit(0).cast("bigint")).alias(f"lines_{s}") for s in "ab"])


def daily_customers(star: Star) -> DataFrame:
    """``fecha, customers``: a mergeable sketch of the customers of each order date, a few kilobytes a day."""
    facts = star.fact_ventas.groupBy("fecha_key").agg(F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("customers"))
    return facts.select(F.to_date(F.col("fecha_key").cast("string"), "yyyyMMdd").alias("fecha"), "customers")


def active_customers(days: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated number of distinct customers from ``start`` to ``end`` (inclusive), from daily sketches alone."""
    period = days.where(F.col("fecha").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def rolling_active_customers(days: DataFrame, spans: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Per order date, the estimated number of distinct customers in the ``spans`` of days that end with it.

    ``days`` are the sketches of :func:`daily_customers`. Each goes to the dates
    whose spans it lies in, so the work depends on the number of days only.
    """
    ahead = days.select("fecha", "customers", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"))
    merged = ahead.groupBy(F.date_add("fecha", F.col("ago")).alias("fecha")).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("customers")))).alias(f"customers_{n}") for n in spans
    ])
    return merged.join(days.select("fecha"), "fecha", "left_semi")
