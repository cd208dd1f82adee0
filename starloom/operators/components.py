"""Connected components of a graph held in a DataFrame.

Alternating star contraction: each round links every node to the smallest
node it has seen, then links those to each other, until each component is a
star around its smallest node. The number of rounds grows with the logarithm
of the longest chain. All steps are grouped minima (combined before the
shuffle) and equi-joins, so a node with very many neighbours is split like any
skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.warehouse import stored


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable. Edges with a null end and
    edges from a node to itself link nothing and are left out, so nodes
    without another edge do not appear: join with ``coalesce(component, node)``.
    """
    a, b = F.col(left), F.col(right)
    pairs = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    before = _signature(pairs)
    while True:
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        outward = (
            both.where(F.col("v") > F.col("u"))
            .join(smallest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .distinct()
        )
        roots = outward.groupBy("hi").agg(F.min("lo").alias("m"))
        inward = (
            outward.join(roots, "hi")
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
            .unionAll(roots.select("hi", F.col("m").alias("lo")))
            .distinct()
        )
        pairs = stored(inward, "links")
        after = _signature(pairs)
        if after == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = after
