"""Mixing sources to target weights by entropy balancing, with DataFrame functions only.

Each source gets a target number of words. Among all ways to repeat or skip
documents that meet the targets, entropy balancing takes the most even one.
Its dual has one multiplier per source, found by Newton's method over all
documents. A document's rate follows its length: ``most * e^(m * size) /
(1 + e^(m * size))``. A source that must grow therefore repeats its long
documents first, and one that must shrink gives up its long documents first, so
that as many documents as possible stay. The rates are then rounded to whole
copies by systematic sampling over size order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import keyed, same, text_key, word_count
from starloom.sources.warehouse import numbered, stored

#: Starting points tried when rounding; the one that brings a source closest to its target is kept.
OFFSETS = 32
#: A rate of one copy in fixed point. Sums of whole numbers are the same in any order, so reruns agree.
ONE_BITS = 20
ONE = 1 << ONE_BITS
#: Newton's method stops once every source is this close to its target, as a share of the target.
CLOSE = 1e-4


def source_targets(levels: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``(_source, _source_size, _source_docs, _target)``: the words each source should give.

    ``levels`` has ``_source``, ``_size`` and the number ``_docs`` of documents
    of this size. Sources in code-point order, null last, take ``weights`` in
    turn and share ``share`` times all words. No target exceeds ``most`` times
    the source's size; what a source cannot give is shared again by weight
    among the others. One row per source.
    """
    sizes = levels.groupBy("_source").agg(
        F.sum(F.col("_size") * F.col("_docs")).alias("_source_size"), F.sum("_docs").alias("_source_docs")
    )
    turn = (F.col("_turn") % len(weights) + 1).cast("int")
    sources = stored(
        numbered(sizes.orderBy(F.col("_source").asc_nulls_last()), "_turn", 0)
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)),
        "mix-sources",
    )
    limit = F.col("_source_size") * most
    total = (sources.agg(F.sum("_source_size")).first()[0] or 0) * share
    unit = 0.0  # words per unit of weight; it only grows, as full sources drop out
    while True:
        full = limit <= F.col("_weight") * unit
        taken, open_weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))
        ).first()
        new = (total - taken) / open_weight if open_weight else unit
        if new <= unit:
            break
        unit = new
    return sources.select(
        "_source", "_source_size", "_source_docs", F.least(limit, F.col("_weight") * unit).alias("_target")
    )


def balanced_rates(levels: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``levels`` with ``_target``, ``_source_size`` and ``_rate``, the copies to take of a document of this size.

    Each Newton step sums gradient and curvature of the dual over all levels.
    From multiplier 0 the steps approach the root from one side, so they cannot
    overshoot. A target at the bound has no finite root: every document is then
    taken ``most`` times. A source without words gives nothing.
    """
    length = F.col("_size") * F.col("_source_docs") / F.col("_source_size")  # 1 for a document of average length
    chance = 1 / (1 + F.exp(-F.col("_m") * length))
    words = F.col("_docs") * F.col("_size") * most * chance
    within = (F.col("_target") > 0) & (F.col("_target") < F.col("_source_size") * most)
    state = stored(targets.withColumn("_m", F.lit(0.0)), "mix-multipliers")
    while True:
        sums = (
            levels.join(state.where(within), same(levels, state, ["_source"]))
            .groupBy(state["_source"], "_source_size", "_source_docs", "_target", "_m")
            .agg(
                F.sum(words.cast("decimal(28,6)")).cast("double").alias("_words"),
                F.sum((words * length * (1 - chance)).cast("decimal(28,6)")).cast("double").alias("_slope"),
            )
        )
        gap = F.col("_target") - F.col("_words")
        far = (F.abs(gap) > F.col("_target") * CLOSE) & (F.col("_slope") > 0)
        step = F.when(far, F.try_divide(gap, F.col("_slope"))).otherwise(0.0)
        moved = stored(sums.withColumn("_step", step), "mix-multipliers")
        solved = moved.select(*targets.columns, (F.col("_m") + F.col("_step")).alias("_m"))
        if moved.where("_step != 0").isEmpty():
            break
        state = solved
    rest = targets.where(~within).withColumn("_m", F.lit(None).cast("double"))
    state = solved.unionByName(rest)
    at_bound = F.when((F.col("_source_size") > 0) & (F.col("_target") > 0), float(most)).otherwise(0.0)
    return levels.join(state, same(levels, state, ["_source"])).select(
        *[levels[c] for c in levels.columns], "_source_size", "_target",
        F.when(F.col("_m").isNull(), at_bound).otherwise(most * chance).alias("_rate"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """``(id, text_hash, size, source_size, target, copies)``: how often the mix takes each document.

    Null text has size 0 and is never taken more than ``most`` times, which
    adds no words. A null source is a source of its own. Repeated rows are
    ranked one by one. An empty table gives an empty result. Other columns of
    ``docs`` are not read. Ties in size are broken by id, then text hash.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            text_key(text_col).alias("_text"),
            F.col(source_col).alias("_source"),
            word_count(text_col).alias("_size"),
        ),
        "mix-sizes",
    )
    ranked = numbered(sizes.orderBy("_source", F.desc("_size"), "_id", "_text"), "_rank", 0)
    levels = stored(
        ranked.groupBy("_source", "_size").agg(F.count(F.lit(1)).alias("_docs"), F.min("_rank").alias("_first")),
        "mix-levels",
    )
    rates = balanced_rates(levels, source_targets(levels, list(weights), share, most), most)
    longer = Window.partitionBy("_source").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    rates = rates.withColumn("_rate", F.round(F.col("_rate") * ONE).cast("long"))
    rates = stored(
        rates.withColumn("_before", F.coalesce(F.sum(F.col("_docs") * F.col("_rate")).over(longer), F.lit(0))),
        "mix-rates",
    )

    def copies(start: Column, count: Column, offset: Column) -> Column:
        """Whole copies that ``count`` documents get, from the ``start``-th of their level on."""
        upto = F.col("_before") + offset + F.col("_rate") * start
        return F.shiftright(upto + F.col("_rate") * count, ONE_BITS) - F.shiftright(upto, ONE_BITS)

    offsets = [(2 * k + 1) * ONE // (2 * OFFSETS) for k in range(OFFSETS)]
    sums = rates.groupBy("_source").agg(
        F.first("_target").alias("_target"),
        *[F.sum(F.col("_size") * copies(F.lit(0), F.col("_docs"), F.lit(x))).alias(f"_{k}") for k, x in enumerate(offsets)],
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("_target")), F.lit(x).alias("at")) for k, x in enumerate(offsets)])
    chosen = sums.select("_source", F.array_min(misses)["at"].alias("_offset"))
    plan = stored(rates.join(chosen, same(rates, chosen, ["_source"])).drop(chosen["_source"]), "mix-plan")
    return ranked.join(plan, same(ranked, plan, ["_source", "_size"])).select(
        F.col("_id").alias("id"),
        F.col("_text").alias("text_hash"),
        ranked["_size"].alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        copies(F.col("_rank") - F.col("_first"), F.lit(1), F.col("_offset")).cast("int").alias("copies"),
    )


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as ``mix`` says, columns unchanged.

    Repeated rows (same id and text) share one decision, the largest of theirs.
    """
    decided = mix.groupBy(F.struct("id", "text_hash").alias("_key")).agg(F.max("copies").alias("_copies"))
    decided = stored(decided.where("_copies > 0"), "mix-copies")
    return (
        keyed(docs, id_col, text_col)
        .join(decided, "_key")
        .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("_doc.*")
    )
