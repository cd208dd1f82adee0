"""Chat formatting: collapse cumulative snapshots of a conversation, then render the longest ones.

A chat service often logs a conversation again after every turn, so the log
holds many conversations that are only the beginning of a longer one. Rolling
hashes of each conversation's turns find them, and an anti-join drops them.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.warehouse import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text whose own turn markers, if any, cannot be taken for real ones."""
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return text


def _rendered(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("unknown")), F.coalesce(turn["text"], F.lit(""))
    return F.concat(F.lit(TURN_START), _plain(role), F.lit("\n"), _plain(text), F.lit(TURN_END + "\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_snapshots)``: conversations that no longer one begins with.

    ``turns`` has ``conv_id, turn, role, text``. Turns are read in order of
    ``turn`` (nulls first), then role and text; a row repeated in all four
    columns counts once. Of equal conversations the one with the smallest id
    stays, and ``n_snapshots`` counts them. Rows without a conversation id form
    one conversation. An empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.select("conv_id", F.row_number().over(order).alias("n"), "turn", "role", "text")
    # The hash of a turn holds its place, so the running XOR depends on the order of turns.
    parts = ["n", F.isnull("role"), "role", F.isnull("text"), "text"]
    upto = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = stored(
        placed.select(
            "conv_id",
            "n",
            F.bit_xor(F.xxhash64(*parts)).over(upto).alias("h1"),
            F.bit_xor(F.xxhash64(F.lit("second"), *parts)).over(upto).alias("h2"),
            F.lead("n").over(Window.partitionBy("conv_id").orderBy("n")).isNull().alias("is_last"),
        ),
        "chat-prefixes",
    )
    same_turns = ["n", "h1", "h2"]
    whole = prefixes.where("is_last").groupBy(*same_turns).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots")
    )
    begun = prefixes.where("not is_last").select(*same_turns).distinct()
    return whole.join(begun, same_turns, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_snapshots")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_snapshots, prompt)`` for every maximal conversation.

    ``prompt`` lists each turn as start marker, role, line break, text, end
    marker, line break. A null role is written ``unknown`` and a null text as
    nothing. Markers inside a text are broken up, so a text cannot forge a turn.
    """
    kept = stored(maximal_conversations(turns), "chat-maximal")
    ids = kept.select(F.col("conv_id").alias("_kept"))
    rows = turns.join(ids, turns["conv_id"].eqNullSafe(ids["_kept"]), "left_semi")
    rendered = (
        rows.select("conv_id", "turn", "role", "text").repartition("conv_id").distinct()
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )
    return kept.join(rendered, kept["conv_id"].eqNullSafe(rendered["conv_id"])).select(
        kept["conv_id"], "n_turns", "n_snapshots", F.array_join(F.transform("turns", _rendered), "").alias("prompt")
    )
