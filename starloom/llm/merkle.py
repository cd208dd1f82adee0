"""Dataset manifest: one digest for a whole table, and for every row the proof that it belongs to it.

Rows are leaves of one tree per group (say, per source); the roots of these
trees are leaves of the tree above. Whoever holds the root can check any single
row against it with the digests beside its way up, its path.

The leaves of a group are cut into aligned blocks of ``fanout ** BLOCK_LEVELS``.
A task hashes its block up to one node. Then the blocks exchange nodes as in a
butterfly network: in round ``r`` those meet whose numbers differ only in digit
``r`` to the base ``fanout``, and each of them hashes the common parent for
itself. So after the last round every block knows the root and its own path,
and nothing has to be handed down again. Each meeting has at most ``fanout``
members, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.warehouse import stored

#: Levels that one task hashes for itself: 3 ** 7 = 2187 leaves in a block.
BLOCK_LEVELS = 7

PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column | str) -> Column:
    """Leaf of a row: SHA-256 over its values, each led by its length in bytes, so no two rows read alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """Root that a leaf leads to along a path; it is the manifest's root only if the leaf belongs there."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_text(path: Column | str) -> Column:
    """All digests of a path in one text, lowest level first, each level from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def dataset_manifest(
    docs: DataFrame,
    fields: list[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    received: Column | None = None,
    fanout: int = 3,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """``(id, leaf, subroot, root, path, received)`` for each row of ``docs``.

    ``leaf`` is the :func:`row_digest` of ``fields``. ``subroot`` is the root of
    the row's group, ``root`` that of the table, and ``path`` leads from the leaf
    to the root. In a group, leaves ascend by id; groups ascend by value. Nulls
    come first, and a null group is a group like any other. Rows with the same
    id are ordered by leaf, so repeated rows each get a place and a path. A lone
    leaf or group is its own root, without a path. An empty table gives no rows.
    ``received`` may give another digest of each row, say of a copy that came
    back from elsewhere; it is carried along for :func:`fold`. Other columns
    are not read.
    """
    leaves = docs.select(
        docs[group_col].alias("group"), docs[id_col].alias("id"), row_digest(*[docs[f] for f in fields]).alias("leaf"),
        (F.lit(None) if received is None else received).cast("string").alias("received"),
    )
    levels = (fanout, block_levels)
    placed = _placed(leaves, *levels)
    blocks = _exchanged(placed, *levels)
    subroots = blocks.where("block = 0").select(
        F.lit(0).alias("group"), F.col("tree").alias("id"), F.col("root").alias("leaf"), F.lit(None).cast("string").alias("received")
    )
    above = _placed(subroots, *levels)
    above = _with_paths(above, _exchanged(above, *levels).withColumn("subroot", F.col("root")), *levels)
    upper = above.select(F.col("id").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_path"))
    blocks = blocks.join(upper, "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("path", "_path").alias("path")
    )
    return _with_paths(placed, blocks, *levels)


def _placed(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``leaves`` with the number of their tree, which ascends by group, their place in it and its number of blocks.

    The rows are sorted over all tasks. Places follow from the row numbers in
    each partition and the counts of the partitions before.
    """
    order = ["group", "id", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("part", F.shiftright("row", 33)), "manifest-leaves")
    whole = Window.partitionBy(F.struct("group"))
    parts = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        F.struct("group", "part").alias("key"),
        F.min("first").over(whole).alias("tree"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("leaves"),
    )
    size = fanout**block_levels
    place = F.col("row") + F.col("shift")
    return rows.withColumn("key", F.struct("group", "part")).join(parts, "key").select(
        "tree", F.expr(f"(row + shift) div {size}").alias("block"), place.alias("place"),
        F.expr(f"(leaves + {size - 1}) div {size}").alias("blocks"), "id", "leaf", "received",
    )


def _tree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """Nodes of each level over ``leaves``: ``levels`` of them, or up to the single root."""
    tree = [leaves]
    while len(tree[-1]) > 1 if levels is None else len(tree) <= levels:
        below = tree[-1]
        tree.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return tree


def _exchanged(placed: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``(tree, block, root, path)`` for each block: the root of its tree, and the path there from the block's node."""

    def hashed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        blocks = rows["blocks"][0].as_py()
        node = _tree(rows["leaf"].to_pylist(), fanout, None if blocks == 1 else block_levels)[-1][0]
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "blocks": rows["blocks"][:1], "node": [node]})

    nodes = placed.select("tree", "block", "place", "blocks", "leaf").groupBy("tree", "block")
    blocks = stored(nodes.applyInArrow(hashed, "tree long, block long, blocks long, node string"), "manifest-blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 1

    # Where the last node of a level has fewer blocks below it than the others, empty ones take part in their place.
    state = blocks.select(
        "tree", F.col("block").alias("slot"), F.col("blocks").alias("nodes"), "node", F.lit(True).alias("real"),
        F.array().cast(PATH).alias("path"),
    )
    width = 1
    while width < most:
        meeting = state.groupBy(
            "tree", F.expr(f"slot div {width * fanout}").alias("parent"), F.expr(f"slot % {width}").alias("peer")
        ).agg(
            F.first("nodes").alias("nodes"),
            F.sort_array(F.collect_list(F.struct(F.expr(f"slot div {width} % {fanout}").alias("child"), "node", "real", "path"))).alias("members"),
        )
        goes_on = F.expr(f"nodes > {fanout}")
        children = F.when(goes_on, F.sequence(F.lit(0), F.lit(fanout - 1)).cast("array<long>")).otherwise(F.col("members.child"))
        member = F.get(F.filter("members", lambda m: m["child"] == F.col("child")), F.lit(0))
        met = meeting.withColumn("child", F.explode(children)).withColumn("member", member)

        def joined(side) -> Column:
            return F.array_join(F.transform(F.filter("members", side), lambda m: m["node"]), "")

        beside = F.struct(
            joined(lambda m: m["child"] < F.col("child")).alias("left"), joined(lambda m: m["child"] > F.col("child")).alias("right")
        )
        grown = F.col("nodes") > 1
        state = met.select(
            "tree",
            F.expr(f"(parent * {fanout} + child) * {width} + peer").alias("slot"),
            F.expr(f"(nodes + {fanout - 1}) div {fanout}").alias("nodes"),
            F.when(grown, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(F.col("members")[0]["node"]).alias("node"),
            F.coalesce("member.real", F.lit(False)).alias("real"),
            F.when(grown & F.col("member").isNotNull(), F.array_append("member.path", beside))
            .otherwise(F.coalesce("member.path", F.array().cast(PATH))).alias("path"),
        )
        width *= fanout
    return state.where("real").select("tree", F.col("slot").alias("block"), F.col("node").alias("root"), "path")


def _with_paths(placed: DataFrame, blocks: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """Each leaf with the roots of its block and its own path: inside the block, then on from the block."""
    id_type = placed.schema["id"].dataType.simpleString()

    def paths(leaves: list[str], levels: int | None) -> Iterator[list[tuple[str, str]]]:
        tree = _tree(leaves, fanout, levels)
        for place in range(len(leaves)):
            path = []
            for level in tree[:-1]:
                run = place // fanout * fanout
                path.append(("".join(level[run:place]), "".join(level[place + 1 : run + fanout])))
                place //= fanout
            yield path

    def described(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        alone = leaves["blocks"][0].as_py() == 1
        upper = [(beside["left"], beside["right"]) for beside in block["path"][0].as_py()]
        full = [path + upper for path in paths(leaves["leaf"].to_pylist(), None if alone else block_levels)]
        beside = pa.struct([("left", pa.string()), ("right", pa.string())])
        n = leaves.num_rows
        return pa.table({
            "id": leaves["id"], "leaf": leaves["leaf"], "subroot": [block["subroot"][0].as_py()] * n,
            "root": [block["root"][0].as_py()] * n, "path": pa.array(full, pa.list_(beside)), "received": leaves["received"],
        })

    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        described, f"id {id_type}, leaf string, subroot string, root string, path {PATH}, received string"
    )
