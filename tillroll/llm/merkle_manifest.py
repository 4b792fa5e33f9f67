"""A Merkle manifest of a table: one hash that vouches for every row.

Each row is a leaf.  The leaves of a group (such as a source), in the order of
their ids, form a tree in which every ``FAN`` neighbours share a parent, and the
roots of all groups form one more tree in the same way.  A row's proof lists
the hashes that lead from its leaf to the root.

A node's rank in its group, written in base ``FAN``, names its place on every
level.  The digits are grouped away one after the other, each time nesting the
children in their parent, until a row holds a whole block of ``FAN ** LEVELS``
nodes.  The blocks of a large group are the nodes of the next tier, which is
nested in the same way, so no row and no task ever holds more than one block of
a group.  The proofs come out in the opposite order: a block receives the proof
of its own root, and unfolding the nested rows adds the siblings level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stages import settled

FAN = 16
LEVELS = 3  # levels of a tree that one nested row holds
BLOCK = FAN**LEVELS
NO_PROOF = "CAST(array() AS array<struct<left: string, right: string>>)"


def leaf_hash(*values: Column) -> Column:
    """The hash of a row's values: each is ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_text(proof: Column) -> Column:
    """All hashes of a proof, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _ranked(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) and the ``size`` of their group.

    The rows are sorted over all tasks by ``order``, which starts with ``keys``.
    Only the number of rows that each task holds of a group is added up, so a
    group can be of any size.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = settled(ordered.withColumn("at", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("task", F.shiftright("at", 33))
    runs = placed.groupBy("task", *keys).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(
        F.col("task").alias("_task"), *[F.col(k).alias(f"_{k}") for k in keys],
        (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"),
    )
    same = F.col("task") == F.col("_task")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return placed.join(runs, same).withColumn("place", F.col("at") + F.col("shift")).select(*rows.columns, "place", "size")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row ``(tree, block, size, hash, below)`` for every block of ``nodes``.

    ``nodes`` has ``tree``, ``place``, ``size`` (the nodes of the tree), ``hash``
    and ``below``, which holds whatever hangs from the node.
    """
    digits = [f"digit{level}" for level in range(LEVELS)]
    nested = nodes.select(
        "tree", "size", "hash", "below", F.expr(f"place div {BLOCK}").alias("block"),
        *[F.expr(f"place div {FAN**level} % {FAN}").alias(digit) for level, digit in enumerate(digits)],
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "hash", "below")))
        nested = nested.groupBy("tree", "block", "size", *digits[level + 1 :]).agg(children.alias("below"))
        joined = F.sha2(F.array_join(F.col("below.hash"), ""), 256)
        # A tree ends at its root: a single node has no parent.
        nested = nested.withColumn("hash", F.when(F.col("size") > FAN**level, joined).otherwise(F.col("below")[0]["hash"]))
    return nested


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nested tiers of all trees over ``nodes``, lowest first, and the roots ``(tree, hash)``."""
    tiers = []
    while True:
        tiers.append(settled(_nested(nodes), "merkle-tier"))
        if tiers[-1].filter(F.col("size") > BLOCK).isEmpty():
            return tiers, tiers[-1].select("tree", "hash")
        nodes = tiers[-1].select(
            "tree", F.col("block").alias("place"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), "hash",
            F.struct("block").alias("below"),
        )


def _unfolded(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest nodes of ``tiers`` as ``(tree, hash, below, proof)`` with the other columns of
    ``roots``, which has ``tree`` and the ``proof`` of each tree's root."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        rows = tier.join(above, ["tree", "block"])
        for level in reversed(range(LEVELS)):
            def with_siblings(child: Column, i: Column) -> Column:
                hashes = F.col("below.hash")
                return F.struct(
                    child["hash"].alias("hash"), child["below"].alias("below"),
                    F.struct(
                        F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"),
                        F.array_join(F.slice(hashes, i + 2, F.lit(FAN)), "").alias("right"),
                    ).alias("step"),
                )

            rows = rows.withColumn("child", F.explode(F.transform("below", with_siblings)))
            longer = F.concat(F.array("child.step"), F.col("proof"))
            rows = rows.withColumns({
                "hash": F.col("child.hash"), "below": F.col("child.below"),
                "proof": F.when(F.col("size") > FAN**level, longer).otherwise(F.col("proof")),
            }).drop("child")
        rows = rows.drop("block", "size")
        above = rows if tier is tiers[0] else rows.withColumn("block", F.col("below.block")).drop("hash", "below")
    return above


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id",
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """The place of every row in the Merkle tree of its table.

    Returns ``id_col``, the columns ``keep`` (names and expressions), ``leaf``,
    ``subroot`` (the root of the row's group), ``root`` and ``proof``, an array of
    the hashes to the ``left`` and ``right`` on every level from the leaf up.
    ``leaf`` is an expression over ``rows``, such as ``leaf_hash``.

    Groups and ids ascend bytewise, nulls first; rows without a group form one
    of their own.  Rows that share an id stand in the order of their leaves, so
    repeated rows count separately and the root does not depend on the order of
    the table.  Other columns are ignored; an empty table gives an empty result.
    """
    carried = {id_col: F.col(id_col), **(keep or {})}
    leaves = settled(rows.select(
        F.col(group_col).alias("grouped"), F.col(id_col).alias("id"), leaf.alias("hash"),
        F.struct(*[value.alias(name) for name, value in carried.items()]).alias("below"),
    ), "merkle-leaves")
    ranked = settled(_ranked(leaves, ["grouped"], ["grouped", "id", "hash"]), "merkle-places")
    groups = settled(_ranked(ranked.select("grouped").distinct(), [], ["grouped"]), "merkle-groups")
    trees = groups.select(F.col("grouped").alias("name"), F.col("place").alias("tree"))
    nodes = ranked.join(trees, F.col("grouped").eqNullSafe(F.col("name"))).select("tree", "place", "size", "hash", "below")
    tiers, subroots = _grown(nodes)
    sizes = groups.select(F.col("place").alias("tree"), "size")
    top_tiers, root = _grown(subroots.join(sizes, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "size", "hash", F.struct("tree").alias("below")
    ))
    known = _unfolded(top_tiers, root.select("tree", F.col("hash").alias("root"), F.expr(NO_PROOF).alias("proof")))
    known = settled(known.select("below.tree", F.col("hash").alias("subroot"), "root", "proof"), "merkle-subroots")
    return _unfolded(tiers, known).select("below.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")
