"""A manifest of hash trees over a dataset, with a proof for every row.

The rows of each group are the leaves of a tree in which every ``FANOUT``
successive nodes have a parent; the groups' roots are in turn the leaves of
the tree that ends in the dataset's root.  Nodes are labelled with the
interval of leaf ranks that they cover, so ancestry is containment: a node's
parent is the one whose interval holds its own.  As all parents of one level
cover intervals of one width, the join is by the interval's number, level by
level from the root down.  Siblings are what the parent's interval holds
beside the node's own, to its left and to its right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemark.llm.storage import land

FANOUT = 8


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of some texts in a row."""
    return F.sha2(F.concat(*parts), 256)


def field(value: str | Column) -> Column:
    """A value as it enters a leaf: its length in bytes and its text, or a dash for NULL."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in their group ``grp`` by ``order``, and the group's ``size``.

    Rows are cut into sorted ranges, so a large group spreads over many
    tasks; each range then learns how many rows of its groups lie before it.
    The ranges are written first, as they may differ when they are cut again.
    """
    placed = land(rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
                  .withColumn("place", F.monotonically_increasing_id()), "ranked") \
        .withColumn("range", F.shiftright("place", 33))
    whole = Window.partitionBy("grp")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("grp", "range").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "grp", "range", F.sum("n").over(whole).alias("size"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(ranges, ["grp", "range"]).withColumn("rank", F.col("place") + F.col("shift")) \
        .drop("range", "place", "shift")


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of inner nodes over ranked ``leaves`` (with ``hash``), lowest first.

    A node covers the leaf ranks ``first`` to ``last``; ``number`` is its
    place in its level, ``children`` holds (first, last, hash) in order.  A
    group has no nodes above its root, and none at all over a single leaf.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels, width = leaves.select("grp", "size", F.col("rank").alias("first"), F.col("rank").alias("last"), "hash"), [], 1
    while width < largest:
        unfinished, width = nodes.where(F.col("size") > width), width * FANOUT
        levels.append(land(
            unfinished.groupBy("grp", "size", F.expr(f"first div {width}").alias("number"))
            .agg(F.array_sort(F.collect_list(F.struct("first", "last", "hash"))).alias("children"))
            .select("grp", "size", "number", F.col("children")[0]["first"].alias("first"),
                    F.element_at("children", -1)["last"].alias("last"),
                    F.sha2(F.array_join("children.hash", ""), 256).alias("hash"), "children"), "tree-level"))
        nodes = levels[-1].drop("number", "children")
    return levels


def roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(grp, size, hash) of every group: the node that covers all its leaves, or its only leaf."""
    found = leaves.where("size = 1").select("grp", "size", "hash")
    for level in levels:
        found = found.unionByName(level.where("last - first + 1 = size").select("grp", "size", "hash"))
    return found


def _beside(own_first: Column, own_last: Column) -> Column:
    """Hashes of a node's siblings: what its parent's children hold left and right of its own interval."""
    def joined(keep):
        return F.array_join(F.transform(F.filter("children", keep), lambda child: child["hash"]), "")
    return F.struct(joined(lambda child: child["last"] < own_first).alias("left"),
                    joined(lambda child: child["first"] > own_last).alias("right"))


def proven(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the columns of their group in ``above`` and ``proof``.

    ``above`` has one row for each group: grp, size, ``path`` (the proof of
    the group's own root, empty if it is the last one) and others.  A proof
    lists, from the leaf upwards, what lies left and right of it or its
    ancestor in the parent.
    """
    others = [c for c in above.columns if c not in ("grp", "size", "path")]
    start = above.withColumn("number", F.lit(0).cast("long"))
    down = None
    for height in range(len(levels), 0, -1):
        width = FANOUT ** height
        # Paths of this level's nodes: from their parents, or from above for the roots of groups of this height.
        here = start.where((F.col("size") <= width) & (F.col("size") > width // FANOUT)).select("grp", "number", "path", *others)
        nodes = levels[height - 1].select("grp", "number", "children") \
            .join(here if down is None else here.unionByName(down), ["grp", "number"])
        down = nodes.select("grp", *others, "path", "children", F.explode("children").alias("own")).select(
            "grp", F.expr(f"own.first div {max(1, width // FANOUT)}").alias("number"),
            F.concat(F.array(_beside(F.col("own.first"), F.col("own.last"))), "path").alias("path"), *others)
    # A leaf finds its siblings itself: one row for each lowest node is joined, not one for each leaf.
    single = start.where("size = 1").select("grp", "number", "path", *others)
    parents = single.withColumn("children", F.lit(None).cast("array<struct<first:long,last:long,hash:string>>"))
    if levels:
        parents = parents.unionByName(nodes)
    return leaves.withColumn("number", F.expr(f"rank div {FANOUT}")).join(parents, ["grp", "number"]).withColumn(
        "proof", F.when(F.col("children").isNull(), F.col("path"))
        .otherwise(F.concat(F.array(_beside(F.col("rank"), F.col("rank"))), "path"))).drop("number", "children", "path")


def folded(leaf: str, proof: str) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: str) -> Column:
    """One hash for all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(rows: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """Hash trees over all ``rows``: row (a struct of its columns), leaf, subroot, root and proof.

    ``leaf`` is a row's hash.  Leaves ascend by ``order`` within each value of
    ``group``, and groups by that value, byte by byte; NULL comes first in
    both.  Rows that share a place are ordered by their hash; repeated rows
    stay, each as a leaf.  An empty table gives no row.
    """
    keyed = land(rows.select(F.struct("*").alias("row"), leaf.alias("hash"), F.col(order).alias("at"),
                             F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp")), "leaves")
    leaves = ranked(keyed, ["at", "hash"])
    levels = tree_levels(leaves)
    subroots = land(ranked(roots(leaves, levels).select(
        F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("size").alias("leaves"), "hash"), ["name"]), "subroots")
    upper = tree_levels(subroots)
    last = roots(subroots, upper).select(
        "grp", "size", F.col("hash").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = land(proven(subroots, upper, last).select(
        F.col("name").alias("grp"), F.col("leaves").alias("size"), F.col("hash").alias("subroot"), "root",
        F.col("proof").alias("path")), "group-proofs")
    return proven(leaves, levels, above).select("row", F.col("hash").alias("leaf"), "subroot", "root", "proof")
