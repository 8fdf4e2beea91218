"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemark.llm.storage import land, never_broadcast


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    ``larger_only``: link only neighbours above the node (each node looks at
    all its neighbours); else each node looks at smaller ones and is linked
    itself too.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    lowest = around.groupBy("node").agg(F.min("near").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    linked = around.join(never_broadcast(lowest), "node")
    if larger_only:
        pairs = linked.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        pairs = linked.select(F.col("near").alias("a"), F.col("least").alias("b")) \
            .unionByName(lowest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return pairs.where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component) for every node with an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Rounds of
    linking neighbours to the smallest one alternate between all neighbours
    and smaller ones until nothing changes: every component is then a star.
    Each round is written to the shared folder.
    """
    links = land(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = now
        links = land(_towards_smallest(_towards_smallest(links, True), False), "links")
