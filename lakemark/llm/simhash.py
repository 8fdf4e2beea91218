"""SimHash near-duplicates: fingerprints, links within a bit distance, components.

Fingerprints are embedded as the number of one bits in each two-bit segment.
The Manhattan distance of two embeddings never exceeds the bit distance of
the fingerprints, so the candidates are found in a grid over the segment
counts and only then compared bit by bit.  The counts are kept in unary
code (0: 00, 1: 01, 2: 11), which makes their Manhattan distance the number
of differing code bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemark.llm.components import connected
from lakemark.llm.storage import land, never_broadcast, row_key, text_or_empty

LOW_BITS = 0x5555555555555555


def fingerprint_of(text: str, shingle_words: int) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case; a
    text with fewer words than a shingle is one shingle; without words: 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())],
                      np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        block = hashes[at:at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a (signed) long; NULL counts as empty."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return simhash(text_or_empty(text))


def segment_counts(fingerprint: Column) -> Column:
    """One bits of each two-bit segment, in unary code."""
    high = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_distance: int, agreeing: int = 3) -> list[int]:
    """Masks of the segment groups that form the grid's keys.

    The 32 segments are cut into ``max_distance + agreeing`` groups.  A
    distance of ``max_distance`` leaves at least ``agreeing`` groups equal,
    so some choice of that many groups has equal counts in both.
    """
    groups = max_distance + agreeing
    bounds = [round(32 * g / groups) for g in range(groups + 1)]
    masks = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(bounds, bounds[1:])]
    signed = [sum(chosen) for chosen in combinations(masks, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def close_pairs(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``print``) within ``max_distance`` bits.

    Each fingerprint has a row for every grid key, which Spark's size estimate
    leaves out, so these rows would be broadcast as a small table.
    """
    cells = prints.select("print", segment_counts(F.col("print")).alias("counts")).select(
        "print", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m))
                                                  for m in grid_masks(max_distance)])).alias("grid", "cell"))
    left, right = cells.alias("l"), never_broadcast(cells.alias("r"))
    return left.join(right, (F.col("l.grid") == F.col("r.grid")) & (F.col("l.cell") == F.col("r.cell"))
                     & (F.col("l.print") < F.col("r.print"))
                     & (F.bit_count(F.col("l.counts").bitwiseXOR(F.col("r.counts"))) <= max_distance)
                     & (F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= max_distance)) \
        .select(F.col("l.print").alias("a"), F.col("r.print").alias("b")).distinct()


def _components(nodes: DataFrame, max_distance: int) -> DataFrame:
    """``nodes`` (distinct fingerprints, column ``print``) with the ``component`` each belongs to."""
    members = connected(close_pairs(nodes, max_distance))
    return nodes.join(never_broadcast(members), nodes["print"] == members["node"], "left") \
        .select(*[nodes[c] for c in nodes.columns], F.coalesce("component", "print").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (long) and component_id.

    Rows whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links
    (NULL only if no row of the component has an id).  Rows with equal
    fingerprints share one node of the graph, so copies cost nothing.
    """
    prints = land(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "simhash")
    nodes = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id"))
    placed = _components(nodes, max_distance)
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = land(placed.join(never_broadcast(lowest), "component").select("print", "component_id"), "simhash-components")
    return prints.join(never_broadcast(labels), prints["fingerprint"] == labels["print"]) \
        .select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each near-duplicate component: the row with its smallest doc_id.

    Of several texts with that id the one with the smallest row key stays, so
    unrelated texts that share an id each stand for their own component.  A
    row without an id stays only if its whole component has none.
    """
    # Rows with an id come before those without.
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", row_key("doc_id", "text").alias("key"))
    prints = land(docs.select(place.alias("place"), fingerprint("text", shingle_words).alias("print")), "simhash")
    nodes = land(prints.groupBy("print").agg(F.min("place").alias("first")), "simhash-nodes")
    kept = _components(nodes, max_distance).groupBy("component").agg(F.min("first").alias("first")).select("first.key")
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("id"))
    return rows.join(never_broadcast(kept), rows["id"] == kept["key"], "left_semi").dropDuplicates(["id"]).select("row.*")
