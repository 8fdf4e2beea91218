"""Mixes sources to target weights with a low-discrepancy schedule.

The words of a source, its documents in shuffled order, are cut into blocks
of equal length.  The points of a golden-ratio sequence are mapped through
the cumulative target weights, which gives every slot of the schedule a
source; the r-th slot of a source takes its r-th block.  After the last block
of a source its first one follows again, up to the allowed number of passes.
Everything is a DataFrame operation, and all running sums are taken in two
steps (within small groups, then over the groups' totals), so no task holds a
whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemark.llm.storage import land, never_broadcast, row_key, text_or_empty

BLOCK_WORDS = 512
MAX_PASSES = 3
ROWS_PER_GROUP = 10_000
SLOTS_PER_GROUP = 1 << 16
GRID = 4096


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space (NULL: 0)."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sized: DataFrame, weights: list[float], max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: source, source_size, rows, weight, target.

    Sources in order of their code points, NULL last, get ``weights`` in
    turn.  They share the number of all words by weight, but none gets more
    than ``max_passes`` times its own words; what is over goes to the others
    by weight.  One row for each source, handled in one task.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int") + 1).cast("double")) \
        .withColumn("total", total).withColumn("most", F.col("source_size") * max_passes)
    # Sources reach their limit in this order when the common level rises.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("total") - before) / open_weight
    levels = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level)) \
        .withColumn("level", F.first("level", ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, 0)))
    return levels.select("source", "source_size", "rows", "weight", F.coalesce(
        F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")),
        F.col("most").cast("double")).alias("target"))


def _running(rows: DataFrame, keys: list[str], group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over earlier rows of the same ``keys``.

    Rows are ordered by ``group``, then ``order``; a group must be small.
    """
    inside = Window.partitionBy(*keys, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, group).agg(F.sum(value).alias("group_sum")) \
        .withColumn("sum_before", F.coalesce(F.sum("group_sum").over(above), F.lit(0))).drop("group_sum")
    return rows.join(totals, [*keys, group]) \
        .withColumn(name, F.col("sum_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("sum_before")


def _slots(sources: DataFrame, slots: int) -> DataFrame:
    """The schedule: slot, source number and the rank of the slot among its source's slots."""
    spark = sources.sparkSession
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    parts = sources.withColumn("to", F.sum("target").over(ends) / F.sum("target").over(Window.partitionBy())) \
        .withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("number")), F.lit(0.0))).where("to > from")
    cells = parts.select("number", "from", "to", F.explode(F.sequence(
        F.floor(F.col("from") * GRID), F.least(F.floor(F.col("to") * GRID), F.lit(GRID - 1)))).alias("cell"))
    # 1327217885 / 2^31 is the golden ratio's fraction.
    points = spark.range(slots).select(F.col("id").alias("slot"), (
        F.pmod((F.pmod("id", F.lit(1 << 31)) + 1) * 1327217885, F.lit(1 << 31)) / (1 << 31)).alias("point"))
    taken = points.withColumn("cell", F.floor(F.col("point") * GRID)).join(cells, "cell") \
        .where("point >= from and point < to") \
        .select("slot", "number", F.floor(F.col("slot") / SLOTS_PER_GROUP).alias("group"), F.lit(1).alias("one"))
    return _running(taken, ["number"], "group", ["slot"], "one", "rank").select("slot", "number", "rank")


def _identity() -> Column:
    """Tells rows apart by id, source and text, also where a NULL and a value have changed places."""
    return F.struct(row_key("doc_id", "source", "text").alias("values"), F.col("source").isNull().alias("sourceless"))


def schedule(docs: DataFrame, weights: list[float], block_words: int = BLOCK_WORDS,
             max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """Documents with their targets, and what the slots take from them.

    First table, one row for each row of ``docs``: id, key (row key of
    doc_id, source and text), doc_id, size, source_size, target.  Second
    table: slot, id, pass, and the words first_word to last_word (exclusive)
    of that document.  Reruns give the same schedule.
    """
    sized = land(docs.select("doc_id", "source", word_count("text").alias("size"),
                             _identity().alias("key"))
                 .withColumn("id", F.monotonically_increasing_id()), "sizes")
    targets = source_targets(sized, weights, max_passes)
    sources = land(targets.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
                   "sources")
    shuffled = F.xxhash64("key")
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "id", "key", "doc_id", "size", "source_size", "target", "number", shuffled.alias("place"),
        F.pmod(shuffled, F.ceil(F.col("rows") / ROWS_PER_GROUP)).alias("group"))
    rows = land(_running(rows, ["number"], "group", ["place", "id"], "size", "start"), "shuffled")

    words = sources.agg(F.sum("target")).first()[0] or 0
    slots = _slots(sources, -(-int(words) // block_words))
    # Rounding leaves a source some slots short of its blocks, or over: the missing ones follow at the end.
    blocks = F.ceil(F.round("target") / block_words)
    counted = sources.join(slots.groupBy("number").agg(F.count("*").alias("had")), "number", "left") \
        .select("number", F.coalesce("had", F.lit(0)).alias("had"), blocks.alias("blocks"))
    late = counted.where("had < blocks").select(
        F.lit(-(-int(words) // block_words)).alias("slot"), "number",
        F.explode(F.sequence("had", F.col("blocks") - 1)).alias("rank"))
    every = slots.unionByName(late)

    limit = F.round("target").cast("long")
    passes = rows.where("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("pass")) \
        .withColumn("from", F.col("start") + F.col("pass") * F.col("source_size")) \
        .withColumn("to", F.least(F.col("from") + F.col("size"), limit)).where("from < to")
    pieces = passes.select("id", "number", "pass", "from", "to", F.explode(F.sequence(
        F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))).alias("rank"))
    taken = pieces.join(never_broadcast(every), ["number", "rank"]).select(
        "slot", "id", "pass",
        (F.greatest("from", F.col("rank") * block_words) - F.col("from")).alias("first_word"),
        (F.least("to", (F.col("rank") + 1) * block_words) - F.col("from")).alias("last_word"))
    return rows.select("id", "key", "doc_id", "size", "source_size", "target"), taken


def words_taken(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target, taken (words, repeats counted) and first_slot.

    ``first_slot`` is the first block of the schedule with words of the row,
    NULL if none is taken.
    """
    rows, taken = schedule(docs, weights)
    sums = taken.groupBy("id").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"),
                                    F.min("slot").alias("first_slot"))
    return rows.join(never_broadcast(sums), "id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` as the schedule mixes them: whole documents, repeated or left out, in its order.

    A document comes once for each pass that takes at least half of its
    words.  Documents without words count for no source and stay.  Rows
    that repeat an id, source and text come as often as the first of them.
    """
    rows, taken = schedule(docs, weights)
    one_each = rows.groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    copies = taken.groupBy("id", "pass").agg(
        F.min("slot").alias("slot"), F.sum(F.col("last_word") - F.col("first_word")).alias("words"))
    chosen = one_each.join(never_broadcast(copies), "id").where("words * 2 >= size").select("key", "slot") \
        .unionByName(one_each.where("size = 0").select("key", F.lit(0).cast("long").alias("slot")))
    texts = docs.select(F.struct("*").alias("doc"), _identity().alias("row"))
    return texts.join(never_broadcast(chosen), texts["row"] == chosen["key"]).orderBy("slot", "key").select("doc.*")
