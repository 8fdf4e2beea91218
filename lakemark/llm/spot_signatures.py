"""Document fingerprints from spot signatures.

A signature is the chain of the next two content words after a common word.
Common words are spread evenly over running text but rare in menus, lists and
other page furniture, so the set of a text's signatures stands for its prose.
Two texts are as near as their sets' Jaccard similarity.  Everything is built
from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemark.llm.storage import land, row_key, text_or_empty

# Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is it that for on was with as be by this are at from or an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par au avec "
    "el y los se del las por con una su para es no"
).split()
ROWS_PER_GROUP = 2000
POINTS = 128


def signatures(text: str | Column) -> Column:
    """Distinct signatures of a text as hashes, sorted; a text without any has one for itself.

    NULL counts as empty.  Letters are compared in lower case; everything
    else separates words.
    """
    text = text_or_empty(text)
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    # Every common word becomes a star on the gap before it: " the cat of dog " -> "* cat* dog ".
    marked = F.regexp_replace(words, f" (?:{'|'.join(sorted(set(COMMON_WORDS)))})(?= )", "*")
    chains = F.regexp_extract_all(marked, F.lit(r"\*+ (?=([^ *]+(?:\** [^ *]+)?))"), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(chains, lambda chain: F.xxhash64(F.translate(chain, "*", "")))))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.xxhash64(text, F.lit("whole"))))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Jaccard similarity of two signature sets; sets whose value ranges don't meet are not compared."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    apart = (F.element_at(one, -1) < F.element_at(other, 1)) | (F.element_at(other, -1) < F.element_at(one, 1))
    common = F.size(F.array_intersect(one, other))
    return F.when(one == other, 1.0).when(apart, 0.0).otherwise(common / (F.size(one) + F.size(other) - common))


def as_text(signature_set: str | Column) -> Column:
    """A signature set as one string: 16 hexadecimal digits for each signature."""
    return F.array_join(F.transform(signature_set, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def near_pairs(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Near documents: classes of equal sets, and pairs of classes at least ``least`` alike.

    First table: doc_id and class_id (smallest doc_id with the same set).
    Second table: class_a, class_b, likeness, each pair once.  Sets are
    partitioned by length so that two near sets lie in the same partition or
    in neighbouring ones.  Within them, two near sets share one of their
    rarest signatures, as many as may be missing and one more; only such sets
    of fitting lengths are compared.
    """
    found = land(docs.select("doc_id", signatures("text").alias("own")), "signatures")
    classes = found.groupBy("own").agg(F.min("doc_id").alias("class_id"))
    sized = land(classes.withColumn("length", F.size("own")).withColumn("id", F.monotonically_increasing_id())
                 .withColumn("part", F.floor(F.log("length") / -math.log(least) + 1e-9)), "signature-classes")
    single = sized.select("id", "length", "part", F.explode("own").alias("signature"))
    used = single.groupBy("signature").agg(F.count("*").alias("used"))
    rarest = Window.partitionBy("id").orderBy("used", "signature")
    needed = F.col("length") - F.ceil(F.col("length") * least - 1e-9) + 1
    keys = single.join(used, "signature").withColumn("place", F.row_number().over(rarest)) \
        .where(F.col("place") <= needed).select("id", "length", "part", "signature")
    shorter = keys.select(F.col("id").alias("a"), F.col("length").alias("length_a"), "signature",
                          F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    longer = keys.select(F.col("id").alias("b"), F.col("length").alias("length_b"), "signature", "part")
    pairs = shorter.join(longer, ["part", "signature"]).where(
        ((F.col("length_a") < F.col("length_b")) | ((F.col("length_a") == F.col("length_b")) & (F.col("a") < F.col("b"))))
        & (F.col("length_a") >= F.col("length_b") * least - 1e-9)).select("a", "b").distinct()
    one = sized.select(F.col("id").alias("a"), F.col("own").alias("own_a"), F.col("class_id").alias("class_a"))
    other = sized.select(F.col("id").alias("b"), F.col("own").alias("own_b"), F.col("class_id").alias("class_b"))
    near = pairs.join(one, "a").join(other, "b").withColumn("likeness", likeness("own_a", "own_b")) \
        .where(F.col("likeness") >= least).select("class_a", "class_b", "likeness")
    return found.join(classes, "own").select("doc_id", "class_id"), near


def _group(doc_id: Column, points: list[int], rows: int) -> Column:
    """A number that never falls as doc_id rises, shared by about ``ROWS_PER_GROUP`` rows.

    ``points`` are quantiles of doc_id; between two of them ids are taken as
    evenly spread.
    """
    steps = max(1, rows // (ROWS_PER_GROUP * max(1, len(points) - 1)))
    marks = F.array(*[F.lit(p).cast("double") for p in points])
    place = F.greatest(F.size(F.filter(marks, lambda mark: mark <= doc_id)), F.lit(1))
    low = F.element_at(marks, place)
    high = F.element_at(marks, F.least(place + 1, F.lit(len(points))))
    inside = F.when(high > low, (doc_id - low) / (high - low)).otherwise(0.0)
    return F.when(doc_id.isNull(), F.lit(-1)).otherwise(
        place * steps + F.greatest(F.lit(0), F.least(F.floor(inside * steps), F.lit(steps - 1)))).cast("long")


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, own (signature set), and next_text, next_own of the next document.

    Documents follow each other by doc_id (NULL first, equal ids by a hash of
    the text); after the last one comes the first.  Only neighbouring
    documents meet in a task: rows are dealt in groups along doc_id, and each
    group also gets the first document of the next group.
    """
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    count, points = rows.agg(F.count("*"), F.percentile_approx(
        "doc_id", [i / (POINTS - 1) for i in range(POINTS)], 10_000)).first()
    rows = rows.withColumn("group", _group(F.col("doc_id"), sorted(set(points or [0])), count)) \
        .withColumn("key", row_key("doc_id", "text"))
    firsts = land(rows.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first")), "group-firsts")
    order = Window.orderBy("group")
    last = F.max("group").over(Window.partitionBy())
    borders = firsts.select("first.key", F.coalesce(F.lag("group").over(order), last).alias("group"))
    border_rows = rows.drop("group").join(borders, "key").dropDuplicates(["key"]) \
        .select("doc_id", "text", "group", "key", F.lit(True).alias("border"))
    dealt = rows.withColumn("border", F.lit(False)).unionByName(border_rows).repartition("group") \
        .withColumn("own", signatures("text"))
    follow = Window.partitionBy("group").orderBy("border", "doc_id", "key")
    return dealt.withColumns({"next_text": F.lead("text").over(follow), "next_own": F.lead("own").over(follow)}) \
        .where("not border").select("doc_id", "text", "own", "next_text", "next_own")
