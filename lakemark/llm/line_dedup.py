"""Drops lines that many documents share.

Every line is reduced to a 128-bit hash of its key (white space at both ends
removed, A-Z in lower case).  The hashes that several documents hold are cut
into shards; a shard keeps a minimal perfect hash over its lines, an array of
fingerprints and an array of document counts.  Documents send the hashes of
their lines to the shards, packed in one value for each document and shard,
and get back which of them are frequent; line texts never leave their
document.  A shard whose lines are asked for very often is copied to several
tasks, as many as its own counts call for, so a line in a third of all
documents doesn't end up in one task.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemark.llm.perfect_hash import PerfectHash
from lakemark.llm.storage import land, never_broadcast, row_key, text_or_empty

LINES_PER_SHARD = 1 << 12
REQUESTS_PER_COPY = 1 << 13


def line_hashes(text: str, min_chars: int = 1) -> np.ndarray:
    """128-bit hashes (two columns) of a text's line keys; zeros for keys that are too short."""
    digest = xxhash.xxh3_128_digest
    short = bytes(16)
    keys = (line.strip().lower() for line in text.encode("utf-8", "replace").split(b"\n"))
    if min_chars > 1:
        keys = (key if len(key.decode("utf-8")) >= min_chars else b"" for key in keys)
    return np.frombuffer(b"".join([digest(key) if key else short for key in keys]), "<u8").reshape(-1, 2)


def _counted(min_chars: int):
    def count(batches):
        for rows in batches:
            found: Counter = Counter()
            for text in rows["text"]:
                found.update(set(line_hashes(text, min_chars).view("V16").ravel().tolist()))
            found.pop(bytes(16), None)
            keys = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            yield pd.DataFrame({"h1": keys[:, 0], "h2": keys[:, 1], "documents": list(found.values())},
                               columns=["h1", "h2", "documents"])
    return count


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the arrays of a shard's lines."""
    first, second = (rows[h].to_numpy(np.int64).view(np.uint64) for h in ("h1", "h2"))
    table = PerfectHash.build(first, second)
    at = table.numbers(first, second)
    prints, counts = np.empty(len(rows), "<u8"), np.empty(len(rows), "<u8")
    prints[at], counts[at] = first ^ second, rows["documents"]
    return pd.DataFrame({"shard": rows["shard"][:1], "asked": [int(counts.sum())], "table": [table.to_bytes()],
                         "prints": [prints.tobytes()], "counts": [counts.tobytes()]})


def _answers(min_documents: int):
    def answer(batches):
        """Shards and requests arrive sorted: each shard, then the requests for it."""
        table = prints = counts = None
        for rows in batches:
            out = []
            for k1, k2, data, shard in zip(rows["k1"], rows["k2"], rows["data"], rows["arrays"]):
                if shard is not None:
                    table = PerfectHash.from_bytes(shard["table"])
                    prints, counts = (np.frombuffer(shard[name], "<u8") for name in ("prints", "counts"))
                elif table is not None:
                    asked = np.frombuffer(data, [("line", "<u4"), ("h1", "<u8"), ("h2", "<u8")])
                    at = table.numbers(asked["h1"], asked["h2"])
                    known = (at >= 0) & (prints[at] == asked["h1"] ^ asked["h2"]) & (counts[at] >= min_documents)
                    if known.any():
                        out.append((k1, k2, asked["line"][known].tolist()))
            yield pd.DataFrame(out, columns=["k1", "k2", "lines"])
    return answer


def _requests(copies: np.ndarray, min_chars: int):
    def ask(batches):
        """The lines of each document, packed by the shard that knows them, for one of its copies."""
        for rows in batches:
            out = []
            for key, text in zip(rows["key"], rows["text"]):
                hashes = line_hashes(text, min_chars)
                lines = np.flatnonzero(hashes.any(axis=1))
                packed = np.empty(len(lines), [("line", "<u4"), ("h1", "<u8"), ("h2", "<u8")])
                packed["line"], packed["h1"], packed["h2"] = lines, hashes[lines, 0], hashes[lines, 1]
                shard = packed["h1"] % np.uint64(len(copies))
                order = np.argsort(shard, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    if len(part):
                        to = int(shard[part[0]])
                        out.append((to, key["k1"] % copies[to], key["k1"], key["k2"], packed[part].tobytes()))
            yield pd.DataFrame(out, columns=["shard", "copy", "k1", "k2", "data"])
    return ask


def common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``key`` (the row key of doc_id and text) and ``lines``: line numbers, from 0, to drop.

    A line counts once for each row of ``docs`` that has it; NULL texts are
    empty.  Rows without such lines are left out; equal rows share one row.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    seen = Observation()
    # The row of zeros is no line; without any task, as for a table without rows, nothing would be observed.
    lines = texts.select("text").mapInPandas(_counted(min_chars), "h1 long, h2 long, documents long") \
        .union(docs.sparkSession.range(1).select(*[F.lit(0).cast("long")] * 3)) \
        .observe(seen, F.sum("documents").alias("lines"))
    known = land(lines.groupBy("h1", "h2").agg(F.sum("documents").alias("documents"))
                 .where(F.col("documents") >= min_documents), "common-lines")
    shards = max(1, -(-known.count() // LINES_PER_SHARD))
    # h1 is unsigned in the shard's arrays; its remainder is taken the same way here.
    unsigned = F.col("h1").cast("decimal(20,0)") + F.when(F.col("h1") < 0, 2 ** 32).otherwise(0).cast("decimal(20,0)") * 2 ** 32
    index = land(known.withColumn("shard", (unsigned % shards).cast("int")).groupBy("shard").applyInPandas(
        _shard, "shard int, asked long, table binary, prints binary, counts binary"), "line-shards")

    # One number for each few thousand common lines: what a shard is asked decides its copies.
    asked_of_each = (seen.get["lines"] or 0) // shards
    index = index.withColumn("copies", F.ceil((F.col("asked") + asked_of_each) / REQUESTS_PER_COPY).cast("int"))
    copies = np.ones(shards, np.int64)
    for shard, number in index.select("shard", "copies").collect():
        copies[shard] = number
    wanted = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    asked = texts.select(row_key("doc_id", "text").alias("key"), "text").mapInPandas(
        _requests(copies, min_chars), "shard int, copy int, k1 long, k2 long, data binary")
    dealt = asked.select("shard", "copy", "k1", "k2", "data",
                         F.lit(None).cast("struct<table:binary,prints:binary,counts:binary>").alias("arrays"))
    copied = wanted.select(
        "shard", "copy", F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"),
        F.lit(None).cast("binary").alias("data"), F.struct("table", "prints", "counts").alias("arrays"))
    found = (copied.unionByName(dealt).repartition("shard", "copy")
             .sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
             .select("k1", "k2", "data", "arrays").mapInPandas(_answers(min_documents), "k1 long, k2 long, lines array<int>"))
    return found.groupBy("k1", "k2").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("lines")) \
        .select(F.struct("k1", "k2").alias("key"), "lines")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    kept = []
    for text, lines in zip(texts, dropped):
        if lines is not None:
            gone = set(lines.tolist())
            text = "\n".join([line for at, line in enumerate(text.split("\n")) if at not in gone])
        kept.append(text)
    return pd.Series(kept)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Each row of ``docs`` as ``doc`` (a struct of its columns), with ``kept`` and ``dropped``.

    ``kept`` is the text without the lines whose key has at least
    ``min_chars`` characters and is in at least ``min_documents`` rows;
    ``dropped`` the numbers of those lines (empty array: none).  A NULL text
    is one empty line.  No row is lost.
    """
    found = common_lines(docs, min_documents, min_chars)
    rows = docs.select(F.struct("*").alias("doc"), text_or_empty("text").alias("text"),
                       F.col("doc_id").alias("id"))
    rows = rows.select("doc", "text", row_key("id", "text").alias("row"))
    joined = rows.join(never_broadcast(found), rows["row"] == found["key"], "left")
    return joined.select("doc", _without("text", "lines").alias("kept"),
                         F.coalesce("lines", F.array().cast("array<int>")).alias("dropped"))
