"""Writes token sequences in training order to fixed-stride binary shards.

The tokens of all documents form one stream, in the order of the files that
hold them, and are cut into sequences of equal length.  So the sequences, and
with them the whole order, don't depend on how Spark splits the files.  A
keyed Feistel network permutes the sequences' numbers.  The network works on
the next power of four, and numbers that leave the range go through it again
until they are back (cycle walking), so the slots are again exactly 0 to
n - 1.  Slots are cut into ranges, one shard file each, in which every
sequence takes the same number of bytes.  A reader finds slot s in shard
s // sequences_per_shard at byte (s % sequences_per_shard) * stride, and goes
on from any slot in order.

Tokens travel compressed, in blocks of many sequences: those of one block are
stored together, and later those that a task sends to one shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.llm.storage import land, read_binary, text_or_empty, write_binary

ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where the permutation ``key`` of 0 to ``size`` - 1 puts each number."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 2 * ROUNDS + 2 * turn + 1) % 2 ** 64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[walking] = left << shift | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


LEVEL = 5
BLOCK_TOKENS = 1 << 19
SENT_TOKENS = 1 << 24
TEXTS_AT_ONCE = 250


def _squeezed(tokens: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=LEVEL).compress(tokens.tobytes())


def _tokens(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<u2")


def token_blocks(docs: DataFrame, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], end_id: int,
                 part: str | Column, row: str | Column) -> DataFrame:
    """The tokens of all documents in blocks: part, run, at, doc_ids, doc_tokens and data.

    ``encode`` gives the ids of some texts in a row and their number for each
    text; ``end_id`` follows every document (NULL texts: nothing else).
    ``part`` and ``row`` tell a document's place: a file, and the row in it.
    A run is what a task reads of a part without a gap, named by its first
    row; ``at`` counts the run's tokens before the block.
    """
    names = ["part", "run", "at", "doc_ids", "doc_tokens", "data"]

    def block(part: str, run: int, at: int, owners: list, sizes: list, tokens: list) -> pa.RecordBatch:
        columns = [part], [run], [at], [np.concatenate(owners)], [np.concatenate(sizes)], [_squeezed(np.concatenate(tokens))]
        types = pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def pack(batches):
        place, run, at, waiting, held = None, 0, 0, ([], [], []), 0
        for rows in (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE)):
            ids, counts = encode(rows.column("text").to_pylist())
            if len(ids) and ids.max() > 0xFFFF:
                raise ValueError(f"token id {ids.max()} does not fit into two bytes")
            ends = np.cumsum(counts + 1)
            tokens = np.full(ends[-1], end_id, "<u2")
            tokens[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
            parts, numbers, owners = (rows.column(c).to_pylist() for c in ("part", "row", "doc_id"))
            follows = [place == (part, number - 1) for part, number in [(parts[0], numbers[0])]] + [
                parts[k] == parts[k - 1] and numbers[k] == numbers[k - 1] + 1 for k in range(1, len(parts))]
            cuts = [0, *[k for k in range(1, len(parts)) if not follows[k]], len(parts)]
            for first, last in zip(cuts, cuts[1:]):
                if not follows[first]:
                    if held:
                        yield block(place[0], run, at, *waiting)
                    run, at, waiting, held = numbers[first], 0, ([], [], []), 0
                own = tokens[ends[first - 1] if first else 0:ends[last - 1]]
                for column, values in zip(waiting, (np.array([o if o is not None else -1 for o in owners[first:last]], np.int64),
                                                    counts[first:last] + 1, own)):
                    column.append(values)
                place, held = (parts[last - 1], numbers[last - 1]), held + len(own)
                if held >= BLOCK_TOKENS:
                    yield block(place[0], run, at, *waiting)
                    at, waiting, held = at + held, ([], [], []), 0
        if held:
            yield block(place[0], run, at, *waiting)

    part, row = (F.col(c) if isinstance(c, str) else c for c in (part, row))
    texts = docs.select(part.alias("part"), row.cast("long").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        text_or_empty("text").alias("text"))
    return texts.mapInArrow(pack, "part string, run long, at long, doc_ids array<long>, doc_tokens array<long>, data binary")


class Layout:
    """Where the tokens of each run lie in the stream, and each sequence in the shards."""

    def __init__(self, runs: pd.DataFrame, length: int, key: int, per_shard: int):
        """``runs`` lists the runs in order: ``key`` (a hash of part and run) and ``tokens``."""
        keys, ends = runs["key"].to_numpy(np.int64), np.cumsum(runs["tokens"].to_numpy(np.int64))
        order = np.argsort(keys)
        self.keys, self.starts = keys[order], (ends - runs["tokens"].to_numpy(np.int64))[order]
        self.length, self.key, self.per_shard = length, key, per_shard
        self.size = -(-int(ends[-1]) // length) if len(ends) else 0
        self.shards = max(1, -(-self.size // per_shard))

    def cut(self, run: int, at: int, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots of the sequences that ``tokens`` tokens lie in, where each begins among them, and its place in the sequence."""
        start = int(self.starts[np.searchsorted(self.keys, run)]) + at
        numbers = np.arange(start // self.length, (start + tokens - 1) // self.length + 1)
        begins = np.maximum(numbers * self.length, start)
        return permuted(numbers, self.size, self.key), begins - start, begins - numbers * self.length


def _sent(layout: Layout):
    """Cuts blocks into sequences and gathers those of one shard: shard, places, sizes and data."""
    def send(batches):
        waiting, held = defaultdict(list), 0

        def gathered():
            for shard, found in waiting.items():
                places, pieces = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([places], pa.list_(pa.int64())),
                     pa.array([list(map(len, pieces))], pa.list_(pa.int64())), pa.array([_squeezed(np.concatenate(pieces))])],
                    names=["shard", "places", "sizes", "data"])
            waiting.clear()

        for batch in batches:
            for run, at, data in zip(*[column.to_pylist() for column in batch.columns]):
                tokens = _tokens(data)
                slots, begins, inside = layout.cut(run, at, len(tokens))
                places = slots % layout.per_shard * (layout.length + 1) + inside
                for shard, place, piece in zip((slots // layout.per_shard).tolist(), places.tolist(), np.split(tokens, begins[1:])):
                    waiting[shard].append((place, piece))
                held += len(tokens)
                if held >= SENT_TOKENS:
                    yield from gathered()
                    held = 0
        yield from gathered()
    return send


def _assembled(layout: Layout, end_id: int):
    """Whole shards, without their last ``end_id``; the pieces of a shard arrive one after another."""
    def assemble(batches):
        shard = content = None

        def whole() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([content[:-1].tobytes()])], names=["shard", "data"])

        for batch in batches:
            for number, places, sizes, data in zip(*[column.to_pylist() for column in batch.columns]):
                if number != shard:
                    if shard is not None:
                        yield whole()
                    shard, held = number, min(layout.per_shard, layout.size - number * layout.per_shard)
                    content = np.full(held * (layout.length + 1), end_id, "<u2")
                for place, piece in zip(places, np.split(_tokens(data), np.cumsum(sizes)[:-1])):
                    content[place:place + len(piece)] = piece
        if shard is not None:
            yield whole()
    return assemble


def _owners(layout: Layout):
    """The documents of each sequence, as far as one block holds it: slot, at, n_tokens and doc_ids."""
    def find(batches):
        for batch in batches:
            for run, at, owners, sizes in zip(*[column.to_pylist() for column in batch.columns]):
                ends = np.cumsum(sizes)
                slots, begins, inside = layout.cut(run, at, int(ends[-1]))
                lasts = np.append(begins[1:], ends[-1])
                first, last = np.searchsorted(ends, begins, "right"), np.searchsorted(ends, lasts, "left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array(inside), pa.array(lasts - begins),
                     pa.array([owners[a:b + 1] for a, b in zip(first, last)], pa.list_(pa.int64()))],
                    names=["slot", "at", "n_tokens", "doc_ids"])
    return find


def write_training_order(blocks: DataFrame, folder: str, length: int, key: int, end_id: int,
                         sequences_per_shard: int = 8192) -> DataFrame:
    """Write the tokens of ``blocks`` as shards of sequences; returns where each sequence is.

    Every sequence is followed by ``end_id``, which makes the stride two bytes
    more; the last one is filled with it.  Result: slot, shard, offset (bytes),
    n_tokens and doc_ids, all documents with a token in the sequence, in order
    (-1 for a NULL id).  Repeated documents take part each time.  The same
    files and the same key give the same order, however they are read.
    """
    run = F.xxhash64("part", "run").alias("key")
    stored = land(blocks, "token-blocks")
    # One number for each stretch of a file that a task has read.
    runs = stored.groupBy("part", "run").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens")) \
        .orderBy("part", "run").select(run, "tokens").toPandas()
    layout = Layout(runs, length, key, sequences_per_shard)
    sent = stored.select(run, "at", "data").mapInArrow(_sent(layout), "shard int, places array<long>, sizes array<long>, data binary")
    whole = sent.repartitionById(layout.shards, F.col("shard")).sortWithinPartitions("shard") \
        .mapInArrow(_assembled(layout, end_id), "shard int, data binary")
    write_binary(whole, "data", folder, end_id.to_bytes(2, "little"), partition_by="shard")

    found = stored.select(run, "at", "doc_ids", "doc_tokens").mapInArrow(
        _owners(layout), "slot long, at long, n_tokens long, doc_ids array<long>")
    return found.groupBy("slot").agg(F.sum("n_tokens").cast("int").alias("n_tokens"),
                                     F.array_sort(F.collect_list(F.struct("at", "doc_ids"))).alias("pieces")).select(
        "slot", F.floor(F.col("slot") / sequences_per_shard).alias("shard"),
        (F.col("slot") % sequences_per_shard * (2 * length + 2)).alias("offset"), "n_tokens",
        F.flatten("pieces.doc_ids").alias("doc_ids"))


def read_from(spark: SparkSession, folder: str, length: int, first_slot: int = 0,
              sequences_per_shard: int = 8192) -> DataFrame:
    """slot and tokens of all sequences from ``first_slot`` on, reading only the shards that hold them."""
    def unpack(batches):
        for files in batches:
            for shard, content in zip(files["shard"], files["content"]):
                rows = np.frombuffer(content, "<u2").reshape(-1, length + 1)[:, :length].astype(np.int32)
                slots = shard * sequences_per_shard + np.arange(len(rows))
                yield pd.DataFrame({"slot": slots, "tokens": list(rows)})[slots >= first_slot]

    files = read_binary(spark, folder).where(F.col("shard") >= first_slot // sequences_per_shard)
    return files.select("shard", "content").mapInPandas(unpack, "slot long, tokens array<int>")
