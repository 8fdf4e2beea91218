"""Finds collocations: phrases whose words occur together more often than apart.

Counting uses stripes.  A phrase's first words, the prefix, key a counter of
the words that follow; what follows but can't be part of a frequent phrase,
and the end of a piece, count as word 0.  Stripes with the same prefix are
merged element by element, and a merged stripe gives all that is needed: the
counts of the phrases one word longer, the prefix's own count (the sum) and its
most frequent extension (the maximum).

Phrases grow by one word for each pass over the texts.  A phrase can only be
frequent if the phrases without its first and without its last word are, so
each pass looks those up in a table of bits; it has a fixed size, and a wrong
hit only costs time.  Words are handled as 64-bit ids, computed for whole
blocks of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemark.llm.storage import land, text_or_empty

WORD_BREAKS, PIECE_BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
ROWS_AT_ONCE = 1000
BLOCK_BYTES = 1 << 20
WORDS_AT_ONCE = 1_000_000
DISTINCT_WORDS_AT_ONCE = 200_000
MERGED_AT_ONCE = 1_000_000
WORDS_PER_SHARD = 1_000_000
BITS = 26
HOT_SHARE = 4096

KIND = np.zeros(256, np.uint8)
KIND[list(WORD_BREAKS)], KIND[list(PIECE_BREAKS)] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(7).integers(1, 2 ** 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit numbers over all their bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2 ** 64, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < count:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(BASE, -size, 1 << 64))])
        return self.up[:count], self.down[:count]


class Block(NamedTuple):
    """The words of some text: their bytes' places in ``data``, ids, pieces and documents."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    pieces: np.ndarray
    owners: np.ndarray


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, list[str]]]:
    """All words of batches of (lang, text), a block at a time, with the batch's languages.

    The same word has the same id in all texts of a language, and another one
    in other languages.  Blocks end between words; a piece may go on in the
    next one.
    """
    powers, piece = Powers(), 0
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
        langs = batch.column(0).to_pylist()
        seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)
        large = pa.large_string()
        texts = pc.binary_join_element_wise(batch.column(1).cast(large), pa.scalar("\n", large), pa.scalar("", large))
        _, offsets, content = texts.buffers()
        data = LOWER[np.frombuffer(content, np.uint8)]
        doc_ends = np.frombuffer(offsets, np.int64)[1:len(texts) + 1]
        at = 0
        while at < doc_ends[-1]:
            size = BLOCK_BYTES
            while not len(breaks := np.flatnonzero(KIND[data[at:at + size]])):  # one very long word
                size *= 2
            end = at + int(breaks[-1]) + 1
            own = data[at:end]
            kinds = KIND[own]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds == 0]).astype(np.int8)))
            starts, ends = edges[::2], edges[1::2]
            up, down = powers.first(len(own))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[own] * up)])
            later = doc_ends[(doc_ends > at) & (doc_ends < end)] - at
            owners = np.searchsorted(doc_ends, at, "right") \
                + np.cumsum(np.bincount(np.searchsorted(starts, later), minlength=len(starts) + 1))[:len(starts)]
            breaks_before = np.cumsum(kinds == 2)
            ids = mixed((sums[ends] - sums[starts]) * down[starts] + seeds[owners])
            yield Block(own, starts, ends, ids, piece + breaks_before[starts], owners), langs
            piece += int(breaks_before[-1])
            at = end


def _distinct_words(batches):
    """lang, id, word and count of the words of a task; a word may come more than once."""
    seen, words_ids, words, langs_of, counts = set(), [], [], [], []

    def listed() -> pa.RecordBatch:
        """All words since the last call: ids in the order they were first seen, counts summed over blocks."""
        ids = np.array(words_ids, np.uint64)
        every, each = (np.concatenate(column) for column in zip(*counts))
        order = np.argsort(ids)
        totals = np.empty(len(ids), np.int64)
        totals[order] = np.bincount(np.searchsorted(ids[order], every), each, len(ids))
        rows = pa.RecordBatch.from_arrays([pa.array(langs_of, pa.string()), pa.array(ids.view(np.int64)),
                                           pa.array(words, pa.string()), pa.array(totals)], names=["lang", "id", "word", "n"])
        for column in (seen, langs_of, words, words_ids, counts):
            column.clear()
        return rows

    for block, langs in word_blocks(batches):
        ids, first, each = np.unique(block.ids, return_index=True, return_counts=True)
        counts.append((ids, each))
        for word, at in zip(ids.tolist(), first.tolist()):
            if word not in seen:
                seen.add(word)
                words_ids.append(word)
                words.append(block.data[block.starts[at]:block.ends[at]].tobytes().decode())
                langs_of.append(langs[block.owners[at]])
        if len(words) >= DISTINCT_WORDS_AT_ONCE:
            yield listed()
    if words:
        yield listed()


def _gram_ids(words: list[np.ndarray]) -> np.ndarray:
    """One id for each phrase, given its first words, its second words and so on."""
    ids = words[0]
    for more in words[1:]:
        ids = mixed(ids * np.uint64(BASE) + more)
    return ids


def _runs(changes: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start, given where a row differs from the one before it."""
    return np.flatnonzero(np.concatenate([[True], changes]))


PREFIX = ["w1", "w2", "w3"]
# Stripes of one shard: their prefixes, how many entries each has, and all entries (next word, count) in a row.
STRIPES = "shard long, w1 array<long>, w2 array<long>, w3 array<long>, size array<int>, next array<long>, n array<int>"
MERGED = "w1 long, w2 long, w3 long, total long, next array<long>, n array<long>"


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """``values`` cut at ``starts`` (the first is 0)."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _stripes(length: int, bits: np.ndarray, hot: dict[int, int], shards: int):
    """Stripes of the prefixes with ``length`` words whose bit is set, by shard."""
    hot_ids = np.array(sorted(hot), np.uint64)
    hot_parts = np.array([hot[i] for i in sorted(hot)], np.uint64)

    def counted(ids: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch | None:
        windows = len(ids) - length + 1
        if windows < 1:
            return None
        grams = _gram_ids([ids[k:k + windows] for k in range(length)])
        places = grams >> np.uint64(64 - BITS)
        known = (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool) \
            & (pieces[length - 1:] == pieces[:windows])
        at = np.flatnonzero(known)
        if not len(at):
            return None
        # The word after the prefix, if the phrase without its first word is frequent too.
        goes_on = np.append(known[1:] & (pieces[length:] == pieces[:windows - 1]), False)[at]
        after = np.where(goes_on, ids[np.minimum(at + length, len(ids) - 1)], np.uint64(0))
        prefix = grams[at]
        key = mixed(prefix)
        if len(hot_ids):
            place = np.minimum(np.searchsorted(hot_ids, prefix), len(hot_ids) - 1)
            part = np.where(hot_ids[place] == prefix, (after >> np.uint64(8)) % hot_parts[place], np.uint64(0))
            key = np.where(part > 0, mixed(prefix + part * np.uint64(BASE)), key)
        # Sorted by shard, prefix and next word, as far as the bits of one number tell them apart.
        low = np.uint64((1 << 24) - 1)
        order = np.argsort(key & ~low | after >> np.uint64(40))
        words = [ids[at + k][order] if k < length else np.zeros(len(at), np.uint64) for k in range(len(PREFIX))]
        shard, after = ((key >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32))[order], after[order]
        other_stripe = np.any([w[1:] != w[:-1] for w in [*words[:length], shard]], axis=0)
        entries = _runs(other_stripe | (after[1:] != after[:-1]))
        counts = np.diff(np.append(entries, len(order))).astype(np.int32)
        stripe = np.concatenate([[0], np.cumsum(other_stripe)])[entries]
        stripes = _runs(stripe[1:] != stripe[:-1])
        sizes = np.diff(np.append(stripes, len(entries))).astype(np.int32)
        shard = shard[entries[stripes]].astype(np.int64)
        rows = _runs(shard[1:] != shard[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[rows]), *[_lists(w[entries[stripes]].view(np.int64), rows) for w in words], _lists(sizes, rows),
             _lists(after[entries].view(np.int64), stripes[rows]), _lists(counts, stripes[rows])],
            names=["shard", *PREFIX, "size", "next", "n"])

    def stripes(batches):
        waiting, words = [], 0
        for block, _ in word_blocks(batches):
            waiting.append((block.ids, block.pieces))
            words += len(block.ids)
            if words >= WORDS_AT_ONCE:
                ids, pieces = (np.concatenate(column) for column in zip(*waiting))
                # The last piece may go on in the next block.
                whole = int(np.searchsorted(pieces, pieces[-1]))
                found = counted(ids[:whole], pieces[:whole])
                waiting, words = [(ids[whole:], pieces[whole:])], len(ids) - whole
                if found:
                    yield found
        if words:
            found = counted(*(np.concatenate(column) for column in zip(*waiting)))
            if found:
                yield found
    return stripes


def _summed(entries: list[np.ndarray]) -> list[np.ndarray]:
    """Sorted entries (w1, w2, w3, next, n) with the counts of equal ones added up."""
    *keys, counts = entries
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    first = _runs(np.any([k[1:] != k[:-1] for k in keys], axis=0))
    return [*[k[first] for k in keys], np.add.reduceat(counts[order], first)]


def _merged(min_count: int):
    """Merges the stripes of each shard; only phrases with at least ``min_count`` occurrences stay in them.

    Shards arrive one after another.  What waits to be merged is bounded, and
    so is a shard's number of distinct entries, by the choice of shards.
    """
    def closed(entries: list[np.ndarray]) -> pa.RecordBatch:
        *words, after, counts = _summed(entries)
        first = _runs(np.any([w[1:] != w[:-1] for w in words], axis=0))
        kept = (after != 0) & (counts >= min_count)
        ends = np.concatenate([[0], np.cumsum(kept)])[first]
        return pa.RecordBatch.from_arrays(
            [*[pa.array(w[first]) for w in words], pa.array(np.add.reduceat(counts, first)),
             _lists(after[kept], ends), _lists(counts[kept], ends)], names=[*PREFIX, "total", "next", "n"])

    def merge(batches):
        shard, waiting, fresh = None, [], 0
        for batch in batches:
            for at, number in enumerate(batch.column("shard").to_pylist()):
                if number != shard and waiting:
                    yield closed([np.concatenate(column) for column in zip(*waiting)])
                    waiting, fresh = [], 0
                shard = number
                *words, sizes, after, counts = (batch.column(c)[at].values.to_numpy() for c in [*PREFIX, "size", "next", "n"])
                waiting.append([*[np.repeat(w, sizes) for w in words], after, counts.astype(np.int64)])
                fresh += len(after)
                if fresh > MERGED_AT_ONCE:
                    waiting, fresh = [_summed([np.concatenate(column) for column in zip(*waiting)])], 0
        if waiting:
            yield closed([np.concatenate(column) for column in zip(*waiting)])
    return merge


def _bit_table(grams: DataFrame, length: int) -> np.ndarray:
    """One bit for the id of each phrase (w1 to w3) of ``grams``, in a table of 2 ** ``BITS`` bits."""
    def places(batches):
        for batch in batches:
            ids = _gram_ids([batch.column(k).to_numpy().view(np.uint64) for k in range(length)])
            yield pa.RecordBatch.from_arrays([pa.array((ids >> np.uint64(64 - BITS)).astype(np.int64))], names=["place"])

    def packed(batches):
        for batch in batches:
            tables = []
            for own in batch.column("places").to_pylist():
                bits = np.zeros(1 << 18, np.uint8)
                bits[own] = 1
                tables.append(np.packbits(bits, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("slice"), pa.array(tables, pa.binary())], names=["slice", "bits"])

    found = grams.select(*PREFIX).mapInArrow(places, "place long").distinct() \
        .groupBy(F.shiftright("place", 18).alias("slice")).agg(F.collect_list(F.col("place") % (1 << 18)).alias("places"))
    table = np.zeros(1 << BITS - 3, np.uint8)
    for number, bits in found.mapInArrow(packed, "slice long, bits binary").collect():
        table[number << 15:number + 1 << 15] = np.frombuffer(bits, np.uint8)
    return table


def _hot(grams: DataFrame, length: int, words: int) -> dict[int, int]:
    """Into how many parts the stripes of the most frequent prefixes are cut.

    Fewer than ``HOT_SHARE`` prefixes can each begin at more than one in ``HOT_SHARE`` words.
    """
    rows = grams.where(F.col("n") * HOT_SHARE > words).select(*PREFIX, "n").collect()
    ids = [_gram_ids([np.array([row[k] % 2 ** 64], np.uint64) for k in range(length)])[0] for row in rows]
    return {int(i): -(-row["n"] * HOT_SHARE // words) for i, row in zip(ids, rows)}


def _words(*columns: Column) -> Column:
    """The word ids of a phrase as an array, without empty places."""
    return F.filter(F.array(*columns), lambda word: word != 0)


def phrase_counts(texts: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Words (lang, id, word, n) and merged stripes (words, total, next, n) of ``texts`` (lang, text).

    Every phrase of one to three words with at least ``min_count``
    occurrences is the prefix of a stripe; its ``total`` is exact, and so are
    the counts of its extensions, of which only frequent ones are listed.
    """
    words = land(texts.mapInArrow(_distinct_words, "lang string, id long, word string, n long")
                 .groupBy("lang", "id").agg(F.first("word").alias("word"), F.sum("n").alias("n")), "words")
    none = F.lit(0).cast("long")
    grams = words.where(F.col("n") >= min_count).select(F.col("id").alias("w1"), none.alias("w2"), none.alias("w3"), "n")
    all_words = words.agg(F.sum("n")).first()[0] or 1
    shards = -(-all_words // WORDS_PER_SHARD)
    tables = []
    for length in range(1, LONGEST):
        find = _stripes(length, _bit_table(grams, length), _hot(grams, length, all_words), shards)
        parts = texts.mapInArrow(find, STRIPES).repartition("shard").sortWithinPartitions("shard") \
            .mapInArrow(_merged(min_count), MERGED)
        # The stripes of the most frequent prefixes come in parts.
        table = land(parts.groupBy(*PREFIX).agg(F.sum("total").alias("total"), F.flatten(F.collect_list("next")).alias("next"),
                                                F.flatten(F.collect_list("n")).alias("n"))
                     .where(F.col("total") >= min_count), "stripes")
        tables.append(table.select(_words(*PREFIX).alias("words"), "total", "next", "n"))
        longer = table.select(*PREFIX, F.explode(F.arrays_zip("next", "n")).alias("e"))
        if length < len(PREFIX):
            grams = longer.withColumns({PREFIX[length]: F.col("e.next"), "n": F.col("e.n")}).select(*PREFIX, "n")
    return words, tables[0].unionByName(tables[1]).unionByName(tables[2])


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, scale: int = 2_000_000,
                 covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language of ``docs`` (lang, text).

    A-Z count as lower case; phrases never cross ``.,;:!?`` or a line end.
    A phrase with a occurrences (``min_count`` at least) is cut after each of
    its words into two parts with l and r occurrences; its score is the lowest
    of ``scale`` * a / (l + r), rounded down, ties going to the first cut.
    Phrases inside a longer one that has ``covered_percent`` of their
    occurrences are left out.  Result: lang (NULL: ``und``), rank, phrase, a,
    l, r, n (all words of the language) and score.  Repeated rows count each
    time; NULL and empty texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty("text").alias("text"))
    words, stripes = phrase_counts(texts, min_count)
    longer = stripes.select("words", F.explode(F.arrays_zip("next", "n")).alias("e")) \
        .select(F.concat("words", F.array("e.next")).alias("words"), F.col("e.n").alias("a"))
    # The most frequent phrase that adds a word at the end is a stripe's maximum; one that adds it in front, a maximum over stripes.
    behind = stripes.select("words", F.array_max("n").alias("most")).where("most is not null")
    before = longer.where(F.size("words") > 2).select(F.slice("words", 2, LONGEST).alias("words"), F.col("a").alias("most"))
    covered = behind.unionByName(before).groupBy("words").agg(F.max("most").alias("most"))
    exact = "decimal(38,0)"
    kept = longer.join(covered, "words", "left").where(
        F.col("most").isNull() | (F.col("most").cast(exact) * 100 < F.col("a").cast(exact) * covered_percent))

    totals = stripes.select("words", "total")
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .withColumns({"head": F.slice("words", F.lit(1), F.col("k")), "tail": F.slice("words", F.col("k") + 1, F.lit(LONGEST))}) \
        .join(totals.toDF("head", "l"), "head").join(totals.toDF("tail", "r"), "tail") \
        .withColumn("score", F.expr(f"cast({scale} * cast(a AS {exact}) div (cast(l AS {exact}) + r) AS long)"))
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .join(words.select(F.col("id").alias("first"), "lang"), F.col("words")[0] == F.col("first"))

    # Words are looked up only for phrases that can still be among the first ones.
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    leading = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place", "first")
    spelled = leading.select("*", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id") \
        .groupBy("lang", "words", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("found")) \
        .withColumn("phrase", F.array_join("found.word", " "))
    place = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).join(sizes, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
