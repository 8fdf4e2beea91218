"""Packs tokenized documents into full sequences of several context sizes.

Every document goes to the tier of the smallest context that holds it.  Tiers
are packed from the longest context down: a window opens with a document of
its own tier, whole documents of shorter tiers fill the gap, the largest that
fits first, and what is left of the gap takes the start of one more document,
whose rest waits for a later window.  So every window is full.  Windows of one
size form step groups with equally many tokens; windows are dealt to them by
attention work (the sum of squared piece lengths), so that no step waits for a
single slow one.

Each task packs the documents that it reads; nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakemark.llm.pieces import Numbers
from lakemark.llm.storage import text_or_empty

TABLE_ENTRIES = 1_000_000
TEXTS_AT_ONCE = 250


# Letters and then marks: two words for the tokenizer, whatever stands around them.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([-!\"#$%&()*+,./:;=>?@[\\\\\\]^_`{|}~]*)")


class IdLists:
    """Growing list of id lists, kept in one array."""

    def __init__(self):
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered lists in a row, and where each list starts in it (and the end)."""
        sizes = np.diff(self.starts)[numbers]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(starts[-1]) + np.repeat(self.starts[numbers] - starts[:-1], sizes)], starts


class WordTable:
    """Ids of texts by a tokenizer that never joins characters across a space or a line end.

    Each distinct run of other characters is tokenized once; the ids of a
    text are put together from those of its runs.  Runs that are a word and
    marks share the ids of the word in lower case.
    """

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_buffer(model)
        # The model takes a word's bytes as characters; these are the ones of the letters that PLAIN allows beyond ASCII.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(letter): as_bytes(letter)[0][0] for letter in map(chr, range(0xDF, 0x100))}
        self.model = self.tokenizer.model
        if self.ids_of(["Abé C.,\nab"]) != [sum(self.word_ids(["abé", "c", ".,", "ab"]), [])]:
            raise ValueError("the tokenizer joins words, keeps spaces or tells capital letters apart")
        self.clear()

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of lower-case words and marks, straight from the model."""
        tokenize = self.model.tokenize
        return [[token.id for token in tokenize(word)] for word in " ".join(words).translate(self.letters).split(" ")] if words else []

    def clear(self) -> None:
        self.run_numbers, self.word_numbers, self.other_numbers = Numbers(), Numbers(), Numbers()
        self.runs, self.words, self.others = IdLists(), IdLists(), IdLists()

    def learn(self) -> None:
        """Tokenize the runs that are new since the last call."""
        new, self.run_numbers.new = self.run_numbers.new, []
        parts, counts = [], np.ones(len(new), np.int64)
        for at, run in enumerate(new):
            plain = PLAIN.fullmatch(run)
            if plain:
                word, marks = plain.groups()
                parts.append(self.word_numbers[word.lower()])
                if marks:
                    parts.append(self.word_numbers[marks])
                    counts[at] = 2
            else:
                parts.append(-1 - self.other_numbers[run])
        words, self.word_numbers.new = self.word_numbers.new, []
        others, self.other_numbers.new = self.other_numbers.new, []
        for table, found in ((self.words, self.word_ids(words)), (self.others, self.ids_of(others))):
            table.add(np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64))

        parts = np.array(parts, np.int64)
        both = IdLists()
        for table, own in ((self.words, parts[parts >= 0]), (self.others, -1 - parts[parts < 0])):
            ids, starts = table.take(own)
            both.add(ids, np.diff(starts))
        place = np.where(parts >= 0, np.cumsum(parts >= 0) - 1, (parts >= 0).sum() + np.cumsum(parts < 0) - 1)
        ids, starts = both.take(place)
        self.runs.add(ids, np.diff(starts[np.concatenate([[0], np.cumsum(counts)])]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if len(self.run_numbers) > TABLE_ENTRIES:
            self.clear()
        runs = [text.replace("\n", " ").split(" ") for text in texts]
        every = np.array(list(map(self.run_numbers.__getitem__, chain.from_iterable(runs))), np.int64)
        if self.run_numbers.new:
            self.learn()
        ids, starts = self.runs.take(every)
        return ids, np.diff(starts[np.cumsum([0, *map(len, runs)])])


@lru_cache(maxsize=2)
def _word_table(model: bytes) -> WordTable:
    return WordTable(model)


def word_encoder(model: bytes) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function for use in tasks: the ids of some texts in a row, and their number for each text."""
    return lambda texts: _word_table(model).encode(texts)


class Piece(NamedTuple):
    """Successive ids of one document, from its id number ``start`` on."""

    doc: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class Packer:
    """Waiting pieces by length, packed into full windows."""

    def __init__(self, contexts: tuple[int, ...]):
        self.contexts = sorted(contexts, reverse=True)
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        size = len(piece.ids)
        if not self.by_length[size]:
            self.lengths.insert(bisect_left(self.lengths, size), size)
        self.by_length[size].append(piece)
        self.tokens += size

    def take(self, at: int) -> Piece:
        """A waiting piece of the length at a place in the sorted list of lengths."""
        size = self.lengths[at]
        piece = self.by_length[size].pop()
        if not self.by_length[size]:
            del self.lengths[at]
        self.tokens -= size
        return piece

    def window(self, context: int) -> list[Piece]:
        """One full window; at least ``context`` tokens must be waiting."""
        pieces, gap = [], context
        while gap:
            fits = bisect_right(self.lengths, gap)
            if fits:
                piece = self.take(fits - 1)
            else:  # the shortest of the pieces that are too long
                piece, rest = self.take(0).cut(gap)
                self.add(rest)
            pieces.append(piece)
            gap -= len(piece.ids)
        return pieces

    def windows(self, keep: int) -> Iterator[list[Piece]]:
        """Full windows, each of the tier of the longest waiting piece, until about ``keep`` tokens wait."""
        while self.tokens >= max(keep, self.contexts[0]):
            longest = self.lengths[-1]
            yield self.window(min((c for c in self.contexts if c >= longest), default=self.contexts[0]))

    def rest(self) -> Iterator[list[Piece]]:
        """Everything that waits, in windows whose sizes are powers of two, so that none needs padding."""
        while self.tokens:
            yield self.window(min(self.contexts[0], 1 << self.tokens.bit_length() - 1))


def step_groups(windows: list[list[Piece]], size: int) -> list[list[list[Piece]]]:
    """Windows dealt into groups of ``size`` (the last ones may be smaller) with even attention work."""
    groups: list[list[list[Piece]]] = [[] for _ in range(-(-len(windows) // size))]
    ordered = sorted(windows, key=lambda pieces: -sum(len(p.ids) ** 2 for p in pieces))
    for at, window in enumerate(ordered):
        turn, place = divmod(at, len(groups))
        groups[place if turn % 2 == 0 else -1 - place].append(window)
    return groups


def packed(docs: DataFrame, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], end_id: int,
           contexts: tuple[int, ...] = (4096, 2048, 1024, 512), step_tokens: int = 1 << 15,
           waiting_tokens: int = 1 << 18) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text); one row for each piece of a document.

    ``encode`` gives the ids of some texts in a row and their number for each
    text; ``end_id`` follows every document (NULL and empty texts: nothing
    else).  Contexts are powers of two.  Result: doc_id, start (the
    document's ids before the piece), doc_tokens, ids (little-endian, four
    bytes each), sequence_id, offset in the sequence, context (the sequence's
    size, always full) and step_id.  Each row is a document of its own, also
    if it repeats another or shares its id.

    A task's last sequences take what is left: their sizes are powers of two
    below the smallest context, where needed.  The same input, read in the
    same splits, gives the same sequences.
    """
    if any(c & c - 1 for c in contexts):
        raise ValueError(f"contexts must be powers of two: {contexts}")
    id_type = pa.int64() if docs.schema["doc_id"].dataType.simpleString() == "bigint" else pa.string()
    source = docs.select((F.col("doc_id") if id_type == pa.int64() else F.col("doc_id").cast("string")).alias("doc_id"),
                         text_or_empty("text").alias("text"))

    def documents(batches) -> Iterator[Piece]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                ids, counts = encode(rows.column(1).to_pylist())
                ends = np.cumsum(counts)
                for doc, own in zip(rows.column(0).to_pylist(), np.split(ids, ends[:-1])):
                    own = np.append(own, end_id).astype("<u4")
                    yield Piece(doc, len(own), 0, own)

    def pack(batches):
        base = TaskContext.get().partitionId() << 33
        packer, longest = Packer(contexts), max(contexts)
        groups: dict[int, list[list[Piece]]] = defaultdict(list)
        sequences = steps = 0

        def closed(size: int) -> pa.RecordBatch:
            """The waiting windows of one size, as groups."""
            nonlocal sequences, steps
            rows = []
            for group in step_groups(groups.pop(size), max(1, step_tokens // size)):
                for window in group:
                    offset = 0
                    for p in window:
                        rows.append((p.doc, p.start, p.doc_tokens, p.ids.tobytes(), base + sequences, offset, size, base + steps))
                        offset += len(p.ids)
                    sequences += 1
                steps += 1
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        def grouped(windows: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            for window in windows:
                size = sum(len(p.ids) for p in window)
                groups[size].append(window)
                if len(groups[size]) * size >= 8 * max(step_tokens, size):
                    yield closed(size)

        for piece in documents(batches):
            while len(piece.ids) > longest:
                full, piece = piece.cut(longest)
                yield from grouped([[full]])
            packer.add(piece)
            if packer.tokens >= waiting_tokens:
                yield from grouped(packer.windows(waiting_tokens // 2))
        yield from grouped(packer.windows(0))
        yield from grouped(packer.rest())
        for size in sorted(groups):
            yield closed(size)

    names = ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset", "context", "step_id"]
    kinds = ["long" if id_type == pa.int64() else "string", "long", "long", "binary", "long", "long", "int", "long"]
    return source.mapInArrow(pack, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
