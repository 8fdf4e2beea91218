"""SentencePiece encoding and decoding through a table of distinct marked words.

The library puts a marker in front of the text and in place of every space,
and no piece of a fitting model has a marker after another character.  A text
can therefore be cut in front of every marker that follows another character,
and each part (a run of markers and the characters up to the next marker) is
segmented on its own with the same result.  Every task keeps a table of the
distinct parts it has met: each is segmented and decoded once, and the ids of
a text are put together by the positions of its parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemark.llm.storage import text_or_empty

MARK = "▁"
PART = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_ENTRIES = 200_000
TEXTS_AT_ONCE = 250


def parts_of(text: str) -> list[str]:
    """The parts of a text, each without its first marker."""
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " ":
        return [part[1:] for part in PART.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


class Numbers(dict):
    """Gives each new part the next number and keeps it in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number


class Segmenter:
    """The table of one task: part -> number, and the ids (and decoded text) of each number."""

    def __init__(self, model: bytes, decoding: bool, entries: int = TABLE_ENTRIES):
        self.model, self.decoding = sentencepiece.SentencePieceProcessor(model_proto=model), decoding
        self.entries = entries
        every = range(self.model.vocab_size())
        if any(MARK in piece.lstrip(MARK) for piece in map(self.model.id_to_piece, every)):
            raise ValueError("a piece crosses a word marker")
        if self.model.normalize("a \tﬁ ") != f"{MARK}a{MARK}\tﬁ{MARK}":
            raise ValueError("the model changes characters before it segments them")
        # What a piece decodes to; bytes and control pieces depend on their neighbours and have none.
        plain = [not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)) for i in every]
        self.surfaces = [self.model.id_to_piece(i).replace(MARK, " ") if plain[i] else None for i in every]
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.texts: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def decoded(self, ids: list[int]) -> str:
        """Text of a part's ids, with the space that its first marker stands for."""
        surfaces = [self.surfaces[i] for i in ids]
        return " " + self.model.decode(ids) if None in surfaces else "".join(surfaces)

    def learn(self) -> None:
        """Segment (and decode) the parts that got their numbers since the last call."""
        new, self.numbers.new = self.numbers.new, []
        found = self.model.encode(new, num_threads=1)
        for at, part in enumerate(new):
            if not part:  # a marker alone at the end of a text; the library has no ids for an empty text
                found[at] = [self.model.piece_to_id(MARK)]
        if self.decoding:
            self.texts += map(self.decoded, found)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Ids of all texts in a row, the number of ids of each text, and the decoded texts."""
        if len(self.numbers) > self.entries:
            self.clear()
        parts = [parts_of(text) for text in texts]
        number = self.numbers.__getitem__
        every = np.fromiter(map(number, chain.from_iterable(parts)), np.int64)
        self.learn()
        decoded = ["".join([self.texts[number(part)] for part in own])[1:] for own in parts] if self.decoding else []
        lengths = np.diff(self.starts)[every]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[every] - ends[:-1], lengths)
        return self.ids[at], np.diff(ends[np.cumsum([0, *map(len, parts)])]), decoded


@lru_cache(maxsize=2)
def _segmenter(model: bytes, decoding: bool, entries: int = TABLE_ENTRIES) -> Segmenter:
    return Segmenter(model, decoding, entries)


def encoded(text: str | Column, model: bytes) -> Column:
    """Struct of ``ids`` (array of int) and ``decoded`` (string) for a text column.

    The same ids as the library's ``encode`` without begin and end ids, and
    what its ``decode`` makes of them.  NULL and empty texts have no ids.
    ``model`` is the content of a model file, which travels with the tasks.
    """
    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def segment(column: pa.Array) -> pa.Array:
        table, ids, lengths, decoded = _segmenter(model, True), [np.empty(0, np.int32)], [], []
        for at in range(0, len(column), TEXTS_AT_ONCE):
            found = table.encode(column.slice(at, TEXTS_AT_ONCE).to_pylist())
            ids.append(found[0])
            lengths.append(found[1])
            decoded += found[2]
        ends = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return segment(text_or_empty(text))


def encoder(model: bytes, entries: int = 700_000) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function for use in tasks: the ids of some texts in a row, and their number for each text.

    Without decoded texts, the table can hold more ``entries`` in the same memory.
    """
    return lambda texts: _segmenter(model, False, entries).encode(texts)[:2]
