"""Documents packed into training sequences of a fixed size, with few gaps.

Each task tokenizes the documents it reads and packs them at once: a fixed number
of sequences is open, and a set of bits, one per amount of free space, names the
fullest open one that a piece fits. When another is needed, the fullest closes
first. Pieces wait in a short window and leave it by size, so that small ones fill
what large ones leave. Sequences that a task ends with half empty are packed
once more, as whole pieces of their own; nothing else moves between tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from artvet.llm.words import split_words, text_chunks
from artvet.staging import new_folder

OPEN, WINDOW = 1024, 2048
"""How many sequences are open at once, and how many pieces wait to be placed by size."""

KNOWN_WORDS = 1 << 20
"""A task forgets the words it has tokenized when they are more than this."""

KINDS = np.zeros(256, np.uint8)
"""ASCII marks, digits and letters, between which words are tokenized apart; apostrophes and other characters join any."""
KINDS[0x21:0x7F] = 1
KINDS[0x30:0x3A] = 2
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 3
KINDS[0x27] = 0

SCHEMA = "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"


class WordTokenizer:
    """A tokenizer that drops white space and parts letters, digits and marks.

    Each such run is tokenized once; its ids are then copied wherever it occurs.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        runs = ["Ab", "12", "(", "cd", ").", "e"]
        if any(self._ids([gap.join(runs)])[0] != sum(self._ids(runs), []) for gap in ("", " \n ")):
            raise ValueError(f"{path} joins words with white space or marks; they cannot be tokenized one by one")
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.words, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        found = self._ids(texts)
        sizes = np.array([len(i) for i in found], np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *[np.array(i, np.uint32) for i in found]])
        order = np.argsort(both := np.concatenate([self.words, words]), kind="stable")
        self.words = both[order]
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that lie in ``data`` at ``offsets``, and where each text's begin and end."""
        words = split_words(data, offsets, fold=False, kinds=KINDS)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans])
        at = np.searchsorted(self.words, distinct)[which]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)], ends[words.rows]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class OpenSequences:
    """Open sequences by free space; items are lists of rows that stay together."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most, self.count = capacity, most, 0
        self.free: dict[int, list[list]] = {}
        self.bits = 0

    def _take(self, space: int) -> list:
        held = self.free[space]
        sequence = held.pop()
        if not held:
            del self.free[space]
            self.bits ^= 1 << space
        self.count -= 1
        return sequence

    def add(self, size: int, rows: list) -> Iterator[list]:
        """Puts ``rows`` where ``size`` leaves the least space; yields the sequence that closes, if one does."""
        fitting = self.bits >> size << size
        if fitting:
            space = (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most:
                yield self._take((self.bits & -self.bits).bit_length() - 1)
            space, sequence = self.capacity, []
        sequence.append((self.capacity - space, rows))
        if space == size:
            yield sequence
        else:
            self.free.setdefault(space - size, []).append(sequence)
            self.bits |= 1 << (space - size)
            self.count += 1

    def rest(self) -> Iterator[tuple[int, list]]:
        """The sequences still open, with their free space."""
        for space, held in self.free.items():
            yield from ((space, sequence) for sequence in held)


def _place(items: Iterable[tuple[int, list]], capacity: int) -> Iterator[tuple[int, list]]:
    """Closed sequences with the space they leave, those that stay open last."""
    open_ones, window = OpenSequences(capacity, OPEN), []

    def leave() -> Iterator[tuple[int, list]]:
        for size, rows in sorted(window, key=lambda item: -item[0]):
            yield from ((0, sequence) for sequence in open_ones.add(size, rows))
        window.clear()

    for item in items:
        window.append(item)
        if len(window) == WINDOW:
            yield from leave()
    yield from leave()
    yield from open_ones.rest()


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[tuple[int, list]]:
    end = np.array([end_id], np.uint32)
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            ids, rows = _tokenizer(path).encode(data, offsets)
            for i, doc_id in enumerate(batch.column(0).slice(first, len(rows) - 1).to_pylist()):
                own = np.concatenate([ids[rows[i]:rows[i + 1]], end])
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    yield len(part), [(doc_id, piece, start, len(part), part.astype("<u4").tobytes(), 0)]


def _rows(sequences: Iterable[tuple[int, list]], least: int, sign: int) -> Iterator[pa.RecordBatch]:
    """Rows of sequences, numbered apart from other tasks'; ``open`` marks those that leave more than ``least``."""
    number, held = TaskContext.get().partitionId() << 33, []
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    names = ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset", "open"]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    for space, sequence in sequences:
        number += 1
        held += [(*row[:5], sign * number, base + row[5], space > least) for base, rows in sequence for row in rows]
        if len(held) >= 1000:
            yield batch()
            held = []
    if held:
        yield batch()


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
    """Whole sequences, whose rows follow each other, as items."""
    before, size, rows = None, 0, []
    for batch in batches:
        for *row, sequence_id, offset in zip(*(c.to_pylist() for c in batch.columns)):
            if sequence_id != before and rows:
                yield size, rows
                size, rows = 0, []
            before = sequence_id
            rows.append((*row, offset))
            size += row[3]
    if rows:
        yield size, rows


def pack(docs: DataFrame, tokenizer: str, *, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token sequences of at most ``capacity`` tokens, as one row per piece of a document.

    A document is its text's ids and ``end_id``; only one longer than ``capacity``
    is cut. Columns: doc_id, piece (from 0), start (its document's tokens before
    it), length, tokens (little-endian unsigned 32-bit ids), sequence_id and
    offset (its place there; pieces follow each other without a gap). Null and
    empty texts give the end id alone; repeated rows are packed each; other
    columns are not looked at. ``tokenizer`` is a tokenizer file, which every
    executor needs, of a kind that drops white space. Control strings in texts
    are plain text.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    least = capacity // 32
    path = new_folder(docs.sparkSession, "packed")
    (source.mapInArrow(lambda b: _rows(_place(_pieces(b, tokenizer, capacity, end_id), capacity), least, 1), f"{SCHEMA}, open boolean")
     .write.option("compression", "zstd").parquet(path))
    packed = docs.sparkSession.read.schema(f"{SCHEMA}, open boolean").parquet(path)
    half = packed.where("open").drop("open")
    parts = half.select("sequence_id").distinct().count() // (4 * OPEN) + 1
    again = (half.repartition(parts, "sequence_id").sortWithinPartitions("sequence_id", "offset")
             .mapInArrow(lambda b: _rows(_place(_sequences(b), capacity), least, -1), f"{SCHEMA}, open boolean"))
    return packed.where("not open").union(again).drop("open")
