"""Benchmark passages in documents, small edits included.

Edit distance is hard to index, Hamming distance is easy. A random walk (the CGK
embedding) turns a word sequence into a longer one: each step writes the current
word and, by a random bit of that word and step, moves on or stays. Sequences a
few edits apart soon walk in step again, so they agree in most places. Sampled
places of the embedding are bucket keys: windows of a document that share a key
with a benchmark item in any of several repetitions are compared with it by exact
edit distance.

Benchmarks are small beside the corpus and go to every task; documents are read
once and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.llm.words import mix, run_hashes, split_words, text_chunks

EDIT_SHARE = 0.15
"""A passage matches if its word edits are at most this share of the item's words."""

REPETITIONS, PLACES = 24, 2
"""Walks per window, and places sampled from each; they find over 99 % of passages at the edit limit."""

_NOTHING = np.uint64(0)


@lru_cache(maxsize=256)
def _walks(length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step: which repetitions sample it, and the random value that turns words into moves."""
    rng = np.random.default_rng(length)
    steps = np.zeros((2 * length, REPETITIONS), bool)
    for r in range(REPETITIONS):
        steps[rng.choice(2 * length, min(PLACES, 2 * length), replace=False), r] = True
    return steps, rng.integers(1, 2**63, steps.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cgk_keys(windows: np.ndarray) -> np.ndarray:
    """A bucket key per repetition (row) and window of word hashes (column), from one random walk each."""
    count, length = windows.shape
    steps, turns = _walks(length)
    flat = np.append(windows, np.full((count, 1), _NOTHING), axis=1).ravel()
    origin = np.arange(count) * (length + 1)
    at = np.broadcast_to(origin, (REPETITIONS, count)).copy()
    keys = np.zeros((REPETITIONS, count), np.uint64)
    for sampled, turn in zip(steps[:np.flatnonzero(steps.any(1))[-1] + 1], turns):
        word = flat[at]
        if sampled.any():
            keys[sampled] = mix(keys[sampled] * np.uint64(3) + word[sampled] + np.uint64(1))
        at += (word * turn[:, None] >> np.uint64(63)).astype(np.int64)
        np.minimum(at, origin + length, out=at)
    return keys


def edit_distances(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Word edits between each item (row of ``items``, ``sizes`` words) and the best beginning of its text."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.broadcast_to(columns, (len(items), len(columns))).copy()
    best = np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        replaced = row[:, :-1] + (texts != items[:, i:i + 1])
        row += 1
        np.minimum(row[:, 1:], replaced, out=row[:, 1:])
        row = np.minimum.accumulate(row - columns, axis=1) + columns
        done = sizes == i + 1
        best[done] = row[done].min(1)
    return best


@dataclass(frozen=True)
class _SizeClass:
    """Items of similar word counts: the shortest and longest, and the most edits allowed."""

    least: int
    most: int
    edits: int
    items: np.ndarray  # item numbers
    words: np.ndarray  # their word hashes, padded
    sizes: np.ndarray
    keys: np.ndarray  # sorted bucket keys of each repetition
    rows: np.ndarray  # and the rows of ``words`` they belong to


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark items by size, and a table of the word pairs that occur in them."""

    ids: pa.Array
    classes: tuple[_SizeClass, ...]
    pairs: np.ndarray
    edit_share: float


def build_index(benchmark: DataFrame, *, id_col: str = "item_id", text_col: str = "text", edit_share: float = EDIT_SHARE,
                min_words: int = 5) -> PassageIndex:
    """Indexes the benchmark's texts. Items of fewer than ``min_words`` words, null ones included, are left out.

    The benchmark must fit the driver and each task: about 1 KB per item of 50 words.
    """
    table = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).toArrow().combine_chunks()
    hashes: list[np.ndarray] = []
    for _, data, offsets in text_chunks(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())):
        words = split_words(data, offsets)
        hashes += [words.hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:])]
    groups: dict[int, list[int]] = defaultdict(list)
    for i, own in enumerate(hashes):
        if len(own) >= min_words:
            groups[int(np.log(len(own)) / np.log(1.15))].append(i)
    classes = []
    for members in groups.values():
        sizes = np.array([len(hashes[i]) for i in members])
        words = np.zeros((len(members), sizes.max()), np.uint64)
        for row, i in enumerate(members):
            words[row, :len(hashes[i])] = hashes[i]
        found = cgk_keys(words[:, :sizes.min()])
        order = np.argsort(found, axis=1, kind="stable")
        classes.append(_SizeClass(int(sizes.min()), int(sizes.max()), int(edit_share * sizes.max()), np.array(members), words, sizes,
                                  np.take_along_axis(found, order, 1), order))
    pairs = np.concatenate([run_hashes(h, 2) for h in hashes if len(h) >= min_words] or [np.zeros(0, np.uint64)])
    bits = int(min(max(np.ceil(np.log2(64 * max(len(pairs), 1))), 16), 27))
    table_of_pairs = np.zeros(1 << bits, bool)
    table_of_pairs[pairs >> np.uint64(64 - bits)] = True
    return PassageIndex(table["id"].combine_chunks() if table.num_rows else pa.array([], pa.int64()), tuple(classes), table_of_pairs, edit_share)


def _windows(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(size class, text numbers, first words, word hashes) of the windows that could hold an item.

    An edit changes at most two of a passage's word pairs. Windows with fewer
    pairs from the benchmark than that leaves are no match for any item.
    """
    words = split_words(data, offsets)
    n = len(words.hashes)
    if n < 2:
        return
    bits = np.uint64(64 - int(np.log2(len(index.pairs))))
    known = np.zeros(n + 1, np.int32)
    np.cumsum(index.pairs[run_hashes(words.hashes, 2) >> bits], out=known[1:n])
    known[n] = known[n - 1]
    for number, group in enumerate(index.classes):
        size = group.least - group.edits
        if size > n:
            continue
        pairs = known[size - 1:n] - known[:n - size + 1]
        starts = np.flatnonzero(pairs >= size - 1 - 2 * group.edits)
        if not len(starts):
            continue
        text = np.searchsorted(words.rows, starts, "right") - 1
        inside = starts + size <= words.rows[text + 1]
        starts, text = starts[inside], text[inside]
        place = starts[:, None] + np.arange(group.most + group.edits)
        found = np.where(place < words.rows[text + 1][:, None], words.hashes[np.minimum(place, n - 1)], _NOTHING)
        yield number, text, starts - words.rows[text], found


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges from ``begin`` to ``end``, each after the number of its range."""
    size = end - begin
    return np.repeat(np.arange(len(size)), size), np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _matches(index: PassageIndex, group: _SizeClass, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, items and edits of the matches among candidates that share a bucket. Equal windows are compared once."""
    weights = np.random.default_rng(3).integers(1, 2**63, windows.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _, first, same = np.unique((windows * weights).sum(1, dtype=np.uint64), return_index=True, return_inverse=True)
    windows = windows[first]
    pairs = [np.zeros((0, 2), np.int64)]
    for sorted_keys, rows, keys in zip(group.keys, group.rows, cgk_keys(windows[:, :group.least])):
        begin, end = np.searchsorted(sorted_keys, keys), np.searchsorted(sorted_keys, keys, "right")
        window, place = _ranges(begin, end)
        pairs.append(np.column_stack([window, rows[place]]))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    window, item = pairs[:, 0], pairs[:, 1]
    edits = np.concatenate([np.zeros(0, np.int64), *(edit_distances(group.words[item[a:a + 4096]], group.sizes[item[a:a + 4096]], windows[window[a:a + 4096]])
                                                     for a in range(0, len(pairs), 4096))])
    good = edits <= (index.edit_share * group.sizes[item]).astype(np.int64)
    window, item, edits = window[good], group.items[item[good]], edits[good]
    order = np.argsort(same, kind="stable")  # back to every window that looks like a matching one
    match, place = _ranges(*np.searchsorted(same[order], [window, window + 1]))
    return order[place], item[match], edits[match]


def find_passages(docs: DataFrame, index: PassageIndex, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, first_word, edits) for each benchmark item that a document holds.

    An item found at several places of a document is given once, where it has the
    fewest edits, first place first. Words are runs of anything but ASCII white
    space, A-Z as a-z. Null and empty texts hold nothing; repeated rows give
    repeated results.
    """
    item_type = pa.types.is_integer(index.ids.type) and "long" or "string"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = defaultdict(list)
            for first, data, offsets in text_chunks(batch.column(1)):
                for number, text, start, windows in _windows(index, data, offsets):
                    held[number].append((text + first, start, windows))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for number, parts in held.items():
                text, start, windows = map(np.concatenate, zip(*parts))
                window, item, edits = _matches(index, index.classes[number], windows)
                for t, i, e, s in zip(text[window].tolist(), item.tolist(), edits.tolist(), start[window].tolist()):
                    best[t, i] = min(best.get((t, i), (e, s)), (e, s))
            if best:
                found = sorted((t, i, e, s) for (t, i), (e, s) in best.items())
                t, i, e, s = (pa.array(c, pa.int64()) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(t), index.ids.take(i).cast(pa.int64() if item_type == "long" else pa.string()), s, e],
                                                 names=["doc_id", "item_id", "first_word", "edits"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id long, item_id {item_type}, first_word long, edits long")


def is_clean(docs: DataFrame, index: PassageIndex, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; null texts are clean."""
    at = docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, clean = defaultdict(list), np.ones(batch.num_rows, bool)
            for first, data, offsets in text_chunks(batch.column(at)):
                for number, text, _, windows in _windows(index, data, offsets):
                    held[number].append((text + first, windows))
            for number, parts in held.items():
                text, windows = map(np.concatenate, zip(*parts))
                clean[text[_matches(index, index.classes[number], windows)[0]]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(rows, docs.schema)
