"""Words and shingles of many texts at once, as NumPy arrays of 64-bit hashes.

Texts reach a task as Arrow batches. Their bytes lie in one buffer, so a few
array passes find and hash every word of a chunk of texts, without one Python
step per word. A word is a run of bytes other than ASCII white space (space,
tab, line feed, vertical tab, form feed, carriage return); ASCII capitals count
as small letters.

A word's hash is a polynomial in random 64-bit values of its bytes, taken from
prefix sums modulo 2^64 and then mixed; two different words share a hash with a
probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are handled in chunks of about this size, which bounds a task's memory."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # 5 modulo 8, so its powers keep full period
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES[_LOWER]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers, _inverses


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, row offsets) for runs of rows of a string column.

    Null texts count as empty. A chunk holds about ``limit`` bytes, or one
    longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # texts + 1 offsets into the arrays above

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A hash of each span of bytes; with ``fold``, A-Z count as a-z."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True, gaps: np.ndarray = _SPACE,
                kinds: np.ndarray | None = None) -> Words:
    """The words of the texts that lie in ``data`` at ``offsets``; with ``fold``, A-Z count as a-z.

    ``gaps`` says of each byte value whether it parts words. With ``kinds``, a word
    also ends between two bytes of different kinds, unless one of them is of kind 0.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if kinds is not None:
        kind = kinds[data]
        turn = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & inside[1:] & inside[:-1]
        first[1:] |= turn
        last[:-1] |= turn
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(data, starts, ends, fold), starts, ends, np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive word hashes (texts' borders are not heeded)."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for j in range(k):
            factor = factor * _ODD
            total += words[j:j + n] * factor
    return mix(total)


def shingle_sets(words: Words, k: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``k`` words.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    runs = run_hashes(words.hashes, k)
    out = []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if b - a >= k:
            own = np.sort(runs[a:b - k + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            out.append(mix(run_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
