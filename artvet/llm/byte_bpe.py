"""Byte-level BPE encoding and decoding by longest matches and backtracking.

The vocabulary's tokens, as Latin-1 strings, form an Aho-Corasick automaton. A
piece of text is covered by longest matches from the left. Two tokens may stand
side by side only if BPE's own merges would leave that border alone; this is
memoised per pair. Where no token fits, the last one gives way to a shorter one,
and a position that failed is never tried again, so a piece takes linear time and
gets exactly the tokens that merging by rank gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.llm.words import span_hashes, text_chunks

MEMO_ENTRIES = 250_000
"""Pieces, and pairs of tokens, that a worker remembers; beyond it starts afresh, which only costs time."""

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """An encoder for one vocabulary of byte tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.matches = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                parts = self._merge_below(token, rank)
                if len(parts) != 2:
                    continue  # merging never makes this token, so only a whole piece can be it
                self.halves[rank] = parts[0], parts[1]
                self.merged[parts[0], parts[1]] = rank
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.memo: dict[int, tuple[int, ...]] = {}

    def forget(self) -> None:
        """Drops what was remembered of pieces and pairs."""
        self.memo.clear()
        self.fits.clear()

    def _merge_below(self, token: bytes, limit: int) -> list[int]:
        """The tokens that merging by ranks below ``limit`` leaves of ``token``."""
        parts = [self.ranks[token[i:i + 1]] for i in range(len(token))]
        while len(parts) > 1:
            best, at = min((self.merged.get(pair, limit), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if best >= limit:
                break
            parts[at:at + 2] = [best]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging would keep the border between two tokens.

        Both are taken apart at the border, latest merge first. If a pair met
        there merges earlier than the merge just undone, the border would vanish.
        """
        a, b, limit = left, right, len(self.tokens) + 1
        while True:
            joined = self.merged.get((a, b))
            if joined is not None and joined < limit:
                return False
            undo_left = a in self.halves and (a > b or b not in self.halves)
            if undo_left:
                limit, a = a, self.halves[a][1]
            elif b in self.halves:
                limit, b = b + 1, self.halves[b][0]
            else:
                return True

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1)
                     if text[:n] in self.ranks and (n == 1 or self.ranks[text[:n]] in self.halves)), None)

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        longest = [0] * len(piece)
        for end, (rank, size) in self.matches.iter(piece.decode("latin-1")):
            longest[end - size + 1] = rank
        out, at, size = [], 0, len(piece)
        fits, sizes, failed, last = self.fits, self.sizes, None, None
        token: int | None = longest[0]
        while at < size:
            while token is not None:
                if last is None:
                    fit = True
                elif (fit := fits.get((last, token))) is None:
                    fit = fits[last, token] = self._fit(last, token)
                if fit and (failed is None or at + sizes[token] not in failed):
                    break
                if token not in self.shorter:
                    self.shorter[token] = self._next_shorter(token)
                token = self.shorter[token]
            if token is None:
                failed = (failed or set()) | {at}
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else None
            else:
                out.append(token)
                at += sizes[token]
                last, token = token, longest[at] if at < size else None
        return tuple(out)

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts in ``data`` at ``offsets``, and where each text's ids begin."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if max(len(self.memo), len(self.fits)) > MEMO_ENTRIES:
            self.forget()
        raw, memo, known = data.tobytes(), self.memo, []
        for key, start, end in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
            tokens = memo.get(key)
            if tokens is None:
                tokens = memo[key] = self.encode_piece(raw[start:end])
            known.append(tokens)
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter((t for tokens in known for t in tokens), np.uint32, int(sizes.sum()))
        begins, own = (np.cumsum(sizes) - sizes)[which], sizes[which]
        upto = np.cumsum(own)
        ids = flat[np.repeat(begins - upto + own, own) + np.arange(upto[-1])]
        return ids, np.append(0, upto)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or none of these."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            low, high = ord(every[run.start()]), ord(every[run.end() - 1])
            kinds[low:high + 1] = kind
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of the split pattern begin.

    Pieces are runs of letters, of numbers or of other signs, each with one
    space before it if there is one; the contractions 's 't 're 've 'm 'll 'd;
    and what is left of white space.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    kind = _character_kinds()[points]
    opens = np.zeros(n + 1, bool)  # a text begins here, or all texts have ended
    opens[np.searchsorted(lead, offsets)] = True
    before = np.empty(n, np.uint8)
    before[0], before[1:] = _OTHER, kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = points[:-1] == 0x20
    after_blank &= ~opens[:-1]
    space = kind == _SPACE
    last_space = space & ~opens[1:]
    last_space[:-1] &= ~space[1:]
    starts = np.where(space, (before != _SPACE) | last_space, (kind != before) & ~after_blank) | opens[:-1]
    marks = np.flatnonzero(starts & (points == ord("'")))
    text_end = np.append(np.flatnonzero(opens), n)
    limit = text_end[np.searchsorted(text_end, marks, "right")]
    padded = np.append(points, [0, 0, 0])
    one, two = np.where(marks + 1 < limit, padded[marks + 1], 0), np.where(marks + 2 < limit, padded[marks + 2], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    starts[marks[short | long] + 1] = False
    following = np.concatenate([marks[short] + 2, marks[long] + 3])
    starts[following[following < n]] = True
    return lead[np.flatnonzero(starts)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _encoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``token_ids`` in place of their first column, the texts."""
    encoder = _encoder(ranks_path)
    try:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(0)):
                ids, begins = encoder.encode_texts(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(lists)) for c in batch.columns[1:]), lists],
                                                 names=[*batch.schema.names[1:], "token_ids"])
    finally:
        # The worker lives on for tasks of other stages, which need the memory.
        encoder.forget()
        pa.default_memory_pool().release_unused()


def _decoded(batches: Iterator[pa.RecordBatch], ranks_path: str, at: int) -> Iterator[pa.RecordBatch]:
    """The batches with ``decoded``, the bytes of the token ids in column ``at``."""
    tokens = _token_bytes(ranks_path)
    for batch in batches:
        ids, out = batch.column(at), []
        for i in range(batch.num_rows):
            own = ids[i].values
            out.append(b"".join(map(tokens.__getitem__, own.to_numpy(zero_copy_only=False).tolist())) if own is not None else b"")
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "decoded"])


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def encode(docs: DataFrame, ranks_path: str, *, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``token_ids``, the text's tokens.

    ``ranks_path`` names a rank file that every executor can open. Special
    tokens' strings are ordinary text. Null and empty texts have no tokens.
    """
    source = docs.select(F.col(text_col).alias("_encoded"), *keep)
    return source.mapInArrow(lambda batches: _encoded(batches, ranks_path),
                             f"{_columns(source.drop('_encoded'))}, token_ids array<int>")


def decode(encoded: DataFrame, ranks_path: str, *, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its tokens stand for (none for null)."""
    at = encoded.columns.index(ids_col)
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks_path, at), f"{_columns(encoded)}, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_path: str, *, text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text; doc_id, n_tokens and the digests of the ids and of the decoded bytes.

    The ids are hashed as little-endian 32-bit numbers. All of it is one pass, so
    that a task needs one worker and passes no tokens between processes.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, ranks_path), ranks_path, 1):
            own = [x.values.to_numpy(zero_copy_only=False).astype("<u4") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x) for x in own], pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in own], pa.string()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(2)], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(text_col).alias("_encoded"), "doc_id").mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
