"""Perplexity of texts under an interpolated modified Kneser-Ney trigram model.

Words, word pairs and triples are counted in Spark: each task sums its own counts
and sends them, packed, to the shard of the key space they belong to. Each shard
writes one sorted array of 64-bit keys with values beside it. Scoring tasks map
these arrays into memory and look up whole chunks of text at once.

A word's number is its place among all words, a pair's its place among all pairs.
Triples are kept as the sorted numbers of the words that follow each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from artvet.llm.shared_arrays import Counts, SortedKeys, from_planes, is_written, map_array, planes, shard_cuts, write_array, write_counts
from artvet.staging import new_folder
from artvet.llm.words import mix, split_words, text_chunks

END = np.uint64(0x5851F42D4C957F2D)
"""The key of the mark that ends every text; two of them also stand before the first word."""

HELD_KEYS = 3_000_000
"""Distinct keys that a counting task holds before it sends them on."""

_COUNTS = "shard int, keys binary, counts binary"


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word keys with an end mark after each text, and where each text's tokens begin."""
    words = split_words(data, offsets)
    return np.insert(words.hashes, words.rows[1:], END), words.rows + np.arange(len(words.rows))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _sent(keys: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed (shard, keys, counts) rows of keys that ascend within each shard; shards begin at ``cuts``."""
    rows = [(i, planes(np.diff(keys[a:b], prepend=np.uint64(0))), planes(counts[a:b].astype(np.int64)))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                         names=["shard", "keys", "counts"])


def _count(batches: Iterator[pa.RecordBatch], cuts_of: Callable[[np.ndarray], np.ndarray],
           keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Packed rows of the counted keys that ``keys_of`` gives for each chunk of texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            held.append(np.unique(keys_of(data, offsets), return_counts=True))
            if sum(len(k) for k, _ in held) > HELD_KEYS:
                held[:] = [_summed(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) > HELD_KEYS // 2:
                    yield from _sent(*held[0], cuts_of(held[0][0]))
                    held.clear()
    if held:
        keys, counts = _summed(*map(np.concatenate, zip(*held)))
        yield from _sent(keys, counts, cuts_of(keys))


def _unmixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed rows of spread keys, packed again as what ``mix`` spread, which lies closer together."""
    for batch in batches:
        for shard, keys, counts in zip(*batch.to_pydict().values()):
            keys = _unmix(np.cumsum(from_planes(keys, np.uint64), dtype=np.uint64))
            order = np.argsort(keys)
            cuts = np.zeros(shard + 2, np.int64)
            cuts[-1] = len(keys)
            yield from _sent(keys[order], from_planes(counts, np.int64)[order], cuts)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The summed (shard, keys, counts) of a partition that holds one shard."""
    shard, held = -1, []
    for batch in batches:
        for i, keys, counts in zip(*batch.to_pydict().values()):
            shard = i
            held.append((np.cumsum(from_planes(keys, np.uint64), dtype=np.uint64), from_planes(counts, np.int64)))
            if len(held) >= 16:
                held = [_summed(*map(np.concatenate, zip(*held)))]
    if held:
        yield shard, *_summed(*map(np.concatenate, zip(*held)))


def _discounts(n: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from the numbers ``n`` of keys counted 1, 2, 3 and 4 times."""
    one, two, three, four = np.maximum(n.astype(float), 0)
    y = one / (one + 2 * two) if one else 0.5
    raw = [0.0, *(k - (k + 1) * y * b / a if a and b else k * y for k, a, b in ((1, one, two), (2, two, three), (3, three, four)))]
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass(frozen=True)
class TrigramModel:
    """A trained model: its folder, sizes, and the discounts that all texts share.

    ``pair_offsets`` holds the number of the first pair of each shard, and the number of all.
    """

    folder: str
    tokens: int
    words: int
    pair_offsets: tuple[int, ...]
    endings: int  # distinct pairs of a word and the one before it
    triple_discounts: tuple[float, ...]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    spare: float  # the share of continuation counts that goes to all words alike


def _triple_bounds(pair_offsets: tuple[int, ...], words: int) -> np.ndarray:
    """The first triple key of each shard, and the end of the last."""
    return np.array(pair_offsets, np.uint64) * np.uint64(words)


class _Tables:
    """The sorted arrays of a model or of the part of it that is written so far."""

    def __init__(self, folder: str, shards: int) -> None:
        self.folder, self.shards = folder, shards
        self.words = SortedKeys(folder, "words", shards)

    @cached_property
    def pairs(self) -> SortedKeys:
        return SortedKeys(self.folder, "pairs", self.shards)

    def ids(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct numbers of ``keys`` (-1: unknown), and which of them each key has."""
        distinct, which = np.unique(keys, return_inverse=True)
        return self.words.find(distinct), which


class _Followers:
    """The words that follow each pair of one shard, and how often."""

    def __init__(self, folder: str, shard: int) -> None:
        self.begins, self.words = (map_array(folder, f"{name}-{shard}", np.uint32) for name in ("begins", "followers"))
        self.counts = Counts(folder, f"triples-{shard}")

    @staticmethod
    def write(folder: str, shard: int, pairs: np.ndarray, words: np.ndarray, counts: np.ndarray, size: int) -> None:
        """Writes triples sorted by pair (of ``size`` pairs in the shard) and word."""
        write_counts(folder, f"triples-{shard}", counts)
        write_array(folder, f"followers-{shard}", words.astype(np.uint32))
        write_array(folder, f"begins-{shard}", np.searchsorted(pairs, np.arange(size + 1)).astype(np.uint32))

    def times(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each of ``words`` follows the pair beside it: a binary search among that pair's words."""
        low, end = self.begins[pairs].astype(np.int64), self.begins[pairs + 1].astype(np.int64)
        high, words = end.copy(), words.astype(np.uint32)
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            less = self.words[middle] < words[going]
            low[going[less]], high[going[~less]] = middle[less] + 1, middle[~less]
            going = going[low[going] < high[going]]
        met = np.flatnonzero(low < end)
        met = met[self.words[low[met]] == words[met]]
        out = np.zeros(len(pairs), np.int64)
        out[met] = self.counts[low[met]]
        return out


class _Continued:
    """Per pair of one shard: how often a word follows it, and the share that its triples leave to shorter contexts.

    Only pairs that are followed more than once are stored.
    """

    def __init__(self, folder: str, shard: int, once: float) -> None:
        self.places = map_array(folder, f"continued-{shard}", np.uint32)
        self.values = map_array(folder, f"continued_values-{shard}", np.float32).reshape(-1, 2)
        self.once = np.array([1.0, once])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        if not len(self.places):
            return np.broadcast_to(self.once, (len(places), 2))
        places = places.astype(np.uint32)
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where((self.places[at] == places)[:, None], self.values[at], self.once)


class _ScoringTables(_Tables):
    def __init__(self, model: TrigramModel) -> None:
        super().__init__(model.folder, len(model.pair_offsets) - 1)
        each = range(self.shards)
        self.word_counts = [Counts(self.folder, f"word_counts-{i}") for i in each]
        self.contexts = [Counts(self.folder, f"contexts-{i}", 5) for i in each]
        self.lefts = [Counts(self.folder, f"lefts-{i}") for i in each]
        self.continued = [_Continued(self.folder, i, model.triple_discounts[1]) for i in each]
        self.followers = [_Followers(self.folder, i) for i in each]


def _take(parts: list, offsets: np.ndarray, at: np.ndarray, *width: int) -> np.ndarray:
    """Values (``width`` of each) at places ``at`` of an array in parts; places ascend apart from -1, which has zeros."""
    out = np.zeros((len(at), *width))
    met = np.flatnonzero(at >= 0)
    cuts = np.searchsorted(at[met], offsets)
    for i, part in enumerate(parts):
        if cuts[i + 1] > cuts[i]:
            own = met[cuts[i]:cuts[i + 1]]
            out[own] = part[at[own] - offsets[i]]
    return out


@lru_cache(maxsize=2)
def _tables(folder: str, shards: int) -> _Tables:
    return _Tables(folder, shards)


@lru_cache(maxsize=1)
def _scoring_tables(model: TrigramModel) -> _ScoringTables:
    return _ScoringTables(model)


def _stream(keys: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, two end marks before each, and where each token lies there.

    One of the two marks is the end of the text before.
    """
    return (np.insert(keys, np.append(0, begins[:-1]), END),
            np.arange(len(keys)) + 2 + np.repeat(np.arange(len(begins) - 1), np.diff(begins)))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A spread 64-bit key of each pair of word numbers."""
    return mix(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64))


def _unmix(x: np.ndarray) -> np.ndarray:
    """Undoes ``mix``."""
    def unshift(v: np.ndarray, by: int) -> np.ndarray:
        out = v
        for _ in range(64 // by):
            out = v ^ (out >> np.uint64(by))
        return out

    x = unshift(x, 33) * np.uint64(pow(0x81DADEF4BC2DD44D, -1, 1 << 64))
    x = unshift(x, 27) * np.uint64(pow(0x7FB5D329728EA185, -1, 1 << 64))
    return unshift(x, 31)


def train(docs: DataFrame, *, text_col: str = "text") -> TrigramModel:
    """Counts all words, pairs and triples of ``docs`` and writes the model to the shared folder.

    Words are runs of anything but ASCII white space, A-Z as a-z; each text ends
    with an end mark. Null texts are empty. The number of shards is the session's
    number of shuffle partitions. The shared folder must be a path or a store
    that every executor can open. Raises OverflowError for more than 2^32
    different words, or if pairs times words pass 2^64.
    """
    spark = docs.sparkSession
    shards, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), new_folder(spark, "ngrams")
    texts = docs.select(F.col(text_col).alias("text"))

    def by_shard(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(shards, F.col("shard"))

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _merged(batches):
            write_array(folder, f"words-{shard}", keys)
            write_counts(folder, f"word_counts-{shard}", counts)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n": [len(keys)], "total": [int(counts.sum())]})

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, _ in _merged(batches):
            write_array(folder, f"pairs-{shard}", np.sort(mix(keys)))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n": [len(keys)]})

    def offsets_of(counted: list[Row], *names: str) -> tuple[int, ...]:
        """The number of keys before each shard; shards without keys get empty arrays."""
        sizes = {r.shard: r.n for r in counted}
        for i in set(range(shards)) - sizes.keys():
            for name in names:
                write_array(folder, f"{name}-{i}", np.zeros(0))
        return (0, *accumulate(sizes.get(i, 0) for i in range(shards)))

    spread = lambda keys: shard_cuts(keys, shards)
    counted = by_shard(texts.mapInArrow(lambda b: _count(b, spread, lambda d, o: _tokens(d, o)[0]), _COUNTS)).mapInArrow(
        write_words, "shard int, n long, total long").collect()
    tokens, word_offsets = sum(r.total for r in counted), offsets_of(counted, "words", "word_counts", "word_counts-large")
    words = word_offsets[-1]
    if words > 1 << 32:
        raise OverflowError(f"{words} different words; the model numbers at most 2^32")

    def pair_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found, which = _tables(folder, shards).ids(_stream(*_tokens(data, offsets))[0])
        return _pair_keys(found[which[:-1]], found[which[1:]])

    pair_offsets = offsets_of(by_shard(texts.mapInArrow(lambda b: _unmixed(_count(b, spread, pair_keys)), _COUNTS))
                              .mapInArrow(write_pairs, "shard int, n long").collect(), "pairs")
    if pair_offsets[-1] * words >= 1 << 64:
        raise OverflowError(f"{pair_offsets[-1]} pairs of {words} words; their product must stay below 2^64")
    bounds = _triple_bounds(pair_offsets, words)

    def triple_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        tables = _tables(folder, shards)
        stream, at = _stream(*_tokens(data, offsets))
        found, which = tables.ids(stream)
        ids = found[which]
        before, of = np.unique(_pair_keys(ids[at - 2], ids[at - 1]), return_inverse=True)
        return tables.pairs.find(before)[of].astype(np.uint64) * np.uint64(words) + ids[at].astype(np.uint64)

    def write_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes each shard's triples; sends how many different words stand before each pair that ends one."""
        tables = _tables(folder, shards)
        for shard, keys, counts in _merged(batches):
            first = keys // np.uint64(words)
            last = keys - first * np.uint64(words)
            first = (first - np.uint64(pair_offsets[shard])).astype(np.int64)
            _Followers.write(folder, shard, first, last, counts, pair_offsets[shard + 1] - pair_offsets[shard])
            middle = _unmix(tables.pairs.parts[shard][first]) & np.uint64(0xFFFFFFFF)
            ends, many = np.unique(_pair_keys(middle, last), return_counts=True)
            ends = tables.pairs.find(ends).astype(np.uint64)
            yield from _sent(ends, many, np.searchsorted(ends, np.array(pair_offsets, np.uint64)))

    def write_lefts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes how many words stand before each pair; sends each word's facts about its pairs."""
        for shard, pairs, many in _merged(batches):
            own = (pairs - np.uint64(pair_offsets[shard])).astype(np.int64)
            lefts = np.zeros(pair_offsets[shard + 1] - pair_offsets[shard], np.int64)
            lefts[own] = many
            write_counts(folder, f"lefts-{shard}", lefts)
            both = _unmix(_tables(folder, shards).pairs.parts[shard][own])
            first, second = (both >> np.uint64(32)) * np.uint64(5), (both & np.uint64(0xFFFFFFFF)) * np.uint64(5)
            level = np.minimum(many, 3).astype(np.uint64) - np.uint64(1)
            one = np.ones(len(many), np.int64)
            facts, sums = _summed(np.concatenate([first + level, second + np.uint64(3), first + np.uint64(4)]), np.concatenate([one, one, many]))
            yield from _sent(facts, sums, np.searchsorted(facts, np.array(word_offsets, np.uint64) * np.uint64(5)))

    def write_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word: pairs it begins that 1, 2 or more words precede, pairs it ends, and the sum over those it begins."""
        for shard, facts, sums in _merged(batches):
            table = np.zeros((word_offsets[shard + 1] - word_offsets[shard], 5), np.int64)
            table.ravel()[(facts - np.uint64(5 * word_offsets[shard])).astype(np.int64)] = sums
            write_counts(folder, f"contexts-{shard}", table.ravel())
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n": [len(table)], "ends": [_times(table[:, 3])],
                                              "endings": [int(table[:, 3].sum())]})

    triples = by_shard(texts.mapInArrow(lambda b: _count(b, lambda keys: np.searchsorted(keys, bounds), triple_keys), _COUNTS))
    lefts = by_shard(triples.mapInArrow(write_triples, _COUNTS))
    counted = by_shard(lefts.mapInArrow(write_lefts, _COUNTS)).mapInArrow(
        write_contexts, "shard int, n long, ends array<long>, endings long").collect()
    offsets_of(counted, "contexts", "contexts-large")
    each_shard = spark.range(0, shards, 1, shards)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for shard in (i for batch in batches for i in batch.column(0).to_pylist()):
            size = pair_offsets[shard + 1] - pair_offsets[shard]
            if not is_written(folder, f"begins-{shard}"):
                _Followers.write(folder, shard, none, none, none, size)
            if not is_written(folder, f"lefts-{shard}"):
                write_counts(folder, f"lefts-{shard}", np.zeros(size, np.int64))
            yield pa.RecordBatch.from_pydict({"triples": [_times(Counts(folder, f"triples-{shard}").small)],
                                              "pairs": [_times(Counts(folder, f"lefts-{shard}").small)]})

    times = each_shard.mapInArrow(tally, "triples array<long>, pairs array<long>").collect()
    triple_discounts, pair_discounts = (_discounts(np.sum([r[k] for r in times], axis=0)) for k in ("triples", "pairs"))

    def write_continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (i for batch in batches for i in batch.column(0).to_pylist()):
            followers = _Followers(folder, shard)
            counts, size = followers.counts.all(), len(followers.begins) - 1
            pair = np.repeat(np.arange(size), np.diff(followers.begins))
            total = np.bincount(pair, counts, size)
            left = np.bincount(pair, triple_discounts[np.minimum(counts, 3)], size)
            often = np.flatnonzero(total > 1)
            write_array(folder, f"continued-{shard}", often.astype(np.uint32))
            write_array(folder, f"continued_values-{shard}", np.stack([total[often], left[often] / total[often]], 1).astype(np.float32))
            yield pa.RecordBatch.from_pydict({"n": [len(often)]})

    each_shard.mapInArrow(write_continued, "n long").collect()
    ends, endings = np.sum([r.ends for r in counted] or [[0] * 4], axis=0), sum(r.endings for r in counted)
    word_discounts = _discounts(ends)
    given = word_discounts[1] * ends[0] + word_discounts[2] * ends[1] + word_discounts[3] * (words - ends[0] - ends[1])
    return TrigramModel(folder, tokens, words, pair_offsets, endings, tuple(triple_discounts), tuple(pair_discounts),
                        tuple(word_discounts), given / endings if endings else 1.0)


def _times(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, 3 and 4."""
    return [int(np.count_nonzero(counts == c)) for c in (1, 2, 3, 4)]


def token_scores(model: TrigramModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's training count and log10 probability, and where each text's tokens begin."""
    tables = _scoring_tables(model)
    keys, begins = _tokens(data, offsets)
    stream, at = _stream(keys, begins)
    found, which = tables.ids(stream)
    ids, word, previous = found[which], which[at], which[at - 1]
    counts = _take(tables.word_counts, tables.words.offsets, found).astype(np.int64)
    contexts = _take(tables.contexts, tables.words.offsets, found, 5)
    discounts = [np.array(d) for d in (model.word_discounts, model.pair_discounts, model.triple_discounts)]

    # Single words, by how many different words they follow.
    ending = contexts[:, 3]
    chance = ((ending - discounts[0][np.minimum(ending, 3).astype(np.int64)]) / max(model.endings, 1)
              + model.spare / (model.words + 1))[word]

    # Pairs, by how many different words stand before them. The last entry stands for unknown pairs.
    both = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    distinct, of = np.unique(_pair_keys(ids[both], ids[both + 1]), return_inverse=True)
    pairs = np.append(tables.pairs.find(distinct), -1)
    pair_at = np.full(len(ids), len(distinct))
    pair_at[both + 1] = of
    lefts = _take(tables.lefts, tables.pairs.offsets, pairs).astype(np.int64)[pair_at[at]]
    total = contexts[:, 4]
    spare = np.where(total > 0, contexts[:, :3] @ discounts[1][1:] / np.maximum(total, 1), 1.0)
    chance = (lefts - discounts[1][np.minimum(lefts, 3)]) / np.maximum(total, 1)[previous] + spare[previous] * chance

    # Triples, by how often they occur.
    context = pair_at[at - 1]
    total, spare = _take(tables.continued, tables.pairs.offsets, pairs, 2)[context].T
    whole = np.flatnonzero((pairs[context] >= 0) & (ids[at] >= 0))
    whole = whole[np.argsort(context[whole], kind="stable")]  # known pairs ascend with their place among the distinct ones
    times, first = np.zeros(len(at), np.int64), pairs[context[whole]]
    cuts = np.searchsorted(first, tables.pairs.offsets)
    for followers, offset, a, b in zip(tables.followers, tables.pairs.offsets, cuts[:-1], cuts[1:]):
        if b > a:
            times[whole[a:b]] = followers.times(first[a:b] - offset, ids[at[whole[a:b]]])
    chance = (times - discounts[2][np.minimum(times, 3)]) / np.maximum(total, 1) + np.where(total > 0, spare, 1.0) * chance
    return counts[word], np.log10(chance), begins


def score(docs: DataFrame, model: TrigramModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    ``base_score`` is the log10 probability of the text under single words with
    half a count added; ``score`` that under the model. An empty or null text has
    one token, its end. Repeated rows are scored each.
    """
    total = model.tokens + 0.5 * (model.words + 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                counts, logs, begins = token_scores(model, data, offsets)
                starts, sizes = begins[:-1], np.diff(begins)
                scores = np.add.reduceat(logs, starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                    pa.array(np.full(len(sizes), model.tokens)), pa.array(np.add.reduceat(np.log10((counts + 0.5) / total), starts)),
                    pa.array(scores), pa.array(10 ** np.minimum(-scores / sizes, 300))],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
