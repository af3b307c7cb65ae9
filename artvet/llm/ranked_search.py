"""The best documents for each of many queries, by term weights and lengths, without scoring them all.

One pass over the documents writes shards of an inverted index: for each query
term, the documents that hold it and how often. Adding up the shards gives the
corpus counts. Each shard is then searched on its own (MaxScore): terms are taken
by their greatest score, until those left cannot lift a document among the best.

What the terms left can add is bounded more tightly than by their single maxima:
for pairs of terms that queries hold together, a shard keeps the greatest score
that both reach in one document. Two rare terms seldom meet, so a pair is often
worth little more than one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from artvet.llm.words import split_words, text_chunks
from artvet.staging import staged

GAPS = np.ones(256, bool)
"""Bytes that part terms: all of ASCII but letters and digits."""
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SHARD_POSTINGS = 1 << 20
"""About how many postings a shard of the index holds at most; each takes 8 bytes."""

BLOCK = 4096
"""About how many queries are searched for in one pass over the documents."""


@dataclass
class Queries:
    """Queries as distinct terms: ``terms`` are sorted hashes, ``of`` the positions there of each query's terms."""

    ids: list[int]
    terms: np.ndarray
    of: list[np.ndarray]

    @classmethod
    def read(cls, rows: list) -> "Queries":
        texts: dict[int, list[str]] = {}
        for query_id, text in rows:
            texts.setdefault(query_id, []).append(text or "")
        hashes = []
        for _, data, offsets in text_chunks(pa.array([" ".join(t) for t in texts.values()], pa.large_string())):
            words = split_words(data, offsets, gaps=GAPS)
            hashes += [np.unique(words.hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
        terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        return cls(list(texts), terms, [np.searchsorted(terms, h) for h in hashes])


def _index(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shards of the index: documents with their lengths, and each term's documents and counts, one term after another."""
    docs, sizes, places, found, counts, held = [], [], [], [], [], 0

    def shard() -> pa.RecordBatch:
        term, place, count = (np.concatenate(c) for c in (found, places, counts))
        order = np.lexsort((place, term))
        lists = np.bincount(term, minlength=len(terms)).astype(np.int64)
        binary = [np.concatenate(docs), np.concatenate(sizes), place[order].astype(np.int32), count[order].astype(np.int32)]
        return pa.RecordBatch.from_arrays(
            [pa.array([int((binary[1] > 0).sum())], pa.int64()), pa.array([int(binary[1].sum())], pa.int64()),
             pa.array([lists], pa.list_(pa.int64())), *(pa.array([b.tobytes()], pa.binary()) for b in binary)],
            names=["filled", "terms", "lists", "docs", "sizes", "places", "counts"])

    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets, gaps=GAPS)
            at = np.searchsorted(terms, words.hashes)
            hit = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words.hashes) if len(terms) else np.zeros(0, np.int64)
            row = np.searchsorted(words.rows, hit, "right") - 1
            both, count = np.unique(row * max(len(terms), 1) + at[hit], return_counts=True)
            before = sum(map(len, docs))
            docs.append(batch.column(0).slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False).astype(np.int64))
            sizes.append(words.counts.astype(np.int64))
            places.append(both // max(len(terms), 1) + before)
            found.append(both % max(len(terms), 1))
            counts.append(count)
            held += len(both) + len(docs[-1])
            if held >= SHARD_POSTINGS:
                yield shard()
                docs, sizes, places, found, counts, held = [], [], [], [], [], 0
    if docs:
        yield shard()


class Shard:
    """One shard's scores: per term its documents (ascending) and what the term adds to each."""

    def __init__(self, row: dict, weights: np.ndarray, filled: int, length: int) -> None:
        self.docs, sizes = (np.frombuffer(row[c], np.int64) for c in ("docs", "sizes"))
        self.places, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("places", "counts"))
        lists = np.array(row["lists"], np.int64)
        self.ends = np.concatenate([[0], np.cumsum(lists)])
        norm = 10 + 90 * sizes * filled // max(length, 1)
        self.scores = np.repeat(weights, lists) * (1_000_000_000 * counts // (1000 * counts + 8 * norm[self.places]))
        self.most = np.zeros(len(lists), np.int64)
        some = np.flatnonzero(lists)
        if len(some):
            self.most[some] = np.maximum.reduceat(self.scores, self.ends[some])
        self.total = np.zeros(len(self.docs), np.int64)
        self._pairs: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[term], self.ends[term + 1])
        return self.places[own], self.scores[own]

    def added(self, term: int, places: np.ndarray) -> np.ndarray:
        """What ``term`` adds to each of the documents at ``places``."""
        held, scores = self.postings(term)
        if not len(held):
            return np.zeros(len(places), np.int64)
        at = np.minimum(np.searchsorted(held, places), len(held) - 1)
        return np.where(held[at] == places, scores[at], 0)

    def pair_bound(self, a: int, b: int) -> int:
        """The most that both terms add to one document of the shard; the intersection is read once for all queries."""
        key = (a, b) if self.ends[a + 1] - self.ends[a] <= self.ends[b + 1] - self.ends[b] else (b, a)
        if key not in self._pairs:
            places, scores = self.postings(key[0])
            joint = scores + self.added(key[1], places)
            self._pairs[key] = max(int(joint.max(initial=0)), int(self.most[key[1]]))
        return self._pairs[key]

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """The most that the terms from each position on can add to one document, single or in adjacent pairs."""
        left = np.zeros(len(terms) + 2, np.int64)
        for i in range(len(terms) - 1, -1, -1):
            left[i] = self.most[terms[i]] + left[i + 1]
            if i + 1 < len(terms):
                left[i] = min(left[i], self.pair_bound(terms[i], terms[i + 1]) + left[i + 2])
        return left

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, and of those that tie with the last."""
        terms = terms[self.most[terms] > 0]
        terms = terms[np.argsort(-self.most[terms], kind="stable")]
        left, least, touched, used = self.bounds(terms), 1, [], 0
        # Documents that hold none of the terms so far can only reach what the terms left may add.
        while used < len(terms) and left[used] >= least:
            places, scores = self.postings(terms[used])
            self.total[places] += scores
            touched.append(places)
            if len(places) >= k:
                now = self.total[places]
                least = max(least, int(np.partition(now, len(now) - k)[len(now) - k]))
            used += 1
        if not touched:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places = np.unique(np.concatenate(touched))
        scores = self.total[places]
        self.total[places] = 0
        for i in range(used, len(terms) + 1):
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            fit = scores + left[i] >= least
            places, scores = places[fit], scores[fit]
            if i < len(terms):
                scores = scores + self.added(terms[i], places)
        return places, scores


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, filled: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist() if queries.ids else ():
            shard = Shard(row, weights, filled, length)
            found = []
            for query_id, terms in zip(queries.ids, queries.of):
                places, scores = shard.best(terms, k)
                docs = shard.docs[places]
                first = np.lexsort((docs, -scores))[:k]
                found.append((np.full(len(first), query_id), docs[first], scores[first]))
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z. A query's terms count once each. Equal scores are
    ranked by document id; only documents with a score above 0 are returned, so a
    query without terms, or with terms that no document holds, has no rows.
    Null texts have no terms. Repeated document rows are ranked each; rows that
    repeat a query's id add their terms to it. Queries are handled in blocks of
    about BLOCK, each with a pass over the documents.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    asked = queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query_text).cast("string").alias("text")).where("item_id IS NOT NULL")
    blocks = math.ceil(max(asked.count(), 1) / BLOCK)
    found = None
    for block in range(blocks):
        own = Queries.read(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        part = _rank_block(source, own, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _rank_block(source: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each shard's ``k`` best documents for every query of one block."""
    terms = queries.terms
    index = staged(source.mapInArrow(lambda b: _index(b, terms), "filled long, terms long, lists array<long>, docs binary, sizes binary, "
                                     "places binary, counts binary"), "index")
    filled, length = index.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    holding = np.zeros(len(terms))
    for term, n in index.select(F.posexplode("lists").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    return index.mapInArrow(lambda b: _search(b, queries, weights, filled, length, k), "item_id long, doc_id long, score long")
