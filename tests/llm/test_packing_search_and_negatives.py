"""Packing, ranked search and hard negatives against plain versions, on small invented rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from artvet.llm import packing, ranked_search
from artvet.llm.hard_negatives import mine, spanning_tree
from artvet.llm.packing import pack
from artvet.llm.queries import WORD_TOKENIZER, benchmark_rankings, document_sequences
from artvet.llm.ranked_search import rank_documents

DOCS = "doc_id long, text string, tokens string, score int"
ODD_PARTS = ["a", "B", "É", "é", "H̱", "Σ", "23", "!?", "'s", "<|endoftext|>", "中文", " ", " ", "\x85", " ", " ", "\n", "😀", "x" * 40]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def invented_texts(n: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(60)], k=draw.choice([1, 5, 30, 200]))) for _ in range(n)]
    return texts + [None, "", " \t\n", "?!", texts[0], texts[0], texts[1].upper(), "".join(draw.choices(ODD_PARTS, k=300))]


def table(spark, texts, parts: int = 3):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(parts)


def sorted_first(capacity: int, sizes: list[int]) -> int:
    """How many sequences it takes if all pieces are at hand and the largest are placed first."""
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fit = min((f, i) for i, f in enumerate([*free, capacity]) if f >= size)[1]
        free[fit:fit + 1] = [(free[fit] if fit < len(free) else capacity) - size]
    return len(free)


def check_packed(rows, texts, tokenizer, capacity):
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(range(len(texts)))
    for doc_id, own in pieces.items():
        ids = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        own.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [
            (i, a, len(ids[a:a + capacity])) for i, a in enumerate(range(0, len(ids), capacity))]
        assert b"".join(r.tokens for r in own) == np.array(ids, "<u4").tobytes()
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    return len(sequences), sorted_first(capacity, [r.length for r in rows])


def test_documents_are_packed_whole_and_tightly(spark, tokenizer):
    texts = invented_texts(900, 1) + ["w1 w2 " * 3000]
    for parts in (1, 40):
        used, least = check_packed(pack(table(spark, texts, parts), tokenizer, capacity=512).collect(), texts, tokenizer, 512)
        assert used <= 1.01 * least + 1


def test_a_few_open_sequences_are_enough(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "OPEN", 2)
    monkeypatch.setattr(packing, "WINDOW", 3)
    closed = [s for _, s in packing._place([(size, [(size,)]) for size in [5, 9, 3, 7, 10, 2, 1, 8, 10, 4]], 10)]
    assert sorted(row[0] for s in closed for _, rows in s for row in rows) == [1, 2, 3, 4, 5, 7, 8, 9, 10, 10]
    assert all(sum(row[0] for _, rows in s for row in rows) <= 10 for s in closed)


def test_forgotten_words_are_tokenized_again(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    words, text = packing.WordTokenizer(tokenizer), "one two three four five".encode()
    for _ in range(3):
        ids, ends = words.encode(np.frombuffer(text, np.uint8), np.array([0, 7, 7, len(text)]))
        assert (ids.tolist(), ends.tolist()) == (sum(words._ids([text.decode()]), []), [0, 2, 2, len(ids)])


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def best_documents(texts, queries, k):
    held = [Counter(terms_of(t)) for t in texts]
    filled, length = sum(1 for h in held if h), sum(sum(h.values()) for h in held)
    holding = Counter(t for h in held for t in h)
    for query_id, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) for t in set(terms_of(text))}
        ranked = []
        for doc_id, h in enumerate(held):
            norm = 10 + 90 * sum(h.values()) * filled // max(length, 1)
            score = sum(w * (10**9 * h[t] // (1000 * h[t] + 8 * norm)) for t, w in weights.items() if t in h)
            ranked += [(-score, doc_id)] if score else []
        yield from ((query_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(ranked)[:k]))


@pytest.mark.parametrize("shard", [50, 1 << 20])
def test_ranked_search_finds_the_best_of_all(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    texts = invented_texts(400, 2)
    draw = random.Random(3)
    queries = [(i, " ".join(draw.choices([f"w{j}" for j in range(70)], k=draw.choice([1, 2, 8, 25])))) for i in range(60)]
    queries += [(900, None), (901, ""), (902, "unheard of"), (903, "w1"), (904, "W1 w1, w1!"), (905, "中文 É")]
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("doc_id", F.lit("x"))
    for k in (1, 10):
        got = rank_documents(table(spark, texts), asked, k=k).collect()
        assert sorted(map(tuple, got)) == sorted(best_documents(texts, queries, k))


def test_queries_in_several_blocks_and_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 3)
    texts = invented_texts(50, 4)
    asked = spark.createDataFrame([(i // 2, f"w{i}") for i in range(20)], "item_id long, text string")
    want = best_documents(texts, [(i, f"w{2 * i} w{2 * i + 1}") for i in range(10)], 10)
    assert sorted(map(tuple, rank_documents(table(spark, texts), asked).collect())) == sorted(want)


def negatives_of(rows, every):
    rows = {i: (label, np.floor(256 * np.array(v, float))) for i, label, v in rows
            if label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    width = max(len(v) for _, v in rows.values())
    full = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in rows.items()}
    for anchor in (i for i in full if i % every == 0):
        ranked = sorted((-int(full[anchor][1] @ v), i, label == full[anchor][0]) for i, (label, v) in full.items() if i != anchor)
        for positive, positive_id, _ in [r for r in ranked if r[2]][:5]:
            fit = [(s, i) for s, i, same in ranked if not same and 30 * -positive <= 100 * -s <= 90 * -positive]
            yield from ((anchor, positive_id, n + 1, i, -positive, -s) for n, (s, i) in enumerate(fit[:10]))


def test_hard_negatives_equal_those_of_a_full_comparison(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(3)), (centres[i % 6] + 0.2 * draw.normal(size=8)).tolist()) for i in range(600)]
    rows += [(600 + i, 1, rows[5][2]) for i in range(40)] + [
        (700, None, [1.0] * 8), (701, 1, None), (702, 1, [1.0, None]), (703, 1, [math.nan] * 8), (704, 2, [math.inf] * 8), (705, 1, []), (710, 2, [3.0, 1.0]),
        (720, 77, [1.0] * 8)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, slot int").repartition(5)
    got = [tuple(r) for r in mine(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(negatives_of(rows, 10)) and len(got) > 1000


def test_a_spanning_tree_is_as_short_as_can_be():
    points = np.array([[0.0], [10], [1], [11], [3]])
    order, parent, edge = spanning_tree(points)
    assert sorted(order.tolist()) == [0, 1, 2, 3, 4] and sorted(edge.tolist()) == [0, 1, 1, 2, 7]
    assert all(parent[i] < i and abs(points[order[i]] - points[order[parent[i]]])[0] == edge[i] for i in range(1, 5))


def test_empty_tables_give_empty_results(spark, tokenizer):
    docs = spark.createDataFrame([], DOCS)
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert pack(docs, tokenizer).count() == 0
    assert rank_documents(docs, asked).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a", "", 0)], DOCS), asked.where("false")).count() == 0
    assert mine(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0


def test_named_queries_over_whole_tables(spark, small, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    plain = Tokenizer.from_file(tokenizer)
    placed = document_sequences(spark, small).collect()
    assert {r.doc_id for r in placed} == set(texts)
    for r in placed:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    assert benchmark_rankings(spark, small).columns == ["item_id", "rank", "doc_id", "score"]
