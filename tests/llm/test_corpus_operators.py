"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import pathlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from artvet.llm import (byte_bpe, chat_format, decontaminate, embedding_graph, language_id, ngram_model,
                        quality, secret_scan, sharding)
from artvet.llm.shared_arrays import Counts, write_counts
from artvet.operators.components import connected_components

ODD = [None, "", " \n\t ", "one", "two words", "ÀÉ 日本 👍", "x" * 200_000, "a b c d e", "a b c d e", "A B c d E"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, texts):
    """Documents with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, node string")


def random_texts(count: int, seed: int = 1) -> list[str]:
    rng = np.random.default_rng(seed)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(count):
        if i % 3 and texts:
            own = texts[rng.integers(len(texts))].split()
            for _ in range(int(rng.integers(0, 5))):
                own[rng.integers(len(own))] = f"n{rng.integers(1000)}"
        else:
            own = rng.choice(base, int(rng.integers(3, 120))).tolist()
        texts.append(" ".join(own))
    return texts


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_tokens_equal_rank_merging_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["it's we'll 's  's\n\n x", "1234  \n", "<|endoftext|>"] + random_texts(40)
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == own.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    digests = {r.doc_id: r for r in byte_bpe.round_trip_digests(frame(spark, texts), path).collect()}
    assert len(digests) == len(texts)
    for r in rows:
        own_digests = digests[r.doc_id]
        assert own_digests.n_tokens == len(r.token_ids)
        assert own_digests.ids_sha256 == hashlib.sha256(np.array(r.token_ids, "<u4").tobytes()).hexdigest()
        assert own_digests.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_secrets_equal_plain_expressions(spark):
    rng = np.random.default_rng(3)
    parts = ["token", "API_KEY", "= ", ":", " ", '"', "AKIA", "ABCDEFGHIJ0123456", "deadbeef01234567", "x-y.", "é", "\n", "abcdefghijk", "l", ","]
    texts = ODD + ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(2000)]
    for r in secret_scan.find_secrets(frame(spark, texts)).collect():
        assert [(s.start, s.end, s.kind) for s in r.secrets] == secret_scan.spans_of(texts[r.doc_id] or "")
    hidden = secret_scan.redact_secrets(frame(spark, ["password = abcdefghijklm now", None])).orderBy("doc_id").collect()
    assert [r.text for r in hidden] == ["<assign> now", None]


def test_shards_move_only_into_a_new_one_and_number_their_rows(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.lit("é")).alias("text"))
    rows = sharding.shard_records(docs, weights=(1.0, 1.0, 2.0)).collect()
    assert all(r.grown_shard in (r.shard, 3) and r.size == (10 if r.doc_id % 7 else 8) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert 1.6 < sizes[2] / sizes[0] < 2.5
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_trigram_probabilities_equal_a_dictionary_model(spark):
    texts = ["the cat sat on the mat", "The cat ran", None, "", "the dog sat on the cat", "a b a b a b"] + random_texts(30)
    docs = frame(spark, texts)
    model = ngram_model.train(docs.where("doc_id % 4 != 1"))
    tokens = {i: words(t) + ["\n"] for i, t in enumerate(texts)}
    used = [w for i, w in tokens.items() if i % 4 != 1]
    single = Counter(w for t in used for w in t)
    triples = Counter(x for t in used for x in zip(["\n", "\n", *t], ["\n", *t], t))
    pairs = Counter((y, z) for _, y, z in triples)
    ends = Counter(z for _, z in pairs)
    d, e, f = model.triple_discounts, model.pair_discounts, model.word_discounts

    def interpolated(counts: Counter, spare: tuple[float, ...], context: tuple, last: str, lower: float) -> float:
        beside = [c for key, c in counts.items() if key[:-1] == context]
        if not beside:
            return lower
        own = counts[*context, last]
        return (own - spare[min(own, 3)] + sum(spare[min(c, 3)] for c in beside) * lower) / sum(beside)

    def chance(x: str, y: str, z: str) -> float:
        word = (ends[z] - f[min(ends[z], 3)]) / len(pairs) + model.spare / (len(single) + 1)
        return interpolated(triples, d, (x, y), z, interpolated(pairs, e, (y,), z, word))

    for context in (("on", "the"), ("\n", "\n"), ("cat", "never seen"), ("never seen", "the")):
        assert sum(chance(*context, z) for z in [*single, "never seen"]) == pytest.approx(1)
    for r in ngram_model.score(docs, model).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in single for w in own), sum(single.values()))
        assert r.score == pytest.approx(sum(math.log10(chance(*x)) for x in zip(["\n", "\n", *own], ["\n", *own], own)))


def test_a_language_model_keeps_its_facts_about_words_in_a_byte_each(spark):
    model = ngram_model.train(frame(spark, [" ".join(f"w{i}" for i in range(j, 20_000, 5)) for j in range(5)] + ["the end " * 400]))
    size = sum(f.stat().st_size for f in pathlib.Path(model.folder.removeprefix("file:")).iterdir() if f.name.startswith(("word_counts-", "contexts-")))
    assert model.words > 20_000 and size < 7 * model.words


def test_counts_above_a_byte_are_kept_beside_the_others(tmp_path):
    counts = np.array([[1, 0, 254], [255, 256, 3], [0, 1 << 40, 255]])
    write_counts(f"file://{tmp_path}", "wide", counts.ravel())
    assert Counts(f"file://{tmp_path}", "wide", 3)[np.array([2, 0, 1])].tolist() == counts[[2, 0, 1]].tolist()


def test_passages_with_a_few_edits_are_found(spark):
    rng = np.random.default_rng(5)
    items = [" ".join(f"i{rng.integers(4000)}" for _ in range(n)) for n in (5, 15, 30, 60) * 5]
    texts, want = list(ODD), set()
    for i, item in enumerate(items):
        own = item.split()
        for _ in range(int(0.15 * len(own))):
            own[rng.integers(len(own))] = "changed"
        want.add((len(texts), i))
        texts.append(" ".join([*rng.choice(["x", "y", "z"], 50), *own, *rng.choice(["x", "y", "z"], 50)]))
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    index = decontaminate.build_index(bench)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_passages(frame(spark, texts), index).collect()} == want
    assert decontaminate.is_clean(frame(spark, texts), index).count() == len(ODD)
    assert decontaminate.find_passages(frame(spark, texts), decontaminate.build_index(bench.limit(0))).count() == 0


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 4 != 0"))
    found = language_id.identify(docs.where("doc_id % 4 = 0"), model, keep=("doc_id", "lang"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(frame(spark, [None, "", "12 !?", "日本"]), model).collect()}
    assert [odd[i] for i in range(3)] == ["und"] * 3 and odd[3] in model.languages
    assert language_id.train(docs.limit(0)).languages == ()


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 4 != 0"))
    judged = quality.assess(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    kept = {r.good: r.kept for r in judged.groupBy((F.col("quality") == 1) & (F.col("toxic") == 0)).agg(F.avg(F.col("keep").cast("int"))).toDF("good", "kept").collect()}
    assert kept[True] > 0.97 and kept[False] < 0.6
    odd = frame(spark, ODD).withColumns({"source": F.lit(None).cast("string"), "lang": F.lit("en")})
    assert quality.assess(odd, model).count() == len(ODD)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.15).tolist(), i % 2) for i in range(600)]
    rows += [(600, rows[0][1], 0), (601, None, 0), (602, [0.0] * 16, 0), (603, [float("nan")] * 16, 1), (604, rows[0][1], None)]
    got = {r.vec_id: r for r in embedding_graph.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:601]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:601]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(601)])
    assert (found == links).all()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(601, 605))


def test_links_of_a_group_spread_over_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(embedding_graph, "BLOCK", 300)
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(6000, 32))
    unit[:3000] = unit[0] + rng.normal(size=(3000, 32)) * 0.2 * np.linalg.norm(unit[0]) / math.sqrt(32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r for r in embedding_graph.near_duplicate_vectors(rows).collect()}
    assert [got[i].n_links for i in range(6000)] == (near.sum(1) - 1).tolist()
    group = np.arange(6000)
    while (lower := np.array([group[own].min() for own in near])).tolist() != group.tolist():
        group = lower
    assert [got[i].component_id for i in range(6000)] == group.tolist()


def test_chats_of_many_layouts_read_back(spark):
    mark = "\\### Assistant: </turn> ok\n####"
    rows = [(1, 1, "assistant", mark), (1, 0, "user", mark), (2, 0, "a: b", None), (2, 1, None, "é")]
    got = {r.conv_id: r for r in chat_format.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].turns_sha256, got[1].loss_sha256, got[1].loss_chars) == (digest(f"user\n{mark}\nassistant\n{mark}\n"), digest(mark), len(mark))
    assert (got[2].turns_sha256, got[2].loss_chars) == (digest("a: b\n\n\né\n"), 0)
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"r"}]}', '{"prompt":"q","response":"r"}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"r"}]}', '{"instruction":"q","input":"","output":"r"}', "no json", None]
    turns = [r.turns for r in chat_format.canonical_turns(spark.createDataFrame([(r,) for r in records], "record string")).collect()]
    assert turns == [[("user", "q"), ("assistant", "r")]] * 4 + [None, None]


def test_very_long_texts_and_roles_read_back(spark):
    table = spark.createDataFrame([(1, 0, 1, 20_000), (2, 0, 21_000_000, 1)], "conv_id long, turn long, text_size int, role_size int")
    chats = table.select("conv_id", "turn", F.expr("repeat('r:', role_size)").alias("role"), F.expr("repeat('x', text_size)").alias("text"))
    got = {r.conv_id: r for r in chat_format.formatted_chats(chats).collect()}
    for conv_id, text, role in ((1, 1, 20_000), (2, 21_000_000, 1)):
        assert got[conv_id].turns_sha256 == hashlib.sha256(f"{'r:' * role}\n{'x' * text}\n".encode()).hexdigest()


def test_struct_records_have_the_layout_of_their_type(spark):
    rows = spark.sql("SELECT named_struct('response', 'r', 'prompt', 'q') AS record UNION ALL SELECT NULL")
    assert [r.turns for r in chat_format.canonical_turns(rows).collect()] == [[("user", "q"), ("assistant", "r")], None]
    assert chat_format.canonical_turns(spark.sql("SELECT named_struct('other', 1) AS record")).first().turns is None


def test_pipeline_stages_keep_the_document_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    assert pa.types.is_list(corpus_pipeline.tokenize(spark, docs, folder).toArrow()["token_ids"].type)
