"""Named corpus jobs as functions of (spark, folder), each over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artvet.llm import (byte_bpe, decontaminate, embedding_graph, language_id, ngram_model, packing, quality, ranked_search,
                        secret_scan, sharding)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number from the document's id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learned from three of four folds."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model, keep=("doc_id", "held_out"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and its source, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.assess(docs.select("doc_id", "text", "source", "lang"), model).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item, its place and its edits."""
    index = decontaminate.build_index(_table(spark, folder, "benchmark"))
    return decontaminate.find_passages(_table(spark, folder, "documents"), index)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24, its slot there, and its shard among 25."""
    return sharding.shard_records(_table(spark, folder, "documents"))


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a trigram model of four of five folds."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(5) == 1)
    model = ngram_model.train(docs.where("not held_out"))
    return ngram_model.score(docs, model).withColumn("held_out", _fold(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secret_scan.span_text(("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text().alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token counts and digests of ids and decoded bytes.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), ranks)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a label at a cosine of 0.93."""
    return embedding_graph.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with a checksum of its ids.

    The tokenizer lies in the folder that TOKENIZER_DIR names.
    """
    pieces = packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
