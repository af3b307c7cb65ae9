"""A corpus made ready for training, in five stages.

Each stage is a function of (spark, docs, folder): it gets what its predecessor
kept, and finds labels and benchmarks in ``folder``. ``run`` writes each stage's
result to the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from artvet.llm import byte_bpe, decontaminate, near_duplicates, quality, secret_scan
from artvet.llm.id_filter import without_ids
from artvet.llm.queries import VOCABULARY
from artvet.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.assess(docs, model).where("keep").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id."""
    return without_ids(docs, near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.is_clean(docs, decontaminate.build_index(spark.read.parquet(f"{folder}/benchmark.parquet")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by their kinds."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, with their ids, languages and sources."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmarks),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
