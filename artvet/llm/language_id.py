"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed 1- to 3-character sequences. Document
frequencies come from all training texts; the weights are fitted on a bounded
sample of them that holds equally many texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.llm.linear_model import LinearModel, fit
from artvet.llm.words import _FOLDED_VALUES, _power_tables, text_chunks

BUCKETS = 1 << 15
SAMPLE_TEXTS = 2000
"""The expected number of texts that the weights are fitted on, over all languages."""

UNKNOWN = "und"


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character, and where each text's characters begin.

    N-grams that would cross a text's end fall into bucket ``BUCKETS``. A-Z count as a-z.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    rows = np.searchsorted(lead, offsets)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLDED_VALUES[data] * powers[:len(data)], out=sums[1:])
    edges = np.append(lead, [len(data)] * 3)
    out = np.full((len(lead), 3), BUCKETS, np.int32)
    for size in (1, 2, 3):
        ends = edges[size:size + len(lead)]
        spread = (sums[ends] - sums[lead]) * inverses[lead] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size << 60)
        out[:, size - 1] = spread >> np.uint64(49)
    last = rows[1:][np.diff(rows) > 0]
    out[last - 1, 1] = out[last - 1, 2] = BUCKETS
    late = last[last >= 2] - 2
    out[late, 2] = BUCKETS
    return out, rows


def _counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    grams, rows = gram_buckets(data, offsets)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        yield np.bincount(grams[a:b].ravel(), minlength=BUCKETS + 1)[:BUCKETS]


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's buckets and their TF-IDF values, of length one."""
    used = np.flatnonzero(counts)
    values = (1 + np.log(counts[used])) * idf[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    linear: LinearModel


def train(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from the rows of ``docs`` that have a text and a language.

    Which texts are sampled depends on hashes of their ids, so a rerun learns
    the same model. Without any such row, the model knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                for counts in _counts(data, offsets):
                    seen += counts > 0
                    texts += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(used, -1), "texts": np.append(seen[used], texts)})

    found = {r.bucket: r.texts for r in labelled.select("text").mapInArrow(frequencies, "bucket long, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()}  # at most BUCKETS + 1 rows
    total = found.pop(-1, 0)
    seen = np.zeros(BUCKETS)
    seen[list(found)] = list(found.values())
    idf = np.log((1 + total) / (1 + seen)) + 1

    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), idf, fit([], BUCKETS, 1))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_TEXTS / len(sizes) / n)))
    chosen = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(0)):
                pairs = [_vector(c, idf) for c in _counts(data, offsets)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(first, len(pairs)), batch.column(2).slice(first, len(pairs)),
                    pa.array([a.astype(np.int32).tobytes() for a, _ in pairs], pa.binary()),
                    pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary())], names=["id", "lang", "buckets", "tfidf"])

    rows = labelled.where(chosen).select("text", F.col("id").cast("string").alias("id"), "lang").mapInArrow(
        vectors, "id string, lang string, buckets binary, tfidf binary").collect()
    examples = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.tfidf, np.float32).astype(float), languages.index(r.lang))
                for r in sorted(rows, key=lambda r: (r.id, r.lang, r.buckets))]
    return LanguageModel(languages, idf, fit(examples, BUCKETS, len(languages), rate=2.0, l1=0.02, l2=0.01))


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with lang_pred and score, its calibrated probability.

    Whole texts count. A text that is null or has no letter gets ``und`` with
    score 0, as does every text if the model knows no language.
    """
    source = docs.select(F.col(text_col).alias("_read"), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    letters = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for first, data, offsets in text_chunks(batch.column(0)):
                known = np.append(0, np.cumsum(letters[data]))[offsets]
                for i, counts in enumerate(_counts(data, offsets)):
                    has_letter = known[i + 1] > known[i] or any(
                        map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                    if has_letter and model.languages:
                        p = model.linear.probabilities(*_vector(counts, model.idf))
                        best = int(np.argmax(p))
                        names[first + i], scores[first + i] = model.languages[best], p[best]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names), pa.array(scores)],
                                             names=[*batch.schema.names[1:], "lang_pred", "score"])

    return source.mapInArrow(rows, f"{schema}, lang_pred string, score double")
