"""Document quality from the text itself and from the site it comes from.

A sparse linear classifier reads the text: its words, their beginnings, and a few
measures of form. Its evidence is then combined with what is known of the site.
Each host's rate of good documents is estimated from all its documents and
shrunk towards the global rate, each path's towards its host's rate. How strongly
is estimated from how much hosts (and paths) differ beyond chance, so a site with
few documents says little and a large one speaks for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.llm.linear_model import LinearModel, fit
from artvet.staging import staged
from artvet.llm.words import span_hashes, split_words, text_chunks

BUCKETS = 1 << 18
SAMPLE_TEXTS = 6000
"""The expected number of labelled texts that the classifier is fitted on."""

_STEPS = 12
_UPPER, _LETTER = np.zeros(256, np.int64), np.zeros(256, np.int64)
_UPPER[ord("A"):ord("Z") + 1] = 1
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1


def text_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Feature numbers of each text: distinct words, their first 4 bytes, and steps of three measures.

    The measures are the shares of distinct words, of capitals among letters and
    of letters among the bytes outside white space. Feature 0 is always there.
    """
    words = split_words(data, offsets)
    heads = span_hashes(data, words.starts, np.minimum(words.starts + 4, words.ends), True)
    first = 4 * _STEPS
    spread = np.uint64(BUCKETS - first)
    whole = (words.hashes % spread).astype(np.int64) + first
    heads = ((heads ^ np.uint64(0x5555)) % spread).astype(np.int64) + first
    upper, letter = (np.append(0, np.cumsum(kind[data]))[offsets] for kind in (_UPPER, _LETTER))
    bytes_in_words = np.append(0, np.cumsum(words.ends - words.starts))
    for i, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
        own = np.unique(whole[a:b])
        letters = letter[i + 1] - letter[i]
        shares = (len(own) / max(b - a, 1) ** 0.9, (upper[i + 1] - upper[i]) / max(letters, 1),
                  letters / max(bytes_in_words[b] - bytes_in_words[a], 1))
        steps = [1 + k * _STEPS + min(int(s * (_STEPS - 1)), _STEPS - 1) for k, s in enumerate(shares)]
        yield np.concatenate([[0], steps, own, np.unique(heads[a:b])])


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> LinearModel:
    """Fits the text classifier on a sample of the labelled documents.

    A document is good if its label says quality 1 and not toxic. Labels with a
    null quality and null texts teach nothing.
    """
    good = (F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))
    marked = labels.where("quality is not null").select(F.col(id_col).alias("id"), good.alias("good"))
    total = marked.count()
    chosen = marked.where(F.pmod(F.xxhash64("id", F.lit("quality sample")), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE_TEXTS / max(total, 1)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(0)):
                found = [f.astype(np.int32).tobytes() for f in text_features(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(found)), pa.array(found, pa.binary())], names=["good", "features"])

    # About SAMPLE_TEXTS ids, whatever the number of labels.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
            .select("text", "good").mapInArrow(features, "good boolean, features binary").collect())
    examples = []
    for r in sorted(rows, key=lambda r: (r.features, r.good)):
        own = np.frombuffer(r.features, np.int32)
        examples.append((own, np.ones(len(own)), int(r.good)))
    return fit(examples, BUCKETS, 2, rate=0.1, l1=1.0, l2=1.0, epochs=5)


def _with_evidence(docs: DataFrame, model: LinearModel, text_col: str) -> DataFrame:
    """``docs`` with ``_logit``, the classifier's log odds that the text is good."""
    at, used = docs.columns.index(text_col), np.flatnonzero(model.weights.any(1))
    difference = (model.weights[used, 1] - model.weights[used, 0]) / model.temperature

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(BUCKETS)
        weight[used] = difference
        for batch in batches:
            logits = [weight[f].sum() for _, data, offsets in text_chunks(batch.column(at)) for f in text_features(data, offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logits, pa.float64())], names=[*batch.schema.names, "_logit"])

    return docs.mapInArrow(rows, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields) + ", _logit double")


def _strength(mean: Column, rate: Column, size: Column) -> Column:
    """How many documents the prior counts for, from the spread of ``rate`` about ``mean`` (method of moments)."""
    chance = F.sum(mean * (1 - mean))
    extra = F.greatest(F.sum(size * (rate - mean) ** 2) - chance, F.lit(0.0)) / F.greatest(F.sum(size), F.lit(1.0))
    return F.least(F.lit(1e6), F.greatest(F.lit(1.0), F.sum(size * mean * (1 - mean)) / F.sum(size) / F.greatest(extra, F.lit(1e-9)) - 1))


def assess(docs: DataFrame, model: LinearModel, *, host_col: str = "source", path_col: str = "lang", text_col: str = "text",
           threshold: float = 0.5) -> DataFrame:
    """``docs`` with text_score, host_rate, site_rate, quality_score and keep.

    ``host_col`` names the site and ``path_col`` the part of it; null is a site
    or part of its own. ``text_score`` is the classifier's probability,
    ``site_rate`` the shrunk rate of good documents of the host's part,
    ``quality_score`` both combined, and ``keep`` whether it reaches
    ``threshold``. Null and empty texts are judged as texts without words.
    Repeated rows count each. Added columns replace input columns of their name.
    """
    added = ("text_score", "host_rate", "site_rate", "quality_score", "keep")
    docs = docs.drop(*(c for c in added if c not in (host_col, path_col, text_col)))
    host, path = F.coalesce(F.col(host_col).cast("string"), F.lit("\0")), F.coalesce(F.col(path_col).cast("string"), F.lit("\0"))
    narrow = _with_evidence(docs.select(host.alias("host"), path.alias("path"), F.col(text_col).alias("text")), model, "text")
    paths = staged(narrow.groupBy("host", "path").agg(F.sum(1 / (1 + F.exp(-F.col("_logit")))).alias("good"),
                                                       F.count(F.lit(1)).cast("double").alias("size")), "sites")
    hosts = staged(paths.groupBy("host").agg(F.sum("good").alias("h_good"), F.sum("size").alias("h_size")), "hosts")
    totals = hosts.agg(F.sum("h_good").alias("good"), F.sum("h_size").alias("size")).first()
    prior = min(max((totals.good or 0.5) / (totals.size or 1.0), 1e-6), 1 - 1e-6)
    spread = hosts.agg(_strength(F.lit(prior), F.col("h_good") / F.col("h_size"), F.col("h_size")).alias("s")).first().s or 1.0
    hosts = hosts.select("host", ((F.col("h_good") + spread * prior) / (F.col("h_size") + spread)).alias("_host_rate"))
    sites = paths.join(hosts, "host")
    within = sites.agg(_strength(F.col("_host_rate"), F.col("good") / F.col("size"), F.col("size")).alias("s")).first().s or 1.0
    sites = staged(sites.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_host_rate",
                                ((F.col("good") + within * F.col("_host_rate")) / (F.col("size") + within)).alias("_site_rate")), "sites")
    odds = lambda p: F.log(p / (1 - p))
    judged = _with_evidence(docs, model, text_col).withColumns({"_host": host, "_path": path}).join(sites, ["_host", "_path"])
    bounded = F.least(F.greatest(F.col("_site_rate"), F.lit(1e-6)), F.lit(1 - 1e-6))
    combined = F.col("_logit") + odds(bounded) - float(np.log(prior / (1 - prior)))
    return (judged.select(*(F.col(f"`{c}`") for c in docs.columns), (1 / (1 + F.exp(-F.col("_logit")))).alias("text_score"),
                          F.col("_host_rate").alias("host_rate"), F.col("_site_rate").alias("site_rate"),
                          (1 / (1 + F.exp(-combined))).alias("quality_score"))
            .withColumn("keep", F.col("quality_score") >= threshold))
