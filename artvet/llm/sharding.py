"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECES = 256
"""Each shard is numbered in this many pieces, so that no task orders a whole shard."""


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) whose weighted hash with ``key`` wins.

    A shard's score depends on the key and that shard only. A further shard
    therefore takes records from the others and moves none between them, and
    each shard gets a share in proportion to its weight.
    """
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weight))

    return F.array_min(F.array(*(F.struct(score(i, w).alias("score"), F.lit(i).alias("shard"))
                                 for i, w in enumerate(weights))))["shard"]


def shard_records(docs: DataFrame, *, weights: Sequence[float] = (1.0,) * 24, new_weight: float = 1.0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every record in a shard, with its position there.

    Returns per row: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32,
    law (``key``: id and shards alone decide), shard, slot (0, 1, 2, ... within
    the shard) and grown_shard (its shard once one more, of ``new_weight``, is
    added). A null text counts as empty. Rows that repeat an id share its shard
    and have slots of their own. Texts are read once and never shuffled.
    """
    key = F.col(id_col).cast("long")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = docs.select(key.alias("doc_id"), (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32"),
                         rendezvous_shard(key, weights).alias("shard"),
                         rendezvous_shard(key, [*weights, new_weight]).alias("grown_shard"),
                         F.pmod(F.xxhash64(key, F.lit("piece")), F.lit(PIECES)).alias("piece"))
    # At most shards x pieces rows, whatever the input's size.
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("rows"))
               .select("shard", "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(offsets), ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("place")).alias("slot"), "grown_shard"))
