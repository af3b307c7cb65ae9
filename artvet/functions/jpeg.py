"""Image format, pixel size and digest as built-in column expressions.

The JPEG size comes from walking the segment chain after the FF D8 start
marker: each segment is FF, a marker byte and (except for the markers that
carry none) a two-byte big-endian length counting itself. The first
start-of-frame segment holds precision, height and width. Following the
lengths, rather than searching for a frame marker, skips thumbnails embedded
in EXIF segments. A start-of-scan marker, a malformed segment or the end of
the bytes before any frame header means the size is unknown.

The walk runs as nested ``aggregate`` calls: sixteen hops make a block, sixteen
blocks a larger one, and so on, up to more hops than a binary value has bytes.
A finished walk passes over each block in one step, so files with few segments
and files with very many are read by the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P

BLOCK = 16
LEVELS = 8
"""16 hops nested 8 deep are 2^32 hops; a binary value has fewer than 2^31 bytes."""


def _byte_at(content: Column, pos: Column) -> Column:
    """Unsigned byte at 1-based ``pos``; null past the end."""
    return F.conv(F.hex(F.substring(content, pos, 1)), 16, 10).cast("int")


def _u16_at(content: Column, pos: Column) -> Column:
    return F.conv(F.hex(F.substring(content, pos, 2)), 16, 10).cast("int")


def _step(content: Column, size: Column):
    """One hop of the segment walk over state (p, done, w, h)."""
    sof = list(P.JPEG_SOF_MARKERS)
    bare = list(P.JPEG_NO_LENGTH_MARKERS)

    def hop(acc, _i):
        p = acc["p"]
        b0 = _byte_at(content, p)
        m = _byte_at(content, p + 1)
        stop = F.struct(p.alias("p"), F.lit(True).alias("done"),
                        F.lit(None).cast("int").alias("w"), F.lit(None).cast("int").alias("h"))
        found = F.struct(p.alias("p"), F.lit(True).alias("done"),
                         _u16_at(content, p + 7).alias("w"), _u16_at(content, p + 5).alias("h"))
        seg_len = _u16_at(content, p + 2)
        skip = F.struct((p + 2 + seg_len).alias("p"), F.lit(False).alias("done"),
                        F.lit(None).cast("int").alias("w"), F.lit(None).cast("int").alias("h"))
        fill = F.struct((p + 1).alias("p"), F.lit(False).alias("done"),
                        F.lit(None).cast("int").alias("w"), F.lit(None).cast("int").alias("h"))
        bare_next = F.struct((p + 2).alias("p"), F.lit(False).alias("done"),
                             F.lit(None).cast("int").alias("w"), F.lit(None).cast("int").alias("h"))
        return (F.when(acc["done"], acc)
                .when(p + 1 > size, stop)
                .when(b0 != 0xFF, stop)
                .when(m == 0xFF, fill)
                .when(m.isin(sof), F.when(p + 8 <= size, found).otherwise(stop))
                .when(m == P.JPEG_SOS_MARKER, stop)
                .when(m.isin(bare), bare_next)
                .when(p + 3 > size, stop)
                .when(seg_len < 2, stop)
                .otherwise(skip))

    return hop


def _repeated(step):
    """``step`` applied ``BLOCK`` times, or not at all once the walk is done."""
    def block(acc, _i):
        return F.when(acc["done"], acc).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK)), acc, step))

    return block


def _init_state() -> Column:
    return F.struct(F.lit(3).alias("p"), F.lit(False).alias("done"),
                    F.lit(None).cast("int").alias("w"), F.lit(None).cast("int").alias("h"))


def image_format(content: Column) -> Column:
    head = F.hex(F.substring(content, 1, 4))
    return (F.when(head.startswith("FFD8FF"), F.lit("jpeg"))
            .when(head == "89504E47", F.lit("png"))
            .when(head == "47494638", F.lit("gif"))
            .otherwise(F.lit("other")))


def with_image_profile(df: DataFrame, content: str = "content") -> DataFrame:
    """Adds format, width, height, bytes and md5 of ``content`` (null counts as empty).
    """
    body = F.coalesce(F.col(content), F.unhex(F.lit("")))
    size = F.length(F.col("_body"))
    walk = _step(F.col("_body"), size)
    for _ in range(LEVELS - 1):
        walk = _repeated(walk)
    dims = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK)), _init_state(), walk)
    return (df.withColumn("_body", body)
            .withColumn("format", image_format(F.col("_body")))
            .withColumn("_dims", F.when(F.col("format") == "jpeg", dims))
            .withColumn("width", F.col("_dims.w"))
            .withColumn("height", F.col("_dims.h"))
            .withColumn("bytes", F.length(F.col("_body")).cast("long"))
            .withColumn("md5", F.md5(F.col("_body")))
            .drop("_body", "_dims"))
