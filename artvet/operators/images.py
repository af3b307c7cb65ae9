"""Fetched images: profiles, placeholder digests and repeated bytes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P

PROFILE_COLUMNS = ["url", "format", "width", "height", "bytes", "md5"]


def image_profile(facts: DataFrame) -> DataFrame:
    """format, pixel size, byte count and MD5 of every URL whose latest fetch succeeded."""
    return facts.where(F.col("status") == 200).select(*PROFILE_COLUMNS)


def blocklist(extra: Iterable[str] = ()) -> list[str]:
    """The known placeholder digests plus any the caller adds (case-insensitive)."""
    return sorted({d.lower() for d in (*P.PLACEHOLDER_MD5S, *extra)})


def placeholder_hash_matches(profile: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    return profile.where(F.col("md5").isin(*blocklist(extra))).select("url", "md5")


def repeated_image_digests(profile: DataFrame) -> DataFrame:
    """Digests served under more than one URL, e.g. provider placeholders."""
    return (profile.groupBy("md5")
            .agg(F.count(F.lit(1)).alias("urls"), F.first("format").alias("format"),
                 F.first("width").alias("width"), F.first("height").alias("height"),
                 F.first("bytes").alias("bytes"))
            .where("urls > 1")
            .select("md5", "urls", "format", "width", "height", "bytes"))
