"""Stored image files named directly in a manifest.

A manifest line may name a stored file instead of a URL. The files are read
with Spark's binary file source and profiled at the scan, so only their
small facts (format, size, digest) ever leave the task that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artvet.functions.jpeg import with_image_profile
from artvet.operators.responses import IMAGE_FIELDS


def asset_scan(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(path, content) of every file under ``path`` matching ``glob``, recursively.

    Paths come back without the ``file:`` scheme so that they compare equal
    to the plain paths written in manifests. The binary file source skips
    empty files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.regexp_replace("path", r"^file:", "").alias("path"), "content")


def asset_facts(assets: DataFrame) -> DataFrame:
    """Per stored file: format, width, height, bytes and md5, without the bytes."""
    return with_image_profile(assets, "content").select("path", *IMAGE_FIELDS)
