"""Archive item listings: relevant files, per-item counts and the two listing gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U
from artvet.operators import responses as R


def listing_files(responses: DataFrame) -> DataFrame:
    """One row per kept file of each item's latest successful listing, classified by extension.

    Documents are parsed where they are read; only their short file lists move.
    """
    files = F.when(F.col("status") == 200, R.listed_files(R.document_text(F.col("content"))))
    latest = R.latest_by_url(R.item_listings(responses).select("url", "fetched_at", files.alias("files")), ["files"])
    return (latest.select(U.group_or_null(F.col("url"), P.ARCHIVE_LISTING_URL, 1).alias("item"), F.explode("files").alias("f"))
            .select("item", "f.*").withColumn("class", R.listing_class(F.col("name"))))


def listing_profile(facts: DataFrame) -> DataFrame:
    """Per listed item: whether its listing parsed, and counts of each file class."""
    return (facts.where(F.col("listing").isNotNull())
            .select(F.col("listing_item").alias("item"), "listing.*"))


def item_of(url_col: str = "url"):
    return U.archive_item(F.col(url_col))


def gate_verdicts() -> tuple[Column, Column]:
    """Whether an item holds exactly one image, and whether it holds images and no music.

    Files of any other kind, or a listing that does not parse, fail both.
    """
    ok = F.coalesce(F.col("valid"), F.lit(False)) & (F.col("other") == 0)
    single = ok & (F.col("images") == 1)
    no_music = ok & (F.col("images") >= 1) & (F.col("music") == 0) & (F.col("archives") == 0)
    return F.coalesce(single, F.lit(False)), F.coalesce(no_music, F.lit(False))


def listing_gates(rows: DataFrame, facts: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds item, single_image and no_music for each row's archive URL.

    A URL outside the www download path has no item and fails both gates.
    """
    prof = listing_profile(facts).withColumnRenamed("item", "_gitem")
    with_item = rows.withColumn("item", item_of(url_col))
    joined = with_item.join(prof, U.spread_null_key(F.col("item"), F.col(url_col)) == F.col("_gitem"), "left")
    single, no_music = gate_verdicts()
    return (joined.withColumn("single_image", single).withColumn("no_music", no_music)
            .drop("_gitem", "valid", "music", "images", "archives", "other"))
