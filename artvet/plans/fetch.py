"""What the fetcher should fetch next.

The jobs never fetch anything: they read the fetch log. This plan lists the
URLs they are waiting on (provider documents to look up, resolved image URLs,
and the listings of archive items that a job's gate asks for) whose latest fetch
is missing or failed, with how many distinct source URLs (manifest lines or
catalogue candidates) need each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.functions import urls as U
from artvet.operators.manifest import manifest_read
from artvet.operators.resolve import resolve_distinct
from artvet.plans.jobs import JOBS
from artvet.plans.selections import SELECTIONS, manifest_rows


def fetch_queue(manifest_lines: DataFrame, catalog, facts: DataFrame) -> DataFrame:
    """URLs needed by the manifest and by every catalogue selection that have no successful fetch.

    Columns: url, kind ('document', 'image' or 'listing'), reason ('never_fetched' or
    'failed'), last_status (null when never fetched), sources.
    """
    gated = {job.selection for job in JOBS.values() if job.single_image or job.no_music}
    sources = (manifest_read(manifest_lines).select("url", F.lit(False).alias("listed"))
               .unionByName(manifest_rows(catalog, tuple(SELECTIONS))
                            .select("url", F.col("selection").isin(*gated).alias("listed")))
               .where(F.col("url").isNotNull()).groupBy("url").agg(F.max("listed").alias("listed")))
    resolved = resolve_distinct(sources, facts)
    needed = (resolved.where(F.col("lookup_url").isNotNull())
              .select(F.col("lookup_url").alias("need"), F.lit("document").alias("kind"), "url")
              .unionByName(resolved.where(F.col("status") == "ok")
                           .select(F.col("image_url").alias("need"), F.lit("image").alias("kind"), "url"))
              .unionByName(sources.where("listed")
                           .select(U.archive_listing_url(F.col("url")).alias("need"), F.lit("listing").alias("kind"), "url")
                           .where(F.col("need").isNotNull())))
    # Sources are distinct and give at most one row per kind, so a plain (partial) count suffices.
    waiting = needed.groupBy("need", "kind").agg(F.count(F.lit(1)).alias("sources"))
    status = facts.select(F.col("url").alias("_u"), F.col("status").alias("last_status"))
    return (waiting.join(status, F.col("need") == F.col("_u"), "left")
            .where(F.col("last_status").isNull() | (F.col("last_status") != 200))
            .select(F.col("need").alias("url"), "kind",
                    F.when(F.col("last_status").isNull(), "never_fetched").otherwise("failed")
                    .alias("reason"), "last_status", F.col("sources").cast("long").alias("sources")))
