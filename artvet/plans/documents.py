"""Fetched documents that the jobs rely on: which are unusable, and how many releases wait on each.

Store replies, album and product pages and archive listings name the images that
the jobs propose. One that is empty, malformed or names no image costs only the
releases that depend on it; this report says which ones to fetch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.operators import responses as R
from artvet.operators.resolve import route
from artvet.plans.selections import archive_cover_links
from artvet.sources.catalog import Catalog


def needed_documents(cat: Catalog) -> DataFrame:
    """url, kind and releases: every document that links lead to, with the number of releases they belong to.

    ``kind`` is the provider whose rules read the document, or 'listing'. Links
    of every type lead to a provider's document, cover links to a listing.
    """
    provider, lookup, _ = route("url")
    pages = (cat.url.select(F.col("id").alias("entity1"), lookup.alias("document"), provider.alias("kind"))
             .where(F.col("document").isNotNull()))
    leads = (cat.l_release_url.select("entity0", "entity1").join(pages, "entity1").select("document", "kind", "entity0")
             .union(archive_cover_links(cat).where(F.col("listing_url").isNotNull())
                    .select("listing_url", F.lit("listing"), "release_id")))
    return (leads.distinct().groupBy(F.col("document").alias("url"), "kind")
            .agg(F.count(F.lit(1)).alias("releases")))


def checked_documents(cat: Catalog, responses: DataFrame) -> DataFrame:
    """url, kind, problem and releases of each needed document whose latest fetch succeeded.

    ``problem`` is null for a usable document, else the first that holds of
    'empty', 'malformed' and 'no_image'. Bodies are judged where they are read.
    """
    judged = R.job_documents(responses).select(
        "url", "fetched_at", "status", F.when(F.col("status") == 200, R.document_problem(F.col("url"), F.col("content"))).alias("problem"))
    latest = R.latest_by_url(judged, ["status", "problem"]).where(F.col("status") == 200).select("url", "problem")
    return needed_documents(cat).join(latest, "url").select("url", "kind", "problem", "releases")


def write_quarantine(checked: DataFrame, responses: DataFrame, path: str) -> None:
    """Writes the unusable documents to ``path``: url, kind, problem, fetched_at and the content as it was fetched."""
    bad = checked.where(F.col("problem").isNotNull()).select("url", "kind", "problem")
    bodies = R.latest_responses(responses.join(bad.select("url"), "url", "left_semi"))
    bad.join(bodies, "url").select("url", "kind", "problem", "fetched_at", "content").write.mode("overwrite").parquet(path)
