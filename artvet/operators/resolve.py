"""Resolving a manifest URL to the image URL to fetch.

Routes are tested against the manifest URL in a fixed order; the first that
matches names the provider. Providers that need a document (an album page, a
store API reply, a product page) read it from the fetch facts by a join on
the lookup URL. Resolution runs once per distinct URL and is joined back, so
a URL repeated on many manifest lines is resolved once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U

def route(url_col: str = "url") -> DataFrame:
    """(provider, lookup_url, jamendo image) column expressions for a URL column."""
    url = F.col(url_col)
    provider = (F.when(url.rlike(P.ROUTE_MAGNATUNE), "magnatune")
                .when(url.rlike(P.ROUTE_JAMENDO), "jamendo")
                .when(url.rlike(P.ROUTE_BEATPORT), "beatport")
                .when(url.rlike(P.ROUTE_ITUNES), "itunes")
                .when(url.rlike(P.ROUTE_AMAZON), "amazon")
                .otherwise("none"))
    country = F.regexp_extract(url, P.ROUTE_ITUNES, 1)
    itunes_lookup = F.concat(F.lit(P.ITUNES_LOOKUP_PREFIX), F.regexp_extract(url, P.ROUTE_ITUNES, 2),
                             F.lit("&entity=album"),
                             F.when(country != "", F.concat(F.lit("&country="), country))
                             .otherwise(F.lit("")))
    lookup = (F.when(provider == "magnatune", url)
              .when(provider == "beatport",
                    F.concat(F.lit(P.BEATPORT_API_PREFIX), F.regexp_extract(url, P.ROUTE_BEATPORT, 1)))
              .when(provider == "itunes", itunes_lookup)
              .when(provider == "amazon", url))
    shard = F.regexp_extract(url, P.ROUTE_JAMENDO, 2)
    jamendo = F.concat(F.lit("http://imgjam.com/albums/s"),
                       F.when(shard == "", F.lit("0")).otherwise(shard), F.lit("/"),
                       F.regexp_extract(url, P.ROUTE_JAMENDO, 1), F.lit("/covers/1.0.jpg"))
    return provider, lookup, jamendo


def resolve_distinct(urls: DataFrame, facts: DataFrame) -> DataFrame:
    """Resolution of each distinct URL in ``urls.url``."""
    provider, lookup, jamendo = route("url")
    routed = (urls.select("url").distinct()
              .select("url", provider.alias("provider"), lookup.alias("lookup_url"),
                      jamendo.alias("_jamendo")))
    docs = facts.select(F.col("url").alias("_doc_url"), F.col("status").alias("_doc_status"),
                        "magnatune_image", "beatport", "itunes", "amazon_image")
    j = routed.join(docs, U.spread_null_key(F.col("lookup_url"), F.col("url")) == F.col("_doc_url"),
                    "left")
    has_doc = F.coalesce(F.col("_doc_status") == 200, F.lit(False))
    url = F.col("url")
    bp_url = F.col("beatport.url")
    mag = F.when(has_doc, F.col("magnatune_image"))
    amz = F.when(has_doc, F.col("amazon_image"))
    bp_ok = has_doc & F.coalesce(F.col("beatport.parsed"), F.lit(False))
    it_ok = has_doc & F.coalesce(F.col("itunes.ok"), F.lit(False))
    p = F.col("provider")
    status = (F.when(url.isNull(), "unresolved")
              .when(p == "magnatune", F.when(mag.isNotNull(), "ok").otherwise("unresolved"))
              .when(p == "jamendo", "ok")
              .when(p == "beatport",
                    F.when(~bp_ok, "unresolved")
                    .when(F.coalesce(bp_url == P.PLACEHOLDER_RENDITION_URL, F.lit(False)),
                          "placeholder_url")
                    .otherwise("ok"))
              .when(p == "itunes", F.when(it_ok, "ok").otherwise("unresolved"))
              .when(p == "amazon", F.when(amz.isNotNull(), "ok").otherwise("unresolved"))
              .otherwise("ok"))
    image = (F.when(p == "magnatune", mag)
             .when(p == "jamendo", F.col("_jamendo"))
             .when(p == "beatport", F.coalesce(bp_url, url))
             .when(p == "itunes", F.coalesce(F.col("itunes.art"), url))
             .when(p == "amazon", amz)
             .otherwise(url))
    return j.select("url", "provider", "lookup_url",
                    F.when(status == "ok", image).alias("image_url"), status.alias("status"))


def resolve_provider(urls: DataFrame, facts: DataFrame, provider: str) -> DataFrame:
    """One provider's resolver over the distinct URLs its route matches."""
    provider_col, _, _ = route("url")
    mine = urls.select("url").where(provider_col == provider)
    return resolve_distinct(mine, facts).select("url", "lookup_url", "image_url", "status")


def resolve_jamendo(urls: DataFrame) -> DataFrame:
    """The cover URL of each distinct album page, built from its number; nothing is looked up."""
    provider, lookup, image = route("url")
    return (urls.where(provider == "jamendo").select("url").distinct()
            .select("url", lookup.alias("lookup_url"), image.alias("image_url"), F.lit("ok").alias("status")))


def resolve_urls(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Adds provider, lookup_url, image_url and status to every row by its ``url``."""
    resolved = resolve_distinct(rows.where(F.col("url").isNotNull()), facts).withColumnRenamed(
        "url", "_rurl")
    j = rows.join(resolved, F.col("url") == F.col("_rurl"), "left").drop("_rurl")
    return (j.withColumn("provider", F.coalesce(F.col("provider"), F.lit("none")))
            .withColumn("status", F.coalesce(F.col("status"), F.lit("unresolved"))))


def url_basename(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("basename", U.basename(F.col("image_url")))
