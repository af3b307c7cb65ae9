"""The release-URL link graph: typed edges, degrees and exclusivity.

Degrees always count the whole link table (pending edits, repeated links and
every provider's URLs included); computing them from filtered candidates
would admit ambiguous links. A handful of licence URLs are linked from a
large share of all rows, so every count is a ``groupBy`` whose partial
aggregation collapses the hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.sources.catalog import Catalog


def link_kinds(cat: Catalog) -> DataFrame:
    """link id -> (link_type_id, link_type name); both lookup tables are fixed-size."""
    lt = F.broadcast(cat.link_type.select(F.col("id").alias("link_type_id"),
                                          F.col("name").alias("link_type")))
    return (cat.link.select(F.col("id").alias("link_id_of_kind"),
                            F.col("link_type").alias("link_type_id"))
            .join(lt, "link_type_id"))


def typed_links(cat: Catalog) -> DataFrame:
    """Every link row whose link and link type exist, with the type's id and name."""
    kinds = link_kinds(cat)
    return (cat.l_release_url.join(kinds, F.col("link") == F.col("link_id_of_kind"))
            .drop("link_id_of_kind"))


def catalog_edges(cat: Catalog) -> DataFrame:
    """Links joined with their URL text, release gid and link type."""
    urls = cat.url.select(F.col("id").alias("url_id"), "url")
    rels = cat.releases.select(F.col("id").alias("release_id"), F.col("gid").alias("mbid"))
    return (typed_links(cat)
            .join(urls, F.col("entity1") == F.col("url_id"))
            .join(rels, F.col("entity0") == F.col("release_id"))
            .select(F.col("id").alias("link_id"), "release_id", "mbid", "url_id", "url",
                    "link_type_id", "link_type", "edits_pending", "last_updated"))


def _is_cover(name_col="link_type"):
    return F.col(name_col) == F.lit(P.COVER_ART_LINK)


def _not_license(name_col="link_type"):
    return F.col(name_col) != F.lit(P.LICENSE)


def link_degrees(cat: Catalog) -> DataFrame:
    """Per release and per URL: all links, cover links and non-licence links."""
    kinds = link_kinds(cat).select("link_id_of_kind", "link_type")
    typed = (cat.l_release_url.select("link", "entity0", "entity1")
             .join(kinds, F.col("link") == F.col("link_id_of_kind"), "left"))
    cover = F.count_if(F.coalesce(_is_cover(), F.lit(False)))
    nonlic = F.count_if(F.col("link_id_of_kind").isNotNull() & F.coalesce(_not_license(),
                                                                          F.lit(False)))

    def side(name, key):
        return (typed.groupBy(F.col(key).alias("id"))
                .agg(F.count(F.lit(1)).alias("all_links"), cover.alias("cover_links"),
                     nonlic.alias("non_license_links"))
                .select(F.lit(name).alias("side"), "id", "all_links", "cover_links",
                        "non_license_links"))

    return side("release", "entity0").unionByName(side("url", "entity1"))


def _cover_rows_with_url(cat: Catalog) -> DataFrame:
    urls = cat.url.select(F.col("id").alias("_uid"))
    return (typed_links(cat).where(_is_cover())
            .join(urls, F.col("entity1") == F.col("_uid"), "left_semi"))


def multi_cover_releases(cat: Catalog) -> DataFrame:
    return (_cover_rows_with_url(cat).groupBy(F.col("entity0").alias("release_id"))
            .agg(F.count(F.lit(1)).alias("cover_links")).where("cover_links > 1"))


def shared_cover_urls(cat: Catalog) -> DataFrame:
    return (_cover_rows_with_url(cat).groupBy(F.col("entity1").alias("url_id"))
            .agg(F.count(F.lit(1)).alias("cover_links")).where("cover_links > 1"))


def multi_link_releases(cat: Catalog) -> DataFrame:
    return (typed_links(cat).where(_not_license())
            .groupBy(F.col("entity0").alias("release_id"))
            .agg(F.count(F.lit(1)).alias("links")).where("links > 1"))


def shared_urls(cat: Catalog) -> DataFrame:
    return (cat.l_release_url.groupBy(F.col("entity1").alias("url_id"))
            .agg(F.count(F.lit(1)).alias("links")).where("links > 1"))


def exclusive_cover_links(cat: Catalog) -> DataFrame:
    """Cover links that are their release's only cover link and their URL's only one."""
    return (_cover_rows_with_url(cat)
            .join(multi_cover_releases(cat), F.col("entity0") == F.col("release_id"), "left_anti")
            .join(shared_cover_urls(cat), F.col("entity1") == F.col("url_id"), "left_anti")
            .select(F.col("id").alias("link_id"), F.col("entity0").alias("release_id"),
                    F.col("entity1").alias("url_id"), "edits_pending"))


def exclusive_store_links(cat: Catalog) -> DataFrame:
    """Non-licence links whose release has no other non-licence link and whose URL no other link."""
    return (typed_links(cat).where(_not_license())
            .join(multi_link_releases(cat), F.col("entity0") == F.col("release_id"), "left_anti")
            .join(shared_urls(cat), F.col("entity1") == F.col("url_id"), "left_anti")
            .select(F.col("id").alias("link_id"), F.col("entity0").alias("release_id"),
                    F.col("entity1").alias("url_id"), "link_type", "edits_pending"))


def digital_media_releases(cat: Catalog) -> DataFrame:
    """Releases with at least one medium formatted exactly 'Digital Media'."""
    digital = F.broadcast(cat.medium_format.where(F.col("name") == F.lit(P.DIGITAL_MEDIA))
                          .select(F.col("id").alias("format")))
    rels = cat.releases.select(F.col("id").alias("release"))
    return (cat.medium.select("release", "format").join(digital, "format")
            .groupBy("release").agg(F.count(F.lit(1)).alias("media"))
            .join(rels, "release")
            .select(F.col("release").alias("release_id"), "media"))


def releases_missing_art(cat: Catalog) -> DataFrame:
    absent = cat.release_meta.where(F.col("cover_art_presence") == F.lit(P.PRESENCE_ABSENT))
    return (cat.releases.join(absent.select("id"), "id", "left_semi")
            .select(F.col("id").alias("release_id"), F.col("gid").alias("mbid")))


def duplicate_edges(cat: Catalog) -> DataFrame:
    """Repeated links: one release, one URL, one link type, more than one row.

    Group sizes are counted first (a partial aggregation); only the link rows
    of repeated groups, a small set that adaptive execution can broadcast
    once measured, are gathered into sorted id lists.
    """
    links = cat.link.select(F.col("id").alias("_lid"), F.col("link_type").alias("link_type_id"))
    keyed = (cat.l_release_url.join(links, F.col("link") == F.col("_lid"))
             .select(F.col("entity0").alias("release_id"), F.col("entity1").alias("url_id"),
                     "link_type_id", "id"))
    keys = ["release_id", "url_id", "link_type_id"]
    repeated = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("links")).where("links > 1"))
    return (keyed.join(repeated.select(*keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("links"), F.array_sort(F.collect_list("id")).alias("link_ids")))
