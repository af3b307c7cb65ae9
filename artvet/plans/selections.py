"""Candidate selection: releases with exactly one trustworthy link to an image source.

One parameterised plan serves every provider. A selection names a URL
pattern and a link-type rule, an exclusivity rule over the whole link table,
optional catalogue conditions (digital medium, missing-art flag, matching
catalogue number, companion download link), the URL to emit and the order of
the resulting manifest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U
from artvet.operators import links as LK
from artvet.operators.ordering import ordered_positions
from artvet.sources.catalog import Catalog

COVER = "cover"
STORE = "store"


@dataclass(frozen=True)
class Selection:
    """One provider's candidate rule."""

    name: str
    url_pattern: str
    link_types: tuple[str, ...] = ()
    link_type_id: int | None = None
    exclusivity: str = COVER
    emit: Callable[[Column], Column] | None = None
    descending: bool = False
    remove_link: bool = True
    missing_art_flag: bool = False
    digital_media: bool = False
    catalog_number: bool = False
    companion: bool = False
    last_updated: bool = False


SELECTIONS: dict[str, Selection] = {s.name: s for s in [
    Selection("cdbaby", P.URL_CDBABY, (P.COVER_ART_LINK,), emit=U.cdbaby_image_url),
    Selection("liveweb", P.URL_LIVEWEB, (P.COVER_ART_LINK,), emit=U.liveweb_unwrap),
    Selection("liveweb_proxied", P.URL_LIVEWEB, (P.COVER_ART_LINK,)),
    Selection("web_archive", P.URL_WEB_ARCHIVE, (P.COVER_ART_LINK,), descending=True),
    Selection("archive_companion", P.URL_ARCHIVE_ITEM, (P.COVER_ART_LINK,),
              digital_media=True, companion=True, last_updated=True),
    Selection("archive_no_music", P.URL_ARCHIVE_ITEM, (P.COVER_ART_LINK,), descending=True,
              last_updated=True),
    Selection("jamendo", P.URL_JAMENDO, (P.DOWNLOAD_FOR_FREE,), exclusivity=STORE,
              remove_link=False, missing_art_flag=True, digital_media=True,
              catalog_number=True),
    Selection("beatport", P.URL_BEATPORT, (P.PURCHASE_FOR_DOWNLOAD,), exclusivity=STORE,
              remove_link=False, missing_art_flag=True, digital_media=True),
    Selection("itunes", P.URL_ITUNES, (P.PURCHASE_FOR_DOWNLOAD,), exclusivity=STORE,
              remove_link=False, missing_art_flag=True, digital_media=True),
    Selection("amazon", P.URL_AMAZON, link_type_id=P.AMAZON_ASIN_TYPE_ID, exclusivity=STORE,
              remove_link=False, missing_art_flag=True),
]}

MANIFEST_COLUMNS = ["mbid", "url", "source_url", "link_id", "rel", "position"]


STAGES = ("matched", "settled", "exclusive", "candidates")


def _tags(names: tuple[str, ...]) -> Column:
    """The selections whose URL pattern the URL text matches."""
    return F.filter(F.array(*[F.when(F.col("url").rlike(SELECTIONS[n].url_pattern), F.lit(n))
                              for n in names]), lambda x: x.isNotNull())


def _by_selection(values: dict[str, Column | bool], default: bool | None = False) -> Column:
    """A per-row value chosen by the row's selection name."""
    out = None
    for name, value in values.items():
        v = value if isinstance(value, Column) else F.lit(value)
        out = (F.when(F.col("selection") == name, v) if out is None
               else out.when(F.col("selection") == name, v))
    return out if default is None else out.otherwise(F.lit(default))


def _degrees(cat: Catalog, kinds: DataFrame, rules: Sequence[str] = (COVER, STORE)) -> tuple[DataFrame, DataFrame]:
    """Links per release (``_rid``) and per URL (``_xid``) over the whole link table, as each exclusivity rule counts them.

    Cover links count for both, if their URL row exists; only they (one release
    per URL, never the hub licence URLs) are joined with the URL table. The
    store rule counts a release's links of any type but licence, and a URL's
    links of every type. A URL linked from a large share of all rows collapses
    in the partial aggregation instead of loading one task.
    """
    typed = (cat.l_release_url.select("link", "entity0", "entity1")
             .join(kinds, F.col("link") == F.col("link_id_of_kind"), "left"))
    urls = cat.url.select(F.col("id").alias("_uid"))
    cover = (typed.where(F.col("link_type") == F.lit(P.COVER_ART_LINK))
             .join(urls, F.col("entity1") == F.col("_uid"), "left_semi"))
    links = {COVER: (cover, cover), STORE: (typed.where(F.col("link_type") != F.lit(P.LICENSE)), cat.l_release_url)}

    def counted(side: int, end: str, key: str) -> DataFrame:
        marked = [links[rule][side].select(F.col(end).alias(key), *[F.lit(int(r == rule)).cast("long").alias(r) for r in rules])
                  for rule in rules]
        return reduce(DataFrame.unionByName, marked).groupBy(key).agg(*[F.sum(r).alias(f"{key}_{r}") for r in rules])

    return counted(0, "entity0", "_rid"), counted(1, "entity1", "_xid")


def selection_rows(cat: Catalog, names: tuple[str, ...] | None = None) -> DataFrame:
    """Every link matching a selection's URL pattern, with its stage flags.

    One plan serves all selections: URLs are tagged with the patterns they
    match at the URL scan, the links to those URLs are joined once, degrees
    are aggregated once over the whole link table, and each selection's
    exclusivity rule and catalogue conditions become boolean columns.
    Columns: selection, link_id, entity0, entity1, source_url, mbid,
    last_updated, matched, settled, exclusive, candidate.
    """
    names = tuple(names or SELECTIONS)
    sels = [SELECTIONS[n] for n in names]
    kinds = (cat.link.select(F.col("id").alias("link_id_of_kind"),
                             F.col("link_type").alias("link_type_id"))
             .join(F.broadcast(cat.link_type.select(F.col("id").alias("link_type_id"),
                                                    F.col("name").alias("link_type"))),
                   "link_type_id", "left"))
    tagged = (cat.url.select(F.col("id").alias("_uid"), F.col("url").alias("source_url"),
                             _tags(names).alias("_tags"))
              .where(F.size("_tags") > 0))
    rels = cat.releases.select(F.col("id").alias("_rid0"), F.col("gid").alias("mbid"))
    edges = (cat.l_release_url.select(F.col("id").alias("link_id"), "link", "entity0", "entity1",
                                      "edits_pending", "last_updated")
             .join(tagged, F.col("entity1") == F.col("_uid"))
             .join(kinds, F.col("link") == F.col("link_id_of_kind"))
             .join(rels, F.col("entity0") == F.col("_rid0"))
             .select("link_id", "entity0", "entity1", "edits_pending", "last_updated",
                     "source_url", "mbid", "link_type_id", "link_type",
                     F.explode("_tags").alias("selection")))
    type_ok = _by_selection({
        s.name: (F.col("link_type_id") == F.lit(s.link_type_id)) if s.link_type_id is not None
        else F.col("link_type").isin(*s.link_types) for s in sels})
    rows = edges.withColumn("matched", F.coalesce(type_ok, F.lit(False))).where("matched")

    rules = sorted({s.exclusivity for s in sels})
    of_release, of_url = _degrees(cat, kinds, rules)
    rows = (rows.join(of_release, F.col("entity0") == F.col("_rid"), "left").drop("_rid")
            .join(of_url, F.col("entity1") == F.col("_xid"), "left").drop("_xid"))
    alone = {rule: (F.coalesce(f"_rid_{rule}", F.lit(0)) <= 1) & (F.coalesce(f"_xid_{rule}", F.lit(0)) <= 1) for rule in rules}
    settled = F.col("edits_pending") == 0
    rows = (rows.withColumn("settled", settled)
            .withColumn("exclusive", settled & _by_selection({s.name: alone[s.exclusivity] for s in sels})))

    ok = F.col("exclusive")
    if any(s.missing_art_flag for s in sels):
        absent = cat.release_meta.where(
            F.col("cover_art_presence") == F.lit(P.PRESENCE_ABSENT)).select(
            F.col("id").alias("_mid"), F.lit(True).alias("_absent")).dropDuplicates(["_mid"])
        rows = rows.join(absent, F.col("entity0") == F.col("_mid"), "left").drop("_mid")
        ok = ok & (~_by_selection({s.name: s.missing_art_flag for s in sels})
                   | F.coalesce("_absent", F.lit(False)))
    if any(s.digital_media for s in sels):
        digital = LK.digital_media_releases(cat).select(F.col("release_id").alias("_did"),
                                                        F.lit(True).alias("_digital"))
        rows = rows.join(digital, F.col("entity0") == F.col("_did"), "left").drop("_did")
        ok = ok & (~_by_selection({s.name: s.digital_media for s in sels})
                   | F.coalesce("_digital", F.lit(False)))
    if any(s.catalog_number for s in sels):
        needs = _by_selection({s.name: s.catalog_number for s in sels})
        labels = (cat.release_label.where(F.col("label") == F.lit(P.JAMENDO_LABEL_ID))
                  .select(F.col("release").alias("_lrel"), F.col("catalog_number").alias("_cat"))
                  .where(F.col("_cat").isNotNull()).distinct()
                  .withColumn("_label_ok", F.lit(True)))
        key = F.when(needs, U.jamendo_catalog_key(F.col("source_url")))
        rows = rows.join(labels, (F.col("entity0") == F.col("_lrel"))
                         & (U.spread_null_key(key, F.col("link_id")) == F.col("_cat")), "left")
        ok = ok & (~needs | F.coalesce("_label_ok", F.lit(False)))
    if any(s.companion for s in sels):
        needs = _by_selection({s.name: s.companion for s in sels})
        pages = _companion_pages(cat).distinct().withColumn("_companion", F.lit(True))
        page = F.when(needs, U.archive_details_url(F.col("source_url")))
        rows = rows.join(pages, (F.col("entity0") == F.col("_crel"))
                         & (U.spread_null_key(page, F.col("link_id")) == F.col("_cpage")), "left")
        ok = ok & (~needs | F.coalesce("_companion", F.lit(False)))
    return rows.withColumn("candidate", ok).select(
        "selection", "link_id", "entity0", "entity1", "source_url", "mbid", "last_updated",
        "matched", "settled", "exclusive", "candidate")


def _companion_pages(cat: Catalog) -> DataFrame:
    """(release, item page) for every free or CC download link, pending or not."""
    kinds = LK.link_kinds(cat).where(
        F.col("link_type").isin(P.DOWNLOAD_FOR_FREE, P.CC_DOWNLOAD))
    urls = cat.url.select(F.col("id").alias("_cuid"), "url")
    return (cat.l_release_url.select("link", "entity0", "entity1")
            .join(kinds, F.col("link") == F.col("link_id_of_kind"))
            .join(urls, F.col("entity1") == F.col("_cuid"))
            .select(F.col("entity0").alias("_crel"),
                    U.archive_www_host(F.col("url")).alias("_cpage")))


def manifest_rows(cat: Catalog, names: tuple[str, ...]) -> DataFrame:
    """Unordered manifest rows of the named selections."""
    rows = selection_rows(cat, names).where("candidate")
    emitted = _by_selection({n: SELECTIONS[n].emit(F.col("source_url")) if SELECTIONS[n].emit
                             else F.col("source_url") for n in names}, default=None)
    rel = F.when(_by_selection({n: SELECTIONS[n].remove_link for n in names}), F.col("link_id"))
    desc = _by_selection({n: SELECTIONS[n].descending for n in names})
    return rows.select("selection", "mbid", emitted.alias("url"), "source_url", "link_id",
                       rel.cast("long").alias("rel"), "last_updated", desc.alias("_desc"))


def _order_keys(descending: Column | bool) -> list[Column]:
    """Binary order of the stored URL, ascending or descending, then link id."""
    desc = F.lit(descending) if isinstance(descending, bool) else descending
    return [F.when(~desc, F.col("source_url")).asc(),
            F.when(desc, F.col("source_url")).desc(),
            F.col("link_id").asc()]


def all_candidates(cat: Catalog, names: tuple[str, ...] | None = None) -> DataFrame:
    """Every named selection's manifest in one plan, numbered per selection."""
    names = tuple(names or SELECTIONS)
    ranked = ordered_positions(manifest_rows(cat, names), _order_keys(F.col("_desc")),
                               group=["selection"])
    return ranked.select("selection", "link_id", "mbid", "url", "source_url", "rel", "position",
                         "last_updated")


def candidates(cat: Catalog, sel: Selection | str) -> DataFrame:
    """The manifest of one selection, with its 1-based position."""
    sel = SELECTIONS[sel] if isinstance(sel, str) else sel
    cols = MANIFEST_COLUMNS + (["last_updated"] if sel.last_updated else [])
    return all_candidates(cat, (sel.name,)).select(*cols)


def candidate_funnel(cat: Catalog) -> DataFrame:
    """Links surviving each selection stage, per selection (zero rows included)."""
    names = list(SELECTIONS)
    counts = (selection_rows(cat).groupBy("selection")
              .agg(*[F.count_if(F.col(c)).alias(n) for c, n in
                     zip(["matched", "settled", "exclusive", "candidate"], STAGES)]))
    every = cat.link_type.sparkSession.createDataFrame([(n,) for n in names], "selection string")
    return (every.join(counts, "selection", "left")
            .select("selection", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                   for n in STAGES]))


def provider_url_matches(cat: Catalog) -> DataFrame:
    """Every catalogue URL tagged with each selection pattern it matches."""
    pats = [("cdbaby", P.URL_CDBABY), ("liveweb", P.URL_LIVEWEB),
            ("web_archive", P.URL_WEB_ARCHIVE), ("archive", P.URL_ARCHIVE_ITEM),
            ("jamendo", P.URL_JAMENDO), ("beatport", P.URL_BEATPORT),
            ("itunes", P.URL_ITUNES), ("amazon", P.URL_AMAZON)]
    tags = F.filter(F.array(*[F.when(F.col("url").rlike(p), F.lit(n)) for n, p in pats]),
                    lambda x: x.isNotNull())
    return (cat.url.select(F.col("id").alias("url_id"), F.explode(tags).alias("selection")))


def jamendo_catalog_match(cat: Catalog) -> DataFrame:
    """Free-download album links checked against their release's label catalogue numbers."""
    urls = cat.url.where(F.col("url").rlike(P.URL_JAMENDO)).select(
        F.col("id").alias("_uid"), F.col("url"))
    labels = (cat.release_label.where(F.col("label") == F.lit(P.JAMENDO_LABEL_ID))
              .select(F.col("release").alias("_lrel"), F.col("catalog_number").alias("_cat"))
              .where(F.col("_cat").isNotNull()).distinct())
    links = (cat.l_release_url.join(urls, F.col("entity1") == F.col("_uid"))
             .select(F.col("id").alias("link_id"), F.col("entity0").alias("release_id"),
                     U.jamendo_catalog_key(F.col("url")).alias("catalog_key")))
    hits = (links.join(labels, (F.col("release_id") == F.col("_lrel"))
                       & (F.col("catalog_key") == F.col("_cat")), "left_semi")
            .select("link_id", F.lit(True).alias("_hit")))
    return (links.join(hits, "link_id", "left")
            .select("link_id", "release_id", "catalog_key",
                    F.coalesce("_hit", F.lit(False)).alias("matched")))


def archive_cover_links(cat: Catalog) -> DataFrame:
    """Each cover link to an archive item's image: link_id, release_id, the item's page and its listing URL."""
    urls = cat.url.where(F.col("url").rlike(P.URL_ARCHIVE_ITEM)).select(
        F.col("id").alias("_uid"), "url")
    kinds = LK.link_kinds(cat).where(F.col("link_type") == F.lit(P.COVER_ART_LINK))
    return (cat.l_release_url.join(urls, F.col("entity1") == F.col("_uid"))
            .join(kinds, F.col("link") == F.col("link_id_of_kind"))
            .select(F.col("id").alias("link_id"), F.col("entity0").alias("release_id"),
                    U.archive_details_url(F.col("url")).alias("details_url"),
                    U.archive_listing_url(F.col("url")).alias("listing_url")))


def archive_companion_match(cat: Catalog) -> DataFrame:
    """Each archive cover link's item page, listing URL and whether a companion link exists."""
    links = archive_cover_links(cat)
    pages = _companion_pages(cat).distinct()
    hits = (links.join(pages, (F.col("release_id") == F.col("_crel"))
                       & (F.col("details_url") == F.col("_cpage")), "left_semi")
            .select("link_id", F.lit(True).alias("_hit")))
    return (links.join(hits, "link_id", "left")
            .select("link_id", "details_url", "listing_url",
                    F.coalesce("_hit", F.lit(False)).alias("has_companion")))
