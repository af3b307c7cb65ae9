"""Reports for the people who look after the catalogue and its manifests.

Which links are dead, which images are probably placeholders, what stops each
release from getting artwork, and which hand-made manifest lines are unsafe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U
from artvet.operators.components import connected_components
from artvet.operators.images import blocklist
from artvet.operators.links import link_kinds
from artvet.operators.manifest import art_type_ids, manifest_read, normalized_rel
from artvet.operators.resolve import resolve_distinct
from artvet.plans.selections import provider_url_matches
from artvet.sources.catalog import Catalog


def dead_links(cat: Catalog, responses: DataFrame) -> DataFrame:
    """Linked URLs whose latest fetch failed: since when, and how many releases link to them.

    Only statuses and times are read from the fetch log, never bodies.
    """
    fetches = responses.where(F.col("url").isNotNull()).select("url", "status", "fetched_at")
    failed = (fetches.groupBy("url")
              .agg(F.max_by("status", "fetched_at").alias("status"),
                   F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_ok"))
              .where(F.col("status") != 200))
    since = (fetches.select("url", "fetched_at").join(failed.select("url", "last_ok"), "url")
             .where(F.col("last_ok").isNull() | (F.col("fetched_at") > F.col("last_ok")))
             .groupBy("url").agg(F.min("fetched_at").alias("failing_since")))
    ids = cat.url.join(failed.select("url"), "url").select(F.col("id").alias("entity1"), "url").distinct()
    linked = (cat.l_release_url.select("entity0", "entity1").join(ids, "entity1")
              .select("url", "entity0").distinct()
              .groupBy("url").agg(F.count("entity0").alias("releases")))
    return (failed.join(since, "url").join(linked, "url")
            .select("url", "status", "last_ok", "failing_since", "releases"))


def linked_images(cat: Catalog, facts: DataFrame) -> DataFrame:
    """entity0, target, md5, width and height: the images that each release's links lead to, repeats included.

    A link leads to its own URL, to the rewrites that the selections emit and to
    the image it resolves to.
    """
    resolved = resolve_distinct(cat.url.where(F.col("url").isNotNull()), facts)
    targets = F.array_distinct(F.array_compact(F.array(
        F.col("url"), U.cdbaby_image_url(F.col("url")), U.liveweb_unwrap(F.col("url")), F.col("image_url"))))
    leads = resolved.select("url", F.explode(targets).alias("target"))
    images = (facts.where((F.col("status") == 200) & (F.col("format") == "jpeg") & (F.col("width") > 0) & (F.col("height") > 0))
              .select(F.col("url").alias("target"), "md5", "width", "height"))
    shown = cat.url.join(leads.join(images, "target"), "url").select(
        F.col("id").alias("entity1"), "target", "md5", "width", "height")
    return (cat.l_release_url.select("entity0", "entity1").join(shown, "entity1").drop("entity1"))


def placeholder_candidates(cat: Catalog, facts: DataFrame, min_releases: int = 10) -> DataFrame:
    """Images that the links of at least ``min_releases`` releases lead to, by digest.

    Digests already known as placeholders are left out.
    """
    return (linked_images(cat, facts).where(~F.col("md5").isin(*blocklist()))
            .groupBy("md5").agg(F.count_distinct("entity0").alias("releases"),
                                F.count_distinct("target").alias("urls"),
                                F.max("width").alias("width"), F.max("height").alias("height"),
                                F.min("target").alias("example_url"))
            .where(F.col("releases") >= min_releases))


def other_releases(covers: DataFrame, cat: Catalog, facts: DataFrame) -> DataFrame:
    """``covers`` (mbid, md5 and any others) with other_releases: how many more releases lead to the same image.

    All releases of an image are counted once and a cover's own are taken off,
    so that an image shared by very many releases needs no row for each pair.
    """
    wanted = covers.select("md5").distinct()
    shown = linked_images(cat, facts).join(wanted, "md5", "left_semi").select("md5", "entity0").distinct()
    own = (shown.join(cat.releases, F.col("entity0") == F.col("id")).groupBy("md5", F.col("gid").alias("mbid"))
           .agg(F.count(F.lit(1)).alias("_own")))
    return (covers.join(shown.groupBy("md5").agg(F.count(F.lit(1)).alias("_all")), "md5", "left").join(own, ["md5", "mbid"], "left")
            .withColumn("other_releases", F.coalesce("_all", F.lit(0)) - F.coalesce("_own", F.lit(0))).drop("_all", "_own"))


def linked_release_groups(cat: Catalog) -> DataFrame:
    """Releases that share linked URLs, directly or through one another: the release, its group and the group's size.

    Licence links count for nothing. Each URL text joins its releases to the
    lowest of them, so a URL shared by many costs one link for each.
    """
    kinds = link_kinds(cat).where(F.col("link_type") != F.lit(P.LICENSE)).select("link_id_of_kind")
    urls = cat.url.where(F.col("url").isNotNull()).select(F.col("id").alias("entity1"), "url")
    linked = (cat.l_release_url.select("link", "entity0", "entity1").join(kinds, F.col("link") == F.col("link_id_of_kind"))
              .join(urls, "entity1").select("url", "entity0").distinct())
    shared = (linked.groupBy("url").agg(F.min("entity0").alias("lowest"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("url", "lowest").checkpoint(eager=True))
    parts = connected_components(linked.join(shared, "url").select(F.col("entity0").alias("a"), F.col("lowest").alias("b")))
    members = parts.union(parts.select("component", "component").distinct())
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("releases"))
    urls_of = (shared.join(members, F.col("lowest") == F.col("node")).groupBy("component")
               .agg(F.count(F.lit(1)).alias("shared_urls")))
    return (members.join(sizes, "component").join(urls_of, "component")
            .select(F.col("node").alias("release_id"), F.col("component").alias("group_id"), "releases", "shared_urls"))


def artwork_backlog(cat: Catalog, art: DataFrame, vetted: DataFrame) -> DataFrame:
    """Every release without artwork, how far the jobs get with it and what stops them.

    ``vetted`` holds all jobs' candidates with their reasons before any budget.
    """
    reasons = (vetted.where(F.col("mbid").isNotNull()).groupBy("mbid")
               .agg(F.sort_array(F.collect_set("pre_reason")).alias("reasons")))
    matched = provider_url_matches(cat).select(F.col("url_id").alias("entity1")).distinct()
    sourced = (cat.l_release_url.select("entity0", "entity1").join(matched, "entity1")
               .select(F.col("entity0").alias("id")).distinct().withColumn("_sourced", F.lit(True)))
    bare = (cat.releases.select("id", F.col("gid").alias("mbid"))
            .join(art.select("mbid"), "mbid", "left_anti"))
    state = (F.when(F.array_contains("reasons", "accepted"), "ready")
             .when(F.col("reasons").isNotNull(), "rejected")
             .when(F.col("_sourced"), "unselected").otherwise("no_source"))
    return (bare.join(reasons, "mbid", "left").join(sourced, "id", "left")
            .select(F.col("id").alias("release_id"), "mbid", state.alias("state"),
                    F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")))


def checked_manifest(lines: DataFrame, cat: Catalog) -> DataFrame:
    """Manifest lines with their problems: file, line_no, line, problems (empty for a clean line)."""
    return with_problems(manifest_read(lines, keep=("line",)), cat).select("file", "line_no", "line", "problems")


def with_problems(rows: DataFrame, cat: Catalog) -> DataFrame:
    """Manifest rows with ``problems``, an array that is empty for a clean row.

    A row is unsafe when its release, its artwork types or the link to remove
    are unknown, when that link belongs to another release, when it names no
    image, or when an earlier row already adds the same image to the release.
    Ids and links are compared as exact text.
    """
    columns = rows.columns
    rows = art_type_ids(rows).withColumn("_rel", normalized_rel())
    known = cat.releases.select(F.col("gid").alias("_gid")).where("_gid IS NOT NULL").distinct()
    named = rows.where("_rel IS NOT NULL").select("_rel", "mbid").distinct()
    owners = cat.releases.select(F.col("id").alias("_owner"), F.col("gid").alias("_own")).distinct()
    links = cat.l_release_url.select(F.col("id").cast("string").alias("_rel"), "entity0")
    removals = (named.join(links, "_rel")
                .join(owners, (F.col("entity0") == F.col("_owner")) & (F.col("mbid") == F.col("_own")), "left")
                .groupBy(F.col("_rel").alias("_link"), F.col("mbid").alias("_for"))
                .agg(F.bool_or(F.col("_owner").isNull()).alias("_foreign")))
    place = F.struct("file", "line_no")
    repeats = (rows.where((F.col("mbid") != "") & (F.col("url") != ""))
               .groupBy(F.col("mbid").alias("_m"), F.col("url").alias("_u"))
               .agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    out = (rows.join(known, F.col("mbid") == F.col("_gid"), "left")
           .join(removals, (F.col("_rel") == F.col("_link")) & F.col("mbid").eqNullSafe(F.col("_for")), "left")
           .join(repeats, (F.col("mbid") == F.col("_m")) & (F.col("url") == F.col("_u")), "left"))
    problems = [
        ("unknown_release", F.col("_gid").isNull()),
        ("no_source", F.coalesce(F.col("url") == "", F.lit(True))),
        ("unknown_type", F.size("unknown_types") > 0),
        ("unknown_link", F.col("_rel").isNotNull() & F.col("_link").isNull()),
        ("foreign_link", F.col("_foreign")),
        ("repeated_image", place > F.col("_first")),
    ]
    found = F.array_compact(F.array(*[F.when(test, name) for name, test in problems]))
    return out.select(*columns, found.alias("problems"))


def write_checked_manifest(checked: DataFrame, manifest_path: str, quarantine_path: str) -> None:
    """Writes the clean lines as manifest text and the others, with their problems, to a quarantine.

    The manifest's part files, read by name, hold the lines in (file, line_no) order.
    """
    checked = checked.checkpoint(eager=True)
    (checked.where(F.size("problems") == 0).orderBy("file", "line_no").select("line")
     .write.mode("overwrite").text(manifest_path))
    checked.where(F.size("problems") > 0).write.mode("overwrite").parquet(quarantine_path)
