"""Hand-made manifest lines corrected where the catalogue leaves no doubt.

Editors mistype ids, pad them with spaces or name a link of another release. A
field is changed only if exactly one value fits; what stays unsafe is reported
with its problems and left to a person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.operators.links import typed_links
from artvet.operators.manifest import FIELDS, manifest_read, normalized_rel
from artvet.plans.reports import with_problems
from artvet.sources.catalog import Catalog


def _plain(text: Column) -> Column:
    """The text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))


def _repaired_types(types: Column) -> Column:
    names = F.create_map(*[F.lit(x) for name in P.ART_TYPE_IDS for x in (name.lower(), name)])
    return F.array_join(F.transform(F.split(types, ",", -1), lambda x: F.coalesce(F.try_element_at(names, _plain(x)), x)), ",")


def repaired_manifest(lines: DataFrame, cat: Catalog) -> DataFrame:
    """Manifest rows after repair: file, line_no, line (as it was), the five fields, changed and problems.

    An unknown mbid becomes the only one that equals it but for case and outer
    spaces, else that of the only release with a link to the row's URL. Type
    names lose wrong case and outer spaces. A link to remove that is not one of
    the release's becomes its only cover link to the URL, or null. Repairing
    repaired lines changes nothing.
    """
    rows = manifest_read(lines, keep=("line",))
    gids = cat.releases.where(F.col("gid").isNotNull()).select("id", "gid")
    known = gids.select(F.col("gid").alias("_known")).distinct()
    alike = (known.groupBy(_plain(F.col("_known")).alias("_plain")).agg(F.min("_known").alias("_alike"), F.count(F.lit(1)).alias("_n"))
             .where("_n = 1").drop("_n"))
    wanted = rows.where("url IS NOT NULL").select("url").distinct()
    urls = cat.url.join(wanted, "url", "left_semi").select(F.col("id").alias("entity1"), "url")
    links = (typed_links(cat).select(F.col("id").alias("link_id"), "link_type", "entity0", "entity1").join(urls, "entity1")
             .join(gids, F.col("entity0") == F.col("id")).select("link_id", "link_type", "entity0", "url", "gid"))
    owners = (cat.l_release_url.select("entity0", "entity1").join(urls, "entity1").select("url", "entity0").distinct()
              .join(gids, F.col("entity0") == F.col("id")).groupBy(F.col("url").alias("_owned"))
              .agg(F.min("gid").alias("_owner"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n"))
    rows = (rows.join(known, F.col("mbid") == F.col("_known"), "left").join(alike, _plain(F.col("mbid")) == F.col("_plain"), "left")
            .join(owners, F.col("url") == F.col("_owned"), "left")
            .withColumn("_mbid", F.coalesce("_known", "_alike", "_owner", "mbid"))
            .withColumn("_sure", F.coalesce("_known", "_alike", "_owner").isNotNull()).withColumn("_rel", normalized_rel()))

    named = rows.where(F.col("_rel").isNotNull()).select("_rel").distinct()
    own = (cat.l_release_url.select(F.col("id").cast("string").alias("_rel"), "entity0").join(named, "_rel", "left_semi")
           .join(gids, F.col("entity0") == F.col("id")).select(F.col("_rel").alias("_own"), F.col("gid").alias("_of")))
    covers = (links.where(F.col("link_type") == F.lit(P.COVER_ART_LINK)).groupBy(F.col("gid").alias("_for"), F.col("url").alias("_to"))
              .agg(F.min("link_id").cast("string").alias("_cover"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n"))
    rows = (rows.join(own, (F.col("_rel") == F.col("_own")) & (F.col("_mbid") == F.col("_of")), "left")
            .join(covers, (F.col("_mbid") == F.col("_for")) & (F.col("url") == F.col("_to")), "left"))
    fixed = {"mbid": F.col("_mbid"), "types": _repaired_types(F.col("types")),
             "rel": F.when(F.col("_rel").isNull() | ~F.col("_sure") | F.col("_own").isNotNull(), F.col("rel")).otherwise(F.col("_cover"))}
    changed = F.array_compact(F.array(*[F.when(~value.eqNullSafe(F.col(name)), name) for name, value in fixed.items()]))
    return with_problems(rows.select("file", "line_no", "line", *[fixed.get(f, F.col(f)).alias(f) for f in FIELDS],
                                     changed.alias("changed")), cat)


def write_repaired_manifest(repaired: DataFrame, manifest_path: str, quarantine_path: str) -> None:
    """Writes the repaired lines without problems as manifest text, and the original text of the others to a quarantine.

    The manifest's part files, read by name, hold the lines in (file, line_no) order.
    """
    repaired = repaired.checkpoint(eager=True)
    text = F.array_join(F.array(*[F.coalesce(f, F.lit("")) for f in FIELDS]), "\t")
    (repaired.where(F.size("problems") == 0).orderBy("file", "line_no").select(text)
     .write.mode("overwrite").text(manifest_path))
    (repaired.where(F.size("problems") > 0).select("file", "line_no", "line", "problems")
     .write.mode("overwrite").parquet(quarantine_path))
