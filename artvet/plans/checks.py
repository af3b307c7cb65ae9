"""Catalogue health checks and catalogue-wide reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.operators.links import link_kinds
from artvet.plans.decide import releases_with_art
from artvet.sources.catalog import CATALOG_TABLES, Catalog

# (table, check, column, referenced table); reference checks skip null values.
REFERENCE_CHECKS = [
    ("l_release_url", "unknown_release", "entity0", "releases"),
    ("l_release_url", "unknown_url", "entity1", "url"),
    ("l_release_url", "unknown_link", "link", "link"),
    ("link", "unknown_link_type", "link_type", "link_type"),
    ("medium", "unknown_release", "release", "releases"),
    ("medium", "unknown_format", "format", "medium_format"),
    ("release_meta", "unknown_release", "id", "releases"),
    ("release_label", "unknown_release", "release", "releases"),
]


def _stack(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
    """One (table_name, check_name, bad_rows) row per check column of a one-row frame."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return df.selectExpr(f"'{table}' AS table_name",
                         f"stack({len(checks)}, {pairs}) AS (check_name, bad_rows)")


def catalog_validate(cat: Catalog) -> DataFrame:
    """Every key and reference check of the nine catalogue tables, zero counts included.

    Per table, one aggregation counts repeated and null keys; per reference,
    an anti join finds the keys that the referenced table lacks.
    """
    parts = []
    for name in CATALOG_TABLES:
        df = getattr(cat, name)
        key = df.columns[0]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        checks = counts.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                       F.lit(0)).cast("long").alias("repeated_key"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("null_key"))
        parts.append(_stack(checks, name, ["repeated_key", "null_key"]))
    for table, check, col, ref in REFERENCE_CHECKS:
        # Counted per key first, so a key that many rows name is one row of the join.
        keys = getattr(cat, table).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        missing = keys.join(getattr(cat, ref).select(F.col("id").alias("_key")), "_key", "left_anti")
        parts.append(_stack(missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias(check)), table, [check]))
    return reduce(DataFrame.unionByName, parts)


def assert_catalog_valid(cat: Catalog) -> DataFrame:
    """Runs every check and raises when any key or reference check fails."""
    report = catalog_validate(cat)
    bad = report.where(F.col("bad_rows") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.bad_rows}" for r in bad)
        raise ValueError(f"catalogue checks failed: {detail}")
    return report


def presence_snapshot_mismatch(cat: Catalog, existing_art: DataFrame) -> DataFrame:
    """Releases whose art flag disagrees with the existing-art snapshot."""
    art = releases_with_art(existing_art)
    rel = (cat.releases.join(cat.release_meta.select(F.col("id"), "cover_art_presence"), "id")
           .join(art, F.col("gid") == F.col("mbid"), "left"))
    images = F.coalesce(F.col("images"), F.lit(0))
    flag = F.col("cover_art_presence")
    return (rel.where(((flag == "absent") & (images > 0)) | ((flag == "present") & F.col("mbid").isNull()))
            .select(F.col("id").alias("release_id"), F.col("gid").alias("mbid"),
                    "cover_art_presence", images.cast("long").alias("images"),
                    F.coalesce(F.col("fronts"), F.lit(0)).cast("long").alias("fronts")))


def approx_top_linked_urls(cat: Catalog, k: int = 20) -> DataFrame:
    """The k URLs linked most often, with their link counts.

    Counts are aggregated partially map-side (the hub URLs collapse before
    the shuffle) and the top k is a bounded top-k, so the estimate is exact.
    """
    counts = cat.l_release_url.groupBy(F.col("entity1").alias("url_id")).agg(
        F.count(F.lit(1)).alias("est_links"))
    return counts.orderBy(F.col("est_links").desc(), F.col("url_id")).limit(k)


def approx_distinct_releases_by_link_type(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct releases per link type name (HyperLogLog++, ~1% error)."""
    kinds = link_kinds(cat).select("link_id_of_kind", "link_type")
    return (cat.l_release_url.select("link", "entity0")
            .join(kinds, F.col("link") == F.col("link_id_of_kind"))
            .groupBy("link_type")
            .agg(F.approx_count_distinct("entity0", rsd).cast("double").alias("est_releases")))
