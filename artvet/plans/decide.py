"""Vetting manifest rows and applying the ordered upload budget.

Every row gets exactly one reason, the first that holds, in this order:
over_budget, has_art, listing_rejected, unresolved / placeholder_url,
no_basename, fetch_failed, not_jpeg, too_small, no_dimensions,
placeholder_hash, accepted.

Vetting is a handful of left joins of the manifest against small, per-key
tables (art per release, listing counts per item, resolution per URL, image
facts per URL). The budget then marks every row after the max-th accepted
one; that row is found by a distributed sort of the accepted rows' keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U
from artvet.operators.images import blocklist
from artvet.operators.listings import listing_gates
from artvet.operators.ordering import ordered_positions
from artvet.operators.resolve import resolve_urls

REASONS = ("over_budget", "has_art", "listing_rejected", "unresolved", "placeholder_url",
           "no_basename", "fetch_failed", "not_jpeg", "too_small", "no_dimensions",
           "placeholder_hash", "accepted")
# Reasons decided after the image was fetched; only these report its dimensions.
IMAGE_REASONS = ("not_jpeg", "too_small", "no_dimensions", "placeholder_hash", "accepted")


@dataclass(frozen=True)
class Params:
    """The knobs of one run."""

    max: int = P.DEFAULT_MAX
    min_px: int = 0
    front_only: bool = False
    single_image: bool = False
    no_music: bool = False
    extra_blocklist: tuple[str, ...] = field(default_factory=tuple)


def releases_with_art(existing_art: DataFrame) -> DataFrame:
    """Per mbid: distinct images and distinct front images in the snapshot.

    Copies are collapsed per (mbid, image) first; the second aggregation is
    partial map-side, so a release with very many images does not load one task.
    """
    per_image = (existing_art.groupBy("mbid", "id")
                 .agg(F.max(F.coalesce(F.col("is_front"), F.lit(False))).alias("_front")))
    return (per_image.groupBy("mbid")
            .agg(F.count(F.lit(1)).alias("images"), F.count_if(F.col("_front")).alias("fronts")))


def art_from_submissions(submissions: DataFrame) -> DataFrame:
    """Earlier submissions as art rows: (mbid, is_front) with fronts from type ids."""
    return submissions.select("mbid", F.array_contains(F.col("type_ids"), P.FRONT_TYPE_ID)
                              .alias("is_front"))


def art_state(existing_art: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per mbid: images and fronts, counting earlier runs' submissions as art."""
    art = releases_with_art(existing_art)
    if earlier is None:
        return art
    sub = (art_from_submissions(earlier).groupBy("mbid")
           .agg(F.count(F.lit(1)).alias("images"), F.count_if(F.col("is_front")).alias("fronts")))
    return (art.unionByName(sub).groupBy("mbid")
            .agg(F.sum("images").alias("images"), F.sum("fronts").alias("fronts")))


PARAM_COLUMNS = ("_min_px", "_front_only", "_single_image", "_no_music")


def with_params(rows: DataFrame, params: Params) -> DataFrame:
    """Attaches one run's gates to every row as literal columns."""
    return (rows.withColumn("_min_px", F.lit(params.min_px))
            .withColumn("_front_only", F.lit(params.front_only))
            .withColumn("_single_image", F.lit(params.single_image))
            .withColumn("_no_music", F.lit(params.no_music)))


def vet(rows: DataFrame, facts: DataFrame, art: DataFrame, params: Params | None = None,
        extra_blocklist: tuple[str, ...] = (), gated: bool = True,
        local: DataFrame | None = None) -> DataFrame:
    """Adds image_url, the pre-budget ``pre_reason``, and image facts to each row.

    ``rows`` needs ``mbid`` and ``url``; every other column is carried
    through. Gates come from ``params``, or, when it is None, from the
    per-row columns ``_min_px``, ``_front_only``, ``_single_image`` and
    ``_no_music``, so that rows of several jobs are vetted by one plan;
    ``gated`` says whether any row has a listing gate on (only then are the
    listing counts joined). ``local`` holds the facts of stored image files
    (see :mod:`artvet.sources.assets`): a row whose url names one uses that
    file as it is, with no resolution, fetch or minimum size, and is tagged
    ``source = 'local'``; every other row is ``'remote'``.
    """
    if params is not None:
        rows = with_params(rows, params)
        gated = params.single_image or params.no_music
        extra_blocklist = tuple(params.extra_blocklist) + tuple(extra_blocklist)
    held = art.where(F.col("images") > 0).select(
        F.col("mbid").alias("_art_mbid"), (F.col("fronts") > 0).alias("_has_front"))
    out = rows.join(held, F.col("mbid") == F.col("_art_mbid"), "left")
    has_art = F.when(F.col("_front_only"), F.col("_has_front")).otherwise(
        F.col("_art_mbid").isNotNull())
    out = out.withColumn("_has_art", F.coalesce(has_art, F.lit(False))).drop("_art_mbid", "_has_front")
    if gated:
        out = listing_gates(out, facts)
    else:
        out = out.withColumn("single_image", F.lit(True)).withColumn("no_music", F.lit(True))
    out = resolve_urls(out, facts)
    images = facts.select(F.col("url").alias("_img_url"), F.col("status").alias("http_status"),
                          "format", "width", "height", "md5")
    out = out.join(images, U.spread_null_key(F.col("image_url"), F.col("url")) == F.col("_img_url"),
                   "left").drop("_img_url")
    if local is not None:
        stored = local.select(F.col("path").alias("_lpath"),
                              *[F.col(c).alias(f"_l{c}") for c in ("format", "width", "height", "md5")])
        out = out.join(stored, F.col("url") == F.col("_lpath"), "left")
        is_local = F.col("_lpath").isNotNull()
        for c in ("format", "width", "height", "md5"):
            out = out.withColumn(c, F.when(is_local, F.col(f"_l{c}")).otherwise(F.col(c)))
        out = (out.withColumn("image_url", F.when(is_local, F.col("url")).otherwise(F.col("image_url")))
               .withColumn("source", F.when(is_local, "local").otherwise("remote"))
               .drop("_lpath", "_lformat", "_lwidth", "_lheight", "_lmd5"))
    else:
        out = out.withColumn("source", F.lit("remote"))
    remote = F.col("source") == "remote"
    listing_ok = ((~F.col("_single_image") | F.col("single_image"))
                  & (~F.col("_no_music") | F.col("no_music")))
    w, h, px = F.col("width"), F.col("height"), F.col("_min_px")
    small = remote & (px > 0) & ((w < px) | (h < px))
    reason = (F.when(F.col("_has_art"), "has_art")
              .when(~listing_ok, "listing_rejected")
              .when(remote & (F.col("status") != "ok"), F.col("status"))
              .when(remote & U.basename(F.col("image_url")).isNull(), "no_basename")
              .when(remote & F.coalesce(F.col("http_status") != 200, F.lit(True)), "fetch_failed")
              .when(F.coalesce(F.col("format") != "jpeg", F.lit(True)), "not_jpeg")
              .when(F.coalesce(small, F.lit(False)), "too_small")
              .when(w.isNull() | h.isNull() | (w == 0) | (h == 0), "no_dimensions")
              .when(F.col("md5").isin(*blocklist(extra_blocklist)), "placeholder_hash")
              .otherwise("accepted"))
    return (out.withColumn("pre_reason", reason)
            .drop("_has_art", "single_image", "no_music", *PARAM_COLUMNS))


def _key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def apply_budget(vetted: DataFrame, order: Sequence[str], max_accepted: int) -> DataFrame:
    """Adds ``reason``: over_budget for every row after the max-th accepted one.

    ``order`` must identify a row. Dimensions are kept only for image reasons.
    """
    if max_accepted <= 0:
        out = vetted.withColumn("reason", F.lit("over_budget"))
    else:
        accepted = vetted.where(F.col("pre_reason") == "accepted").select(*order)
        numbered = ordered_positions(accepted, [F.col(c) for c in order], position="_n")
        cutoff = numbered.where(F.col("_n") == max_accepted).agg(F.max(_key(order)).alias("_cut"))
        over = F.coalesce(_key(order) > cutoff.scalar(), F.lit(False))
        out = vetted.withColumn("reason", F.when(over, "over_budget").otherwise(F.col("pre_reason")))
    image_reason = F.col("reason").isin(*IMAGE_REASONS)
    return (out.withColumn("x_dim", F.when(image_reason, F.col("width")).cast("int"))
            .withColumn("y_dim", F.when(image_reason, F.col("height")).cast("int")))


def apply_grouped_budget(vetted: DataFrame, group: str, order: Sequence[str],
                         max_accepted: int) -> DataFrame:
    """Per ``group`` value, over_budget for every row after its max-th accepted one.

    The accepted keys are numbered within their group by a distributed sort; the
    max-th key of each group is its cutoff. The cutoffs (one row per group;
    groups are jobs, a parameter-sized set) are broadcast back. ``vetted``
    should be materialised, since it is read twice.
    """
    key = _key(order)
    if max_accepted <= 0:
        out = vetted.withColumn("reason", F.lit("over_budget"))
    else:
        accepted = vetted.where(F.col("pre_reason") == "accepted").select(group, *order)
        numbered = ordered_positions(accepted, [F.col(c) for c in order], group=[group], position="_n")
        cuts = numbered.where(F.col("_n") == max_accepted).select(group, key.alias("_cut"))
        joined = vetted.join(F.broadcast(cuts), group, "left")
        over = F.coalesce(key > F.col("_cut"), F.lit(False))
        out = joined.withColumn("reason", F.when(over, "over_budget")
                                .otherwise(F.col("pre_reason"))).drop("_cut")
    image_reason = F.col("reason").isin(*IMAGE_REASONS)
    return (out.withColumn("x_dim", F.when(image_reason, F.col("width")).cast("int"))
            .withColumn("y_dim", F.when(image_reason, F.col("height")).cast("int")))


def decide(rows: DataFrame, facts: DataFrame, art: DataFrame, params: Params,
           order: Sequence[str]) -> DataFrame:
    """Vetting and budget: every input row with its final reason.

    The vetted rows are checkpointed so that the budget cutoff and the rows
    it marks read the same materialised result.
    """
    vetted = vet(rows, facts, art, params).checkpoint(eager=True)
    return apply_budget(vetted, order, params.max)


def success_budget(vetted: DataFrame, order: Sequence[str], max_accepted: int) -> DataFrame:
    """For each row in order: accepted rows before it, and the budget left."""
    counted = ordered_positions(vetted, [F.col(c) for c in order], position="_pos",
                                flag=F.col("pre_reason") == "accepted", before="accepted_before")
    return (counted.withColumn("accepted_before", F.col("accepted_before").cast("long"))
            .withColumn("budget_left", (F.lit(max_accepted) - F.col("accepted_before")).cast("long"))
            .drop("_pos"))


def first_n_accepted(vetted: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The accepted rows with the n lowest keys, ranked from 1."""
    if n <= 0:
        return vetted.where(F.lit(False)).withColumn("rank", F.lit(0))
    accepted = vetted.where(F.col("pre_reason") == "accepted")
    ranked = ordered_positions(accepted, [F.col(c) for c in order], position="rank")
    return ranked.where(F.col("rank") <= n)
