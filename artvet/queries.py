"""Runnable queries: each takes a session and the folder holding the tables.

These are the engine's named entry points. Each reads the Parquet tables
under ``base`` with declared schemas, builds one lazy plan and returns it;
nothing is collected. Jobs that write outboxes have ``run_*`` counterparts
in :mod:`artvet.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U
from artvet.operators import images as IM
from artvet.operators import links as LK
from artvet.operators import listings as LS
from artvet.operators import manifest as M
from artvet.operators import resolve as RV
from artvet.operators.ordering import ordered_positions
from artvet.operators.responses import (item_listings, latest_facts, latest_responses as _latest_responses,
                                        provider_documents)
from artvet.plans import checks as CK
from artvet.plans import fetch as FQ
from artvet.plans import decide as D
from artvet.plans import documents as DC
from artvet.plans import jobs as J
from artvet.plans import outbox as O
from artvet.plans import repair as RP
from artvet.plans import reports as R
from artvet.plans import selections as S
from artvet.sources.catalog import Catalog, read_existing_art, read_manifest_lines, read_responses
from artvet.staging import new_folder
from artvet.streaming import streams as ST

DEFAULT_NOTE = ("Cover image from {$url} ({$local}, {$identify_output}); the release had no "
                "artwork. Image dimensions: {$x_dim}x{$y_dim}.")
DEFAULT_REMOVE_NOTE = "The image from {$url} was added to the release, so this link is no longer needed."


def _cat(spark: SparkSession, base: str) -> Catalog:
    return Catalog.read(spark, base)


def _inputs(spark: SparkSession, base: str) -> J.Inputs:
    return J.Inputs.read(spark, base)


def _images(spark: SparkSession, base: str) -> DataFrame:
    """Latest image facts of every URL."""
    return latest_facts(read_responses(spark, base), ("image",))


def _documents(spark: SparkSession, base: str) -> DataFrame:
    """Latest facts of the provider documents."""
    return latest_facts(provider_documents(read_responses(spark, base)), ("documents",))


def _listings(spark: SparkSession, base: str) -> DataFrame:
    """Latest facts of the archive items' listings."""
    return latest_facts(item_listings(read_responses(spark, base)), ("listing",))


def _manifest(spark: SparkSession, base: str) -> DataFrame:
    return M.manifest_read(read_manifest_lines(spark, base))


# --- catalogue ----------------------------------------------------------------

def catalog_edges(spark, base):
    return LK.catalog_edges(_cat(spark, base))


def link_degrees(spark, base):
    return LK.link_degrees(_cat(spark, base))


def multi_cover_releases(spark, base):
    return LK.multi_cover_releases(_cat(spark, base))


def shared_cover_urls(spark, base):
    return LK.shared_cover_urls(_cat(spark, base))


def multi_link_releases(spark, base):
    return LK.multi_link_releases(_cat(spark, base))


def shared_urls(spark, base):
    return LK.shared_urls(_cat(spark, base))


def exclusive_cover_links(spark, base):
    return LK.exclusive_cover_links(_cat(spark, base))


def exclusive_store_links(spark, base):
    return LK.exclusive_store_links(_cat(spark, base))


def digital_media_releases(spark, base):
    return LK.digital_media_releases(_cat(spark, base))


def releases_missing_art(spark, base):
    return LK.releases_missing_art(_cat(spark, base))


def duplicate_edges(spark, base):
    return LK.duplicate_edges(_cat(spark, base))


def jamendo_catalog_match(spark, base):
    return S.jamendo_catalog_match(_cat(spark, base))


def archive_companion_match(spark, base):
    return S.archive_companion_match(_cat(spark, base))


def provider_url_matches(spark, base):
    return S.provider_url_matches(_cat(spark, base))


def catalog_validate(spark, base):
    return CK.catalog_validate(_cat(spark, base))


def candidate_funnel(spark, base):
    return S.candidate_funnel(_cat(spark, base))


def candidates_all_providers(spark, base):
    return S.all_candidates(_cat(spark, base)).select(
        "selection", "link_id", "mbid", "url", "source_url", "rel", "position")


def approx_top_linked_urls(spark, base):
    return CK.approx_top_linked_urls(_cat(spark, base))


def approx_distinct_releases_by_link_type(spark, base):
    return CK.approx_distinct_releases_by_link_type(_cat(spark, base))


def presence_snapshot_mismatch(spark, base):
    return CK.presence_snapshot_mismatch(_cat(spark, base), read_existing_art(spark, base))


def releases_with_art(spark, base):
    return D.releases_with_art(read_existing_art(spark, base))


# --- candidate selections -------------------------------------------------------

def candidates_cdbaby(spark, base):
    return S.candidates(_cat(spark, base), "cdbaby")


def candidates_liveweb(spark, base):
    return S.candidates(_cat(spark, base), "liveweb")


def candidates_liveweb_proxied(spark, base):
    return S.candidates(_cat(spark, base), "liveweb_proxied")


def candidates_web_archive(spark, base):
    return S.candidates(_cat(spark, base), "web_archive")


def candidates_archive_companion(spark, base):
    return S.candidates(_cat(spark, base), "archive_companion")


def candidates_archive_no_music(spark, base):
    return S.candidates(_cat(spark, base), "archive_no_music")


def candidates_jamendo(spark, base):
    return S.candidates(_cat(spark, base), "jamendo")


def candidates_beatport(spark, base):
    return S.candidates(_cat(spark, base), "beatport")


def candidates_itunes(spark, base):
    return S.candidates(_cat(spark, base), "itunes")


def candidates_amazon(spark, base):
    return S.candidates(_cat(spark, base), "amazon")


def manifest_write(spark, base, selection: str = "cdbaby"):
    """Manifest lines of one selection (cdbaby by default), in position order."""
    rows = S.candidates(_cat(spark, base), selection)
    extra = M.iso_utc(F.col("last_updated")) if "last_updated" in rows.columns else None
    return M.manifest_lines(rows, extra)


# --- manifests --------------------------------------------------------------------

def manifest_read(spark, base):
    return _manifest(spark, base)


def art_type_ids(spark, base):
    return M.art_type_ids(_manifest(spark, base)).select("file", "line_no", "type_ids",
                                                         "unknown_types")


def listing_gates(spark, base):
    return LS.listing_gates(_manifest(spark, base), _listings(spark, base)).select(
        "file", "line_no", "item", "single_image", "no_music")


def resolve_urls(spark, base):
    return RV.resolve_urls(_manifest(spark, base), _documents(spark, base)).select(
        "file", "line_no", "url", "provider", "lookup_url", "image_url", "status")


def url_basename(spark, base):
    resolved = RV.resolve_urls(_manifest(spark, base), _documents(spark, base))
    return RV.url_basename(resolved.where(F.col("status") == "ok")).select(
        "file", "line_no", "image_url", "basename")


def fetch_outcomes(spark, base):
    facts = _inputs(spark, base).facts_for(("documents",))
    resolved = RV.resolve_urls(_manifest(spark, base), facts).where(F.col("status") == "ok")
    st = facts.select(F.col("url").alias("_u"), F.col("status").alias("http_status"))
    return (resolved.join(st, U.spread_null_key(F.col("image_url"), F.col("url")) == F.col("_u"),
                          "left")
            .select("file", "line_no", "image_url", "http_status",
                    F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("fetched"),
                    F.lit("remote").alias("source")))


def _resolver(provider):
    def run(spark, base):
        return RV.resolve_provider(_manifest(spark, base), _documents(spark, base), provider)
    run.__name__ = f"resolve_{provider}"
    run.__doc__ = f"The {provider} resolver over the manifest URLs its route matches."
    return run


resolve_magnatune = _resolver("magnatune")


def resolve_jamendo(spark, base):
    """The cover URLs of the manifest's free-download album pages."""
    return RV.resolve_jamendo(_manifest(spark, base))


resolve_beatport = _resolver("beatport")
resolve_itunes = _resolver("itunes")
resolve_amazon = _resolver("amazon")


# --- fetched content ------------------------------------------------------------

def latest_responses(spark, base):
    return _latest_responses(read_responses(spark, base))


def widest_rendition(spark, base):
    facts = _documents(spark, base)
    return (facts.where(F.col("url").startswith(P.BEATPORT_API_PREFIX) & (F.col("status") == 200))
            .select("url", F.col("beatport.parsed").alias("parsed"),
                    F.col("beatport.width").alias("width"), F.col("beatport.url").alias("image_url")))


def image_profile(spark, base):
    return IM.image_profile(_images(spark, base))


def placeholder_hash_matches(spark, base):
    return IM.placeholder_hash_matches(IM.image_profile(_images(spark, base)))


def repeated_image_digests(spark, base):
    return IM.repeated_image_digests(IM.image_profile(_images(spark, base)))


def listing_files(spark, base):
    return LS.listing_files(read_responses(spark, base))


def listing_profile(spark, base):
    return LS.listing_profile(_listings(spark, base))


# --- decisions and jobs -------------------------------------------------------------

def decision_log(spark, base, params: D.Params = D.Params()):
    """The manifest's rows, numbered by (file, line_no), vetted under ``params``."""
    inputs = _inputs(spark, base)
    rows = ordered_positions(M.manifest_read(inputs.lines), [F.col("file"), F.col("line_no")])
    facts = inputs.vetting_facts(params.single_image or params.no_music)
    decided = D.decide(rows, facts, D.releases_with_art(inputs.existing_art), params,
                       ["position"])
    return decided.select("position", "mbid", "url", "image_url", "reason", "x_dim", "y_dim")


def success_budget(spark, base, max_accepted: int = P.DEFAULT_MAX):
    vetted = J.manifest_vetted(_inputs(spark, base))
    return D.success_budget(vetted, J.MANIFEST_KEYS, max_accepted).select(
        "file", "line_no", "accepted_before", "budget_left")


def first_n_accepted(spark, base, n: int = P.DEFAULT_MAX):
    vetted = J.manifest_vetted(_inputs(spark, base))
    return D.first_n_accepted(vetted, J.MANIFEST_KEYS, n).select(
        "file", "line_no", "rank", "mbid", "image_url")


def _manifest_submissions(spark, base, note=DEFAULT_NOTE, remove_note=DEFAULT_REMOVE_NOTE):
    decided = J.manifest_decided(_inputs(spark, base), D.Params())
    return O.submissions(decided, J.MANIFEST_KEYS, note, remove_note)


def render_notes(spark, base, note: str = DEFAULT_NOTE, remove_note: str = DEFAULT_REMOVE_NOTE):
    return _manifest_submissions(spark, base, note, remove_note).select(
        "file", "line_no", "note", "remove_note")


def submission_outbox(spark, base):
    return _manifest_submissions(spark, base).drop("remove_note")


def link_removal_outbox(spark, base):
    return O.link_removals(_manifest_submissions(spark, base), J.MANIFEST_KEYS)


def job_manifest(spark, base):
    return J.manifest_job(_inputs(spark, base))


def incremental_run(spark, base, run_id: int = 1):
    return J.incremental_run(_inputs(spark, base), D.Params(), run_id)


def runs_until_exhausted(spark, base):
    return J.runs_until_exhausted(_inputs(spark, base), D.Params())


def fetch_queue(spark, base):
    """URLs the manifest and the catalogue selections need whose latest fetch is missing or failed."""
    inputs = _inputs(spark, base)
    return FQ.fetch_queue(inputs.lines, inputs.catalog, inputs.facts_for(("documents",)))


def all_jobs_run(spark, base):
    return J.all_jobs(_inputs(spark, base))


def decision_reason_summary(spark, base):
    return J.decision_reason_summary(J.all_jobs(_inputs(spark, base)))


def artwork_campaign(spark, base):
    """All catalogue jobs in turn: the edits to file, each release served by one job only."""
    return J.artwork_campaign(_inputs(spark, base))


def artwork_backlog(spark, base):
    """What stops each release without artwork from getting some."""
    inputs = _inputs(spark, base)
    return R.artwork_backlog(inputs.catalog, D.releases_with_art(inputs.existing_art),
                             J.jobs_vetted(inputs, list(J.JOBS.values())))


def dead_links(spark, base):
    """Linked URLs that can no longer be fetched, since when, and how many releases link to them."""
    return R.dead_links(_cat(spark, base), read_responses(spark, base))


def placeholder_candidates(spark, base):
    """Digests of images that the links of many releases lead to: probably placeholders."""
    return R.placeholder_candidates(_cat(spark, base), _inputs(spark, base).vetting_facts(False))


def manifest_validate(spark, base):
    """The problems of each manifest line that would edit the wrong release or link."""
    return R.checked_manifest(read_manifest_lines(spark, base), _cat(spark, base)).drop("line")


def manifest_repair(spark, base):
    """The manifest's rows with mistakes corrected where the catalogue leaves no doubt, and their remaining problems."""
    return RP.repaired_manifest(read_manifest_lines(spark, base), _cat(spark, base)).drop("line")


def document_check(spark, base):
    """Every document that links lead to: whether the jobs can use it, and how many releases wait on it."""
    return DC.checked_documents(_cat(spark, base), read_responses(spark, base))


def linked_release_groups(spark, base):
    """Groups of releases that share linked URLs, directly or through one another."""
    return R.linked_release_groups(_cat(spark, base))


def campaign_review(spark, base):
    """The campaign's edits, with those held back whose image other releases lead to as well."""
    return J.campaign_review(_inputs(spark, base))


def _job(name):
    def run(spark, base, max_accepted: int = P.DEFAULT_MAX):
        return J.catalog_job(_inputs(spark, base), name, max_accepted)
    run.__name__ = name
    run.__doc__ = f"Decision log of {name}: one row per candidate of its selection."
    return run


job_cdbaby = _job("job_cdbaby")
job_liveweb = _job("job_liveweb")
job_liveweb_proxied = _job("job_liveweb_proxied")
job_web_archive = _job("job_web_archive")
job_archive_companion = _job("job_archive_companion")
job_archive_single_image = _job("job_archive_single_image")
job_archive_no_music = _job("job_archive_no_music")
job_jamendo = _job("job_jamendo")
job_beatport = _job("job_beatport")
job_itunes = _job("job_itunes")
job_amazon = _job("job_amazon")


# --- streams ----------------------------------------------------------------------------

def _stream_state(spark: SparkSession, kind: str) -> str:
    """A fresh state folder for one run of a stream; it goes when the application ends."""
    return new_folder(spark, f"{kind}-stream")


def manifest_stream_decisions(spark, base):
    """Streams the manifest lines through vetting; the final decisions over all of them."""
    inputs = _inputs(spark, base)
    lines = ST.stream_table(spark, f"{base.rstrip('/')}/manifest.parquet", "manifest")
    return ST.manifest_stream_decisions(lines, inputs.vetting_facts(False), inputs.existing_art,
                                        _stream_state(spark, "manifest"))


def edge_stream_candidates(spark, base):
    """Streams the link rows; every selection's candidates once all have arrived."""
    edges = ST.stream_table(spark, f"{base.rstrip('/')}/l_release_url.parquet", "l_release_url")
    return ST.edge_stream_candidates(edges, _cat(spark, base), _stream_state(spark, "edges"))


def responses_stream_profile(spark, base):
    """Streams the fetch log; the image profile of each URL's latest fetch."""
    responses = ST.stream_table(spark, f"{base.rstrip('/')}/responses.parquet", "responses")
    return ST.responses_stream_profile(responses, _stream_state(spark, "responses"))


def listing_stream_gates(spark, base):
    """Streams repeated listing fetches over the fetch log; each archive item's latest gate verdicts."""
    refetches = ST.stream_table(spark, f"{base.rstrip('/')}/listing_refetches.parquet", "responses")
    return ST.listing_stream_gates(refetches, read_responses(spark, base), _stream_state(spark, "listings"))
