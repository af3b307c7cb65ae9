"""Artwork jobs: a candidate selection or a manifest, vetted and budgeted.

A catalogue job runs one provider selection's manifest, in position order,
through the decision plan with that job's gates. The manifest job vets any
TSV manifest. Both produce a decision log (one row per input row) and the
two outboxes; ``run_*`` functions write all three for one run id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from artvet.operators.manifest import art_type_ids, manifest_read
from artvet.operators.responses import latest_facts
from artvet.plans import decide as D
from artvet.plans import outbox as O
from artvet.plans.checks import assert_catalog_valid
from artvet.plans.repeated_runs import runs_of_lines
from artvet.plans.reports import other_releases
from artvet.plans.selections import all_candidates
from artvet.sources.catalog import Catalog, read_existing_art, read_manifest_lines, read_responses

DECISION_COLUMNS = ["job", "position", "mbid", "url", "image_url", "reason", "x_dim", "y_dim"]
MANIFEST_DECISION_COLUMNS = ["file", "line_no", "mbid", "url", "image_url", "reason", "x_dim",
                             "y_dim"]
MANIFEST_KEYS = ["file", "line_no"]

_COVER_NOTE = ("Cover image taken from the release's only cover art link ({$url}); "
               "no other release links that URL.")
_SIZED_NOTE = _COVER_NOTE + " Image is {$x_dim}x{$y_dim}."
_REMOVE_NOTE = ("The image from {$url} was added to the release's artwork; this link was the "
                "release's only cover art link.")
_STORE_NOTE = ("Cover image fetched through the release's only store or download link; "
               "the release is digital and the link is not shared. Image is {$x_dim}x{$y_dim}.")


@dataclass(frozen=True)
class JobSpec:
    """A named catalogue job: its selection and its gates."""

    name: str
    selection: str
    min_px: int = 0
    front_only: bool = False
    single_image: bool = False
    no_music: bool = False
    note: str = _COVER_NOTE
    remove_note: str = _REMOVE_NOTE

    def params(self, max_accepted: int = D.P.DEFAULT_MAX) -> D.Params:
        return D.Params(max=max_accepted, min_px=self.min_px, front_only=self.front_only,
                        single_image=self.single_image, no_music=self.no_music)


JOBS: dict[str, JobSpec] = {j.name: j for j in [
    JobSpec("job_cdbaby", "cdbaby"),
    JobSpec("job_liveweb", "liveweb", min_px=250, note=_SIZED_NOTE),
    JobSpec("job_liveweb_proxied", "liveweb_proxied", min_px=250, note=_SIZED_NOTE),
    JobSpec("job_web_archive", "web_archive", min_px=250, note=_SIZED_NOTE),
    JobSpec("job_archive_companion", "archive_companion", min_px=250, note=_SIZED_NOTE),
    JobSpec("job_archive_single_image", "archive_companion", front_only=True, single_image=True,
            note=_COVER_NOTE + " The item holds exactly one image ({$x_dim}x{$y_dim})."),
    JobSpec("job_archive_no_music", "archive_no_music", front_only=True, no_music=True,
            note=_COVER_NOTE + " The item holds images ({$x_dim}x{$y_dim}) and no music."),
    JobSpec("job_jamendo", "jamendo", min_px=100, front_only=True, note=_STORE_NOTE,
            remove_note=""),
    JobSpec("job_beatport", "beatport", min_px=100, front_only=True, note=_STORE_NOTE,
            remove_note=""),
    JobSpec("job_itunes", "itunes", min_px=100, front_only=True, note=_STORE_NOTE,
            remove_note=""),
    JobSpec("job_amazon", "amazon", min_px=100, front_only=True, note=_STORE_NOTE,
            remove_note=""),
]}


class Inputs:
    """Everything a job reads.

    ``facts`` (the latest fetch facts per URL, without bodies) is computed
    once and checkpointed on first use: every vetting join reads it, and the
    jobs would otherwise rescan the fetch log for each join.
    """

    def __init__(self, catalog: Catalog, responses: DataFrame, existing_art: DataFrame,
                 lines: DataFrame, assets: DataFrame | None = None,
                 fetch_facts: DataFrame | None = None):
        self.catalog = catalog
        self.responses = responses
        self.existing_art = existing_art
        self.lines = lines
        self.assets = assets
        self.fetch_facts = fetch_facts
        self._facts: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, base: str, assets: DataFrame | None = None) -> "Inputs":
        """The tables under ``base``; ``assets`` are facts of stored image files, if any."""
        return cls(Catalog.read(spark, base), read_responses(spark, base),
                   read_existing_art(spark, base), read_manifest_lines(spark, base), assets)

    @property
    def facts(self) -> DataFrame:
        return self.facts_for(("image", "documents", "listing"))

    def facts_for(self, parts: tuple[str, ...]) -> DataFrame:
        """The latest fetch facts limited to ``parts``, computed and checkpointed once each.

        When fetch facts were given (see ``streams.update_fetch_facts``), they
        are read instead: each fetch is then profiled once, not once per job.
        """
        if self.fetch_facts is not None:
            return self.fetch_facts
        key = tuple(sorted(parts))
        if key not in self._facts:
            self._facts[key] = latest_facts(self.responses, key).checkpoint(eager=True)
        return self._facts[key]

    def vetting_facts(self, gated: bool) -> DataFrame:
        """Facts for vetting: listing counts only when a listing gate is on."""
        return self.facts_for(("image", "documents", "listing") if gated else ("image", "documents"))


def _job_table(spark: SparkSession, specs: list[JobSpec]) -> DataFrame:
    """One row per job with its selection and gates (a parameter table, never data)."""
    rows = [(j.name, j.selection, j.min_px, j.front_only, j.single_image, j.no_music) for j in specs]
    return spark.createDataFrame(rows, "job string, selection string, _min_px int, "
                                       "_front_only boolean, _single_image boolean, _no_music boolean")


def jobs_vetted(inputs: Inputs, specs: list[JobSpec], art: DataFrame | None = None) -> DataFrame:
    """Every candidate of several catalogue jobs with its reason before any budget, in one plan.

    Every selection's manifest is built and numbered in one pass; each job's
    rows carry its gates as columns, so the art, listing, resolution and
    image joins run once for all jobs. The rows are checkpointed.
    """
    spark = inputs.lines.sparkSession
    selections = tuple(dict.fromkeys(j.selection for j in specs))
    cands = all_candidates(inputs.catalog, selections)
    rows = (cands.join(F.broadcast(_job_table(spark, specs)), "selection")
            .select("job", "position", "mbid", "url", F.col("rel").cast("string").alias("rel"),
                    *D.PARAM_COLUMNS)
            .withColumn("types", F.lit(None).cast("string"))
            .withColumn("comment", F.lit(None).cast("string")))
    art = art if art is not None else D.releases_with_art(inputs.existing_art)
    gated = any(j.single_image or j.no_music for j in specs)
    return D.vet(rows, inputs.vetting_facts(gated), art, gated=gated).checkpoint(eager=True)


def jobs_decided(inputs: Inputs, specs: list[JobSpec], max_accepted: int = D.P.DEFAULT_MAX,
                 art: DataFrame | None = None) -> DataFrame:
    """All decision columns of several catalogue jobs; each keeps its own budget."""
    return D.apply_grouped_budget(jobs_vetted(inputs, specs, art), "job", ["position"], max_accepted)


def catalog_job_decided(inputs: Inputs, spec: JobSpec, max_accepted: int = D.P.DEFAULT_MAX,
                        art: DataFrame | None = None) -> DataFrame:
    """All decision columns of one catalogue job (internal facts included)."""
    return jobs_decided(inputs, [spec], max_accepted, art)


def catalog_job(inputs: Inputs, spec: JobSpec | str, max_accepted: int = D.P.DEFAULT_MAX) -> DataFrame:
    """A catalogue job's decision log: one row per candidate."""
    spec = JOBS[spec] if isinstance(spec, str) else spec
    return catalog_job_decided(inputs, spec, max_accepted).select(*DECISION_COLUMNS)


def all_jobs(inputs: Inputs, max_accepted: int = D.P.DEFAULT_MAX) -> DataFrame:
    """Every catalogue job against one art snapshot; each keeps its own budget."""
    return jobs_decided(inputs, list(JOBS.values()), max_accepted).select(*DECISION_COLUMNS)


def decision_reason_summary(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("job", "reason").agg(F.count(F.lit(1)).alias("rows"))


def manifest_decided(inputs: Inputs, params: D.Params, earlier: DataFrame | None = None) -> DataFrame:
    """All decision columns of the manifest job, optionally after earlier runs' submissions."""
    rows = manifest_read(inputs.lines)
    art = D.art_state(inputs.existing_art, earlier)
    facts = inputs.vetting_facts(params.single_image or params.no_music)
    vetted = D.vet(rows, facts, art, params, local=inputs.assets).checkpoint(eager=True)
    return D.apply_budget(vetted, MANIFEST_KEYS, params.max)


def manifest_job(inputs: Inputs, params: D.Params = D.Params()) -> DataFrame:
    """The manifest job's decision log: one row per non-blank manifest line."""
    return manifest_decided(inputs, params).select(*MANIFEST_DECISION_COLUMNS)


def manifest_vetted(inputs: Inputs, params: D.Params = D.Params()) -> DataFrame:
    """Manifest rows with their pre-budget reason (the reason under an unlimited budget)."""
    rows = manifest_read(inputs.lines)
    facts = inputs.vetting_facts(params.single_image or params.no_music)
    return D.vet(rows, facts, D.releases_with_art(inputs.existing_art), params, local=inputs.assets)


# --- writing runs -------------------------------------------------------------

def run_catalog_job(inputs: Inputs, spec: JobSpec | str, out_base: str, run_id: int,
                    max_accepted: int = D.P.DEFAULT_MAX, validate: bool = True) -> DataFrame:
    """Runs one catalogue job and writes its decisions and outboxes for ``run_id``.

    With ``validate`` the catalogue's key and reference checks run first and
    any failure stops the job before anything is written. The decisions are
    checkpointed once, so the outboxes derive from exactly the rows in the log.
    """
    spec = JOBS[spec] if isinstance(spec, str) else spec
    if validate:
        assert_catalog_valid(inputs.catalog)
    decided = catalog_job_decided(inputs, spec, max_accepted).checkpoint(eager=True)
    write_job(out_base, spec, run_id, decided)
    return decided.select(*DECISION_COLUMNS)


def write_job(out_base: str, spec: JobSpec, run_id: int, decided: DataFrame) -> None:
    """Writes one catalogue job's decisions, submissions and link removals for ``run_id``."""
    subs = O.submissions(decided, ["position"], spec.note, spec.remove_note)
    O.write_run(out_base, spec.name, run_id, decided.select(*DECISION_COLUMNS[1:]),
                subs.drop("remove_note"), O.link_removals(subs, ["position"]))


def run_all_jobs(inputs: Inputs, out_base: str, run_id: int, max_accepted: int = D.P.DEFAULT_MAX) -> DataFrame:
    """Runs every catalogue job in one batch and writes the outputs of each for ``run_id``.

    The outputs equal those of single runs against the same art snapshot.
    """
    assert_catalog_valid(inputs.catalog)
    decided = jobs_decided(inputs, list(JOBS.values()), max_accepted).checkpoint(eager=True)
    for spec in JOBS.values():
        write_job(out_base, spec, run_id, decided.where(F.col("job") == spec.name))
    return decided.select(*DECISION_COLUMNS)


CAMPAIGN = ("job_cdbaby", "job_liveweb", "job_liveweb_proxied", "job_archive_companion", "job_archive_single_image",
            "job_archive_no_music", "job_web_archive", "job_jamendo", "job_beatport", "job_itunes", "job_amazon")
"""The order in which a campaign runs the jobs: those that replace a cover link come first."""


def campaign_decided(inputs: Inputs, max_accepted: int = D.P.DEFAULT_MAX) -> Iterator[tuple[JobSpec, DataFrame]]:
    """Each job of a campaign with its decisions; releases that an earlier job served have art in later ones.

    All candidates are vetted once; a job then only needs the ids served so far.
    """
    vetted = jobs_vetted(inputs, [JOBS[name] for name in CAMPAIGN])
    served = vetted.where(F.lit(False)).select("mbid")
    for name in CAMPAIGN:
        rows = (vetted.where(F.col("job") == name)
                .join(served.withColumn("_served", F.lit(True)), "mbid", "left")
                .withColumn("pre_reason", F.when(F.col("_served"), "has_art").otherwise(F.col("pre_reason")))
                .drop("_served"))
        decided = D.apply_budget(rows, ["position"], max_accepted).checkpoint(eager=True)
        served = served.union(decided.where(F.col("reason") == "accepted").select("mbid").distinct())
        yield JOBS[name], decided


def artwork_campaign(inputs: Inputs, max_accepted: int = D.P.DEFAULT_MAX, out_base: str | None = None,
                     run_id: int = 0) -> DataFrame:
    """Runs all catalogue jobs in turn and returns the edits to file, at most one job's per release.

    With ``out_base`` each job's decisions, submissions and link removals are written for ``run_id``.
    """
    edits = []
    for spec, decided in campaign_decided(inputs, max_accepted):
        if out_base:
            write_job(out_base, spec, run_id, decided)
        edits.append(decided.where(F.col("reason") == "accepted").select(
            "job", "position", "mbid", "image_url", F.col("rel").cast("long").alias("removed_link"), "x_dim", "y_dim"))
    return reduce(DataFrame.unionByName, edits)


def campaign_review(inputs: Inputs, max_accepted: int = D.P.DEFAULT_MAX, out_base: str | None = None,
                    run_id: int = 0) -> DataFrame:
    """A campaign's edits, with those held back whose image the links of other releases lead to as well.

    With ``out_base`` each job's outputs are written for ``run_id``: held rows are
    logged as 'held', give neither submission nor link removal and go to ``held``
    for a person to decide. They free no budget.
    """
    steps = list(campaign_decided(inputs, max_accepted))
    edits = reduce(DataFrame.unionByName, [
        decided.where(F.col("reason") == "accepted").select("job", "position", "mbid", "image_url", "md5") for _, decided in steps])
    reviewed = (other_releases(edits, inputs.catalog, inputs.vetting_facts(True))
                .select("job", "position", "mbid", "image_url", "md5", "other_releases", (F.col("other_releases") > 0).alias("held"))
                .checkpoint(eager=True))
    if out_base:
        for spec, decided in steps:
            held = reviewed.where(F.col("held") & (F.col("job") == spec.name))
            reason = F.when(F.col("held"), "held").otherwise(F.col("reason"))
            write_job(out_base, spec, run_id, decided.join(held.select("position", "held"), "position", "left")
                      .withColumn("reason", reason).drop("held"))
            O.write_partitioned(held.drop("job", "held"), f"{out_base.rstrip('/')}/held", spec.name, run_id)
    return reviewed


def run_manifest_job(inputs: Inputs, out_base: str, run_id: int, params: D.Params = D.Params(),
                     note: str = "", remove_note: str = "", job: str = "job_manifest",
                     earlier: DataFrame | None = None) -> DataFrame:
    """Vets the manifest and writes decisions, submissions and link removals for ``run_id``."""
    decided = manifest_decided(inputs, params, earlier).checkpoint(eager=True)
    subs = O.submissions(decided, MANIFEST_KEYS, note, remove_note)
    removals = O.link_removals(subs, MANIFEST_KEYS)
    O.write_run(out_base, job, run_id, decided.select(*MANIFEST_DECISION_COLUMNS),
                subs.drop("remove_note"), removals)
    return decided.select(*MANIFEST_DECISION_COLUMNS)


def earlier_submissions(spark: SparkSession, out_base: str, job: str,
                        before_run: int | None = None) -> DataFrame | None:
    """Submissions written by this job's runs with an id below ``before_run`` (all when None).

    Returns None when no run has written anything yet.
    """
    path = f"{out_base.rstrip('/')}/submissions"
    try:
        # Only this job's folder: other jobs' submissions may have other columns.
        subs = spark.read.option("basePath", path).parquet(f"{path}/job={job}")
    except Exception as exc:  # no earlier run has written anything yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return subs if before_run is None else subs.where(F.col("run_id") < before_run)


def run_incremental(inputs: Inputs, out_base: str, run_id: int, params: D.Params = D.Params(),
                    note: str = "", remove_note: str = "", job: str = "job_manifest") -> DataFrame:
    """Runs the manifest job after earlier runs and writes this run's outputs.

    Earlier runs' submissions (lower run ids) count as existing art. A retry
    or restart of the same run id reads the same earlier runs and overwrites
    only its own partitions, so it never duplicates.
    """
    earlier = earlier_submissions(inputs.lines.sparkSession, out_base, job, run_id)
    decided = run_manifest_job(inputs, out_base, run_id, params, note, remove_note, job, earlier)
    return decided.select(F.lit(run_id).cast("long").alias("run_id"), *MANIFEST_DECISION_COLUMNS)


def incremental_run(inputs: Inputs, params: D.Params, run_id: int,
                    earlier: DataFrame | None = None) -> DataFrame:
    """The manifest job after earlier runs, whose submissions count as existing art."""
    decided = manifest_decided(inputs, params, earlier)
    return decided.select(F.lit(run_id).cast("long").alias("run_id"), *MANIFEST_DECISION_COLUMNS)


def runs_until_exhausted(inputs: Inputs, params: D.Params, out_base: str | None = None,
                         job: str = "job_manifest", note: str = "", remove_note: str = "") -> DataFrame:
    """Repeats budgeted runs until one accepts nothing; records the run that accepted each line.

    A line is eligible when it passes every gate and its release had no (front)
    art before the first run. Run k takes, in (file, line_no) order, the first
    ``max`` eligible lines not taken before whose release no earlier run gave
    art (for front-only jobs, only front submissions give art).

    All runs are settled together (see :mod:`artvet.plans.repeated_runs`), so the
    number of passes does not grow with the number of runs.

    With ``out_base``, the runs' link removals and submissions are written
    under their run ids, submissions last. A restart goes on after the last run
    with submissions and writes the removals of any later run again.
    """
    if params.max <= 0:
        raise ValueError("max must be above 0")
    spark = inputs.lines.sparkSession
    no_art = D.releases_with_art(inputs.existing_art).where(F.lit(False))
    snapshot = D.releases_with_art(inputs.existing_art)
    held = (snapshot.where(F.col("fronts") > 0) if params.front_only
            else snapshot.where(F.col("images") > 0)).select("mbid")
    facts = inputs.vetting_facts(params.single_image or params.no_music)
    eligible = (D.vet(manifest_read(inputs.lines), facts, no_art, params, local=inputs.assets)
                .where(F.col("pre_reason") == "accepted")
                .join(held, "mbid", "left_anti")
                .transform(art_type_ids)
                .select("file", "line_no", "mbid", "url", "types", "comment", "rel", "image_url", "md5", "source",
                        F.col("width").alias("x_dim"), F.col("height").alias("y_dim"), F.lit("accepted").alias("reason"),
                        (F.array_contains("type_ids", D.P.FRONT_TYPE_ID) | F.lit(not params.front_only))
                        .alias("_gives_art"))
                .checkpoint(eager=True))
    pool = eligible
    last_run, settled = 0, None
    prior = earlier_submissions(spark, out_base, job) if out_base else None
    if prior is not None and not prior.isEmpty():
        settled = prior.select("file", "line_no", F.col("run_id").cast("int").alias("run")).checkpoint(eager=True)
        last_run = settled.agg(F.max("run")).first()[0]
        given = eligible.join(settled, MANIFEST_KEYS, "left_semi").where("_gives_art").select("mbid").distinct()
        pool = eligible.join(settled, MANIFEST_KEYS, "left_anti").join(given, "mbid", "left_anti")
    done = (runs_of_lines(pool.select(*MANIFEST_KEYS, "mbid", "_gives_art"), params.max)
            .withColumn("run", F.col("run") + F.lit(last_run)).checkpoint(eager=True))
    if out_base and not done.isEmpty():
        taken = eligible.join(done.withColumnRenamed("run", "run_id"), MANIFEST_KEYS)
        subs = O.submissions(taken, ["run_id", *MANIFEST_KEYS], note, remove_note)
        O.write_runs(out_base, job, subs.drop("remove_note"), O.link_removals(subs, ["run_id", *MANIFEST_KEYS]))
    settled = done if settled is None else settled.unionByName(done)
    return settled.join(eligible, MANIFEST_KEYS).select("file", "line_no", "run", "mbid", "image_url")
