"""Structured Streaming versions of manifest vetting, candidate upkeep and image profiling.

Each stream keeps its progress in a checkpoint under a caller-given state
folder, which must be shared storage on a cluster. Micro-batches are staged
into a Parquet table with one folder per batch id, so a batch replayed after a
restart replaces its own rows instead of adding them again. Results that depend on every row (the
ordered budget, whole-table exclusivity) are recomputed from the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from artvet.functions import patterns as P
from artvet.operators.listings import gate_verdicts
from artvet.operators.manifest import manifest_read
from artvet.operators.responses import IMAGE_FIELDS, PARTS, latest_by_url, response_facts
from artvet.plans import decide as D
from artvet.plans import outbox as O
from artvet.plans.jobs import MANIFEST_DECISION_COLUMNS, MANIFEST_KEYS
from artvet.plans.selections import all_candidates
from artvet.sources.catalog import SCHEMAS, Catalog

BATCH = "_batch"


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table with its declared schema.

    ``path`` is a folder of Parquet files or a single file; a single file is
    named through a one-file glob, since the file source watches folders and
    globs.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("]"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _stage(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch as the partition ``_batch=<batch_id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _run(query_df: DataFrame, sink, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    writer = (query_df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


# --- manifest lines -------------------------------------------------------------

def vetted_path(state: str) -> str:
    return f"{state.rstrip('/')}/vetted"


def final_manifest_decisions(spark: SparkSession, state: str, params: D.Params) -> DataFrame:
    """Decisions over every line staged so far, budget in (file, line_no) order."""
    vetted = spark.read.parquet(vetted_path(state)).drop(BATCH).dropDuplicates(MANIFEST_KEYS)
    return D.apply_budget(vetted, MANIFEST_KEYS, params.max).select(*MANIFEST_DECISION_COLUMNS)


def manifest_stream_decisions(lines: DataFrame, facts: DataFrame, existing_art: DataFrame,
                              state: str, params: D.Params = D.Params(), once: bool = True,
                              out_base: str | None = None, job: str = "job_manifest",
                              run_id: int = 0, note: str = "", remove_note: str = ""):
    """Vets manifest lines as they arrive; returns the decisions over every line so far.

    Each micro-batch is vetted once against the fetch facts and art snapshot
    and staged. The budget, which depends on every line's (file, line_no),
    is applied over all staged lines; with ``out_base`` the run's decision
    log and outboxes are rewritten after each batch, so they hold each
    accepted line exactly once whatever the arrival order.
    """
    spark = lines.sparkSession
    art = D.releases_with_art(existing_art)
    target = vetted_path(state)

    def sink(batch: DataFrame, batch_id: int) -> None:
        vetted = D.vet(manifest_read(batch), facts, art, params)
        _stage(vetted.drop("item", "http_status"), target, batch_id)
        if out_base:
            decided = D.apply_budget(spark.read.parquet(target).drop(BATCH)
                                     .dropDuplicates(MANIFEST_KEYS), MANIFEST_KEYS, params.max)
            decided = decided.checkpoint(eager=True)
            subs = O.submissions(decided, MANIFEST_KEYS, note, remove_note)
            O.write_run(out_base, job, run_id, decided.select(*MANIFEST_DECISION_COLUMNS),
                        subs.drop("remove_note"), O.link_removals(subs, MANIFEST_KEYS))

    q = _run(lines, sink, f"{state.rstrip('/')}/checkpoint", once)
    if not once:
        return q
    return final_manifest_decisions(spark, state, params)


# --- link rows ----------------------------------------------------------------------

def edges_path(state: str) -> str:
    return f"{state.rstrip('/')}/edges"


def edge_stream_candidates(edges: DataFrame, catalog: Catalog, state: str, once: bool = True,
                           out_path: str | None = None):
    """Stages link rows as they arrive; returns every selection's candidates over all of them.

    Exclusivity counts the whole link table, so a row arriving late can
    remove a candidate that an earlier batch admitted: the candidates are
    recomputed from the staged rows (after each batch when ``out_path`` is
    given, where they are rewritten).
    """
    spark = edges.sparkSession
    target = edges_path(state)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, target, batch_id)
        if out_path:
            staged = spark.read.parquet(target).drop(BATCH).dropDuplicates(["id"])
            all_candidates(catalog.with_edges(staged)).write.mode("overwrite").parquet(out_path)

    q = _run(edges, sink, f"{state.rstrip('/')}/checkpoint", once)
    if not once:
        return q
    staged = spark.read.parquet(target).drop(BATCH).dropDuplicates(["id"])
    return all_candidates(catalog.with_edges(staged)).select(
        "selection", "link_id", "mbid", "url", "source_url", "rel", "position")


# --- fetch results --------------------------------------------------------------------

def profile_path(state: str) -> str:
    return f"{state.rstrip('/')}/latest"


def responses_stream_profile(responses: DataFrame, state: str, once: bool = True):
    """Profiles images as fetches arrive, keeping only each URL's latest fetch.

    Each fetch is profiled once, when it arrives, and only its facts are staged
    (no body is kept). The result takes each URL's fetch with the greatest
    fetched_at, so a late but older fetch never replaces a newer one; URLs
    whose latest fetch failed are left out.
    """
    target = profile_path(state)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _stage(response_facts(batch, ("image",)), target, batch_id)

    q = _run(responses, sink, f"{state.rstrip('/')}/checkpoint", once)
    if not once:
        return q
    latest = latest_by_url(responses.sparkSession.read.parquet(target), ["status"] + IMAGE_FIELDS)
    return latest.where(F.col("status") == 200).select("url", *IMAGE_FIELDS)


def update_fetch_facts(responses: DataFrame, state: str) -> DataFrame:
    """Profiles the fetches that arrived since the last update; returns the latest facts of every URL.

    ``responses`` is a stream of the fetch log's files. ``state`` keeps the facts
    of each fetch, without its body, and which files they came from, so no fetch
    is profiled twice. Give the result to jobs through ``Inputs(fetch_facts=...)``.
    """
    target = f"{state.rstrip('/')}/facts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _stage(response_facts(batch), target, batch_id)

    _run(responses, sink, f"{state.rstrip('/')}/checkpoint", once=True)
    fields = ["status", *(f for part in PARTS.values() for f in part)]
    return latest_by_url(responses.sparkSession.read.parquet(target), fields).checkpoint(eager=True)


def listing_stream_gates(refetches: DataFrame, responses: DataFrame, state: str, once: bool = True):
    """Keeps each archive item's gate verdicts current as its listing is fetched again.

    ``responses`` is the fetch log so far, ``refetches`` the stream of later
    fetches, in any order. The latest fetch of a listing counts (of two at the
    same time the streamed one); while that one failed, the item has no verdict.
    """
    target = f"{state.rstrip('/')}/listings"

    def facts(fetches: DataFrame) -> DataFrame:
        listings = fetches.where(F.col("url").rlike(P.ARCHIVE_LISTING_URL) & F.col("fetched_at").isNotNull())
        return response_facts(listings, ("listing",))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _stage(facts(batch), target, batch_id)

    q = _run(refetches, sink, f"{state.rstrip('/')}/checkpoint", once)
    if not once:
        return q
    every = (facts(responses).withColumn("_streamed", F.lit(0))
             .unionByName(refetches.sparkSession.read.parquet(target).drop(BATCH).withColumn("_streamed", F.lit(1))))
    latest = (every.groupBy("url")
              .agg(F.max_by(F.struct("status", "listing_item", "listing", "fetched_at"),
                            F.struct("fetched_at", "_streamed")).alias("l"))
              .where((F.col("l.status") == 200) & F.col("l.listing").isNotNull())
              .select(F.col("l.listing_item").alias("item"), "l.listing.*", "l.fetched_at"))
    single, no_music = gate_verdicts()
    return latest.select("item", single.alias("single_image"), no_music.alias("no_music"), "fetched_at")
