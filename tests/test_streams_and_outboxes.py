"""Streams equal their batch queries; outbox writes are idempotent per run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import artvet.queries as Q
from artvet.plans import decide as D
from artvet.plans import jobs as J
from artvet.sources.catalog import Catalog, read_table
from artvet.streaming import streams as ST


def split_table(spark, base, name, folder, parts):
    """Writes a table as ``parts`` files in shuffled order, one file per future micro-batch."""
    df = read_table(spark, base, name).withColumn("_part", (F.rand(7) * parts).cast("int"))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/p{i:02d}")
    return [f"{folder}/p{i:02d}" for i in range(parts)]


def stage_files(spark, sources, target):
    """Copies part folders into one watched folder (each becomes one new file there)."""
    for src in sources:
        spark.read.parquet(src).coalesce(1).write.mode("append").parquet(target)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_manifest_stream_equals_batch_and_survives_restart(spark, small, scratch):
    parts = split_table(spark, small, "manifest", f"{scratch}/parts", 4)
    watched, state = f"{scratch}/watched", f"{scratch}/state"
    inputs = J.Inputs.read(spark, small)
    stage_files(spark, parts[:2], watched)
    lines = ST.stream_table(spark, watched, "manifest", max_files_per_trigger=1)
    ST.manifest_stream_decisions(lines, inputs.facts, inputs.existing_art, state)
    stage_files(spark, parts[2:], watched)
    lines = ST.stream_table(spark, watched, "manifest", max_files_per_trigger=1)
    final = ST.manifest_stream_decisions(lines, inputs.facts, inputs.existing_art, state)
    cols = J.MANIFEST_DECISION_COLUMNS
    assert rows(final, cols) == rows(Q.job_manifest(spark, small), cols)
    staged = spark.read.parquet(ST.vetted_path(state))
    assert staged.count() == staged.select("file", "line_no").distinct().count()


def test_edge_stream_equals_batch(spark, small, scratch):
    parts = split_table(spark, small, "l_release_url", f"{scratch}/parts", 3)
    watched = f"{scratch}/watched"
    stage_files(spark, parts, watched)
    edges = ST.stream_table(spark, watched, "l_release_url", max_files_per_trigger=1)
    got = ST.edge_stream_candidates(edges, Catalog.read(spark, small), f"{scratch}/state")
    cols = ["selection", "link_id", "mbid", "url", "source_url", "rel", "position"]
    assert rows(got, cols) == rows(Q.candidates_all_providers(spark, small), cols)


def test_responses_stream_keeps_latest_fetch(spark, small, scratch):
    parts = split_table(spark, small, "responses", f"{scratch}/parts", 3)
    watched = f"{scratch}/watched"
    stage_files(spark, parts, watched)
    stream = ST.stream_table(spark, watched, "responses", max_files_per_trigger=1)
    got = ST.responses_stream_profile(stream, f"{scratch}/state")
    cols = ["url", "format", "width", "height", "bytes", "md5"]
    assert rows(got, cols) == rows(Q.image_profile(spark, small), cols)


def test_catalog_job_rerun_replaces_only_its_own_run(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    out = f"{scratch}/out"
    J.run_catalog_job(inputs, "job_cdbaby", out, run_id=1)
    J.run_catalog_job(inputs, "job_cdbaby", out, run_id=2)
    J.run_catalog_job(inputs, "job_cdbaby", out, run_id=1)
    decisions = spark.read.parquet(f"{out}/decisions")
    per_run = {r.run_id: r["count"] for r in decisions.groupBy("run_id").count().collect()}
    expected = Q.job_cdbaby(spark, small).count()
    assert per_run == {1: expected, 2: expected}
    subs = spark.read.parquet(f"{out}/submissions").where("run_id = 1")
    removals = spark.read.parquet(f"{out}/link_removals").where("run_id = 1")
    accepted = decisions.where("run_id = 1 AND reason = 'accepted'").count()
    assert subs.count() == accepted <= 100
    assert removals.count() == accepted
    assert subs.where("auto_edit").count() == 0
    assert removals.join(subs, ["position"], "left_anti").count() == 0


def test_incremental_run_treats_earlier_submissions_as_art(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    out = f"{scratch}/out"
    first = J.run_manifest_job(inputs, out, run_id=1, params=D.Params(max=3))
    earlier = J.earlier_submissions(spark, out, "job_manifest", 2)
    second = J.incremental_run(inputs, D.Params(max=3), 2, earlier)
    cols = ["run_id", *J.MANIFEST_DECISION_COLUMNS]
    written = J.run_incremental(inputs, out, 2, D.Params(max=3))
    assert rows(written, cols) == rows(second, cols)
    again = J.run_incremental(inputs, out, 2, D.Params(max=3))
    assert rows(again, cols) == rows(second, cols)
    subs = spark.read.parquet(f"{out}/submissions").where("run_id = 2")
    assert subs.count() == second.where("reason = 'accepted'").count()
    accepted_1 = {r.mbid for r in first.where("reason = 'accepted'").collect()}
    assert accepted_1
    again = second.where(F.col("mbid").isin(*accepted_1))
    assert again.where("reason = 'accepted'").count() == 0
    assert again.where("reason IN ('has_art', 'over_budget')").count() == again.count()
    assert again.where("reason = 'has_art'").count() > 0
    no_earlier = J.incremental_run(inputs, D.Params(max=3), 1)
    cols = J.MANIFEST_DECISION_COLUMNS
    assert rows(no_earlier, cols) == rows(J.manifest_job(inputs, D.Params(max=3)), cols)


def test_runs_until_exhausted_accepts_each_line_once(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    got = J.runs_until_exhausted(inputs, D.Params(max=2), f"{scratch}/out")
    runs = [r.run for r in got.collect()]
    assert got.count() == got.select("file", "line_no").distinct().count()
    assert max(runs) == len(set(runs)) and all(runs.count(k) <= 2 for k in set(runs))
    first_run = {(r.file, r.line_no) for r in got.where("run = 1").collect()}
    batch = J.manifest_job(inputs, D.Params(max=2)).where("reason = 'accepted'")
    assert first_run == {(r.file, r.line_no) for r in batch.collect()}


def test_submission_outbox_fields(spark, small):
    subs = Q.submission_outbox(spark, small)
    assert subs.where("auto_edit").count() == 0
    assert subs.where("comment = '' OR comment = '0' OR rel = '' OR rel = '0'").count() == 0
    assert subs.count() <= 100
    removals = Q.link_removal_outbox(spark, small)
    assert removals.count() == subs.where(F.col("rel").isNotNull()).count()


def test_entry_folder_is_never_named_by_library(small):
    import artvet
    root = os.path.dirname(artvet.__file__)
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith((".py", ".sql")):
                text = open(os.path.join(folder, name)).read()
                assert "/root/testdata" not in text


def test_an_update_of_the_fetch_facts_profiles_new_fetches_only_and_changes_no_decision(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    log, state = f"{scratch}/log", f"{scratch}/state"
    late = F.crc32("url") % 2 == 0
    counts = []
    for part in (~late, late):
        inputs.responses.where(part).coalesce(1).write.mode("append").parquet(log)
        facts = ST.update_fetch_facts(ST.stream_table(spark, log, "responses"), state)
        counts.append(spark.read.parquet(f"{state}/facts").groupBy("_batch").count().orderBy("_batch").collect())
    assert len(counts[0]) == 1 and len(counts[1]) == 2 and counts[1][0] == counts[0][0]
    assert sum(r["count"] for r in counts[1]) == inputs.responses.count()
    stored = J.Inputs(inputs.catalog, inputs.responses, inputs.existing_art, inputs.lines, fetch_facts=facts)
    cols = J.MANIFEST_DECISION_COLUMNS
    params = D.Params(single_image=True, min_px=100)
    assert rows(J.manifest_job(stored, params), cols) == rows(J.manifest_job(inputs, params), cols)
    jcols = J.DECISION_COLUMNS
    assert rows(J.all_jobs(stored), jcols) == rows(J.all_jobs(inputs), jcols)


def test_catalog_job_stops_on_a_failed_catalogue_check(spark, small, scratch):
    import pytest
    inputs = J.Inputs.read(spark, small)
    # A made-up link row pointing at a release that does not exist.
    extra = spark.createDataFrame([(10**15, 1, 10**15, 1, 0, None)],
                                  inputs.catalog.l_release_url.schema)
    broken = J.Inputs(inputs.catalog.with_edges(inputs.catalog.l_release_url.unionByName(extra)),
                      inputs.responses, inputs.existing_art, inputs.lines)
    with pytest.raises(ValueError, match="unknown_release"):
        J.run_catalog_job(broken, "job_cdbaby", f"{scratch}/out", run_id=1)
    assert not os.path.exists(f"{scratch}/out")
