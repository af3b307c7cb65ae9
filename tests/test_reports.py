"""Reports, campaigns and listing streams on made-up rows and against plain-Python models."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import datetime

from artvet.functions.jpeg import with_image_profile
from artvet.operators.responses import latest_facts
from artvet.plans import jobs as J
from artvet.plans import reports as R
from artvet.plans.decide import Params, releases_with_art
from artvet.sources.catalog import CATALOG_TABLES, SCHEMAS, Catalog
from artvet.streaming import streams as ST

FRAME = b"\xff\xc0\x00\x0b\x08\x00\x14\x00\x1e\x01\x00\x00\x00"


def day(n: int) -> datetime:
    return datetime(2026, 1, n)


def catalog(spark, **tables) -> Catalog:
    return Catalog(**{n: spark.createDataFrame(tables.get(n, []), SCHEMAS[n]) for n in CATALOG_TABLES})


def test_a_frame_header_behind_thousands_of_segments_is_found(spark):
    body = b"\xff\xd8" + b"\xff\xe0\x00\x02" * 5000 + FRAME
    row = with_image_profile(spark.createDataFrame([(bytearray(body),)], "content binary")).first()
    assert (row.width, row.height) == (30, 20)


def test_dead_links_date_from_the_first_failure_after_the_last_success(spark):
    cat = catalog(spark, url=[(1, "u1"), (2, "u2"), (3, "u1"), (4, "u4")],
                  l_release_url=[(1, 1, 10, 1, 0, None), (2, 1, 11, 3, 1, None), (3, 1, 10, 2, 0, None),
                                 (4, 1, 10, 1, 0, None), (5, 1, 10, 4, 0, None)])
    fetches = [("u1", 200, None, day(2)), ("u1", 404, None, day(3)), ("u1", 500, None, day(5)),
               ("u1", 500, None, day(5)), ("u1", 503, None, day(1)), ("u2", 404, None, day(1)),
               ("u2", 200, None, day(2)), ("u3", 404, None, day(1)), ("u4", 404, None, day(7)), ("u4", 403, None, day(6))]
    got = R.dead_links(cat, spark.createDataFrame(fetches, SCHEMAS["responses"])).collect()
    assert sorted(map(tuple, got)) == [("u1", 500, day(2), day(3), 2), ("u4", 404, None, day(6), 1)]


def test_placeholder_candidates_count_releases_over_all_urls_with_the_same_bytes(spark):
    image = bytearray(b"\xff\xd8" + FRAME)
    other = bytearray(b"\xff\xd8" + FRAME + b"x")
    cat = catalog(spark, url=[(1, "http://x/a.jpg"), (2, "http://liveweb.archive.org/http://x/b.jpg"), (3, "http://x/c.jpg")],
                  l_release_url=[(1, 1, 10, 1, 0, None), (2, 1, 11, 1, 0, None), (3, 1, 12, 2, 0, None),
                                 (4, 1, 12, 2, 0, None), (5, 1, 13, 3, 0, None)])
    fetches = [("http://x/a.jpg", 200, image, day(1)), ("http://x/b.jpg", 200, image, day(1)),
               ("http://x/c.jpg", 200, other, day(1))]
    facts = latest_facts(spark.createDataFrame(fetches, SCHEMAS["responses"]))
    got = R.placeholder_candidates(cat, facts, min_releases=3).collect()
    assert list(map(tuple, got)) == [(hashlib.md5(image).hexdigest(), 3, 2, 30, 20, "http://x/a.jpg")]


def test_unsafe_manifest_lines_go_to_the_quarantine(spark, scratch):
    cat = catalog(spark, releases=[(10, "a"), (11, "b")], l_release_url=[(1, 1, 10, 1, 0, None)])
    lines = {("f1", 1): ("a\tu1\t\t\t1", []),
             ("f1", 2): ("b\tu2\t\t\t1", ["foreign_link"]),
             ("f1", 3): ("A\t\tSleeve, x\t\t7", ["unknown_release", "no_source", "unknown_type", "unknown_link"]),
             ("f2", 1): ("a\tu1\t\t\t0\r", ["repeated_image"]),
             ("f2", 2): ("b\tu1\tFront", []),
             ("f2", 3): ("\tu1\t\t\t01", ["unknown_release", "unknown_link"])}
    table = spark.createDataFrame([(*k, v[0]) for k, v in lines.items()], SCHEMAS["manifest"])
    checked = R.checked_manifest(table, cat)
    assert {(r.file, r.line_no): (r.line, r.problems) for r in checked.collect()} == lines
    R.write_checked_manifest(checked, f"{scratch}/clean", f"{scratch}/quarantine")
    assert [r.value for r in spark.read.text(f"{scratch}/clean").collect()] == ["a\tu1\t\t\t1", "b\tu1\tFront"]
    held = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r.file, r.line_no): (r.line, r.problems) for r in held} == {k: v for k, v in lines.items() if v[1]}


def test_backlog_and_campaign_follow_from_the_jobs_decisions(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    vetted = J.jobs_vetted(inputs, list(J.JOBS.values()))
    art = releases_with_art(inputs.existing_art)
    decisions = vetted.select("job", "position", "mbid", "pre_reason").collect()

    held, reasons = {r.mbid for r in art.collect()}, defaultdict(set)
    for r in decisions:
        reasons[r.mbid].add(r.pre_reason)
    backlog = {r.release_id: r for r in R.artwork_backlog(inputs.catalog, art, vetted).collect()}
    assert set(backlog) == {r.id for r in inputs.catalog.releases.collect() if r.gid not in held}
    for r in backlog.values():
        assert r.reasons == sorted(reasons.get(r.mbid, ()))
        assert (r.state == "ready") == ("accepted" in r.reasons) and (r.state in ("ready", "rejected")) == bool(r.reasons)

    most, served, want = 3, set(), set()
    for job in J.CAMPAIGN:
        rows = sorted((r for r in decisions if r.job == job), key=lambda r: r.position)
        taken = [r for r in rows if r.pre_reason == "accepted" and r.mbid not in served][:most]
        want |= {(job, r.position) for r in taken}
        served |= {r.mbid for r in taken}
    for _ in range(2):
        edits = J.artwork_campaign(inputs, most, f"{scratch}/out", run_id=5)
    assert {(r.job, r.position) for r in edits.collect()} == want
    subs = spark.read.parquet(f"{scratch}/out/submissions")
    assert {(r.job, r.position) for r in subs.collect()} == want and subs.where("auto_edit").isEmpty()
    removals = spark.read.parquet(f"{scratch}/out/link_removals")
    assert removals.count() == edits.where("removed_link IS NOT NULL").count()


def test_all_jobs_written_in_one_batch(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    decided = {(r.job, r.position, r.reason) for r in J.run_all_jobs(inputs, f"{scratch}/out", 3, 2).collect()}
    written = spark.read.parquet(f"{scratch}/out/decisions").where("run_id = 3").collect()
    assert {(r.job, r.position, r.reason) for r in written} == decided
    alone = J.catalog_job(inputs, "job_cdbaby", 2).collect()
    assert {(r.job, r.position, r.reason) for r in alone} == {d for d in decided if d[0] == "job_cdbaby"}


def test_repeated_runs_write_all_outboxes_and_resume(spark, small, scratch):
    inputs, out = J.Inputs.read(spark, small), f"{scratch}/out"
    whole = {tuple(r) for r in J.runs_until_exhausted(inputs, Params(max=2), out).collect()}
    assert {tuple(r) for r in J.runs_until_exhausted(inputs, Params(max=2), out).collect()} == whole
    # Another folder that holds only the first run stands for work that stopped after it.
    first = spark.read.parquet(f"{out}/submissions/job=job_manifest/run_id=1")
    first.write.parquet(f"{scratch}/again/submissions/job=job_manifest/run_id=1")
    assert {tuple(r) for r in J.runs_until_exhausted(inputs, Params(max=2), f"{scratch}/again").collect()} == whole
    subs = spark.read.parquet(f"{scratch}/again/submissions")
    assert {(r.file, r.line_no, r.run_id) for r in subs.collect()} == {w[:3] for w in whole}
    removals = spark.read.parquet(f"{out}/link_removals")
    assert removals.count() == subs.where("rel IS NOT NULL").count()


def listing(*names: str) -> bytearray:
    """A made-up archive listing."""
    files = "".join(f'<file name="{n}" source="original"><format>x</format></file>' for n in names)
    return bytearray(f"<files>{files}</files>".encode())


def test_listing_verdicts_follow_the_latest_fetch_across_a_restart(spark, scratch):
    def fetch(item, status, body, at):
        return f"http://archive.org/download/{item}/{item}_files.xml", status, body, day(at)

    one, two, song = listing("a.jpg"), listing("a.jpg", "b.jpg"), listing("a.jpg", "b.mp3")
    log = spark.createDataFrame([fetch("old", 200, one, 5), fetch("gone", 200, one, 5), fetch("back", 200, one, 5),
                                 fetch("tie", 200, one, 5)], SCHEMAS["responses"])
    batches = [[fetch("old", 200, two, 4), fetch("back", 200, song, 9), fetch("tie", 200, two, 5)],
               [fetch("gone", 404, None, 6), fetch("back", 503, None, 7), fetch("new", 200, song, 1), fetch("new", 200, song, 1)]]
    for batch in batches:
        spark.createDataFrame(batch, SCHEMAS["responses"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = ST.stream_table(spark, f"{scratch}/in", "responses")
        got = ST.listing_stream_gates(stream, log, f"{scratch}/state")
    assert sorted(map(tuple, got.collect())) == [("back", True, False, day(9)), ("new", True, False, day(1)),
                                                 ("old", True, True, day(5)), ("tie", False, True, day(5))]
