"""The vetting plans agree with a row-by-row Python model of the same rules."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

import artvet.queries as Q
from artvet.plans import decide as D
from artvet.plans import jobs as J

from brute import World

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module")
def worlds(data_root):
    return {s: World(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_urls_matches_model(spark, data_root, worlds, scale):
    world = worlds[scale]
    got = {(r.file, r.line_no): (r.provider, r.lookup_url, r.image_url, r.status)
           for r in Q.resolve_urls(spark, os.path.join(data_root, scale)).collect()}
    want = {(f, n): world.resolve(url) for f, n, _m, url, *_ in world.manifest()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_job_manifest_matches_model(spark, data_root, worlds, scale):
    world = worlds[scale]
    got = {(r.file, r.line_no): (r.image_url, r.reason, r.x_dim, r.y_dim)
           for r in Q.job_manifest(spark, os.path.join(data_root, scale)).collect()}
    rows = [((f, n), m, u) for f, n, m, u, *_ in world.manifest()]
    assert got == world.decide(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("gates", [
    dict(min_px=250), dict(front_only=True, single_image=True), dict(front_only=True, no_music=True),
    dict(min_px=100, front_only=True), dict(single_image=True, no_music=True)])
@pytest.mark.parametrize("budget", [0, 3, 100])
def test_manifest_gates_and_budgets_match_model(spark, data_root, worlds, scale, gates, budget):
    world = worlds[scale]
    inputs = J.Inputs.read(spark, os.path.join(data_root, scale))
    params = D.Params(max=budget, **gates)
    got = {(r.file, r.line_no): (r.image_url, r.reason, r.x_dim, r.y_dim)
           for r in J.manifest_job(inputs, params).collect()}
    rows = [((f, n), m, u) for f, n, m, u, *_ in world.manifest()]
    assert got == world.decide(rows, max_accepted=budget, **gates)


@pytest.mark.parametrize("scale", SCALES)
def test_listing_profile_matches_model(spark, data_root, worlds, scale):
    world = worlds[scale]
    got = {r.item: (r.valid, r.music, r.images, r.archives, r.other)
           for r in Q.listing_profile(spark, os.path.join(data_root, scale)).collect()}
    want = {item: world.listing(item) for item in got}
    assert got == want
    assert all(v is not None for v in want.values())


@pytest.mark.parametrize("scale", SCALES)
def test_widest_rendition_matches_model(spark, data_root, worlds, scale):
    world = worlds[scale]
    got = {r.url: (r.parsed, r.width, r.image_url)
           for r in Q.widest_rendition(spark, os.path.join(data_root, scale)).collect()}
    assert got == {u: world.widest(u) for u in got}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_art_type_ids_match_model(spark, data_root, worlds, scale):
    world = worlds[scale]
    got = {(r.file, r.line_no): (list(r.type_ids), list(r.unknown_types))
           for r in Q.art_type_ids(spark, os.path.join(data_root, scale)).collect()}
    want = {(f, n): world.type_ids(t) for f, n, _m, _u, t, *_ in world.manifest()}
    assert got == want


def test_success_budget_counts_accepted_rows_before(spark, small, worlds):
    world = worlds["sf0.001"]
    got = sorted((r.file, r.line_no, r.accepted_before, r.budget_left)
                 for r in Q.success_budget(spark, small, 5).collect())
    rows = world.manifest()
    seen, want = 0, []
    for f, n, m, u, *_ in rows:
        want.append((f, n, seen, 5 - seen))
        if world.vet(m, u)[1] == "accepted":
            seen += 1
    assert got == sorted(want)


def test_first_n_accepted_takes_lowest_keys(spark, small, worlds):
    world = worlds["sf0.001"]
    got = [(r.rank, r.file, r.line_no) for r in Q.first_n_accepted(spark, small, 4)
           .orderBy("rank").collect()]
    acc = [(f, n) for f, n, m, u, *_ in world.manifest() if world.vet(m, u)[1] == "accepted"][:4]
    assert got == [(i + 1, f, n) for i, (f, n) in enumerate(acc)]


def test_decision_reasons_cover_every_row_once(spark, small):
    df = Q.job_manifest(spark, small)
    assert df.count() == df.select("file", "line_no").distinct().count()
    assert df.where(~F.col("reason").isin(*D.REASONS)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("budget,front_only", [(1, False), (2, True), (3, False), (7, True), (100, False)])
def test_runs_until_exhausted_matches_sequential_runs(spark, data_root, worlds, scale, budget, front_only):
    world = worlds[scale]
    inputs = J.Inputs.read(spark, os.path.join(data_root, scale))
    got = {(r.file, r.line_no): r.run
           for r in J.runs_until_exhausted(inputs, D.Params(max=budget, front_only=front_only)).collect()}
    want, run, taken, blocked, pending = {}, 1, 0, set(), set()
    for f, n, m, u, t, *_ in world.manifest():
        if world.vet(m, u, front_only=front_only)[1] != "accepted" or m in blocked:
            continue
        want[(f, n)] = run
        if not front_only or 1 in world.type_ids(t)[0]:
            pending.add(m)
        taken += 1
        if taken == budget:
            run, taken, blocked, pending = run + 1, 0, blocked | pending, set()
    assert got == want
