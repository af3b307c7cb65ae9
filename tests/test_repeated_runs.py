"""Repeated budgeted runs: the same as one run after the other, in a few passes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from artvet.plans import jobs as J
from artvet.plans.decide import Params
from artvet.plans.repeated_runs import runs_of_lines


def one_by_one(lines, budget):
    out, run, taken, served, pending = set(), 1, 0, set(), set()
    for file, line_no, mbid, gives_art in sorted(lines):
        if mbid in served:
            continue
        out.add((file, line_no, run))
        if gives_art:
            pending.add(mbid)
        taken += 1
        if taken == budget:
            run, taken, served, pending = run + 1, 0, served | pending, set()
    return out


@pytest.mark.parametrize("budget,stretch,reach", [(1, 1, 3), (3, 3, 2), (5, 20, 4), (7, 50, 30), (40, 45, 10), (1000, None, 5)])
def test_runs_across_many_stretches_equal_runs_in_turn(spark, budget, stretch, reach):
    draw = random.Random(budget)
    # Releases come back within ``reach`` lines or so, so that many lines depend on where runs end.
    lines = [(f"f{i // 100}", i % 100, f"r{(i + draw.randrange(reach * 3)) // reach}", draw.random() < 0.7) for i in range(600)]
    rows = spark.createDataFrame(lines, "file string, line_no long, mbid string, _gives_art boolean")
    assert sorted(map(tuple, runs_of_lines(rows, budget, stretch).collect())) == sorted(one_by_one(lines, budget))


def test_many_runs_need_no_more_jobs_than_few(spark, data_root):
    inputs, jobs = J.Inputs.read(spark, os.path.join(data_root, "sf0.01")), {}
    # Each line comes again a few lines later, so that every run ends between two lines of one release.
    inputs.lines = inputs.lines.withColumn("line_no", F.explode(F.array(F.col("line_no") * 8, F.col("line_no") * 8 + 33)))
    for budget in (10, 100):
        spark.sparkContext.setJobGroup(f"budget {budget}", "")
        J.runs_until_exhausted(inputs, Params(max=budget)).collect()
        jobs[budget] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"budget {budget}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[10] <= jobs[100] + 5
