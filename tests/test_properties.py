"""Results do not depend on how rows are partitioned or shuffled."""

from __future__ import annotations

import artvet.queries as Q


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_survive_repartitioning(spark, small):
    names = ["job_manifest", "candidates_all_providers", "job_archive_no_music", "link_degrees",
             "success_budget"]
    before = {n: rows(getattr(Q, n)(spark, small)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            for n in names:
                assert rows(getattr(Q, n)(spark, small)) == before[n], (n, parts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_every_manifest_row_gets_one_decision_and_budget_holds(spark, small):
    decisions = Q.all_jobs_run(spark, small)
    per_job = {r.job: r["count"] for r in decisions.where("reason = 'accepted'").groupBy("job").count().collect()}
    assert all(v <= 100 for v in per_job.values())
    assert decisions.count() == decisions.select("job", "position").distinct().count()
    summary = {(r.job, r.reason): r.rows for r in Q.decision_reason_summary(spark, small).collect()}
    totals = {}
    for (job, _), n in summary.items():
        totals[job] = totals.get(job, 0) + n
    counts = {r.job: r["count"] for r in decisions.groupBy("job").count().collect()}
    assert totals == counts
