"""Plan shape: no Python evaluation, no cartesian products, no image bytes in a shuffle."""

from __future__ import annotations

import re

import pytest

import artvet.queries as Q
from artvet.plans import jobs as J
from artvet.plans import selections as S
from artvet.plans import decide as D
from artvet.operators.manifest import manifest_read
from artvet.operators.responses import latest_facts

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_carry_bytes(plan: str) -> bool:
    """True when any shuffle or broadcast outputs the binary body column."""
    for line in plan.splitlines():
        if "Exchange" in line and re.search(r"\bcontent#", line):
            return True
    return False


@pytest.mark.parametrize("name", ["job_manifest", "all_jobs_run", "candidates_all_providers",
                                  "resolve_urls", "image_profile", "listing_profile",
                                  "catalog_validate", "link_degrees", "fetch_outcomes"])
def test_query_plans_stay_in_the_jvm(spark, small, name):
    plan = executed(getattr(Q, name)(spark, small))
    assert not [k for k in FORBIDDEN if k in plan]


def test_vetting_plans_never_shuffle_bodies(spark, small):
    inputs = J.Inputs.read(spark, small)
    facts_plan = latest_facts(inputs.responses)._jdf.queryExecution().executedPlan()
    plan = facts_plan.toString()
    assert "Exchange" in plan
    for node in re.findall(r"Exchange[^\n]*", plan):
        assert "content" not in node
    vetted = D.vet(manifest_read(inputs.lines), latest_facts(inputs.responses),
                   D.releases_with_art(inputs.existing_art), D.Params(single_image=True))
    assert not exchanges_carry_bytes(executed(vetted))
    assert not [k for k in FORBIDDEN if k in executed(vetted)]


def test_link_degrees_aggregate_before_shuffling(spark, small):
    """Hub URLs collapse map-side; only cover links are joined with the URL table."""
    cat = S.Catalog.read(spark, small)
    kinds = S.LK.link_kinds(cat)
    rel, url = S._degrees(cat, kinds)
    for df, key in ((rel, "_rid"), (url, "_xid")):
        plan = executed(df)
        assert re.search(rf"HashAggregate\(keys=\[{key}#\d+L?\], functions=\[partial_sum", plan)
    plan = executed(url)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("entity1" in line for line in semi)
    assert "cover art link" in plan


def test_filters_reach_the_scan(spark, small):
    plan = executed(Q.releases_missing_art(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(cover_art_presence,absent\)", plan)
    plan = executed(Q.shared_urls(spark, small))
    assert re.search(r"ReadSchema: struct<entity1:bigint>", plan)
