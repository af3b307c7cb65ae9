"""Checks of fetched documents, release groups, manifest files and repairs, and reviewed campaigns, on made-up rows."""

from __future__ import annotations

import os
from datetime import datetime

from artvet.operators.manifest import read_tsv_lines
from artvet.plans import documents as DC
from artvet.plans import jobs as J
from artvet.plans import repair as RP
from artvet.plans import reports as R
from artvet.queries import campaign_review
from artvet.sources.catalog import CATALOG_TABLES, SCHEMAS, Catalog

COVER, FREE, LICENSE = 1, 2, 3


def catalog(spark, **tables) -> Catalog:
    types = {"link": [(i, i) for i in (COVER, FREE, LICENSE)],
             "link_type": [(COVER, "cover art link"), (FREE, "download for free"), (LICENSE, "license")]}
    return Catalog(**{n: spark.createDataFrame((types | tables).get(n, []), SCHEMAS[n]) for n in CATALOG_TABLES})


def test_documents_are_judged_alone_and_quarantined_unchanged(spark, scratch):
    item = "http://archive.org/download/%s/%s_files.xml"
    store = "http://api.beatport.com/catalog/3/beatport/release?id=%d"
    good = b'{"results":{"release":{"images":{"a":{"width":5,"url":"http://x/a.jpg"}}}}}'
    documents = {
        item % ("a", "a"): (b'<files><file name="a.jpg"/></files>', "listing", None, 2),
        item % ("b", "b"): (b'<files><file name="a.mp3"/></files>', "listing", "no_image", 1),
        item % ("c", "c"): (b"<files/>" + b"\n" * 50_000 + b"junk", "listing", "malformed", 1),
        store % 1: (good, "beatport", None, 2),
        store % 2: (good + b"]", "beatport", "malformed", 1),
        store % 3: (b"[]", "beatport", "no_image", 1),
        store % 4: (b"", "beatport", "empty", 1),
        "http://www.amazon.cn/gp/product/B000000000": (b"<html>", "amazon", "no_image", 1)}
    urls = [(1, "http://www.archive.org/download/a/x.jpg"), (2, "http://www.archive.org/download/b/x.jpg"),
            (3, "http://www.archive.org/download/c/x.jpg"), (4, "http://www.beatport.com/release/one/1"),
            (5, "http://www.beatport.com/release/uno/1"), (6, "http://www.beatport.com/release/two/2"),
            (7, "http://www.beatport.com/release/three/3"), (8, "http://www.beatport.com/release/four/4"),
            (9, "http://www.amazon.cn/gp/product/B000000000")]
    links = [(i, COVER if i < 4 else FREE, 100 + i, i, i % 2, None) for i, _ in urls]
    links += [(20, COVER, 200, 1, 0, None), (21, COVER, 200, 1, 0, None), (22, FREE, 300, 1, 0, None)]
    log = [(url, 200, bytearray(body), datetime(2026, 1, day)) for url, (body, *_) in documents.items() for day in (1, 2, 2)]
    log = spark.createDataFrame(log + [("http://x/other", 200, None, datetime(2026, 1, 1))], SCHEMAS["responses"])
    checked = DC.checked_documents(catalog(spark, url=urls, l_release_url=links), log)
    assert {r.url: (r.kind, r.problem, r.releases) for r in checked.collect()} == {u: d[1:] for u, d in documents.items()}
    DC.write_quarantine(checked, log, f"{scratch}/bad")
    held = spark.read.parquet(f"{scratch}/bad").collect()
    assert {r.url: bytes(r.content) for r in held} == {u: d[0] for u, d in documents.items() if d[2]}


def test_a_chain_of_shared_pages_is_one_group(spark):
    n = 40
    urls = [(i, f"u{i}") for i in range(n)] + [(n, "u0"), (n + 1, "terms"), (n + 2, "alone")]
    chain = [(i, FREE, i + end, i, 0, None) for i in range(n) for end in (1, 2)]
    more = [(100, COVER, 500, n, 3, None), (101, FREE, 700, n + 2, 0, None), (102, FREE, 700, n + 2, 0, None)]
    terms = [(200 + i, LICENSE, 600 + i, n + 1, 0, None) for i in range(3)]
    got = R.linked_release_groups(catalog(spark, url=urls, l_release_url=chain + more + terms)).collect()
    assert {tuple(r) for r in got} == {(i, 1, n + 2, n) for i in [*range(1, n + 2), 500]}
    assert len(got) == n + 2


def test_lines_keep_their_numbers_however_a_file_is_split(spark, scratch):
    lines = [f"m{i}\tu {'x' * (i % 300)}\r" if i % 7 else "" for i in range(3000)]
    os.makedirs(f"{scratch}/in")
    for name in ("a.tsv", "b.tsv"):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n" * (name == "a.tsv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_tsv_lines(spark, f"{scratch}/in")
        assert read.select("file").distinct().count() == 2
        got = sorted((r.file, r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [g[1:] for g in got] == [(i + 1, line) for _ in range(2) for i, line in enumerate(lines)]


def test_repairs_are_sure_and_final(spark, scratch):
    cat = catalog(spark, releases=[(10, "aa"), (11, "bb"), (12, "cc")], url=[(1, "u1"), (2, "u2"), (3, "u2")],
                  l_release_url=[(1, COVER, 10, 1, 0, None), (2, COVER, 11, 2, 0, None), (3, COVER, 11, 3, 0, None),
                                 (4, FREE, 12, 2, 0, None)])
    lines = {1: (" AA\tu1\t front,Sleeve\tkept \t2", ("aa", "Front,Sleeve", "1"), ["mbid", "types", "rel"], ["unknown_type"]),
             2: ("zz\tu1\tBACK\t\t1\r", ("aa", "Back", "1"), ["mbid", "types"], ["repeated_image"]),
             3: ("zz\tu2\t\t\t1", ("zz", "", "1"), [], ["unknown_release", "foreign_link"]),
             4: ("bb\tu2\t\t\t01", ("bb", "", None), ["rel"], []),
             5: ("cc\tu9\tNone", ("cc", "None", None), [], []),
             6: ("", None, None, None)}
    table = spark.createDataFrame([("f", n, v[0]) for n, v in lines.items()], SCHEMAS["manifest"])
    fixed = RP.repaired_manifest(table, cat)
    got = {r.line_no: (r.line, (r.mbid, r.types, r.rel), r.changed, r.problems) for r in fixed.collect()}
    assert got == {n: v for n, v in lines.items() if v[1]}
    RP.write_repaired_manifest(fixed, f"{scratch}/clean", f"{scratch}/bad")
    assert [r.value for r in spark.read.text(f"{scratch}/clean").collect()] == ["bb\tu2\t\t\t", "cc\tu9\tNone\t\t"]
    assert {r.line for r in spark.read.parquet(f"{scratch}/bad").collect()} == {lines[n][0] for n in (1, 2, 3)}
    again = fixed.selectExpr("file", "line_no", "concat_ws('\t', mbid, url, coalesce(types, ''), coalesce(comment, ''), coalesce(rel, '')) AS line")
    assert all(r.changed == [] for r in RP.repaired_manifest(again, cat).collect())


def test_covers_shared_with_other_releases_are_held_back(spark, small, scratch):
    inputs = J.Inputs.read(spark, small)
    reviewed = J.campaign_review(inputs, out_base=scratch).collect()
    shown = {}
    for r in R.linked_images(inputs.catalog, inputs.vetting_facts(True)).select("md5", "entity0").distinct().collect():
        shown.setdefault(r.md5, set()).add(r.entity0)
    ids = {r.gid: r.id for r in inputs.catalog.releases.collect()}
    assert {(r.job, r.position, r.mbid, r.image_url) for r in reviewed} == {
        (r.job, r.position, r.mbid, r.image_url) for r in J.artwork_campaign(inputs).collect()}
    assert all(r.other_releases == len(shown.get(r.md5, set()) - {ids[r.mbid]}) and r.held == (r.other_releases > 0) for r in reviewed)
    assert any(r.held for r in reviewed) and not all(r.held for r in reviewed)
    for name, held in (("submissions", False), ("held", True)):
        rows = spark.read.parquet(f"{scratch}/{name}").select("job", "position").collect()
        assert {tuple(r) for r in rows} == {(r.job, r.position) for r in reviewed if r.held == held}
    removed = {tuple(r) for r in spark.read.parquet(f"{scratch}/link_removals").select("job", "position").collect()}
    assert removed and not removed & {(r.job, r.position) for r in reviewed if r.held}
    assert campaign_review(spark, small).count() == len(reviewed)
