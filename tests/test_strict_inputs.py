"""Malformed documents, exact names, replaced runs, large budgets and note slots."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from artvet.operators import manifest as M
from artvet.operators import responses as R
from artvet.operators.listings import listing_files
from artvet.plans import decide as D
from artvet.plans import outbox as O
from artvet.plans.jobs import earlier_submissions
from artvet.sources.catalog import read_responses


def store_document(width: str) -> str:
    return '{"results":{"release":{"images":{"large":{"width":%s,"url":"http://x/a.jpg"}}}}}' % width


def test_json_documents_must_stand_alone(spark):
    good = '{"resultCount": 1, "results": [{"artworkUrl100": "http://x/a.jpg"}]}'
    rows = [(good, True), (f"\n{good}\n\n", True), (good + " more", False), (good + "," + good, False), (good.replace('"', "'"), False),
            (good + "] more", False), (good + ',"end":1} more', False), (good[:-1] + ',"x":NaN}', False), (f"[{good}]", False),
            (good.replace("1,", '"2e0",'), True), (good.replace("1,", '"1d",'), False), (good.replace("1,", '"Infinity",'), False),
            (good.replace("1,", "0,"), False), ("[" * 100_000, False), (None, False), ("", False)]
    got = spark.createDataFrame(rows, "text string, want boolean").select("want", R.itunes_artwork(F.col("text"))["ok"].alias("ok"))
    assert [r.want for r in got.collect()] == [r.ok for r in got.collect()]


def test_any_width_gives_a_defined_rendition(spark):
    rows = [("500", True, 500), ('"500px"', True, 500), ('"wide"', True, None), ("9" * 18, True, int("9" * 18)),
            ("9" * 25, True, None), (f'"{"9" * 2000}"', True, None), ("9" * 2000, True, None), ("NaN", False, None)]
    texts = spark.createDataFrame([(store_document(w), parsed, width) for w, parsed, width in rows], "text string, parsed boolean, width long")
    for row in texts.select("parsed", "width", R.beatport_widest(F.col("text")).alias("got")).collect():
        assert (row.got.parsed, row.got.width) == (row.parsed, row.width)
        assert (row.got.url is None) == (row.width is None)


def test_a_product_image_with_thousands_of_size_modifiers_is_stripped(spark):
    page = '"largeImage":"http://x/a.' + "_AA100" * 50_000 + '_.jpg"'
    assert spark.createDataFrame([(page,)], "text string").select(R.amazon_image(F.col("text"))).first()[0] == "http://x/a.jpg"


LISTED = '<files><file name="a.jpg " source="original"/></files>'


@pytest.mark.parametrize("text, files", [
    (LISTED, 1),
    (LISTED + "\n<!-- end --><?done?>", 1),
    (LISTED + "\n" * 50_000, 1),
    ('<?xml version="1.0"?>\n<!DOCTYPE files [<!ELEMENT files ANY>]>\n' + LISTED, 1),
    (LISTED.replace("<file ", "<!-- </files> --><file "), 1),
    (LISTED.replace("</files>", "<![CDATA[</files>]]></files>"), 1),
    ("<files/>", 0),
    (f"<html>{LISTED}</html>", 0),
    ('<item><file name="a.jpg"/></item>', 0),
    (LISTED + "text", None),
    (LISTED + LISTED, None),
    (LISTED + "<other/>", None),
    (LISTED + "<![CDATA[text]]>", None),
    (LISTED[:-1], None),
    ("<files>" + "<a>" * 100_000 + "</a>" * 100_000 + "</files>", None),
    ("no document", None), ("", None), (None, None),
])
def test_listings_are_whole_xml_documents_with_exact_names(spark, text, files):
    url = "http://archive.org/download/item/item_files.xml"
    log = spark.createDataFrame([(url, 200, None if text is None else bytearray(text, "utf-8"), datetime(2026, 1, 1))],
                                "url string, status int, content binary, fetched_at timestamp")
    counts = log.select(R.listing_counts(R.document_text(F.col("content"))).alias("c")).first().c
    assert (counts.valid, counts.other, counts.images) == (files is not None, files or 0, 0)
    assert [r.name for r in listing_files(log).collect()] == ["a.jpg "] * (files or 0)


def test_no_document_moves_between_tasks_for_a_file_list(spark, small):
    plan = listing_files(read_responses(spark, small))._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange hashpartitioning(url" in line)
    assert "from_xml" not in plan[:plan.index(exchange)] and "content" not in plan[:plan.index(exchange)]


def test_an_empty_rerun_clears_the_runs_old_rows(spark, scratch):
    rows = spark.createDataFrame([("m", 1)], "mbid string, rel int")
    O.write_partitioned(rows, f"{scratch}/submissions", "a", 1)
    O.write_partitioned(rows, f"{scratch}/submissions", "a", 2)
    O.write_partitioned(rows.withColumnRenamed("rel", "other"), f"{scratch}/submissions", "b", 1)
    O.write_partitioned(rows.where("false"), f"{scratch}/submissions", "a", 1)
    assert [(r.run_id, r.rel) for r in earlier_submissions(spark, scratch, "a").collect()] == [(2, 1)]


def test_unknown_note_slots_are_refused():
    for template in ("{$x-dim}", "{$1x}", "{$}"):
        with pytest.raises(M.TemplateError):
            M.render_template(template)


def test_a_large_budget_has_the_same_cutoff_rule(spark):
    rows = spark.range(150_000).select("id", F.when(F.col("id") % 5 == 0, "no_art").otherwise("accepted").alias("pre_reason"),
                                       F.lit(1).alias("width"), F.lit(1).alias("height"), F.lit("a").alias("job"))
    for out in (D.apply_budget(rows, ["id"], 110_000), D.apply_grouped_budget(rows, "job", ["id"], 110_000)):
        assert out.where("reason = 'accepted'").count() == 110_000
        assert out.where("reason = 'over_budget'").agg(F.min("id")).first()[0] == 137_500
