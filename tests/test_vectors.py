"""Hand-built vectors for rewrites, resolvers, listings, manifests, images and budgets.

Every input here is made up for the test: URLs, page and API documents,
listings and image headers are small invented rows, with odd ones mixed in.
"""

from __future__ import annotations

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from artvet.functions import urls as U
from artvet.functions.jpeg import with_image_profile
from artvet.operators import listings as LS
from artvet.operators import manifest as M
from artvet.operators import resolve as RV
from artvet.operators.responses import latest_facts, latest_responses
from artvet.plans import decide as D

T0 = dt.datetime(2026, 7, 1, 12, 0, 0)


def one_col(spark, values, name="url"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def responses_df(spark, rows):
    """rows: (url, status, bytes-or-str-or-None, minutes after T0)."""
    data = []
    for url, status, body, minutes in rows:
        if isinstance(body, str):
            body = body.encode()
        data.append((url, status, bytearray(body) if body is not None else None,
                     T0 + dt.timedelta(minutes=minutes)))
    return spark.createDataFrame(data, "url string, status int, content binary, fetched_at timestamp")


def jpeg(w, h, marker=0xC0, prefix=b"", tail=b"\xff\xd9"):
    """A header-only JPEG: start marker, optional segments, one frame header."""
    frame = b"\xff" + bytes([marker]) + struct.pack(">HBHHB", 11, 8, h, w, 1) + b"\x01\x11\x00"
    return b"\xff\xd8" + prefix + frame + tail


def app_segment(marker, payload):
    return b"\xff" + bytes([marker]) + struct.pack(">H", len(payload) + 2) + payload


@pytest.mark.parametrize("fn,value,expected", [
    (U.cdbaby_image_url, "http://cdbaby.com/cd/moss", "http://images.cdbaby.name/m/o/moss.jpg"),
    (U.cdbaby_image_url, "http://cdbaby.com/cd/m", "http://cdbaby.com/cd/m"),
    (U.liveweb_unwrap, "http://liveweb.archive.org/http://a.example/c.jpg", "http://a.example/c.jpg"),
    (U.jamendo_catalog_key, "http://www.jamendo.com/list/a042", "042"),
    (U.archive_www_host, "http://archive.org/details/x?u=http://archive.org/",
     "http://www.archive.org/details/x?u=http://archive.org/"),
    (U.archive_details_url, "http://www.archive.org/download/x/art/c.jpg",
     "http://www.archive.org/details/x"),
    (U.archive_details_url, "http://archive.org/download/x/c.jpg", "http://archive.org/download/x/c.jpg"),
    (U.basename, "http://a.example/x/y.jpg?s=1", "y.jpg?s=1"),
    (U.basename, "http://a.example/x/", None),
    (U.basename, "no-slash", None),
])
def test_url_rewrites(spark, fn, value, expected):
    got = one_col(spark, [value]).select(fn(F.col("url")).alias("v")).first().v
    assert got == expected


ROUTE_CASES = [
    ("http://www.jamendo.com/album/12345", "jamendo", None,
     "http://imgjam.com/albums/s12/12345/covers/1.0.jpg", "ok"),
    ("http://www.jamendo.com/list/a123", "jamendo", None,
     "http://imgjam.com/albums/s0/123/covers/1.0.jpg", "ok"),
    ("http://www.jamendo.com/album/012345", "jamendo", None,
     "http://imgjam.com/albums/s012/012345/covers/1.0.jpg", "ok"),
    ("http://www.jamendo.com/album/12", "none", None, "http://www.jamendo.com/album/12", "ok"),
    ("http://www.jamendo.com/album/1234567", "none", None, "http://www.jamendo.com/album/1234567", "ok"),
]


@pytest.mark.parametrize("url,provider,lookup,image,status", ROUTE_CASES)
def test_routes_without_documents(spark, url, provider, lookup, image, status):
    facts = latest_facts(responses_df(spark, [("http://unrelated.example/", 404, None, 0)]))
    got = RV.resolve_distinct(one_col(spark, [url]), facts).first()
    assert (got.provider, got.lookup_url, got.image_url, got.status) == (provider, lookup, image, status)


def test_lookup_urls(spark):
    facts = latest_facts(responses_df(spark, [("http://unrelated.example/", 404, None, 0)]))
    urls = ["http://www.beatport.com/release/a-b/7", "http://itunes.apple.com/album/id7",
            "https://itunes.apple.com/de/album/a.b/id7"]
    got = {r.url: r.lookup_url for r in RV.resolve_distinct(one_col(spark, urls), facts).collect()}
    assert got == {
        urls[0]: "http://api.beatport.com/catalog/3/beatport/release?id=7",
        urls[1]: "http://itunes.apple.com/lookup?id=7&entity=album",
        urls[2]: "http://itunes.apple.com/lookup?id=7&entity=album&country=de",
    }


BP = "http://api.beatport.com/catalog/3/beatport/release?id="
IT = "http://itunes.apple.com/lookup?id="
MAG = "http://magnatune.com/artists/albums/"
AMZ = "http://www.amazon.cn/gp/product/"


def beatport_doc(images):
    import json
    return json.dumps({"results": {"release": {"images": images}}})


DOCUMENT_CASES = [
    # (manifest url, fetched lookup url, status, document, expected image_url, expected status)
    (MAG + "a/", MAG + "a/", 200,
     '<html><meta property="og:image" content="http://m.example/a/cover_600.jpg"/>'
     '<meta property="og:image" content="http://m.example/second.jpg"/>',
     "http://m.example/a/cover.jpg", "ok"),
    (MAG + "b/", MAG + "b/", 200, '<meta property="og:image" content="http://m.example/b.jpg" />',
     None, "unresolved"),
    (MAG + "c/", MAG + "c/", 404, "not found", None, "unresolved"),
    ("http://www.beatport.com/release/x/1", BP + "1", 200,
     beatport_doc({"small": {"width": "60", "url": "http://i.example/60.jpg"},
                   "large": {"width": 500, "url": "http://i.example/500.jpg"}}),
     "http://i.example/500.jpg", "ok"),
    ("http://www.beatport.com/release/x/2", BP + "2", 200,
     beatport_doc({"a": {"width": 300, "url": "http://i.example/a.jpg"},
                   "b": {"width": "300px", "url": "http://i.example/b.jpg"}}),
     "http://i.example/b.jpg", "ok"),
    ("http://www.beatport.com/release/x/3", BP + "3", 200, beatport_doc({}),
     "http://www.beatport.com/release/x/3", "ok"),
    ("http://www.beatport.com/release/x/4", BP + "4", 200,
     beatport_doc({"a": {"width": "0", "url": "http://i.example/z.jpg"}}),
     "http://www.beatport.com/release/x/4", "ok"),
    ("http://www.beatport.com/release/x/5", BP + "5", 200,
     beatport_doc({"a": {"width": 600, "url": "http://geo-media.beatport.com/image/5245821.jpg"},
                   "b": {"width": 100, "url": "http://i.example/small.jpg"}}),
     None, "placeholder_url"),
    ("http://www.beatport.com/release/x/6", BP + "6", 200, "{not json", None, "unresolved"),
    ("http://itunes.apple.com/album/id8", IT + "8&entity=album", 200,
     '{"resultCount": "1", "results": [{"artworkUrl100": "http://a.example/c.100x100-75.jpg"}]}',
     "http://a.example/c.600x600-75.jpg", "ok"),
    ("http://itunes.apple.com/album/id9", IT + "9&entity=album", 200,
     '{"resultCount": 1, "results": [{"artworkUrl100": "http://a.example/Features/c.100x100-75.jpg"}]}',
     "http://a.example/Features/c.jpg", "ok"),
    ("http://itunes.apple.com/album/id10", IT + "10&entity=album", 200,
     '{"resultCount": 0, "results": []}', None, "unresolved"),
    ("http://itunes.apple.com/album/id11", IT + "11&entity=album", 200,
     '{"resultCount": 2, "results": [{"collectionId": 3}]}', "http://itunes.apple.com/album/id11", "ok"),
    (AMZ + "B000000001", AMZ + "B000000001", 200,
     '"largeImage":"http://z.example/decoy.jpg" x "hiResImage":"http://z.example/h._SL500_AA300_.jpg"',
     "http://z.example/h.jpg", "ok"),
    (AMZ + "B000000002", AMZ + "B000000002", 200,
     'a prodImageCell b src="http://z.example/1.jpg" c src="http://z.example/2._SL75_.jpg"\nsrc="x"',
     "http://z.example/2._SL75_.jpg", "ok"),
    (AMZ + "B000000003", AMZ + "B000000003", 200, "<html>no image here</html>", None, "unresolved"),
]


@pytest.mark.parametrize("url,lookup,status,doc,image,result", DOCUMENT_CASES)
def test_provider_documents(spark, url, lookup, status, doc, image, result):
    facts = latest_facts(responses_df(spark, [(lookup, status, doc, 0)]))
    got = RV.resolve_distinct(one_col(spark, [url]), facts).first()
    assert (got.image_url, got.status) == (image, result)


def test_newer_failed_fetch_hides_older_success(spark):
    resp = responses_df(spark, [("http://a.example/x.jpg", 200, jpeg(300, 300), 0),
                                ("http://a.example/x.jpg", 404, None, 5),
                                ("http://a.example/y.jpg", 500, None, 0),
                                ("http://a.example/y.jpg", 200, jpeg(10, 10), 9),
                                ("http://a.example/y.jpg", 200, jpeg(10, 10), 9)])
    got = {r.url: r.status for r in latest_responses(resp).collect()}
    assert got == {"http://a.example/x.jpg": 404, "http://a.example/y.jpg": 200}


def listing(*files):
    body = "".join(files)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<files>{body}</files>'


def f(name, source=None, fmt=None, as_elements=False):
    if as_elements:
        parts = f"<name>{name}</name>" + (f"<source>{source}</source>" if source else "")
        return f"<file>{parts}" + (f"<format>{fmt}</format>" if fmt else "") + "</file>"
    attrs = f' name="{name}"' + (f' source="{source}"' if source else "")
    return f"<file{attrs}>" + (f"<format>{fmt}</format>" if fmt else "") + "</file>"


LISTING_CASES = [
    (listing(f("a.JPG", "original"), f("notes.txt", "original"), f("t.jpg", "derivative")), True, True),
    (listing(f("a.jpg"), f("b.mp3")), True, False),
    (listing(f("a.jpg"), f("b.zip")), True, False),
    (listing(f("a.jpg"), f("b.pdf")), False, True),
    (listing(f("a.jpg"), f("b.m4a")), False, False),
    (listing(f("a.jpg"), f("x_rules.conf")), True, True),
    (listing(f("a.jpg"), f("X_RULES.CONF")), False, False),
    (listing(f("b.mp3"), f("notes.txt")), False, False),
    (listing(f("a.jpg")), True, True),
    (listing(f("a.jpg", "original", "JPEG", as_elements=True), f("m.xml", None, "Metadata")), True, True),
    ("<files><file name='a.jpg'></files>", False, False),
]


@pytest.mark.parametrize("doc,single,no_music", LISTING_CASES)
def test_listing_gates_truth_table(spark, doc, single, no_music):
    item = "item1"
    resp = responses_df(spark, [(f"http://archive.org/download/{item}/{item}_files.xml", 200, doc, 0)])
    rows = one_col(spark, [f"http://www.archive.org/download/{item}/front.jpg"])
    got = LS.listing_gates(rows, latest_facts(resp)).first()
    assert (got.single_image, got.no_music) == (single, no_music)


def test_bare_host_archive_url_fails_both_gates(spark):
    resp = responses_df(spark, [("http://archive.org/download/i/i_files.xml", 200,
                                 listing(f("a.jpg")), 0)])
    rows = one_col(spark, ["http://archive.org/download/i/a.jpg", "https://www.archive.org/download/i/a.jpg"])
    got = [(r.single_image, r.no_music) for r in LS.listing_gates(rows, latest_facts(resp)).collect()]
    assert got == [(False, False), (False, False)]


def test_listing_files_classifies_kept_files(spark):
    doc = listing(f("A.FLAC"), f("b.Jpeg"), f("c.7z"), f("d.bin"), f("e.txt"), f("f&amp;g.mp3"))
    resp = responses_df(spark, [("http://archive.org/download/q/q_files.xml", 200, doc, 0)])
    got = sorted((r.name, r["class"]) for r in LS.listing_files(resp).collect())
    assert got == [("A.FLAC", "music"), ("b.Jpeg", "image"), ("c.7z", "archive"), ("d.bin", "other"),
                   ("f&g.mp3", "music")]


MANIFEST_CASES = [
    ("m\tu", [1], [], None, None),
    ('m\tu\tBack,Spine\t"scan"\t17', [2, 6], [], '"scan"', "17"),
    ("m\tu\tNone", [], [], None, None),
    ("m\tu\t\t\t\t17", [1], [], None, None),
    ("m\tu\t0\t0\t0", [1], [], None, None),
    ("m\tu\tFront, Back", [1], [" Back"], None, None),
    ("m\tu\tFront,,Back,\r", [1, 2], [""], None, None),
]


@pytest.mark.parametrize("line,ids,unknown,comment,rel", MANIFEST_CASES)
def test_manifest_lines(spark, line, ids, unknown, comment, rel):
    lines = spark.createDataFrame([("f.tsv", 1, line)], M.MANIFEST_LINE_SCHEMA)
    row = M.art_type_ids(M.manifest_read(lines)).select(
        "type_ids", "unknown_types", M.normalized_comment().alias("c"),
        M.normalized_rel().alias("r")).first()
    assert (list(row.type_ids), list(row.unknown_types), row.c, row.r) == (ids, unknown, comment, rel)


def test_manifest_read_skips_blank_lines_and_keeps_fields(spark):
    lines = spark.createDataFrame([("f", 1, ""), ("f", 2, "\r"), ("f", 3, "   "),
                                   ("f", 4, "a\tb\tc\td\te\tf\tg"), ("f", 5, "a\t\tc")],
                                  M.MANIFEST_LINE_SCHEMA)
    got = [tuple(r) for r in M.manifest_read(lines).orderBy("line_no").collect()]
    assert got == [("f", 3, "   ", None, None, None, None), ("f", 4, "a", "b", "c", "d", "e"),
                   ("f", 5, "a", "", "c", None, None)]


def test_manifest_tsv_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [(2, "m2", "http://b.example/2.jpg", None), (1, "m1", "http://a.example/1.jpg", 17)],
        "position int, mbid string, url string, rel long")
    M.write_manifest(M.manifest_lines(rows), f"{scratch}/manifest")
    back = M.manifest_read(M.read_tsv_lines(spark, f"{scratch}/manifest")).orderBy("line_no").collect()
    assert [(r.line_no, r.mbid, r.url, r.rel) for r in back] == [
        (1, "m1", "http://a.example/1.jpg", "17"), (2, "m2", "http://b.example/2.jpg", "")]


IMAGE_CASES = [
    (jpeg(600, 250), ("jpeg", 600, 250)),
    (jpeg(640, 480, marker=0xC2), ("jpeg", 640, 480)),
    (jpeg(800, 700, prefix=app_segment(0xE0, b"JFIF\x00\x01\x01") +
          app_segment(0xE1, b"Exif\x00\x00" + jpeg(160, 120))), ("jpeg", 800, 700)),
    (jpeg(321, 123, prefix=b"".join(app_segment(0xE2, b"x" * 7) for _ in range(30))), ("jpeg", 321, 123)),
    (jpeg(50, 60, prefix=b"\xff\xff"), ("jpeg", 50, 60)),
    (b"\xff\xd8\xff\xe0\x00\x10JFIF", ("jpeg", None, None)),
    (b"\xff\xd8" + app_segment(0xDB, b"q" * 4) + b"\xff\xda\x00\x08" + jpeg(9, 9), ("jpeg", None, None)),
    (jpeg(10, 10)[:10], ("jpeg", None, None)),
    (b"\x89PNG\r\n\x1a\n", ("png", None, None)),
    (b"GIF89a", ("gif", None, None)),
    (b"<html>", ("other", None, None)),
    (b"", ("other", None, None)),
    (None, ("other", None, None)),
]


@pytest.mark.parametrize("body,expected", IMAGE_CASES)
def test_image_profile_vectors(spark, body, expected):
    df = spark.createDataFrame([(bytearray(body) if body is not None else None,)], "content binary")
    got = with_image_profile(df, "content").first()
    assert (got.format, got.width, got.height) == expected
    assert got.bytes == len(body or b"")


def test_budget_marks_rows_after_the_nth_accepted(spark):
    rows = spark.createDataFrame(
        [(1, "accepted"), (2, "not_jpeg"), (3, "accepted"), (4, "fetch_failed"), (5, "accepted")],
        "position int, pre_reason string").withColumn("width", F.lit(1)).withColumn("height", F.lit(1))
    got = [r.reason for r in D.apply_budget(rows, ["position"], 2).orderBy("position").collect()]
    assert got == ["accepted", "not_jpeg", "accepted", "over_budget", "over_budget"]
    zero = [r.reason for r in D.apply_budget(rows, ["position"], 0).collect()]
    assert set(zero) == {"over_budget"}
    grouped = D.apply_grouped_budget(rows.withColumn("job", F.lit("j")), "job", ["position"], 2)
    assert [r.reason for r in grouped.orderBy("position").collect()] == got


def test_note_templates(spark):
    rows = spark.createDataFrame([("http://u.example/1", "m1", 600, 250, "remote"),
                                  ("http://u.example/2", "m2", None, None, "remote")],
                                 "url string, mbid string, x_dim int, y_dim int, source string")
    note = M.render_template("{$local} {$x_dim}x{$y_dim} from {$url} ({$identify_output}) {notaslot}")
    got = [r.n for r in rows.select(note.alias("n")).collect()]
    assert got == ["remote 600x250 from http://u.example/1 (JPEG 600x250) {notaslot}",
                   "remote x from http://u.example/2 () {notaslot}"]
    with pytest.raises(M.TemplateError, match="password"):
        M.render_template("{$password}")


def test_manifests_by_selection_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [("b", 2, "m2", "u2", None), ("a", 1, "m1", "u1", 5), ("b", 1, "m3", "u3", None),
         ("a", 2, "m4", "u4", 6)], "selection string, position int, mbid string, url string, rel long")
    M.write_manifests_by_selection(M.manifest_lines(rows, keep=("selection",)), f"{scratch}/by")
    for sel, want in (("a", ["m1\tu1\t\t\t5", "m4\tu4\t\t\t6"]), ("b", ["m3\tu3\t\t\t", "m2\tu2\t\t\t"])):
        back = M.read_tsv_lines(spark, f"{scratch}/by/selection={sel}").orderBy("line_no").collect()
        assert [r.line for r in back] == want
