"""Stored image files named in a manifest are vetted from their own bytes.

The files, manifest lines and release ids here are made up for the test.
"""

from __future__ import annotations

import os
import struct

from pyspark.sql import functions as F

from artvet.operators import manifest as M
from artvet.plans import decide as D
from artvet.plans import jobs as J
from artvet.plans import outbox as O
from artvet.sources.assets import asset_facts, asset_scan
from artvet.sources.catalog import Catalog


def jpeg(w, h):
    return (b"\xff\xd8\xff\xe0\x00\x10JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
            + b"\xff\xc0" + struct.pack(">HBHHB", 11, 8, h, w, 1) + b"\x01\x11\x00\xff\xd9")


def test_stored_files_skip_fetch_and_minimum_size(spark, small, scratch):
    folder = os.path.join(scratch, "scans")
    os.makedirs(os.path.join(folder, "sub"))
    files = {"small.jpg": jpeg(50, 50), "sub/big.jpg": jpeg(700, 700), "shot.png": b"\x89PNG\r\n\x1a\nxx"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    facts = asset_facts(asset_scan(spark, folder))
    got = {os.path.basename(r.path): (r.format, r.width, r.height) for r in facts.collect()}
    assert got == {"small.jpg": ("jpeg", 50, 50), "big.jpg": ("jpeg", 700, 700), "shot.png": ("png", None, None)}

    lines = spark.createDataFrame([
        ("m.tsv", 1, f"a1\t{folder}/small.jpg\tBack"),
        ("m.tsv", 2, f"a2\t{folder}/shot.png"),
        ("m.tsv", 3, f"a3\t{folder}/sub/big.jpg\t\t\t42"),
        ("m.tsv", 4, f"a4\t{folder}/missing.jpg"),
    ], M.MANIFEST_LINE_SCHEMA)
    base = Catalog.read(spark, small)
    inputs = J.Inputs.read(spark, small, assets=facts)
    inputs = J.Inputs(base, inputs.responses, inputs.existing_art.where(F.lit(False)), lines, facts)
    decided = J.manifest_decided(inputs, D.Params(min_px=250))
    got = {r.line_no: (r.reason, r.source, r.x_dim, r.y_dim) for r in decided.collect()}
    assert got == {1: ("accepted", "local", 50, 50), 2: ("not_jpeg", "local", None, None),
                   3: ("accepted", "local", 700, 700), 4: ("fetch_failed", "remote", None, None)}
    subs = O.submissions(decided, ["file", "line_no"], "{$local} {$x_dim}x{$y_dim}", "")
    notes = {r.line_no: (r.note, list(r.type_ids), r.rel) for r in subs.collect()}
    assert notes == {1: ("local 50x50", [2], None), 3: ("local 700x700", [1], "42")}
