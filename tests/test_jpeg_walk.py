"""The JPEG segment walk agrees with a plain-Python walker on generated bodies.

All bodies are generated for the test from a fixed seed: chains of random
segments, fill bytes, markers without a length, embedded thumbnails,
truncation at any byte, and random garbage.
"""

from __future__ import annotations

import random
import struct

from artvet.functions.jpeg import with_image_profile

from brute import profile

SOF = [0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF]


def segment(rng: random.Random) -> bytes:
    kind = rng.random()
    if kind < 0.08:
        return b"\xff" + bytes([rng.choice([0x01, 0xD0, 0xD3, 0xD7])])
    if kind < 0.12:
        return b"\xff\xff"[: rng.choice([1, 2])]
    if kind < 0.2:
        inner = b"\xff\xd8\xff" + bytes([rng.choice(SOF)]) + struct.pack(">HBHH", 11, 8, 7, 9)
        return b"\xff\xe1" + struct.pack(">H", len(inner) + 2) + inner
    marker = rng.choice([0xE0, 0xE1, 0xE2, 0xDB, 0xC4, 0xFE, 0xDD])
    payload = bytes(rng.randrange(256) for _ in range(rng.randrange(0, 40)))
    return b"\xff" + bytes([marker]) + struct.pack(">H", len(payload) + 2) + payload


def body(rng: random.Random) -> bytes:
    if rng.random() < 0.1:
        return b"\xff\xd8\xff" + bytes(rng.randrange(256) for _ in range(rng.randrange(0, 30)))
    parts = [b"\xff\xd8"] + [segment(rng) for _ in range(rng.randrange(0, 40))]
    end = rng.random()
    if end < 0.6:
        parts.append(b"\xff" + bytes([rng.choice(SOF)])
                     + struct.pack(">HBHH", 11, 8, rng.randrange(65536), rng.randrange(65536)) + b"\x01")
    elif end < 0.8:
        parts.append(b"\xff\xda\x00\x08" + b"\x00" * 6)
    data = b"".join(parts)
    if rng.random() < 0.3:
        data = data[: rng.randrange(len(data) + 1)]
    return data


def test_generated_bodies_match_the_python_walker(spark):
    rng = random.Random(20260701)
    bodies = [body(rng) for _ in range(600)]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "i int, content binary")
    got = {r.i: (r.format, r.width, r.height, r.bytes, r.md5)
           for r in with_image_profile(df, "content").collect()}
    want = {i: profile(b) for i, b in enumerate(bodies)}
    assert got == want
    assert sum(1 for v in want.values() if v[1] is not None) > 100
