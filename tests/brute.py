"""A plain-Python model of manifest vetting, used to check the Spark plans.

It reads the Parquet tables with DuckDB and applies the rules row by row,
with no Spark at all: latest fetch per URL, resolvers, listings, image
profile, art state, gates in order and the ordered budget.
"""

from __future__ import annotations

import hashlib
import json
import re
import xml.etree.ElementTree as ET

import duckdb

SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}
TYPES = {"Front": 1, "Back": 2, "Booklet": 3, "Medium": 4, "Obi": 5, "Spine": 6, "Track": 7,
         "Other": 8, "Tray": 9, "Sticker": 10}
BLOCK = {"1276407237f71cf969456063cfb56c61", "a0a7dd97e35ecd6b5092fb56e418de3c"}


def profile(body: bytes | None):
    b = body or b""
    fmt = ("jpeg" if b[:3] == b"\xff\xd8\xff" else "png" if b[:4] == b"\x89PNG"
           else "gif" if b[:4] == b"GIF8" else "other")
    w = h = None
    if fmt == "jpeg":
        p, n = 2, len(b)
        while p + 1 < n:
            if b[p] != 0xFF:
                break
            m = b[p + 1]
            if m == 0xFF:
                p += 1
                continue
            if m in SOF:
                if p + 9 <= n:
                    h = int.from_bytes(b[p + 5:p + 7], "big")
                    w = int.from_bytes(b[p + 7:p + 9], "big")
                break
            if m == 0xDA:
                break
            if m == 0x01 or 0xD0 <= m <= 0xD9:
                p += 2
                continue
            if p + 4 > n:
                break
            length = int.from_bytes(b[p + 2:p + 4], "big")
            if length < 2:
                break
            p += 2 + length
    return fmt, w, h, len(b), hashlib.md5(b).hexdigest()


class World:
    def __init__(self, base: str):
        con = duckdb.connect()

        def q(sql):
            return con.execute(sql).fetchall()

        latest = {}
        for url, status, content, ts in q(f"SELECT url, status, content, fetched_at FROM "
                                          f"'{base}/responses.parquet'"):
            if url not in latest or ts > latest[url][2]:
                latest[url] = (status, content, ts)
        self.latest = latest
        self.lines = q(f"SELECT file, line_no, line FROM '{base}/manifest.parquet'")
        art = {}
        for img_id, mbid, front in q(f"SELECT DISTINCT id, mbid, is_front FROM "
                                     f"'{base}/existing_art.parquet'"):
            a = art.setdefault(mbid, [set(), set()])
            a[0].add(img_id)
            if front:
                a[1].add(img_id)
        self.art = art

    def doc(self, url):
        got = self.latest.get(url)
        if got is None or got[0] != 200:
            return None
        return (got[1] or b"").decode("utf-8", errors="replace")

    def manifest(self):
        out = []
        for file, line_no, line in self.lines:
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            parts = text.split("\t")
            fields = [parts[i] if i < len(parts) else None for i in range(5)]
            out.append((file, line_no, *fields))
        return sorted(out, key=lambda r: (r[0].encode(), r[1]))

    # -- resolvers -------------------------------------------------------------
    def resolve(self, url):
        """(provider, lookup_url, image_url, status)"""
        if url is None:
            return "none", None, None, "unresolved"
        if re.search(r"^http://magnatune.com/artists/albums/([0-9a-z-]+)/$", url):
            d = self.doc(url)
            m = re.search(r'<meta property="og:image" content="(.*?)"/>', d) if d is not None else None
            if not m:
                return "magnatune", url, None, "unresolved"
            return "magnatune", url, re.sub(r"cover_600.jpg", "cover.jpg", m.group(1), count=1), "ok"
        m = re.search(r"^http://www\.jamendo\.com/(?:album/|list/a)(([0-9]{0,3})([0-9]{3}))$", url)
        if m:
            return ("jamendo", None,
                    f"http://imgjam.com/albums/s{m.group(2) or '0'}/{m.group(1)}/covers/1.0.jpg", "ok")
        m = re.search(r"^http://www.beatport.com/release/[a-z0-9-]+/([0-9]+)$", url)
        if m:
            look = f"http://api.beatport.com/catalog/3/beatport/release?id={m.group(1)}"
            parsed, width, img = self.widest(look)
            if not parsed:
                return "beatport", look, None, "unresolved"
            if img == "http://geo-media.beatport.com/image/5245821.jpg":
                return "beatport", look, None, "placeholder_url"
            return "beatport", look, img if img is not None else url, "ok"
        m = re.search(r"^https?://itunes.apple.com/(?:([a-z]{2})/)?album/(?:[a-z0-9.-]+/)?id([0-9]+)$", url)
        if m:
            look = f"http://itunes.apple.com/lookup?id={m.group(2)}&entity=album"
            if m.group(1):
                look += f"&country={m.group(1)}"
            d = self.doc(look)
            try:
                j = json.loads(d) if d is not None else None
            except ValueError:
                j = None
            if not isinstance(j, dict):
                return "itunes", look, None, "unresolved"
            try:
                count = float(j.get("resultCount"))
            except (TypeError, ValueError):
                count = 0
            if not count > 0:
                return "itunes", look, None, "unresolved"
            res = j.get("results") or []
            art = res[0].get("artworkUrl100") if res and isinstance(res[0], dict) else None
            if art is None:
                return "itunes", look, url, "ok"
            art = re.sub(r".100x100-75.jpg$", ".600x600-75.jpg", art)
            if "/Features/" in art:
                art = re.sub(r".600x600-75.jpg", ".jpg", art, count=1)
            return "itunes", look, art, "ok"
        if re.search(r"^http://www.amazon.cn/gp/product/[0-9A-Z]{10}$", url):
            d = self.doc(url)
            best = None
            if d is not None:
                for pat in (r'"hiResImage":"([^"]+)"', r'"originalLargeImage":"([^"]+)"',
                            r'"largeImage":"([^"]+)"', r'prodImageCell.*src="([^"]+)"'):
                    m = re.search(pat, d)
                    if m:
                        best = m.group(1)
                        break
            if best is None:
                return "amazon", url, None, "unresolved"
            return "amazon", url, re.sub(r"\.(_[A-Z]{2}[0-9]{3,})+_\.jpg$", ".jpg", best), "ok"
        return "none", None, url, "ok"

    def widest(self, look):
        d = self.doc(look)
        if d is None:
            return False, None, None
        try:
            j = json.loads(d)
            images = j["results"]["release"]["images"]
        except (ValueError, KeyError, TypeError):
            return False, None, None
        if not isinstance(images, dict):
            return False, None, None
        best = None
        for v in images.values():
            w = v.get("width") if isinstance(v, dict) else None
            if isinstance(w, str):
                m = re.match(r"[0-9]+", w)
                w = int(m.group(0)) if m else 0
            elif isinstance(w, (int, float)) and not isinstance(w, bool):
                w = int(w)
            else:
                w = 0
            if w > 0:
                cand = (w, v.get("url"))
                if best is None or cand > best:
                    best = cand
        return True, (best[0] if best else None), (best[1] if best else None)

    # -- listings ----------------------------------------------------------------
    def listing(self, item):
        d = self.doc(f"http://archive.org/download/{item}/{item}_files.xml")
        if d is None:
            return None
        try:
            root = ET.fromstring(d.encode())
        except ET.ParseError:
            return (False, 0, 0, 0, 0)
        counts = {"music": 0, "image": 0, "archive": 0, "other": 0}
        for f in root.findall("file"):
            def get(k):
                if k in f.attrib:
                    return f.attrib[k]
                child = f.find(k)
                return child.text if child is not None else None
            name, source, fmt = get("name"), get("source"), get("format")
            if source in ("derivative", "metadata") or fmt == "Metadata":
                continue
            if name is not None and re.search(r"_rules.conf$", name):
                continue
            if name is not None and re.search(r"(?i)\.(txt|rtf|doc|sfv|nfo|md5|torrent|cue|diz|nml"
                                              r"|m3u|pls|avi|mpg|swf|wmv|mov)$", name):
                continue
            n = name or ""
            if re.search(r"(?i)\.(mp3|flac|wav|ogg|shn)$", n):
                counts["music"] += 1
            elif re.search(r"(?i)\.(jpg|gif|bmp|png|psd|jpeg|pdf)$", n):
                counts["image"] += 1
            elif re.search(r"(?i)\.(zip|rar|7z)$", n):
                counts["archive"] += 1
            else:
                counts["other"] += 1
        return (True, counts["music"], counts["image"], counts["archive"], counts["other"])

    def gates(self, url):
        m = re.search(r"^http://www\.archive.org/download/([^/]+)/", url or "")
        if not m:
            return False, False
        prof = self.listing(m.group(1))
        if prof is None or not prof[0]:
            return False, False
        _, music, images, archives, other = prof
        return (other == 0 and images == 1,
                other == 0 and images >= 1 and music == 0 and archives == 0)

    # -- decisions ------------------------------------------------------------------
    def vet(self, mbid, url, min_px=0, front_only=False, single_image=False, no_music=False):
        """(image_url, pre_reason, width, height)"""
        _, _, image_url, status = self.resolve(url)
        art = self.art.get(mbid)
        if art and (len(art[1]) > 0 if front_only else len(art[0]) > 0):
            return image_url, "has_art", None, None
        if single_image or no_music:
            one, nomusic = self.gates(url)
            if (single_image and not one) or (no_music and not nomusic):
                return image_url, "listing_rejected", None, None
        if status != "ok":
            return image_url, status, None, None
        if not re.search(r"/([^/]+)\Z", image_url, re.S):
            return image_url, "no_basename", None, None
        got = self.latest.get(image_url)
        if got is None or got[0] != 200:
            return image_url, "fetch_failed", None, None
        fmt, w, h, _, md5 = profile(got[1])
        if fmt != "jpeg":
            return image_url, "not_jpeg", w, h
        if min_px > 0 and w is not None and h is not None and (w < min_px or h < min_px):
            return image_url, "too_small", w, h
        if not w or not h:
            return image_url, "no_dimensions", w, h
        if md5 in BLOCK:
            return image_url, "placeholder_hash", w, h
        return image_url, "accepted", w, h

    def decide(self, rows, max_accepted=100, **gates):
        """rows: ordered (key, mbid, url); returns key -> (image_url, reason, x, y)."""
        out = {}
        taken = 0
        for key, mbid, url in rows:
            image_url, reason, w, h = self.vet(mbid, url, **gates)
            if taken >= max_accepted:
                out[key] = (image_url, "over_budget", None, None)
                continue
            if reason == "accepted":
                taken += 1
            out[key] = (image_url, reason, w, h)
        return out

    def type_ids(self, types):
        if types is None or types in ("", "0"):
            return [1], []
        if types == "None":
            return [], []
        pieces = types.split(",")
        while pieces and pieces[-1] == "":
            pieces.pop()
        return [TYPES[p] for p in pieces if p in TYPES], [p for p in pieces if p not in TYPES]
