"""The fetch log: latest fetch per URL, and small per-fetch facts.

Image bytes and page documents are the bulk of the data. Everything the jobs
need from them (image format, size and digest; the image URL a provider
document names; an archive listing's file counts) is computed at the scan,
row by row, so that only those small facts are shuffled when the log is
reduced to the latest fetch of each URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from artvet.functions import patterns as P
from artvet.functions import urls as U
from artvet.functions.jpeg import with_image_profile

BEATPORT_SCHEMA = "results: struct<release:struct<images:map<string,struct<width:string,url:string>>>>"
ITUNES_SCHEMA = "resultCount: string, results: array<struct<artworkUrl100:string>>"
LISTED_FILES = ("array<struct<_name:string,_source:string,_format:string,"
                "name:string,source:string,format:string>>")
LISTING_SCHEMA = f"files array<struct<file:{LISTED_FILES}>>, other array<string>, beside string, broken string"
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "wildcardColName": "other",
               "valueTag": "beside", "ignoreSurroundingSpaces": "false"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def document_text(content: Column) -> Column:
    """A fetched body read as UTF-8, invalid bytes replaced."""
    return F.make_valid_utf8(content.cast("string"))


def latest_by_url(df: DataFrame, fields: list[str]) -> DataFrame:
    """Keeps, per URL, the named fields of the row with the greatest ``fetched_at``.

    Rows equal in URL and fetch time are copies, so ties cannot differ.
    ``max_by`` aggregates partially before the shuffle, so a URL fetched
    very many times collapses map-side.
    """
    latest = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("fetched_at"))
    return (df.groupBy("url").agg(latest.alias("_l"), F.max("fetched_at").alias("fetched_at"))
            .select("url", *[F.col(f"_l.{f}").alias(f) for f in fields], "fetched_at"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch, with status and body (null kept)."""
    return latest_by_url(responses, ["status", "content"]).select(
        "url", "status", "content", "fetched_at")


# --- provider documents -----------------------------------------------------

def _leading_number(text: Column) -> Column:
    """The whole number that the text starts with; 0 without one, or if it exceeds 64 bits."""
    return F.coalesce(F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("long"), F.lit(0))


def _json_value(text: Column, kind: str) -> tuple[Column, Column]:
    """Whether the text is exactly one JSON value, and that value read as ``kind``.

    Spark stops reading at the end of a value, so text after it goes unnoticed.
    What stands alone is valid both as the only item of a list and as a field
    with another one behind it; nothing that follows a value fits both.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    followed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), f"value {kind}, end int", JSON_OPTIONS)
    return F.coalesce((F.size(listed) == 1) & (followed["end"] == 1), F.lit(False)), followed["value"]


def is_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value of any kind; false for null."""
    return _json_value(text, "string")[0]


def parse_json_document(text: Column, schema: str) -> Column:
    """The text as one JSON object; null if it is anything else or has text around it."""
    alone, value = _json_value(text, f"struct<{schema}>")
    return F.when(alone, value)


def beatport_widest(text: Column) -> Column:
    """struct(parsed, width, url) of the widest rendition in a store release document."""
    doc = parse_json_document(text, BEATPORT_SCHEMA)
    images = doc["results"]["release"]["images"]
    parsed = doc.isNotNull() & images.isNotNull()
    ranked = F.transform(F.map_values(images),
                         lambda v: F.struct(_leading_number(v["width"]).alias("width"),
                                            v["url"].alias("url")))
    winner = F.array_max(F.filter(ranked, lambda r: r["width"] > 0))
    return F.struct(F.coalesce(parsed, F.lit(False)).alias("parsed"),
                    F.when(parsed, winner["width"]).cast("long").alias("width"),
                    F.when(parsed, winner["url"]).alias("url"))


def itunes_artwork(text: Column) -> Column:
    """struct(ok, art): ok when resultCount is above 0; art is the upsized first artwork URL."""
    doc = parse_json_document(text, ITUNES_SCHEMA)
    count = F.when(doc["resultCount"].rlike(P.NUMBER), doc["resultCount"].try_cast("double"))
    ok = doc.isNotNull() & (count > 0)
    art = F.get(doc["results"], 0)["artworkUrl100"]
    large = U.rewrite(art, P.ITUNES_LARGE)
    art = F.when(large.contains("/Features/"), U.rewrite(large, P.ITUNES_FEATURES_FULL)
                 ).otherwise(large)
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), F.when(ok, art).alias("art"))


def magnatune_image(text: Column) -> Column:
    """The full-size cover named by the page's first og:image tag; null without one."""
    tag = U.group_or_null(text, P.MAGNATUNE_OG_IMAGE, 1)
    return U.rewrite(tag, P.MAGNATUNE_FULL_SIZE)


def amazon_image(text: Column) -> Column:
    """The best product image a page names, stripped of size modifiers; null without one."""
    best = F.coalesce(*[U.group_or_null(text, m, 1) for m in P.AMAZON_MARKERS])
    return U.rewrite(best, P.AMAZON_SIZE_MODIFIERS)


# --- archive listings -------------------------------------------------------

def file_fields(f: Column) -> tuple[Column, Column, Column]:
    """name, source, format of a listed file, from an attribute or a child element."""
    return (F.coalesce(f["_name"], f["name"]), F.coalesce(f["_source"], f["source"]),
            F.coalesce(f["_format"], f["format"]))


def listing_kept(name: Column, source: Column, fmt: Column) -> Column:
    skip = (F.coalesce(source.isin(*P.LISTING_SKIP_SOURCES), F.lit(False))
            | F.coalesce(fmt == F.lit(P.LISTING_SKIP_FORMAT), F.lit(False))
            | F.coalesce(name.rlike(P.LISTING_SKIP_NAME), F.lit(False))
            | F.coalesce(name.rlike(P.LISTING_SKIP_EXTENSIONS), F.lit(False)))
    return ~skip


def listing_class(name: Column) -> Column:
    return (F.when(name.rlike(P.LISTING_MUSIC), F.lit("music"))
            .when(name.rlike(P.LISTING_IMAGE), F.lit("image"))
            .when(name.rlike(P.LISTING_ARCHIVE), F.lit("archive"))
            .otherwise(F.lit("other")))


def parse_listing(text: Column) -> Column:
    """The files that a listing document names; null if it is not one well-formed XML document.

    Spark reads the first element and ignores what follows. Inside a root element
    of its own, whose name cannot occur in the text, the whole text is read and
    a second element or text beside the first shows. A document with another
    root than ``files`` lists no files. Documents beyond the XML reader's limits
    (such as thousands of nested elements) count as malformed.
    """
    root = F.concat(F.lit("listing-"), F.md5(text))
    body = F.regexp_replace(text, P.XML_PROLOG, "")
    doc = F.from_xml(F.concat(F.lit("<"), root, F.lit(">"), body, F.lit("</"), root, F.lit(">")),
                     LISTING_SCHEMA, XML_OPTIONS)

    def files_of(d: Column) -> Column:
        listed, other = F.coalesce(d["files"], F.array()), F.coalesce(d["other"], F.array())
        alone = d["broken"].isNull() & d["beside"].isNull() & (F.size(listed) + F.size(other) == 1)
        return F.when(alone, F.coalesce(F.get(listed, 0)["file"], F.array().cast(LISTED_FILES)))

    return F.get(F.transform(F.array(doc), files_of), 0)


def listing_counts(text: Column) -> Column:
    """struct(valid, music, images, archives, other) of one listing document.

    Each file is classified once (null when skipped) and the classes are
    counted in a single pass.
    """
    classes = F.transform(parse_listing(text), lambda f: F.when(listing_kept(*file_fields(f)),
                                                                listing_class(file_fields(f)[0])))
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("music"), zero.alias("images"), zero.alias("archives"),
                     zero.alias("other"))

    def add(acc, c):
        def bump(field, kind):
            return (acc[field] + F.when(c == kind, 1).otherwise(0)).cast("long").alias(field)
        return F.struct(bump("music", "music"), bump("images", "image"),
                        bump("archives", "archive"), bump("other", "other"))

    counts = F.aggregate(classes, start, add)
    return F.struct(counts.isNotNull().alias("valid"),
                    *[F.coalesce(counts[c], zero).alias(c) for c in ("music", "images", "archives", "other")])


def listed_files(text: Column) -> Column:
    """array of struct(name, source, format) of the files that a listing keeps; null if it is malformed."""
    named = F.transform(parse_listing(text), lambda f: F.struct(*[c.alias(n) for c, n in zip(
        file_fields(f), ("name", "source", "format"))]))
    return F.filter(named, lambda f: listing_kept(f["name"], f["source"], f["format"]))


# --- per-fetch facts --------------------------------------------------------

IMAGE_FIELDS = ["format", "width", "height", "bytes", "md5"]
DOCUMENT_FIELDS = ["magnatune_image", "beatport", "itunes", "amazon_image"]
LISTING_FIELDS = ["listing_item", "listing"]
PARTS = {"image": IMAGE_FIELDS, "documents": DOCUMENT_FIELDS, "listing": LISTING_FIELDS}


def provider_documents(responses: DataFrame) -> DataFrame:
    """The fetches of album pages, product pages and store API replies that name an image."""
    url = F.col("url")
    return responses.where(url.rlike(P.ROUTE_MAGNATUNE) | url.rlike(P.ROUTE_AMAZON)
                           | url.startswith(P.BEATPORT_API_PREFIX) | url.startswith(P.ITUNES_LOOKUP_PREFIX))


def item_listings(responses: DataFrame) -> DataFrame:
    """The fetches of archive items' file listings; the scan skips files and pages without any."""
    url = F.col("url")
    return responses.where(url.startswith(P.ARCHIVE_DOWNLOADS) & url.rlike(P.ARCHIVE_LISTING_URL))


def job_documents(responses: DataFrame) -> DataFrame:
    """The fetches of all documents that the jobs read: provider documents and archive listings."""
    return provider_documents(responses).union(item_listings(responses))


def document_problem(url: Column, content: Column) -> Column:
    """What makes a fetched document useless to the jobs, or null: 'empty', 'malformed' or 'no_image'."""
    text = document_text(content)
    listing, store = url.rlike(P.ARCHIVE_LISTING_URL), url.startswith(P.BEATPORT_API_PREFIX)
    lookup = url.startswith(P.ITUNES_LOOKUP_PREFIX)
    files = listed_files(text)
    widest = beatport_widest(text)["url"]
    named = (F.when(listing, F.exists(files, lambda f: listing_class(f["name"]) == "image"))
             .when(store, widest != P.PLACEHOLDER_RENDITION_URL)
             .when(lookup, itunes_artwork(text)["art"].isNotNull())
             .when(url.rlike(P.ROUTE_MAGNATUNE), magnatune_image(text) != url)
             .otherwise(amazon_image(text) != url))
    return (F.when(F.coalesce(F.length(content), F.lit(0)) == 0, "empty")
            .when(listing & files.isNull() | (store | lookup) & ~is_json(text), "malformed")
            .when(~F.coalesce(named, F.lit(False)), "no_image"))


def response_facts(responses: DataFrame, parts: tuple[str, ...] = tuple(PARTS)) -> DataFrame:
    """Per fetch: the requested facts (image profile, provider documents, listing counts).

    Each extraction runs only on the URLs it applies to, and only the parts a
    query asks for are computed: the latest-fetch reduction keeps them in one
    struct, which column pruning cannot see into.
    """
    ok = F.col("status") == 200
    text = document_text(F.col("content"))
    url = F.col("url")
    cols = [F.col("url"), F.col("status"), F.col("fetched_at")]
    df = responses.where(url.isNotNull())
    if "image" in parts:
        # Only successful bodies are profiled; failures carry error pages, not images.
        df = with_image_profile(df.withColumn("_image", F.when(ok, F.col("content"))), "_image")
        cols += [F.when(ok, F.col(c)).alias(c) for c in IMAGE_FIELDS]
    if "documents" in parts:
        is_mag = url.rlike(P.ROUTE_MAGNATUNE)
        is_amz = url.rlike(P.ROUTE_AMAZON)
        cols += [F.when(ok & is_mag, magnatune_image(text)).alias("magnatune_image"),
                 F.when(ok & url.startswith(P.BEATPORT_API_PREFIX), beatport_widest(text))
                 .alias("beatport"),
                 F.when(ok & url.startswith(P.ITUNES_LOOKUP_PREFIX), itunes_artwork(text))
                 .alias("itunes"),
                 F.when(ok & is_amz, amazon_image(text)).alias("amazon_image")]
    if "listing" in parts:
        item = U.group_or_null(url, P.ARCHIVE_LISTING_URL, 1)
        cols += [item.alias("listing_item"),
                 F.when(ok & item.isNotNull(), listing_counts(text)).alias("listing")]
    return df.select(*cols)


def latest_facts(responses: DataFrame, parts: tuple[str, ...] = tuple(PARTS)) -> DataFrame:
    """One row per URL: the requested facts of its latest fetch."""
    fields = ["status"] + [f for p in parts for f in PARTS[p]]
    return latest_by_url(response_facts(responses, parts), fields)
