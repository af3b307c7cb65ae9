"""Column expressions over URLs: rewrites, routes and derived keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from artvet.functions import patterns as P


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rewrite(c: str | Column, rule: tuple[str, str]) -> Column:
    pattern, replacement = rule
    return F.regexp_replace(col_of(c), F.lit(pattern), F.lit(replacement))


def group_or_null(c: str | Column, pattern: str, idx: int) -> Column:
    """Group ``idx`` of the first match, or null when the pattern does not match.

    ``regexp_extract`` returns '' for a failed match, which could be confused
    with an empty group, so the match is tested first.
    """
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, idx))


def cdbaby_image_url(c: str | Column) -> Column:
    return rewrite(c, P.CDBABY_IMAGE)


def liveweb_unwrap(c: str | Column) -> Column:
    return rewrite(c, P.LIVEWEB_PREFIX)


def jamendo_catalog_key(c: str | Column) -> Column:
    return rewrite(c, P.JAMENDO_CATALOG_PREFIX)


def archive_details_url(c: str | Column) -> Column:
    """An archive image's item page: the download path mapped to its details page."""
    return rewrite(c, P.ARCHIVE_DETAILS_PAGE)


def archive_www_host(c: str | Column) -> Column:
    """A companion link with its first bare archive host given the www prefix."""
    return rewrite(c, P.ARCHIVE_BARE_HOST)


def archive_item(c: str | Column) -> Column:
    return group_or_null(c, P.ARCHIVE_ITEM_ROUTE, 1)


def archive_listing_url(c: str | Column) -> Column:
    item = archive_item(c)
    return F.when(item.isNotNull(),
                  F.concat(F.lit("http://archive.org/download/"), item, F.lit("/"), item,
                           F.lit("_files.xml")))


def basename(c: str | Column) -> Column:
    """Text after the last '/', query string included; null when there is none."""
    return group_or_null(c, P.URL_BASENAME, 1)


def spread_null_key(key: Column, row_value: Column) -> Column:
    """A join key that never matches when ``key`` is null, spread by ``row_value``.

    Null keys would otherwise hash to one partition of a shuffle join. URLs
    never start with a NUL character, so the stand-in cannot match a real key.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_value.cast("string")))
