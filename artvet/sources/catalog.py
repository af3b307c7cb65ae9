"""Declared schemas and readers for the catalogue and the fetched-content tables.

Nothing is inferred: every table is read with the schema below, so a column
that changes type upstream fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B, TS, BOOL = (T.LongType(), T.IntegerType(), T.StringType(), T.BinaryType(),
                        T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # catalogue
    "link_type": _schema(("id", L), ("name", S)),
    "link": _schema(("id", L), ("link_type", L)),
    "medium_format": _schema(("id", L), ("name", S)),
    "releases": _schema(("id", L), ("gid", S)),
    "url": _schema(("id", L), ("url", S)),
    "l_release_url": _schema(("id", L), ("link", L), ("entity0", L), ("entity1", L),
                             ("edits_pending", I), ("last_updated", TS)),
    "release_meta": _schema(("id", L), ("cover_art_presence", S)),
    "medium": _schema(("id", L), ("release", L), ("position", I), ("format", L)),
    "release_label": _schema(("id", L), ("release", L), ("label", L), ("catalog_number", S)),
    # fetched content and state
    "responses": _schema(("url", S), ("status", I), ("content", B), ("fetched_at", TS)),
    "existing_art": _schema(("id", L), ("mbid", S), ("is_front", BOOL), ("added", TS)),
    "manifest": _schema(("file", S), ("line_no", L), ("line", S)),
}

CATALOG_TABLES = ("l_release_url", "url", "releases", "link", "link_type",
                  "release_meta", "medium", "medium_format", "release_label")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table stored as ``<base>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The nine catalogue tables, as lazily scanned DataFrames."""

    l_release_url: DataFrame
    url: DataFrame
    releases: DataFrame
    link: DataFrame
    link_type: DataFrame
    release_meta: DataFrame
    medium: DataFrame
    medium_format: DataFrame
    release_label: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Catalog":
        return cls(**{name: read_table(spark, base, name) for name in CATALOG_TABLES})

    def with_edges(self, l_release_url: DataFrame) -> "Catalog":
        """The same catalogue over another link table (a stream's staged rows)."""
        fields = {name: getattr(self, name) for name in CATALOG_TABLES}
        fields["l_release_url"] = l_release_url
        return Catalog(**fields)


def read_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "responses")


def read_existing_art(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "existing_art")


def read_manifest_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "manifest")
