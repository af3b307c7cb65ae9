"""Artwork manifests: headerless five-field TSV lines.

Fields are mbid, URL or path, artwork types (comma list), comment and the id
of a link to remove. Every line keeps its (file, line_no) so that outputs can
be ordered and traced back to it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from artvet.functions import patterns as P
from artvet.session import checkpoint_dir

FIELDS = ["mbid", "url", "types", "comment", "rel"]


def manifest_read(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Splits raw (file, line_no, line) rows into the five fields.

    One trailing carriage return is dropped; blank lines are skipped; fields
    are kept verbatim and missing trailing fields are null. ``keep`` names
    columns of ``lines`` carried along.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(F.col("_text"), "\t", -1)
    return (lines.withColumn("_text", text).where(F.col("_text") != "")
            .select("file", "line_no", *keep, *[F.get(parts, i).alias(f) for i, f in enumerate(FIELDS)]))


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) from headerless TSV text files of any size.

    Only a line feed ends a line. Large files are read in splits: each line is
    numbered within its split, and the lines of earlier splits are added. The
    checkpoint freezes these numbers, since a later reading could be split in
    another way. There is one count per split, so the counts are a tiny share
    of the text and are broadcast.
    """
    checkpoint_dir(spark)
    split = ["file", "_start"]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
             .checkpoint(eager=True))
    counts = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (lines.join(F.broadcast(offsets), split)
            .select("file", (F.col("_id") + F.col("_offset")).alias("line_no"), "line"))


def import_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """The manifest rows of TSV text files: file, line_no and the five fields, blank lines left out."""
    return manifest_read(read_tsv_lines(spark, path))


def manifest_lines(rows: DataFrame, extra: Column | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Manifest text for ordered candidate rows: mbid, url, two empty fields, rel.

    ``extra`` (already text) becomes a sixth field. Nulls are written as empty
    fields, never quoted, escaped or trimmed. ``keep`` names columns carried
    along (such as the selection).
    """
    fields = [F.col("mbid"), F.col("url"), F.lit(""), F.lit(""), F.col("rel").cast("string")]
    if extra is not None:
        fields.append(extra)
    line = F.array_join(F.array(*[F.coalesce(c, F.lit("")) for c in fields]), "\t")
    return rows.select(*keep, F.col("position").cast("long").alias("line_no"), line.alias("line"))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a UTC timestamp (microseconds kept)."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def write_manifest(lines: DataFrame, path: str) -> None:
    """One text file of manifest lines in line order.

    One task sorts and writes the lines, because a manifest is a single ordered
    file.
    """
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))


def write_manifests_by_selection(lines: DataFrame, path: str) -> None:
    """One ordered manifest file per selection, under ``path/selection=<name>``.

    ``lines`` has selection, line_no and line. Each selection's manifest is a
    single ordered file, so its lines are written by one task.
    """
    (lines.repartition("selection").sortWithinPartitions("selection", "line_no")
     .select("selection", "line").write.mode("overwrite").partitionBy("selection").text(path))


def _null_if_unset(c: Column) -> Column:
    """'' and '0' mean unset, as in the manifest format."""
    return F.when(~c.isin("", "0"), c)


def art_type_ids(rows: DataFrame) -> DataFrame:
    """Adds type_ids and unknown_types from the types field.

    Blank or '0' means Front; 'None' means no types; otherwise a comma list
    with trailing empty pieces dropped, each piece matched exactly.
    """
    ids = F.create_map(*[x for k, v in P.ART_TYPE_IDS.items() for x in (F.lit(k), F.lit(v))])
    types = F.col("types")
    trimmed = F.regexp_replace(types, r",+\z", "")
    pieces = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1))
    default = F.isnull(types) | types.isin("", "0")
    known = F.transform(F.filter(pieces, lambda x: F.map_contains_key(ids, x)),
                        lambda x: F.element_at(ids, x))
    unknown = F.filter(pieces, lambda x: ~F.map_contains_key(ids, x))
    empty_i = F.array().cast("array<int>")
    empty_s = F.array().cast("array<string>")
    return (rows
            .withColumn("type_ids", F.when(default, F.array(F.lit(P.FRONT_TYPE_ID)))
                        .when(types == "None", empty_i).otherwise(known).cast("array<int>"))
            .withColumn("unknown_types", F.when(default | (types == "None"), empty_s)
                        .otherwise(unknown)))


def normalized_comment(c: str = "comment") -> Column:
    return _null_if_unset(F.col(c))


def normalized_rel(c: str = "rel") -> Column:
    return _null_if_unset(F.col(c).cast("string"))


# --- edit-note templates ------------------------------------------------------

SLOT = re.compile(r"\{\$([^}]*)\}")


class TemplateError(ValueError):
    """A note template names a slot the engine does not fill."""


def slot_values() -> dict[str, Column]:
    """The value of each slot for a decided row (url is the manifest's, not the resolved one)."""
    return {
        "url": F.col("url"),
        "mbid": F.col("mbid"),
        "local": F.col("source"),
        "x_dim": F.col("x_dim").cast("string"),
        "y_dim": F.col("y_dim").cast("string"),
        "identify_output": F.when(F.col("x_dim").isNotNull() & F.col("y_dim").isNotNull(),
                                  F.concat(F.lit("JPEG "), F.col("x_dim").cast("string"), F.lit("x"),
                                           F.col("y_dim").cast("string"))),
    }


def render_template(template: str) -> Column:
    """A column filling ``{$slot}`` markers; other text is copied verbatim.

    The template is checked once, before any data is read, and an unknown
    slot fails with its name. Nothing in the template is evaluated.
    """
    values = slot_values()
    parts: list[Column] = []
    pos = 0
    for m in SLOT.finditer(template or ""):
        name = m.group(1)
        if name not in values:
            raise TemplateError(f"unknown note slot {{${name}}}")
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(values[name], F.lit("")))
        pos = m.end()
    if pos < len(template or ""):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_notes(accepted: DataFrame, note: str, remove_note: str) -> DataFrame:
    if "source" not in accepted.columns:
        accepted = accepted.withColumn("source", F.lit("remote"))
    return (accepted.withColumn("note", render_template(note))
            .withColumn("remove_note", render_template(remove_note)))


MANIFEST_LINE_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                                     T.StructField("line_no", T.LongType()),
                                     T.StructField("line", T.StringType())])
