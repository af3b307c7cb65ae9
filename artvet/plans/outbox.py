"""Outboxes: proposed artwork edits and link removals, written per job and run.

The engine never edits anything remotely. Each accepted row becomes an
add-artwork record (never an automatic edit), and each of those naming a
link becomes a remove-link record. Each run writes a folder of its own under its
job's, so a retried run replaces all it wrote before and nothing else, also when
it now has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.operators.manifest import (art_type_ids, normalized_comment, normalized_rel,
                                       render_notes)

SUBMISSION_COLUMNS = ["mbid", "image_url", "md5", "x_dim", "y_dim", "type_ids", "unknown_types",
                      "comment", "rel", "note", "remove_note", "auto_edit"]


def submissions(decided: DataFrame, keys: Sequence[str], note: str = "",
                remove_note: str = "") -> DataFrame:
    """One add-artwork record per accepted row, with types, notes and the link to remove."""
    accepted = decided.where(F.col("reason") == "accepted")
    if "types" not in accepted.columns:
        accepted = accepted.withColumn("types", F.lit(None).cast("string"))
    if "comment" not in accepted.columns:
        accepted = accepted.withColumn("comment", F.lit(None).cast("string"))
    typed = art_type_ids(accepted)
    noted = render_notes(typed, note, remove_note)
    return noted.select(*keys, "mbid", "image_url", "md5", "x_dim", "y_dim", "type_ids",
                        "unknown_types", normalized_comment().alias("comment"),
                        normalized_rel().alias("rel"), "note", "remove_note",
                        F.lit(False).alias("auto_edit"))


def link_removals(subs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One remove-link record per submission that names a link."""
    return subs.where(F.col("rel").isNotNull()).select(
        *keys, "mbid", "rel", F.col("remove_note").alias("note"))


def write_partitioned(df: DataFrame, path: str, job: str, run_id: int) -> None:
    """Writes ``df`` under ``path/job=<job>/run_id=<run_id>``, replacing only that partition."""
    df.write.mode("overwrite").parquet(f"{path}/job={job}/run_id={run_id}")


def write_run(out_base: str, job: str, run_id: int, decisions: DataFrame, subs: DataFrame,
              removals: DataFrame | None) -> None:
    """Writes a run's decision log and outboxes under ``out_base``."""
    base = out_base.rstrip("/")
    write_partitioned(decisions, f"{base}/decisions", job, run_id)
    write_partitioned(subs, f"{base}/submissions", job, run_id)
    if removals is not None:
        write_partitioned(removals, f"{base}/link_removals", job, run_id)


def write_runs(out_base: str, job: str, subs: DataFrame, removals: DataFrame) -> None:
    """Writes the outboxes of many runs at once, each under its ``run_id``; submissions come last."""
    for name, rows in (("link_removals", removals), ("submissions", subs)):
        (rows.repartition("run_id").write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("run_id").parquet(f"{out_base.rstrip('/')}/{name}/job={job}"))
