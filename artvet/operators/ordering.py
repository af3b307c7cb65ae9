"""Global positions and running counts without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned by the order key (a distributed
sort), the partition each row landed in is materialised by a reliable
checkpoint, per-partition counts (one row per partition, a proven size bound)
give each partition its offset, and the rank inside a partition is a window
over that partition only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from artvet.session import checkpoint_dir


def ordered_positions(df: DataFrame, order: Sequence[Column], *, group: Sequence[str] = (),
                      position: str = "position", flag: Column | None = None,
                      before: str | None = None) -> DataFrame:
    """Adds a 1-based ``position`` by ``order`` (restarting per ``group``).

    With ``flag`` (a boolean column) and ``before``, also adds the number of
    flagged rows that come strictly earlier in the same group. ``order`` must
    identify a row within its group, so positions are deterministic.

    After the range-partitioned sort, each partition holds its rows in order,
    so the increasing id each row receives there, frozen together with the
    partition id by the checkpoint, numbers the rows within the partition; a
    group spanning several partitions adds the counts of the earlier ones.
    """
    checkpoint_dir(df.sparkSession)
    group_cols = [F.col(g) for g in group]
    flag_expr = (flag.cast("long") if flag is not None else F.lit(0).cast("long"))
    staged = (df.withColumn("_flag", F.coalesce(flag_expr, F.lit(0).cast("long")))
              .orderBy(*group_cols, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = staged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                              F.sum("_flag").alias("_f"),
                                              F.min("_mid").alias("_mid0"))
    # Offsets: at most (groups x partitions) rows, so this window is small.
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.select(*group, "_pid", "_mid0",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                           F.coalesce(F.sum("_f").over(earlier), F.lit(0)).alias("_f0"))
    out = (staged.join(F.broadcast(offsets), [*group, "_pid"])
           .withColumn(position, (F.col("_n0") + F.col("_mid") - F.col("_mid0") + 1).cast("int")))
    if before:
        local = Window.partitionBy(*group, "_pid").orderBy("_mid")
        out = out.withColumn(before, F.col("_f0") + F.coalesce(
            F.sum("_flag").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return out.drop("_flag", "_pid", "_mid", "_mid0", "_n0", "_f0")
