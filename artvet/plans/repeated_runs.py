"""Which of a job's repeated, budgeted runs takes each line.

Where a run ends depends only on where it begins, so the runs need not be gone
through one after the other. The lines are cut into stretches. Each stretch finds,
for every place where a run that comes from before may end, where the last run
that begins in the stretch would end. Joining these steps gives each stretch its
true first run, and all stretches then deal their lines to runs side by side.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.operators.ordering import ordered_positions

STRETCH = 100_000
"""Sure lines in a stretch, unless four budgets are more."""


def _numbered(lines: DataFrame, budget: int) -> DataFrame:
    """The lines that may still be taken, with ``_at``, ``_ahead`` and ``_start``.

    A release's first line that gives art is taken for sure, as are its lines
    before that one. ``_ahead`` counts the sure lines before a line. ``_start`` is
    that number of the line itself, if it is sure, or else of its release's first
    that gives art: the line is taken only by the run that took that one. So lines
    with ``budget`` sure lines between the two are left out.
    """
    place = F.struct("file", "line_no")
    first = lines.where("_gives_art").groupBy("mbid").agg(F.min(place).alias("_first"))
    sure = F.col("_first").isNull() | (place <= F.col("_first"))
    counted = ordered_positions(lines.join(first, "mbid", "left"), [F.col("file"), F.col("line_no")],
                                position="_at", flag=sure, before="_ahead")
    start = counted.where(place == F.col("_first")).groupBy("mbid").agg(F.min("_ahead").alias("_start"))
    return (counted.join(start, "mbid", "left").withColumn("_start", F.when(sure, F.col("_ahead")).otherwise(F.col("_start")))
            .where(F.col("_ahead") - F.col("_start") < budget)
            .select("file", "line_no", "_at", "_ahead", "_start").checkpoint(eager=True))


def _steps(batches: Iterator[pa.RecordBatch], budget: int, stretch: int) -> Iterator[pa.RecordBatch]:
    """Per stretch and sure line at which its first run may begin: the first line after its last run, and its number of runs."""
    lines = (line for batch in batches for line in zip(*(batch.column(i).to_pylist() for i in range(3))))
    for part, own in groupby(lines, itemgetter(0)):
        begin = low = part * stretch
        nexts, taken, held = array("q"), {}, 0
        for _, ahead, start in own:
            if start < low:
                continue
            taken[start] = taken.get(start, 0) + 1
            held += 1
            if held == budget:  # a run that begins at the sure line ``low`` ends here
                nexts.append(ahead + (start == ahead))
                held -= taken.pop(low)
                low += 1
                if low == begin + stretch:
                    break
        nexts = np.array(nexts, np.int64) - begin
        at, runs = np.arange(budget), np.zeros(budget, np.int64)
        going = np.flatnonzero(at < len(nexts))
        while len(going):
            at[going] = nexts[at[going]]
            runs[going] += 1
            going = going[at[going] < len(nexts)]
        out = np.flatnonzero(at >= stretch)
        yield pa.RecordBatch.from_arrays([pa.array(out + begin), pa.array(at[out] + begin), pa.array(runs[out])], names=["begin", "next", "runs"])


def _dealt(batches: Iterator[pa.RecordBatch], budget: int, stretch: int) -> Iterator[pa.RecordBatch]:
    """The lines taken by the runs that begin in each stretch, with their run."""
    part = None
    for batch in batches:
        runs = np.zeros(batch.num_rows, np.int32)
        for i, (own, ahead, start, begin, first_run) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(5)))):
            if own != part:
                part, low, run, held = own, begin, first_run, 0
            if start >= low and low < (part + 1) * stretch:
                runs[i] = run
                held += 1
                if held == budget:
                    low, run, held = ahead + (start == ahead), run + 1, 0
        yield pa.RecordBatch.from_arrays([batch.column(5), batch.column(6), pa.array(runs)],
                                         names=["file", "line_no", "run"]).filter(pa.array(runs > 0))


def runs_of_lines(lines: DataFrame, budget: int, stretch: int | None = None) -> DataFrame:
    """(file, line_no, run) of each line that one of the repeated runs takes, the first being run 1.

    A run takes, in (file, line_no) order, the first ``budget`` lines not taken
    before whose release (``mbid``) no earlier run gave art; lines with
    ``_gives_art`` do so. A task reads the lines of one stretch in order and holds
    a few numbers per sure line of it. ``stretch`` must not be below ``budget``.
    """
    stretch = stretch or max(STRETCH, 4 * budget)
    numbered = _numbered(lines, budget)
    if numbered.count() <= budget:
        return numbered.select("file", "line_no", F.lit(1).alias("run"))
    # The last run of a stretch may reach up to a budget of sure lines into the next one.
    parts = F.sequence(F.floor(F.greatest(F.col("_ahead") - budget, F.lit(0)) / stretch), F.floor(F.col("_ahead") / stretch))
    shared = numbered.withColumn("_part", F.explode(parts))

    def in_order(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.repartition("_part").sortWithinPartitions("_part", "_at").select("_part", "_ahead", "_start", *columns)

    steps = in_order(shared).mapInArrow(lambda b: _steps(b, budget, stretch), "begin long, next long, runs long").checkpoint(eager=True)
    firsts = lines.sparkSession.range(1).select(F.col("id").alias("begin"), F.lit(1).cast("long").alias("run"))
    while True:
        # Steps double in length, so the rounds grow with the logarithm of the number of stretches.
        more = (firsts.join(steps, "begin").select(F.col("next").alias("begin"), (F.col("run") + F.col("runs")).alias("run"))
                .checkpoint(eager=True))
        if more.isEmpty():
            break
        firsts = firsts.union(more).checkpoint(eager=True)
        onward = steps.select(F.col("begin").alias("next"), F.col("next").alias("_next"), F.col("runs").alias("_runs"))
        steps = (steps.join(onward, "next").select("begin", F.col("_next").alias("next"), (F.col("runs") + F.col("_runs")).alias("runs"))
                 .checkpoint(eager=True))
    firsts = firsts.withColumn("_part", F.floor(F.col("begin") / stretch))
    return (in_order(shared.join(firsts, "_part"), "begin", "run", "file", "line_no")
            .mapInArrow(lambda b: _dealt(b, budget, stretch), "file string, line_no long, run int"))
