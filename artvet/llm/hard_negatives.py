"""Hard negatives: for an anchor and a positive, rows of other labels that score a little lower than the positive.

Anchors come in blocks, each joined to a spanning tree of short edges. A row's
score at an anchor lies within its score at the parent, plus or minus the edge's
length times the row's norm. So a row is scored anew only where this range meets
the window of scores still wanted there, and the windows shrink as better rows
are found. Every task goes through all blocks with the rows it reads, keeps the
best of each window, and only these move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from artvet.llm.shared_arrays import map_array, write_array
from artvet.staging import new_folder, staged

BLOCK = 512
"""About how many anchors a block holds."""

ROWS, STEP = 1 << 16, 1 << 12
"""How many rows a task compares with all blocks at a time, and how many of them with one block."""


def _matrix(column: pa.Array, width: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as whole numbers, filled up with zeros to ``width``, and which rows can take part."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    ends = np.cumsum(sizes)
    place = np.arange(len(values)) - np.repeat(ends - sizes, sizes)
    with np.errstate(over="ignore", invalid="ignore"):
        out[np.repeat(np.arange(len(column)), sizes), place] = np.floor(scale * values)
    return out, column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest spanning tree: an order with parents first, each node's parent as a place in it, and the edge's length."""
    n = len(vectors)
    order, parent, edge = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    near, nearest, left = np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, bool)
    near[:1] = 0
    for i in range(n):
        node = int(np.where(left, near, np.inf).argmin())
        order[i], parent[i], edge[i], left[node] = node, nearest[node], near[node], False
        apart = np.linalg.norm(vectors - vectors[node], axis=1)
        closer = left & (apart < near)
        near[closer], nearest[closer] = apart[closer], i
    return order, parent, edge


class Anchors:
    """Blocks of anchors in the shared folder: vectors in tree order, and the windows of scores wanted of each."""

    def __init__(self, folder: str, blocks: int, width: int) -> None:
        self.folder, self.blocks, self.width = folder, blocks, width

    def write(self, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        vectors = np.stack([np.frombuffer(v) for v in group["vector"]]).reshape(len(group), self.width)
        order, parent, edge = spanning_tree(vectors)
        block = int(group["block"][0])
        ids = group["id"].to_numpy(np.int64)[order]
        write_array(self.folder, f"vectors-{block}", vectors[order].ravel())
        write_array(self.folder, f"nodes-{block}", np.concatenate([ids, group["label"].to_numpy(np.int64)[order], parent]))
        write_array(self.folder, f"edges-{block}", edge)
        return pd.DataFrame({"block": block, "place": np.arange(len(ids)), "anchor": ids})

    def write_windows(self, group: pd.DataFrame, slots: int) -> pd.DataFrame:
        block = int(group["block"][0])
        size = len(map_array(self.folder, f"edges-{block}", np.float64))
        windows = np.stack([np.full((size, slots), np.inf), np.full((size, slots), -np.inf)])
        for side, column in enumerate(("low", "high")):
            windows[side, group["place"], group["slot"]] = group[column]
        write_array(self.folder, f"windows-{block}", windows.ravel())
        return group[["block"]].iloc[:1]

    def search(self, block: int, rows: tuple[np.ndarray, ...], slots: int | None, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each anchor and window the ``k`` best rows: of the anchor's label if ``slots`` is None, else of others."""
        edges = map_array(self.folder, f"edges-{block}", np.float64)
        size = len(edges)
        vectors = map_array(self.folder, f"vectors-{block}", np.float64).reshape(size, self.width)
        names, labels, parents = map_array(self.folder, f"nodes-{block}", np.int64).reshape(3, size)
        low, high = np.full((size, 1), -np.inf), np.full((size, 1), np.inf)
        if slots is not None:
            low, high = np.array(map_array(self.folder, f"windows-{block}", np.float64)).reshape(2, size, slots)
        best = {}
        for first in range(0, len(rows[0]), STEP):
            ids, their_labels, theirs, norms = (r[first:first + STEP] for r in rows)
            least, most = np.full((2, size, len(ids)), np.inf)
            least[0] = -np.inf
            for i in range(size):
                if i:
                    reach = edges[i] * norms * (1 + 1e-9) + 1e-6
                    np.subtract(least[parents[i]], reach, out=least[i])
                    np.add(most[parents[i]], reach, out=most[i])
                wanted = np.zeros(len(ids), bool)
                for a, b in zip(low[i], high[i]):
                    if a <= b:
                        wanted |= (most[i] >= a) & (least[i] <= b)
                if not i:
                    wanted[:] = True
                own = np.flatnonzero(wanted)
                scores = (theirs if len(own) == len(ids) else theirs[own]) @ vectors[i]
                least[i, own] = most[i, own] = scores
                fit = (their_labels[own] == labels[i]) == (slots is None)
                fit &= ids[own] != names[i]
                own, scores = own[fit], scores[fit]
                for slot, (a, b) in enumerate(zip(low[i], high[i])):
                    inside = (scores >= a) & (scores <= b)
                    if not inside.any():
                        continue
                    held = best.get((i, slot), (np.zeros(0), np.zeros(0, np.int64)))
                    both = np.concatenate([held[0], scores[inside]]), np.concatenate([held[1], ids[own[inside]]])
                    top = np.lexsort((both[1], -both[0]))[:k]
                    best[i, slot] = both[0][top], both[1][top]
                    if len(top) == k:
                        low[i, slot] = both[0][top[-1]]
        for (i, slot), (scores, found) in best.items():
            yield np.full(len(found), names[i]), np.full(len(found), slot), found, scores.astype(np.int64)


def _best_rows(source: DataFrame, anchors: Anchors, scale: float, slots: int | None, k: int) -> DataFrame:
    """(anchor, slot, id, score, rank) of the ``k`` best rows of each anchor's windows."""

    def compare(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        rows = tuple(np.concatenate(c) for c in zip(*held))
        for block in range(anchors.blocks):
            found = list(anchors.search(block, rows, slots, k))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                                 names=["anchor", "slot", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                part = batch.slice(first, STEP)
                vectors, usable = _matrix(part.column(2), anchors.width, scale)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False)[usable] for c in (0, 1))
                held.append((ids, labels, vectors[usable], np.linalg.norm(vectors[usable], axis=1)))
                size += len(ids)
                if size >= ROWS:
                    yield from compare(held)
                    held, size = [], 0
        if size:
            yield from compare(held)

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (source.mapInArrow(search, "anchor long, slot long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` selects.

    An anchor's positives are its best ``positives`` other rows of its label. For
    each, its negatives are the best ``negatives`` rows of other labels that score
    from ``low`` to ``high`` percent of the positive. Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.
    A score is the inner product of components times ``scale``, rounded down,
    exact below 2^53; equal scores are ranked by id. Rows without id, label or
    vector, or with a null or non-finite component, take no part; shorter vectors
    count as filled up with zeros; rows that repeat an anchor's id are no partners of it.
    """
    source = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull()))
              .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                      F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor")))
    width = source.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, usable = _matrix(batch.column(2), width, scale)
            packed = pa.array([v.tobytes() for v in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], names=["id", "label", "vector"]).filter(pa.array(usable))

    chosen = staged(source.where("anchor").drop("anchor").mapInArrow(numbers, "id long, label long, vector binary")
                    .dropDuplicates(["id"]), "anchors")
    blocks = -(-chosen.count() // BLOCK)
    anchors = Anchors(new_folder(vectors.sparkSession, "anchors"), blocks, width)
    places = staged(chosen.withColumn("block", F.pmod(F.hash("id"), F.lit(max(blocks, 1)))).groupBy("block")
                    .applyInPandas(lambda g: anchors.write(g), "block int, place int, anchor long"), "places")
    anchors = Anchors(anchors.folder, blocks, width)
    source = source.drop("anchor")
    near = staged(_best_rows(source, anchors, scale, None, positives)
                  .select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = places.join(near, "anchor", "left").select(
        "block", "place", F.coalesce("slot", F.lit(0)).alias("slot"),
        F.coalesce(F.ceil(F.col("positive_score") * low / F.lit(100)).cast("double"), F.lit(float("inf"))).alias("low"),
        F.coalesce(F.floor(F.col("positive_score") * high / F.lit(100)).cast("double"), F.lit(float("-inf"))).alias("high"))
    limits.groupBy("block").applyInPandas(lambda g: anchors.write_windows(g, positives), "block int").count()
    return (_best_rows(source, anchors, scale, positives, negatives).join(near, ["anchor", "slot"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
