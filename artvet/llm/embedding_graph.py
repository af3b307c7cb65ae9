"""Near-duplicate vectors, found by comparing blocks of vectors exactly.

Each label's vectors are dealt to clusters around a few of them, and clusters are
written in blocks to the shared folder. Every block is then compared with all
blocks of its label. A vector skips a cluster only if it lies so far on its own
side of the plane between both centres that nothing beyond can link with it, so
no link is missed, whatever the size of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.operators.components import connected_components
from artvet.llm.shared_arrays import map_array, write_array
from artvet.staging import new_folder, staged

BLOCK = 4096
"""About how many vectors a block holds at most."""

BATCH = 256


def join_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``part`` (the smallest member of each node's group) after the links between ``a`` and ``b``."""
    while True:
        x, y = part[a], part[b]
        apart = x != y
        if not apart.any():
            return part
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        above = np.arange(len(part))
        np.minimum.at(above, np.maximum(x, y), np.minimum(x, y))
        while (above[above] != above).any():
            above = above[above]
        part = above[part]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors scaled to length one; null where a row cannot link."""
    def unit(values: np.ndarray | None, labelled: bool) -> np.ndarray | None:
        own = np.array([] if values is None else values, np.float64)
        most = np.abs(own).max(initial=0)
        if not labelled or not np.isfinite(own).all() or not 0 < most < np.inf:
            return None
        return own / most / np.linalg.norm(own / most)

    for frame in frames:
        yield pd.DataFrame({"vec_id": frame["vec_id"], "label": frame["label"],
                            "unit": [unit(v, k) for v, k in zip(frame["values"], frame["label"].notna())]})


def _linked(queries: np.ndarray, vectors: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Which ``vectors`` each query links with, some queries at a time, with the number of the first."""
    for i in range(0, len(queries), BATCH):
        yield i, queries[i:i + BATCH] @ vectors.T >= least


class _Blocks:
    """Blocks in the shared folder: unit vectors, and beside them their nodes, copies and groups within the block."""

    def __init__(self, folder: str, least: float) -> None:
        self.folder, self.least = folder, least

    def write(self, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        vectors, part = _matrix(group["unit"]), np.arange(len(group))
        for i, hit in _linked(vectors, vectors, self.least):
            query, other = np.nonzero(hit)
            part = join_parts(part, query + i, other)
        first = group.iloc[:1]
        name = f"{first['cluster'][0]}-{first['part'][0]}-{first['node'][0]}"
        write_array(self.folder, f"units-{name}", vectors.ravel())
        write_array(self.folder, f"nodes-{name}", np.concatenate([group["node"], group["copies"], part]).astype(np.int64))
        return first[["label", "cluster"]].assign(name=name)

    def read(self, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        nodes, copies, part = map_array(self.folder, f"nodes-{name}", np.int64).reshape(3, -1)
        return map_array(self.folder, f"units-{name}", np.float64).reshape(len(nodes), -1), nodes, copies, part

    def search(self, name: str, centre: np.ndarray, others: list[tuple[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
        """How many rows each vector of a block links with, itself included, and nodes (``other``) that join its group."""
        vectors, nodes, _, part = self.read(name)
        links = np.zeros(len(nodes))
        reach = math.sqrt(1 - self.least ** 2) if 0 < self.least < 1 else float(self.least <= 0)
        for other, place in others:
            apart = centre - place
            near = np.flatnonzero(vectors @ apart <= reach * np.linalg.norm(apart) + 1e-9)
            if not len(near):
                continue
            theirs, their_nodes, copies, their_part = self.read(other)
            before = joined = np.concatenate([part, their_part + len(nodes)])
            for i, hit in _linked(vectors[near], theirs, self.least):
                own = near[i:i + BATCH]
                if other == name:
                    hit[np.arange(len(own)), own] = True
                links[own] += hit.astype(np.float64) @ copies
                if name < other:
                    query, found = np.nonzero(hit)
                    joined = join_parts(joined, own[query], found + len(nodes))
            both = np.concatenate([nodes, their_nodes])
            moved = np.unique(before[joined != before])
            yield pd.DataFrame({"node": both[moved], "links": pd.array([None] * len(moved), "Int64"), "other": both[joined[moved]]})
        yield pd.DataFrame({"node": nodes, "links": pd.array(links.astype(np.int64), "Int64"), "other": nodes[part]})


def near_duplicate_vectors(vectors: DataFrame, *, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Links vectors of one label whose cosine is ``least`` or more.

    Returns per row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest id reachable) and kept (whether the row has it).
    Vectors that are null, empty, zero or hold null or non-finite components, and
    rows without a label, link with nothing. Equal vectors are compared once.
    Each label has about sqrt(n) / 16 clusters. Where vectors spread evenly in many
    dimensions, few clusters can be skipped and the work grows with the square of n.
    Vectors of a label must have the same length.
    """
    label_type = dict(vectors.dtypes)[label_col]
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("values"))
    rows = staged(source.mapInPandas(_units, f"vec_id long, label {label_type}, unit array<double>")
                  .withColumns({"usable": F.col("unit").isNotNull(), "set_a": F.xxhash64("label", "unit"), "set_b": F.hash("unit", "label")}), "vectors")
    nodes = staged(rows.where("usable").groupBy("label", "set_a", "set_b").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                                                               F.first("unit").alias("unit")), "vectors")
    sizes = nodes.groupBy("label").count()
    share = F.ceil(F.sqrt("count") / 16) / F.col("count")
    order = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / float(1 << 40)
    # About sqrt(n) / 16 rows of each label, and its first in any case.
    pivots = (nodes.join(sizes, "label").withColumn("first", order).where(F.col("first") < share)
              .select("label", "node", "unit").unionByName(nodes.groupBy("label").agg(F.min_by(F.struct("node", "unit"), order).alias("p"))
                                                           .select("label", "p.node", "p.unit")).dropDuplicates(["label", "node"])).toPandas()
    centres = {label: (_matrix(own["unit"]), own["node"].to_numpy()) for label, own in pivots.sort_values("node").groupby("label")}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, own in frame.groupby("label"):
                places, names = centres[label]
                yield own.assign(cluster=names[(_matrix(own["unit"]) @ places.T).argmax(1)])

    dealt = staged(nodes.select("label", "node", "copies", "unit").mapInPandas(
        deal, f"label {label_type}, node long, copies long, unit array<double>, cluster long"), "clusters")
    parts = dealt.groupBy("label", "cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    store = _Blocks(new_folder(vectors.sparkSession, "blocks"), least)
    blocks = (dealt.join(parts, ["label", "cluster"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts")).drop("parts")
              .groupBy("label", "cluster", "part").applyInPandas(lambda g: store.write(g), f"label {label_type}, cluster long, name string").toPandas())
    by_label = {label: [(name, centres[label][0][np.searchsorted(centres[label][1], cluster)]) for name, cluster in zip(own["name"], own["cluster"])]
                for label, own in blocks.groupby("label")}
    tasks = [(label, i) for label, own in by_label.items() for i in range(len(own))]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, i in (tasks[k] for k in frame["id"]):
                yield from store.search(*by_label[label][i], by_label[label])

    found = staged(vectors.sparkSession.range(0, len(tasks), 1, max(len(tasks), 1)).mapInPandas(search, "node long, links long, other long"), "found")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    groups = (nodes.select("set_a", "set_b", "node").join(found.where("links is not null").select("node", "links"), "node").join(parts, "node", "left")
              .select("set_a", "set_b", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    columns = ["vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")]
    alone = rows.where("not usable").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    return rows.where("usable").join(groups, ["set_a", "set_b"]).select(*columns).union(alone.select(*columns))
