"""Rows kept or dropped by id without moving them.

A join would shuffle whole texts to find a few of them. Here the ids are written
once as sorted arrays to the shared folder; tasks map these into memory and look
up the ids of the rows they read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artvet.llm.shared_arrays import SortedKeys, key_shard, write_array
from artvet.staging import new_folder
from artvet.llm.words import mix


class IdSet:
    """The distinct values of an integer column, as sorted arrays in the shared folder."""

    def __init__(self, ids: DataFrame) -> None:
        self.folder, self.shards = new_folder(ids.sparkSession, "ids"), int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._keys: SortedKeys | None = None
        folder, shards = self.folder, self.shards

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = mix(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key_shard(keys, shards), pa.int32()), pa.array(keys.view(np.int64))], names=["shard", "key"])

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = -1, []
            for batch in batches:
                if batch.num_rows:
                    shard = batch.column(0)[0].as_py()
                    held.append(np.unique(batch.column(1).to_numpy().view(np.uint64)))
            if held:
                write_array(folder, f"ids-{shard}", np.unique(np.concatenate(held)))
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32())], names=["shard"])

        column = ids.columns[0]
        dealt = ids.select(F.col(column).cast("long").alias("id")).where("id is not null").distinct().mapInArrow(deal, "shard int, key long")
        found = {r.shard for r in dealt.repartitionById(shards, F.col("shard")).mapInArrow(write, "shard int").collect()}
        for i in set(range(shards)) - found:
            write_array(folder, f"ids-{i}", np.zeros(0))

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "shards": self.shards, "_keys": None}

    def holds(self, ids: pa.Array) -> np.ndarray:
        """Whether each id is in the set; null is not."""
        if self._keys is None:
            self._keys = SortedKeys(self.folder, "ids", self.shards)
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        keys, which = np.unique(mix(ids.fill_null(0).to_numpy().astype(np.int64).view(np.uint64)), return_inverse=True)
        return (self._keys.find(keys) >= 0)[which] & known


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` whose id is not among ``ids`` (its first column); rows with a null id stay."""
    gone, at = IdSet(ids), rows.columns.index(id_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~gone.holds(batch.column(at))))

    return rows.mapInArrow(keep, rows.schema)
