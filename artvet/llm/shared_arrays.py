"""Sorted arrays that tasks write to the shared folder and other tasks map into memory."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Writes ``values`` under ``name``; a repeated attempt replaces it as a whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if np.size(values) else b"")
    store.move(part, f"{path}/{name}")


def is_written(folder: str, name: str) -> bool:
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    return store.get_file_info(path).type != fs.FileType.NotFound


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array ``name``, mapped read-only.

    From a store without local paths, the file is first copied to the task's
    temporary folder, where it has no name any more once it is mapped.
    """
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryDirectory() as own, store.open_input_stream(path) as source:
        with open(copy := os.path.join(own, "array"), "wb") as out:
            shutil.copyfileobj(source, out, 1 << 20)
        return np.memmap(copy, dtype, "r")


def write_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Writes counts in one byte each; those of 255 and more stand in a list of their own."""
    large = np.flatnonzero(counts >= 255)
    write_array(folder, f"{name}-large", np.stack([large, counts[large]]).astype(np.int64))
    write_array(folder, name, np.minimum(counts, 255).astype(np.uint8))


class Counts:
    """What ``write_counts`` wrote, looked up by an array of places; with ``width``, each place has that many counts."""

    def __init__(self, folder: str, name: str, width: int | None = None) -> None:
        self.width = width
        self.small, self.large = map_array(folder, name, np.uint8), map_array(folder, f"{name}-large", np.int64).reshape(2, -1)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        if self.width:
            places = places[:, None] * self.width + np.arange(self.width)
        out = self.small[places].astype(np.int64)
        large = np.nonzero(out == 255)
        out[large] = self.large[1, np.searchsorted(self.large[0], places[large])]
        return out

    def all(self) -> np.ndarray:
        return self[np.arange(len(self.small))]


class SortedKeys:
    """One sorted 64-bit key array, held as shards of equal ranges of the key space."""

    def __init__(self, folder: str, name: str, shards: int) -> None:
        self.parts = [map_array(folder, f"{name}-{i}", np.uint64) for i in range(shards)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in self.parts])])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each of the sorted ``keys`` in the whole array, or -1."""
        out = np.full(len(keys), -1, np.int64)
        cuts = shard_cuts(keys, len(self.parts))
        for i, part in enumerate(self.parts):
            own = keys[cuts[i]:cuts[i + 1]]
            if len(own) and len(part):
                at = np.minimum(np.searchsorted(part, own), len(part) - 1)
                out[cuts[i]:cuts[i + 1]] = np.where(part[at] == own, at + self.offsets[i], -1)
        return out


def key_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of evenly spread 64-bit keys; shards follow each other in key order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among sorted, evenly spread 64-bit ``keys``, and where the last one ends."""
    return np.searchsorted(key_shard(keys, shards), np.arange(shards + 1))


def planes(values: np.ndarray) -> bytes:
    """Whole numbers, byte plane by byte plane, which shuffles compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(packed: bytes, dtype: type) -> np.ndarray:
    """What ``planes`` was given."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()
