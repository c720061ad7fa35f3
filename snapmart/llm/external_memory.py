"""An array and a priority queue that spill to the task's local disk when over their memory budget.

Spill files are anonymous and are deleted once the last array that maps them is released, so failed
or retried tasks leave no files behind.
"""

from __future__ import annotations

import math
import tempfile
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from snapmart.llm.arrays import stable_argsort

_MIN_QUOTA = 32


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task memory limits. These settings do not affect results.

    Attributes:
        buffer_bytes: The size above which an array or a queue spills to disk.
        block: The number of records processed at a time.
        small_text: The maximum text length, in symbols, for in-memory suffix sorting.
    """

    buffer_bytes: int = 24 << 20
    block: int = 1 << 15
    small_text: int = 1 << 20


class SpillableArray:
    """An append-only array that can spill to disk and is read after writing has finished."""

    def __init__(self, dtype: np.typing.DTypeLike, memory: MemoryBudget) -> None:
        self._dtype = np.dtype(dtype)
        self._limit = memory.buffer_bytes
        self._file = tempfile.SpooledTemporaryFile(self._limit)

    def __len__(self) -> int:
        return self._file.tell() // self._dtype.itemsize

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, self._dtype).view(np.uint8))

    def finish(self) -> np.ndarray:
        """Close the backing file and return its values, memory-mapped if they spilled to disk."""
        with self._file as file:
            size = file.tell()
            file.seek(0)
            if size > self._limit:
                return np.asarray(np.memmap(file, self._dtype, "r+"))
            return np.frombuffer(bytearray(file.read()), self._dtype)


class DiskQueue:
    """A priority queue of records, ordered by their ``key`` field and then by insertion order.

    Records are processed in blocks. The smallest are kept in a small sorted front buffer and the
    rest in sorted runs, which are merged into a spill file whenever they exceed the memory budget.
    """

    def __init__(self, dtype: np.dtype, memory: MemoryBudget) -> None:
        self._memory = memory
        self._front = np.empty(0, dtype)
        self._arrived: list[np.ndarray] = []
        self._held: list[np.ndarray] = []
        self._stored: list[np.ndarray] = []
        self._bytes = 0

    def push(self, records: np.ndarray) -> None:
        if len(self._front):
            front_mask = records["key"] < self._front["key"][-1]
            if front_mask.any():
                self._front = _insert_sorted(self._front, records.compress(front_mask))
                records = records.compress(~front_mask)
        if len(records):
            self._arrived.append(records)
            self._bytes += records.nbytes
        if self._bytes > self._memory.buffer_bytes:
            self._make_room()

    def peek(self, max_key: float = math.inf) -> np.ndarray:
        """Return a sorted block of the smallest records; empty only if no key is <= ``max_key``."""
        if not len(self._front):
            self._refill(max_key)
        return self._front[: bisect_right(self._front["key"], max_key)]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` records of the block returned by :meth:`peek`."""
        self._front = self._front[count:]

    def _make_room(self) -> None:
        """Compact the in-memory runs to free consumed records, and spill if that is not enough."""
        run = _merge_sorted_runs([*self._held, *self._arrived])
        self._held, self._arrived, self._bytes = [run], [], run.nbytes
        if 2 * run.nbytes > self._memory.buffer_bytes:
            with tempfile.TemporaryFile() as file:
                run.tofile(file)
                self._stored.append(np.asarray(np.memmap(file, run.dtype, "r")))
            self._held, self._bytes = [], 0

    def _refill(self, max_key: float) -> None:
        if self._arrived:
            self._held.append(_merge_sorted_runs(self._arrived))
            self._arrived = []
        runs = [*self._stored, *self._held]
        counts = _count_smallest_per_run(
            [run["key"] for run in runs], max_key, self._memory.block
        )
        if any(counts):
            self._front = _merge_sorted_runs(
                [run[:count] for run, count in zip(runs, counts) if count]
            )
            remaining = [run[count:] for run, count in zip(runs, counts)]
            n_spilled = len(self._stored)
            self._stored = [run for run in remaining[:n_spilled] if len(run)]
            self._held = [run for run in remaining[n_spilled:] if len(run)]


def _count_smallest_per_run(
    runs: Sequence[np.ndarray], max_key: float, target_size: int
) -> list[int]:
    """Count the keys to take from each sorted run to get roughly the ``target_size`` smallest.

    Ties are taken from the oldest run first.
    """
    total = sum(map(len, runs))
    for keys in runs:
        quota = _MIN_QUOTA + target_size * len(keys) // total
        if quota < len(keys):
            max_key = min(max_key, keys[quota])
    counts = [bisect_left(keys, max_key) if keys[0] < max_key else 0 for keys in runs]
    remaining = target_size - sum(counts)
    for i, keys in enumerate(runs):
        if remaining > 0 and keys[0] <= max_key:
            n_ties = min(bisect_right(keys, max_key, counts[i]) - counts[i], remaining)
            counts[i] += n_ties
            remaining -= n_ties
    return counts


def _merge_sorted_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    records = np.concatenate([_as_bytes(run) for run in runs]).view(runs[0].dtype)
    keys = np.ascontiguousarray(records["key"])
    return (
        records if (keys[:-1] <= keys[1:]).all() else records.take(stable_argsort(keys))
    )


def _insert_sorted(run: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Merge records into a sorted run, avoiding a full re-sort for small batches."""
    if len(records) * _MIN_QUOTA > len(run):
        return _merge_sorted_runs([run, records])
    records = records.take(records["key"].argsort(kind="stable"))
    insertion_points = np.searchsorted(run["key"], records["key"], "right").tolist()
    old, new = _as_bytes(run), _as_bytes(records)
    parts = [old[: insertion_points[0]]]
    for i, (start, end) in enumerate(
        zip(insertion_points, [*insertion_points[1:], None])
    ):
        parts += new[i : i + 1], old[start:end]
    return np.concatenate(parts).view(run.dtype)


def _as_bytes(records: np.ndarray) -> np.ndarray:
    """View records as raw bytes so that NumPy does not copy them field by field."""
    return records.view((np.void, records.itemsize))
