"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). An *LMS* (leftmost S-type) suffix is smaller than both of its neighbours in the text. Once
the LMS suffixes are sorted, an ascending sweep induces the order of the L-type suffixes, and a
descending sweep that of the S-type suffixes. The LMS suffixes are sorted by naming the LMS
substrings and recursively sorting the suffixes of the reduced text.

A sweep pops suffix tuples from a disk-backed priority queue and pushes the suffixes that start one
symbol earlier, together with their LCP values. Tuples and results are streamed. Only the text
needs random access, which goes through a memory map if it is large.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np

from snapmart.llm.arrays import run_start_mask, floor_log2, range_minima, stable_argsort
from snapmart.llm.external_memory import DiskQueue, MemoryBudget, SpillableArray
from snapmart.llm.suffix_search import SENTINEL, build_suffix_array

SuffixBlock = tuple[np.ndarray, np.ndarray]
"""The positions of consecutive sorted suffixes, and the LCP of each with its predecessor."""

MAX_LCP_LIMIT = 2**16 - 2

_UNBOUNDED_LCP = MAX_LCP_LIMIT + 1
_NAME_DTYPE = np.dtype([("key", np.int64), ("name", np.int64)])
_TUPLE_DTYPE = np.dtype(
    [
        ("key", np.int64),
        ("position", np.int64),
        ("source", np.int32),
        ("common", np.uint16),
        ("after", np.uint16),
    ]
)


def sort_suffixes(
    text: np.ndarray, limit: int, memory: MemoryBudget = MemoryBudget()
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of a text of non-negative integers in descending order.

    LCP values are exact up to ``limit`` symbols; longer ones are capped at ``limit``.
    """
    if not 0 < limit <= MAX_LCP_LIMIT:
        raise ValueError(f"The limit must be from 1 to {MAX_LCP_LIMIT}")
    if len(text) <= memory.small_text:
        yield from _sort_in_memory(text, limit, memory)
        return
    reduced_text = _name_lms_substrings(text, memory)
    reduced_suffixes = _reverse_blocks(
        sort_suffixes(reduced_text, (limit + 1) // 2, memory), memory
    )
    lms_positions = _materialize_blocks(
        _find_lms_positions(text, memory), np.int64, memory
    )
    ascending = _LcpSweep(text, +1, memory, limit).run(
        _expand_reduced_suffixes(reduced_suffixes, lms_positions, text, limit)
    )
    descending = _LcpSweep(text, -1, memory, limit).run(
        _descending_sweep_seeds(ascending, memory)
    )
    for positions, lcp, _ in descending:
        yield positions, lcp


def _descending_sweep_seeds(
    ascending: Iterable[tuple[np.ndarray, ...]], memory: MemoryBudget
) -> Iterator[SuffixBlock]:
    """Reverse the suffixes induced by the ascending sweep to seed the descending sweep."""
    return _reverse_blocks(
        ((pos[is_induced], lcp[is_induced]) for pos, lcp, is_induced in ascending),
        memory,
    )


def _find_lms_positions(text: np.ndarray, memory: MemoryBudget) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol decreases and the next change is an increase."""
    last_change = np.zeros(0, np.int64)
    for start in range(1, len(text), memory.block):
        block = text[start - 1 : start + memory.block]
        changes = np.concatenate(
            (last_change, start + np.flatnonzero(block[1:] != block[:-1]))
        )
        is_decrease = text[changes] < text[changes - 1]
        yield changes[:-1][is_decrease[:-1] & ~is_decrease[1:]]
        last_change = changes[-1:]


def _name_lms_substrings(text: np.ndarray, memory: MemoryBudget) -> np.ndarray:
    """Build the reduced text: an order-preserving name for each LMS substring, in text order."""
    ascending = _NamingSweep(text, +1, memory)
    for positions in _find_lms_positions(text, memory):
        ascending.seed(positions, 1)
    by_position = DiskQueue(_NAME_DTYPE, memory)
    last_name = len(text)
    descending = _NamingSweep(text, -1, memory).run(
        _descending_sweep_seeds(ascending.run(()), memory)
    )
    for positions, equals_prev, is_induced in descending:
        names = last_name - np.cumsum(~equals_prev)
        last_name = names[-1]
        lms_idx = np.flatnonzero(is_induced & (positions > 0))
        lms_idx = lms_idx[text[positions[lms_idx] - 1] > text[positions[lms_idx]]]
        records = np.empty(len(lms_idx), _NAME_DTYPE)
        records["key"], records["name"] = positions[lms_idx], names[lms_idx]
        by_position.push(records)
    reduced_text = SpillableArray(np.int32 if len(text) < 2**31 else np.int64, memory)
    while len(records := by_position.peek()):
        reduced_text.append(records["name"])
        by_position.drop(len(records))
    return reduced_text.finish()


def _expand_reduced_suffixes(
    reduced_suffixes: Iterable[SuffixBlock],
    lms_positions: np.ndarray,
    text: np.ndarray,
    limit: int,
) -> Iterator[SuffixBlock]:
    """Map the reduced text's sorted suffixes and LCP values back to the original text."""
    prev_position = len(text)
    for lms_idx, reduced_lcp in reduced_suffixes:
        positions = lms_positions[lms_idx]
        known_lcp = lms_positions[lms_idx + reduced_lcp] - positions
        yield positions, _extend_lcp(
            text, positions, _shift_right(positions, prev_position), known_lcp, limit
        )
        prev_position = positions[-1]


class _InductionSweep(ABC):
    """One induced-sorting pass, in ascending (+1) or descending (-1) suffix order.

    A tuple's key is ``2 * direction * first_symbol``, plus one for a seed, so that seeds sort after
    the induced suffixes that start with the same symbol.
    """

    def __init__(self, text: np.ndarray, direction: int, memory: MemoryBudget) -> None:
        self._text = text
        self._scale = np.int64(2 * direction)
        self._queue = DiskQueue(_TUPLE_DTYPE, memory)
        self._last = np.array([(-(2**62), 0, 0, 0, 0)], _TUPLE_DTYPE)[0]
        if direction > 0:
            last_pos = len(text) - 1
            self._queue.push(
                np.array(
                    [(self._scale * text[last_pos], last_pos, 0, 0, 0)], _TUPLE_DTYPE
                )
            )

    def seed(self, positions: np.ndarray, common: np.ndarray | int) -> np.ndarray:
        """Enqueue seed suffixes, treating them as already sorted, and return their keys."""
        seeds = np.zeros(len(positions), _TUPLE_DTYPE)
        seeds["key"] = self._scale * self._text[positions] + 1
        seeds["position"], seeds["common"] = positions, common
        self._queue.push(seeds)
        return seeds["key"]

    def run(
        self, sorted_seeds: Iterable[SuffixBlock]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted blocks of seeds and induced suffixes, with a mask of the induced ones."""
        for positions, common in sorted_seeds:
            yield from self._drain(self.seed(positions, common)[-1])
        yield from self._drain(math.inf)

    def _drain(self, max_key: float) -> Iterator[tuple[np.ndarray, ...]]:
        lookahead = len(self._text)
        while len(tuples := self._queue.peek(max_key)[:lookahead]):
            keys = tuples["key"]
            positions = tuples["position"]
            new_keys = self._scale * self._text.take(positions - 1)
            inducers = np.flatnonzero((new_keys >= keys) & (positions > 0))
            if len(inducers):
                # Truncate the block where the first suffix it induces would be inserted.
                tuples = tuples[: bisect_right(keys, new_keys[inducers].min())]
                inducers = inducers[: inducers.searchsorted(len(tuples))]
            lookahead = 2 * len(tuples) + 1024
            self._queue.drop(len(tuples))

            new_tuples = np.zeros(len(inducers), _TUPLE_DTYPE)
            new_tuples["key"], new_tuples["position"] = (
                new_keys[inducers],
                positions[inducers] - 1,
            )
            is_induced = tuples["key"] & 1 == 0
            similarity = self._likeness(tuples, is_induced)
            self._queue.push(self._passed_on(new_tuples, inducers, similarity))
            self._last = tuples[-1]
            yield tuples["position"], similarity, is_induced

    @abstractmethod
    def _likeness(self, tuples: np.ndarray, is_induced: np.ndarray) -> np.ndarray:
        """Compare each suffix in a block with its predecessor, returning equality flags or LCPs."""

    @abstractmethod
    def _passed_on(
        self, new_tuples: np.ndarray, inducers: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        """Return a block's newly induced tuples, with state propagated from their inducers."""

    def _before(self, tuples: np.ndarray, field: str) -> np.ndarray:
        return _shift_right(tuples[field], self._last[field])


class _NamingSweep(_InductionSweep):
    """A sweep that checks whether adjacent suffixes are equal up to their seed positions.

    A tuple's ``source`` is the id of the run of equal suffixes that contains its inducer.
    """

    _runs = 0

    def _likeness(self, tuples: np.ndarray, is_induced: np.ndarray) -> np.ndarray:
        same_key, same_source = (
            tuples[f] == self._before(tuples, f) for f in ("key", "source")
        )
        return same_key & np.where(is_induced, same_source, tuples["common"] > 0)

    def _passed_on(
        self, new_tuples: np.ndarray, inducers: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        run_ids = self._runs + np.cumsum(~similarity)
        new_tuples["source"], self._runs = run_ids[inducers], run_ids[-1]
        return new_tuples


class _LcpSweep(_InductionSweep):
    """A sweep that computes the LCP of adjacent suffixes.

    If they share a first symbol, their LCP is one more than that of their inducers, which is the
    range minimum between the two. The inducers may lie in different blocks, so a tuple's ``source``
    is its inducer's block id, ``common`` is the minimum LCP in that block since the previous
    inducer of the same key, and ``after`` is the minimum after its own inducer.
    """

    def __init__(
        self, text: np.ndarray, direction: int, memory: MemoryBudget, limit: int
    ) -> None:
        super().__init__(text, direction, memory)
        self._limit = limit
        self._minima = _LcpSparseTable()

    def _likeness(self, tuples: np.ndarray, is_induced: np.ndarray) -> np.ndarray:
        sources = tuples["source"]
        prev_sources = self._before(tuples, "source")
        lcp = tuples["common"].copy()
        key_delta = tuples["key"] - self._before(tuples, "key")
        same_key = key_delta == 0

        cross_block = np.flatnonzero(same_key & (sources != prev_sources))
        if len(cross_block):
            min_between = self._minima.between(
                prev_sources[cross_block], sources[cross_block]
            )
            min_after = self._before(tuples, "after")[cross_block]
            lcp[cross_block] = np.minimum(
                lcp[cross_block], np.minimum(min_between, min_after)
            )
        lcp = np.minimum(lcp + is_induced, self._limit) * same_key

        seed_boundaries = np.flatnonzero((key_delta == 1) & ~is_induced)
        if len(seed_boundaries):
            pairs = (
                tuples["position"][seed_boundaries],
                self._before(tuples, "position")[seed_boundaries],
            )
            lcp[seed_boundaries] = _extend_lcp(self._text, *pairs, 1, self._limit)
        return lcp

    def _passed_on(
        self, new_tuples: np.ndarray, inducers: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        new_tuples["source"] = self._minima.append(similarity.min())
        if not len(new_tuples):
            return new_tuples
        order = stable_argsort(new_tuples["key"])
        new_tuples = new_tuples.take(order)
        ends = inducers[order] + 1
        last_per_key = np.flatnonzero(run_start_mask(new_tuples["key"][::-1])[::-1])
        starts = _shift_right(ends, 0)
        starts[last_per_key[:-1] + 1] = 0
        minima = range_minima(
            np.append(similarity, np.uint16(_UNBOUNDED_LCP)),
            np.concatenate((starts, ends[last_per_key])),
            np.concatenate((ends, np.full(len(last_per_key), len(similarity) + 1))),
        )
        new_tuples["common"], new_tuples["after"][last_per_key] = (
            minima[: len(ends)],
            minima[len(ends) :],
        )
        return new_tuples


class _LcpSparseTable:
    """An append-only sparse table for range minimum queries over a sweep's per-block LCP minima."""

    def __init__(self) -> None:
        self._levels = np.arange(31)
        self._table = np.zeros((1, len(self._levels) + 1), np.uint16)
        self._count = 1

    def append(self, min_lcp: int) -> int:
        """Add a block's minimum LCP and return its id. Block 0 represents the end of the text."""
        block_id = self._count
        if block_id == len(self._table):
            self._table = np.concatenate((self._table, self._table))
        prev_minima = self._table[
            np.maximum(block_id - (1 << self._levels), 0), self._levels
        ]
        self._table[block_id, 0], self._table[block_id, 1:] = min_lcp, prev_minima
        np.minimum.accumulate(self._table[block_id], out=self._table[block_id])
        self._count += 1
        return block_id

    def between(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the minimum LCP over the blocks strictly between each pair of block ids."""
        gaps = right_ids - left_ids - 1
        level = floor_log2(np.maximum(gaps, 1))
        halves = (
            self._table[left_ids + (1 << level), level],
            self._table[right_ids - 1, level],
        )
        return np.where(gaps > 0, np.minimum(*halves), _UNBOUNDED_LCP)


def _sort_in_memory(
    text: np.ndarray, limit: int, memory: MemoryBudget
) -> Iterator[SuffixBlock]:
    suffixes = build_suffix_array(np.append(text, SENTINEL))[::-1]
    prev_suffixes = _shift_right(suffixes, len(text))
    for start in range(0, len(text), memory.block):
        block = slice(start, start + memory.block)
        yield suffixes[block], _extend_lcp(
            text, suffixes[block], prev_suffixes[block], 0, limit
        )


def _extend_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray | int,
    limit: int,
) -> np.ndarray:
    """Extend LCP values from the lower bound ``known_lcp``, comparing one symbol at a time."""
    max_lcp = np.minimum(len(text) - np.maximum(left, right), limit)
    lcp = np.minimum(known_lcp, max_lcp)
    active = np.flatnonzero(lcp < max_lcp)
    while len(active):
        offsets = lcp[active]
        active = active[text[left[active] + offsets] == text[right[active] + offsets]]
        lcp[active] += 1
        active = active[lcp[active] < max_lcp[active]]
    return lcp.astype(np.uint16)


def _reverse_blocks(
    blocks: Iterable[SuffixBlock], memory: MemoryBudget
) -> Iterator[SuffixBlock]:
    """Yield the suffixes in reverse order, buffering positions and LCPs in spillable arrays."""
    buffers = SpillableArray(np.int64, memory), SpillableArray(np.uint16, memory)
    for block in blocks:
        for buffer, values in zip(buffers, block):
            buffer.append(values)
    buffers[1].append(np.zeros(1))
    positions = buffers[0].finish()[::-1]
    lcp = buffers[1].finish()[:0:-1]
    for start in range(0, len(positions), memory.block):
        yield positions[start : start + memory.block], lcp[start : start + memory.block]


def _materialize_blocks(
    blocks: Iterable[np.ndarray], dtype: type, memory: MemoryBudget
) -> np.ndarray:
    buffer = SpillableArray(dtype, memory)
    for values in blocks:
        buffer.append(values)
    return buffer.finish()


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one position, inserting ``fill_value`` at the start."""
    shifted = np.empty(len(values), values.dtype)
    shifted[:1], shifted[1:] = fill_value, values[:-1]
    return shifted
