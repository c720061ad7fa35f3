"""Suffix array construction and vectorized binary search over one shard of word ids."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from snapmart.llm.arrays import run_start_mask, runs

SENTINEL = -1
"""Terminator symbol that matches nothing, not even itself. Texts and patterns must end with it."""


class PrefixMatches(NamedTuple):
    """Suffix array ranges ``[low, high)`` matching the first ``length`` symbols of each pattern."""

    length: int
    pattern: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the positions of all symbols except :data:`SENTINEL`, in sorted suffix order.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, comparing twice as
    many symbols as the previous pass.
    """
    size = len(text)
    suffixes = np.flatnonzero(text != SENTINEL)
    # Each sentinel has a unique rank below all words, so no comparison runs past one.
    rank = np.arange(size)
    tied = np.arange(len(suffixes))
    keys = text[suffixes]
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        positions = suffixes[tied] = suffixes[tied][order]
        run_starts, run_lengths = runs(run_start_mask(keys[order]))
        group_ids = np.repeat(tied[run_starts], run_lengths)
        rank[positions] = size + group_ids
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        keys = group_ids[still_tied] * 2 * size + rank[positions[still_tied] + depth]
        depth *= 2
    return suffixes


def search(
    text: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    prune_after: float = math.inf,
) -> Iterator[PrefixMatches]:
    """Binary-search every suffix of ``patterns``, yielding matches by increasing prefix length.

    A pattern is identified by its start offset. Beyond ``prune_after`` symbols, a pattern is pruned
    if all its matches are suffixes of the previous pattern's, so a long match is extended only once.
    """
    pattern_starts = np.flatnonzero(patterns != SENTINEL)
    low = np.zeros_like(pattern_starts)
    high = np.full_like(pattern_starts, len(suffixes))
    depth = 0
    while len(pattern_starts):
        targets = patterns[pattern_starts + depth]
        shifted_text = text[depth:]
        prev_match_counts = high - low
        low = _lower_bound(shifted_text, suffixes, targets, low, high)
        high = _lower_bound(shifted_text, suffixes, targets + 1, low, high)
        has_match = (low < high) & (targets != SENTINEL)
        if depth >= prune_after:
            has_match[1:] &= (np.diff(pattern_starts) > 1) | (
                prev_match_counts[1:] > (high - low)[:-1]
            )
        pattern_starts = pattern_starts[has_match]
        low = low[has_match]
        high = high[has_match]
        depth += 1
        if len(pattern_starts):
            yield PrefixMatches(depth, pattern_starts, low, high)


def _lower_bound(
    text: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = text[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
