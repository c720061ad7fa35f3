"""Recompression of token sequences, after Jeż, "Recompression: a simple and powerful technique".

Each round replaces every run of identical symbols, and then every left-right symbol pair, with a
new symbol. A new symbol's ID is a hash of its children, and one bit of the ID assigns it to the left
or right set, so all tasks produce the same IDs without a shared dictionary. Identical token spans
are therefore parsed identically regardless of position, except for one symbol or run at each
boundary in each step. The part between those boundaries is the span's *interior*.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from snapmart.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64, range_minima, runs


class _MergeStep(NamedTuple):
    """Mapping from one level of symbols to the merged symbols of the next level.

    Attributes:
        parents: For each symbol, the index of its parent in the next level.
        firsts: Index of each parent's first child, followed by the total number of children.
        open_before: Whether each symbol could merge with a preceding symbol.
        open_after: Whether each symbol could merge with a following symbol.
    """

    names: np.ndarray
    parents: np.ndarray
    firsts: np.ndarray
    open_before: np.ndarray
    open_after: np.ndarray


class Grammar:
    """Lazily computed recompression rounds over a sequence of 64-bit token IDs."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._size, self._top = len(tokens), tokens
        self._steps: list[_MergeStep] = []

    def signatures(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a fingerprint of each non-empty span's tokens, as two 64-bit halves.

        Boundary symbols are stripped and hashed at each step until the interior is empty. They
        encode the span in a logarithmic number of symbols and depend on nothing outside it, so
        identical spans have the same fingerprint.
        """
        high, low = np.zeros((2, len(starts)), np.uint64)
        active = np.arange(len(starts))
        for level in count():
            if not len(active):
                break
            step, last_indices = self._step(level), ends - 1
            inner_starts = step.parents[starts] + step.open_before[starts]
            inner_ends = step.parents[last_indices] + ~step.open_after[last_indices]
            head_end = np.minimum(step.firsts[inner_starts], ends)
            tail_start = np.maximum(step.firsts[inner_ends], head_end)
            head = _hash_runs(step.names[starts], head_end - starts)
            tail = _hash_runs(step.names[last_indices], ends - tail_start)
            high[active] = mix64(high[active] + head) + tail * GOLDEN_GAMMA
            low[active] = mix64(low[active] ^ tail) ^ head * GOLDEN_GAMMA
            has_interior = inner_starts < inner_ends
            active = active[has_interior]
            starts = inner_starts[has_interior]
            ends = inner_ends[has_interior]
        return high, low

    def anchors(self, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Select each window's longest interior symbol after a few rounds as its anchor.

        Returns each anchor's index (-1 if the interior is empty), and the start and end of every
        symbol's *context*: the tokens that determine whether the symbol is formed.
        """
        depth = 2 * _num_rounds_for_window(window)
        token_offsets = context_starts = np.arange(self._size)
        context_ends = context_starts + 1
        for level in range(depth):
            step = self._step(level)
            first_children = step.firsts[:-1]
            last_children = step.firsts[1:] - 1
            context_starts = np.append(context_starts, -1)[
                first_children - step.open_before[first_children]
            ]
            context_ends = np.append(context_ends, self._size + 1)[
                last_children + step.open_after[last_children]
            ]
            token_offsets = token_offsets[first_children]

        inverted_lengths = 255 - np.minimum(
            np.diff(token_offsets, append=self._size), 255
        )
        hash_prefixes = (self._step(depth).names >> np.uint64(41)).astype(np.int64)
        ranks = (
            inverted_lengths << 55 | hash_prefixes << 32 | np.arange(len(hash_prefixes))
        )
        inner_starts = np.searchsorted(context_starts, starts)
        inner_ends = np.searchsorted(context_ends, starts + window, "right")
        anchor_indices = np.full(len(starts), -1)
        has_interior = inner_starts < inner_ends
        anchor_indices[has_interior] = (
            range_minima(ranks, inner_starts[has_interior], inner_ends[has_interior])
            & 0xFFFFFFFF
        )
        return anchor_indices, context_starts, context_ends

    def _step(self, level: int) -> _MergeStep:
        while len(self._steps) <= level:
            finished_rounds, is_pair_step = divmod(len(self._steps), 2)
            step, self._top = (
                _merge_pairs(self._top, finished_rounds)
                if is_pair_step
                else _merge_runs(self._top)
            )
            self._steps.append(step)
        return self._steps[level]


def _merge_runs(symbols: np.ndarray) -> tuple[_MergeStep, np.ndarray]:
    start_mask = run_start_mask(symbols)
    all_open = np.ones(len(symbols), bool)
    run_starts, run_lengths = runs(start_mask)
    return _step(symbols, start_mask, all_open, all_open), _hash_runs(
        symbols[run_starts], run_lengths
    )


def _merge_pairs(symbols: np.ndarray, bit: int) -> tuple[_MergeStep, np.ndarray]:
    is_right = symbols & np.uint64(1 << bit % 64) != 0
    right_indices = np.flatnonzero(~is_right[:-1] & is_right[1:]) + 1
    start_mask = np.ones(len(symbols), bool)
    merged = symbols.copy()
    start_mask[right_indices] = False
    merged[right_indices - 1] = mix64(
        mix64(symbols[right_indices - 1]) + symbols[right_indices]
    )
    return _step(symbols, start_mask, is_right, ~is_right), merged[start_mask]


def _step(
    symbols: np.ndarray,
    start_mask: np.ndarray,
    open_before: np.ndarray,
    open_after: np.ndarray,
) -> _MergeStep:
    first_children = np.append(np.flatnonzero(start_mask), len(symbols))
    return _MergeStep(
        symbols, np.cumsum(start_mask) - 1, first_children, open_before, open_after
    )


def _hash_runs(symbols: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Hash each run to a symbol ID. Empty runs map to 0 and single symbols keep their own ID."""
    hashes = symbols * (run_lengths > 0)
    long_runs = np.flatnonzero(run_lengths > 1)
    hashes[long_runs] = mix64(
        hashes[long_runs] + run_lengths[long_runs].astype(np.uint64) * GOLDEN_GAMMA
    )
    return hashes


def _num_rounds_for_window(window: int) -> int:
    """Return the maximum rounds that keep a symbol's expected context within 40% of the window.

    Each round widens the context by three symbols and increases symbol length by a third.
    """
    return next(n for n in count() if 9 * (4 / 3) ** (n + 1) - 8 > 0.4 * window)
