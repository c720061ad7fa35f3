"""Deduplicate long byte strings with sharded suffix arrays, keeping the first occurrence.

A single task cannot build a suffix array over the whole corpus, so windows are partitioned such
that identical ones land in the same shard. A window's *anchor* is its minimizer, the minimum hash
of its short substrings. Consecutive windows with the same anchor form a *segment*:

1. Count the anchors. Windows whose anchor occurs once cannot be duplicates and are not sharded.
2. Deduplicate the remaining segments, keeping the earliest location, and shuffle them by anchor.
3. Sort the suffixes of each task's segments with :mod:`snapmart.llm.induced_sorting`. Identical
   windows become adjacent suffixes with a long common prefix, and the earliest one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    PackedTexts,
    run_start_mask,
    sliding_uint64,
    build_keyed_batch,
    mix64,
    iter_row_chunks,
    runs,
    expand_ranges,
)
from snapmart.llm.documents import KEY, select_keyed_texts
from snapmart.llm.external_memory import MemoryBudget, SpillableArray
from snapmart.llm.induced_sorting import MAX_LCP_LIMIT, sort_suffixes
from snapmart.llm.repeats import (
    BYTES,
    RANGE_SCHEMA,
    remove_duplicate_spans,
    extract_uncovered_passages,
    find_unique_ranges,
)
from snapmart.llm.steps import materialize_step
from snapmart.operators.joins import lookup_join
from snapmart.session import get_shuffle_partitions
from snapmart.sources.folders import Folder
from snapmart.sources.scratch import temporary_folder

_SEGMENT_SCHEMA = f"{RANGE_SCHEMA}, anchor long, text binary"
_MIN_WINDOW = 8
_SCAN_BYTES = 1 << 16
_SEPARATOR = 0xFF  # never occurs in UTF-8
_LOCATION_DTYPE = np.dtype(
    [("id", np.int64), ("variant", np.int64), ("start", np.int32)]
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    *,
    shard_bytes: int = 8 << 20,
    segments_per_anchor: int = 2000,
    memory: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows never cross documents, may overlap, and are evaluated against the original input. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_text``, which is binary because a
    removal may split a multi-byte character.

    Args:
        shard_bytes: Shard size in bytes at which a task starts a new suffix array.
        segments_per_anchor: Segment count above which an anchor is a hot key and is split using
            longer anchors.
        memory: Memory budget per suffix array. None of these three options affects the result.

    Null texts are treated as empty, texts shorter than the window are kept whole, and long texts
    are never truncated. Different texts with the same id are ordered by hash, and null ids sort
    last. Duplicate rows tie in this order, so they get the same result. Other columns pass through
    unless they share a name with an output column. Empty input gives an empty result.
    """
    if not _MIN_WINDOW <= window <= MAX_LCP_LIMIT:
        raise ValueError(
            f"A window must have from {_MIN_WINDOW} to {MAX_LCP_LIMIT} bytes"
        )
    spark = docs.sparkSession
    gram_sizes = _anchor_lengths(window)
    with temporary_folder(spark) as steps:
        anchors = select_keyed_texts(docs).mapInArrow(
            partial(_iter_anchor_batches, window=window, gram=gram_sizes[0]),
            f"{RANGE_SCHEMA}, anchor long",
        )
        unique_ranges = materialize_step(find_unique_ranges(anchors, ["anchor"]), steps)
        passages = materialize_step(
            extract_uncovered_passages(docs, unique_ranges, BYTES, window), steps
        )
        first_occurrences = (
            _build_balanced_segments(
                passages, window, gram_sizes, segments_per_anchor, steps
            )
            .repartition(get_shuffle_partitions(spark), "anchor")
            .withColumn("alone", F.count("*").over(Window.partitionBy("anchor")) == 1)
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(
                    _find_first_occurrences,
                    window=window,
                    shard_bytes=shard_bytes,
                    memory=memory,
                ),
                RANGE_SCHEMA,
            )
        )
        retained_ranges = materialize_step(unique_ranges.unionByName(first_occurrences))
    return remove_duplicate_spans(docs, retained_ranges, BYTES, window)


def _anchor_lengths(window: int) -> list[int]:
    return sorted(
        {max(window * percent // 100, _MIN_WINDOW) for percent in (32, 64, 88, 100)}
    )


def _build_balanced_segments(
    passages: DataFrame,
    window: int,
    gram_sizes: list[int],
    max_segments: int,
    steps: Folder,
) -> DataFrame:
    """Return distinct segments, with at most ``max_segments`` per anchor.

    A phrase shared by many different windows produces a hot anchor. Its segments are split again
    using longer anchors, ending with the full-window hash, which only identical windows share.
    """
    balanced_dfs = []
    for gram in gram_sizes:
        raw_segments = passages.mapInArrow(
            partial(_iter_segment_batches, window=window, gram=gram), _SEGMENT_SCHEMA
        )
        first_location = F.min(F.struct(*KEY, "start", "end")).alias("place")
        deduplicated = raw_segments.groupBy("anchor", "text").agg(first_location)
        segments = materialize_step(
            deduplicated.select("place.*", "anchor", "text"), steps
        )
        hot_counts = (
            segments.groupBy("anchor").count().filter(F.col("count") > max_segments)
        )
        if (
            gram == window
            or (
                hot_anchors := materialize_step(hot_counts.select("anchor"), steps)
            ).isEmpty()
        ):
            balanced_dfs.append(segments)
            break
        balanced_dfs.append(lookup_join(segments, hot_anchors, ["anchor"], "left_anti"))
        passages = lookup_join(segments, hot_anchors, ["anchor"], "left_semi")
    return reduce(DataFrame.unionByName, balanced_dfs)


def _find_minimizer_runs(
    texts: PackedTexts, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and anchor of each run of windows that share a minimizer."""
    if texts.lengths.max() < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    block_hashes = mix64(sliding_uint64(texts.data))
    num_grams = len(texts.data) - gram + 1
    hashes = block_hashes[gram - 8 :][:num_grams].copy()
    for offset in range(0, gram - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes += block_hashes[offset:][:num_grams]

    # Pack the position into the low 32 bits so that ties resolve to the leftmost substring.
    minimizers = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        num_grams, dtype=np.uint64
    )
    span, grams_per_window = 1, window - gram + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step

    is_run_start = run_start_mask(minimizers)
    is_run_start[texts.offsets[texts.offsets < len(minimizers)]] = True
    starts, lengths = runs(is_run_start)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(starts + lengths, texts.offsets[rows + 1] - window + 1)
    rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
    anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)
    return rows, starts - texts.offsets[rows], ends - texts.offsets[rows], anchors


def _iter_anchor_batches(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches):
        rows, starts, ends, anchors = _find_minimizer_runs(
            PackedTexts.of(docs["text"]), window, gram
        )
        starts = starts.astype(np.int32)
        ends = ends.astype(np.int32)
        yield build_keyed_batch(docs, rows, start=starts, end=ends, anchor=anchors)


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments in small batches to bound memory use.

    Segments overlap, so a run of one repeated character can expand a hundredfold.
    """
    batch_size = CHUNK_BYTES // window
    for passages in iter_row_chunks(batches):
        texts = PackedTexts.of(passages["text"])
        minimizer_runs = _find_minimizer_runs(texts, window, gram)
        for offset in range(0, len(minimizer_runs[0]), batch_size):
            rows, starts, ends, anchors = (
                values[offset : offset + batch_size] for values in minimizer_runs
            )
            passage_starts = passages["start"].to_numpy()[rows]
            yield build_keyed_batch(
                passages,
                rows,
                start=(passage_starts + starts).astype(np.int32),
                end=(passage_starts + ends).astype(np.int32),
                anchor=anchors,
                text=texts.cut(
                    texts.offsets[rows] + starts, ends - starts + window - 1
                ).column(),
            )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch],
    window: int,
    shard_bytes: int,
    memory: MemoryBudget,
) -> Iterator[pa.RecordBatch]:
    """Group segments into shards and yield the ranges of windows that are first occurrences.

    The input must be sorted by anchor. An anchor's segments are never split across shards.
    """
    shard, last_anchor = _Shard(window, memory), None
    for chunk in iter_row_chunks(batches, min(shard_bytes, CHUNK_BYTES)):
        is_candidate = _duplicate_candidate_mask(chunk, window)
        yield chunk.select([*KEY, "start", "end"]).filter(~is_candidate)
        segments = chunk.filter(is_candidate)
        if not len(segments):
            continue
        anchors = segments["anchor"].to_numpy()
        if len(shard) >= shard_bytes and anchors[-1] != last_anchor:
            split_index = np.searchsorted(anchors, last_anchor, "right")
            shard.add(segments[:split_index])
            yield from shard.originals()
            shard = _Shard(window, memory)
            segments = segments[split_index:]
        shard.add(segments)
        last_anchor = anchors[-1]
    yield from shard.originals()


def _duplicate_candidate_mask(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask of the segments in a chunk that could share a window with another segment.

    An anchor's only segment cannot. Many others share just a common phrase and are ruled out by
    longer anchors. That check skips the chunk's first and last anchors, which may have segments in
    other chunks.
    """
    is_candidate = ~segments["alone"].to_numpy(zero_copy_only=False)
    anchors = segments["anchor"].to_numpy()
    inner_indices = np.flatnonzero(
        is_candidate & (anchors != anchors[0]) & (anchors != anchors[-1])
    )
    if len(inner_indices):
        gram = max(_anchor_lengths(window)[:-1], default=window)
        rows, _, _, long_anchors = _find_minimizer_runs(
            PackedTexts.of(segments["text"].take(inner_indices)), window, gram
        )
        _, inverse, counts = np.unique(
            long_anchors, return_inverse=True, return_counts=True
        )
        is_candidate[inner_indices] = False
        is_candidate[inner_indices[rows[counts[inverse] > 1]]] = True
    return is_candidate


class _Shard:
    """Segments concatenated in spillable arrays, along with each one's location in the corpus."""

    def __init__(self, window: int, memory: MemoryBudget) -> None:
        self._window, self._memory = window, memory
        self._text = SpillableArray(np.uint8, memory)
        self._is_window = SpillableArray(bool, memory)
        self._offsets = SpillableArray(np.int64, memory)
        self._places = SpillableArray(_LOCATION_DTYPE, memory)

    def __len__(self) -> int:
        return len(self._text)

    def add(self, segments: pa.RecordBatch) -> None:
        texts = PackedTexts.of(segments["text"])
        starts = texts.offsets[:-1] + np.arange(len(segments))
        delimited = np.insert(texts.data, texts.offsets[1:], _SEPARATOR)
        is_window_start = np.zeros(len(delimited), bool)
        is_window_start[expand_ranges(starts, texts.lengths - self._window + 1)] = True
        self._offsets.append(starts + len(self))
        self._places.append(
            np.rec.fromarrays(
                [segments[name] for name in _LOCATION_DTYPE.names], _LOCATION_DTYPE
            )
        )
        self._text.append(delimited)
        self._is_window.append(is_window_start)

    def originals(self) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of windows that have no earlier duplicate in this shard."""
        text = self._text.finish()
        keep_mask = self._is_window.finish()
        offsets = self._offsets.finish()
        segment_locations = self._places.finish()

        def to_corpus_locations(positions: np.ndarray) -> np.ndarray:
            segment_ids = np.searchsorted(offsets, positions, "right") - 1
            locations = segment_locations.take(segment_ids)
            locations["start"] += positions - offsets[segment_ids]
            return locations

        # A group of identical windows may span blocks, so carry over its earliest position.
        carryover = np.zeros(0, np.int64)
        for suffixes, lcp in sort_suffixes(text, self._window, self._memory):
            group_ids = np.cumsum(lcp < self._window)
            window_indices = np.flatnonzero(keep_mask[suffixes])
            positions = np.concatenate((carryover, suffixes[window_indices]))
            window_groups = np.concatenate(
                (np.zeros_like(carryover), group_ids[window_indices])
            )
            is_first = _min_per_group(to_corpus_locations(positions), window_groups)
            keep_mask[positions[~is_first]] = False
            carryover = positions[is_first & (window_groups == group_ids[-1])]

        for offset in range(0, len(keep_mask), _SCAN_BYTES):
            is_boundary = np.diff(
                keep_mask[offset:][:_SCAN_BYTES], prepend=False, append=False
            )
            starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
            locations = to_corpus_locations(offset + starts)
            end = (locations["start"] + ends - starts).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {name: locations[name] for name in _LOCATION_DTYPE.names} | {"end": end}
            )


def _min_per_group(locations: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    starts, sizes = runs(run_start_mask(group_ids))
    is_min = np.ones(len(locations), bool)
    for name in _LOCATION_DTYPE.names:
        values = np.where(is_min, locations[name], np.iinfo(_LOCATION_DTYPE[name]).max)
        is_min &= values == np.repeat(np.minimum.reduceat(values, starts), sizes)
    return is_min
