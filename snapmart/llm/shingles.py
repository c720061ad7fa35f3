"""Compute each text's set of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from snapmart.llm.arrays import (
    GOLDEN_GAMMA,
    PackedTexts,
    run_start_mask,
    build_keyed_batch,
    to_list_array,
    mix64,
    lengths_to_offsets,
    iter_row_chunks,
    expand_ranges,
)
from snapmart.llm.documents import KEY_SCHEMA


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each keyed text's set of ``shingles``, with its ``size`` and a 128-bit ``digest``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in iter_row_chunks(batches):
            hashes, offsets = _distinct_shingles(PackedTexts.of(docs["text"]), width)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            yield build_keyed_batch(
                docs,
                np.arange(len(docs)),
                size=np.diff(offsets),
                digest=pa.array(digests, pa.binary()),
                shingles=to_list_array(offsets, hashes),
            )

    schema = f"{KEY_SCHEMA}, size long, digest binary, shingles array<long>"
    return texts.mapInArrow(shingle_batches, schema)


def _distinct_shingles(texts: PackedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = texts.lower().words()
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that one shorter than the width still fills a shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - width]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    hashes = mix64(
        rolling_hashes[expand_ranges(padded_offsets[:-1], shingle_counts)]
    ).view(np.int64)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
