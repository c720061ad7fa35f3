"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes and differ in few elements. Elements are hash-partitioned into
*groups*, and each group into *parts*. With enough groups, two similar sets have one in which at
most ``tolerance`` parts differ. A signature is a hash of a set's elements in all but ``tolerance``
parts of a group, and every such combination is enumerated, so the two sets share a signature.

The scheme uses more groups than this guarantee requires. A set can therefore omit its empty
signatures, which unrelated sets would share, and skip its hottest groups, such as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from snapmart.llm.arrays import (
    chunk_bounds,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)

Sizes = TypeVar("Sizes", int, np.ndarray, Column)

_CHUNK_ELEMENTS = 1 << 16


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for sets whose Jaccard similarity is at least ``percent / 100``.

    ``parts`` and ``tolerance`` trade the number of signatures against their selectivity. They do
    not affect which sets match.
    """

    percent: int = 80
    parts: int = 3
    tolerance: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 <= self.tolerance < self.parts):
            raise ValueError(
                "The percent must be from 1 to 99, and the tolerance below the parts"
            )

    def differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from a set to a similar set that is no larger."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def is_similar(self, overlap: Sizes, left_size: Sizes, right_size: Sizes) -> Sizes:
        """Check whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def signatures(self, sets: DataFrame) -> DataFrame:
        """Generate signatures for non-empty sets of hashes, given as ``node`` and ``shingles``.

        Similar sets fall in the same or adjacent size bands, so each set gets signatures for its
        own band and the next. In its own band, ``spare`` is the number of groups it may skip when
        probing for sets no larger than itself. In the next band it is indexed but never probes, so
        ``spare`` is null. Other columns are repeated for each ``group`` and ``signature``.
        """

        def generate_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_sizes = (
                    batch["shingles"].value_lengths().to_numpy().astype(np.int64)
                )
                for start, length in chunk_bounds(all_sizes, _CHUNK_ELEMENTS):
                    chunk = batch.slice(start, length)
                    sizes = all_sizes[start : start + length]
                    elements = chunk["shingles"].flatten().to_numpy().view(np.uint64)
                    for set_ids, columns in self.enumerate(elements, sizes):
                        output_batch = chunk.drop_columns("shingles").take(set_ids)
                        for name, values in columns.items():
                            output_batch = output_batch.append_column(
                                name, pa.array(values)
                            )
                        yield output_batch

        passthrough_ddl = sets.drop("shingles").schema.toDDL()
        return sets.mapInArrow(
            generate_signatures,
            f"{passthrough_ddl}, spare long, group long, signature long",
        )

    def enumerate(
        self, elements: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Yield each row's set index and the :meth:`signatures` columns for flattened sets."""
        upper_bounds = self._band_tops(sizes.max())
        base_bands = np.searchsorted(upper_bounds, sizes)
        element_set_ids = lengths_to_segment_ids(sizes)
        mismatch_threshold = self.tolerance + 1
        for is_next_band in (False, True):
            bands = base_bands + is_next_band
            n_groups = (
                self.differences(upper_bounds[bands]) // mismatch_threshold + 1
            ) * 3 // 2 + 1
            offsets, set_ids = lengths_to_offsets(n_groups), lengths_to_segment_ids(
                n_groups
            )
            buckets = (
                elements % (n_groups * self.parts).astype(np.uint64)[element_set_ids]
            )
            buckets = offsets[element_set_ids] * self.parts + buckets.astype(np.int64)
            sums, occupied = (
                np.zeros((offsets[-1], self.parts), dtype)
                for dtype in (np.uint64, bool)
            )
            np.add.at(sums.ravel(), buckets, elements)
            occupied.ravel()[buckets] = True

            # Minimum Hamming distance needed to change all of a set's non-empty signatures. Two
            # similar sets can only need an empty one if this is within the band's maximum for both.
            min_distance = segment_sums(
                np.minimum(occupied.sum(1), mismatch_threshold), offsets
            )
            needs_empty_signatures = (
                min_distance <= self.differences(upper_bounds[bands])
            )[set_ids]
            spare = (
                np.maximum(min_distance - self.differences(sizes) - 1, 0)
                // mismatch_threshold
            )[set_ids]

            group = np.arange(offsets[-1]) - offsets[set_ids]
            salt = mix64((bands[set_ids] << 40 | group).astype(np.uint64))
            for subset in combinations(range(self.parts), self.parts - self.tolerance):
                salt = mix64(salt)
                idx = np.flatnonzero(
                    occupied[:, subset].any(1) | needs_empty_signatures
                )
                signature = mix64(salt + sums[:, subset].sum(1)).view(np.int64)
                yield (
                    set_ids[idx],
                    {
                        "spare": np.ma.array(spare[idx], mask=is_next_band),
                        "group": group[idx],
                        "signature": signature[idx],
                    },
                )

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return each size band's upper bound, through the band after the one for ``max_size``."""
        upper_bounds = [0, 100 // self.percent]
        while upper_bounds[-2] < max_size:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // self.percent)
        return np.array(upper_bounds[1:])
