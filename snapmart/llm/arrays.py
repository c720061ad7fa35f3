"""NumPy views of Arrow text columns, for the vectorised parts of the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 1 << 19
"""Texts are worked on in chunks of about this size, which keeps their arrays small and fast."""

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX64_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive pieces of these lengths: one more entry than there are pieces."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive pieces of these lengths, the piece that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``begins`` is true."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums of consecutive pieces, which may be empty. Unsigned sums wrap around."""
    totals = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=totals[1:])
    return np.diff(totals[offsets])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A faster stable ``argsort``, for keys whose range times their count fits 62 bits."""
    if len(keys) and keys.max() - (least := keys.min()) < 2**16:
        # NumPy sorts keys of 16 bits by their digits, in linear time.
        return (keys - least).astype(np.uint16).argsort(kind="stable")
    bits = len(keys).bit_length()
    packed = (keys.astype(np.int64) << bits) + np.arange(len(keys))
    packed.sort()
    return packed & ((1 << bits) - 1)


def floor_log2(values: np.ndarray) -> np.ndarray:
    """The place of the highest bit of positive integers."""
    return (values.astype(np.float64).view(np.int64) >> 52) - 1023


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The minimum of ``values[start:end]`` for each non-empty range, from a sparse table."""
    size = len(values)
    level = floor_log2(ends - starts)
    table = np.empty((level.max(initial=0) + 1, size), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        count = size + 1 - (1 << row)
        np.minimum(
            table[row - 1, :count],
            table[row - 1, half:][:count],
            out=table[row, :count],
        )
    cells, base = table.ravel(), level * size
    return np.minimum(cells[base + starts], cells[base + ends - (1 << level)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column of lists, cut from ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows of these sizes into (start, length) chunks of about ``limit``."""
    starts, lengths = runs(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return zip(starts.tolist(), lengths.tolist())


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a non-null text column of about ``limit`` bytes."""
    for start, length in chunk_bounds(pc.binary_length(texts).to_numpy(), limit):
        yield texts.slice(start, length)


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes in their non-null ``text`` column."""
    for batch in batches:
        for start, length in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, length)


def build_keyed_batch(
    docs: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """New columns under the document keys of the given rows."""
    keys = {name: docs[name].take(rows) for name in ("id", "variant")}
    return pa.RecordBatch.from_pydict(keys | columns)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the 64-bit number that starts there, with zeros past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class PackedTexts:
    """Byte strings laid end to end: number ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """View a non-null string or binary column without copying its bytes."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.BinaryArray:
        """The strings as an Arrow column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> PackedTexts:
        """Ranges of the bytes as strings of their own. Each costs as much as the longest."""
        longest = lengths.max(initial=0)
        padded = np.concatenate((self.data, np.zeros(longest, np.uint8)))
        masks = sliding_window_view(np.arange(2 * longest) < longest, longest)[
            longest - lengths
        ]
        return PackedTexts(
            sliding_window_view(padded, longest)[starts][masks],
            lengths_to_offsets(lengths),
        )

    def lower(self) -> PackedTexts:
        """The same with A to Z in lower case."""
        capital = (self.data - np.uint8(ord("A"))) < 26
        return PackedTexts(self.data + capital * np.uint8(32), self.offsets)

    def words(self, separators: bytes = WHITE_SPACE) -> tuple[PackedTexts, np.ndarray]:
        """The runs of bytes between ASCII separators, and the offsets of each string's words."""
        is_letter = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(self.data.tobytes().translate(is_letter), bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lasts = np.flatnonzero(inside & ~joined[1:])
        words = PackedTexts(self.data[inside], lengths_to_offsets(lasts + 1 - starts))
        return words, np.searchsorted(starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each string, none of which may be empty."""
        numbers = sliding_uint64(self.data)
        starts = self.offsets[:-1]
        lengths = self.lengths

        def piece(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            surplus_bits = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            return mix64(
                (numbers[at] << surplus_bits) + left.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = piece(starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        owner = np.repeat(long, further)
        skipped = 8 * expand_ranges(np.ones_like(long), further)
        pieces = piece(starts[owner] + skipped, lengths[owner] - skipped)
        hashes[long] += segment_sums(pieces, lengths_to_offsets(further))
        return hashes
