"""Benchmark contamination detection for training documents, using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item. This yields the longest exact matches
and their positions. Words are compared by value, not by hash, and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    PackedTexts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    iter_text_chunks,
)
from snapmart.llm.documents import text_or_empty, temp_column_name, with_struct_fields
from snapmart.llm.steps import materialize_step
from snapmart.llm.suffix_search import SENTINEL, search, build_suffix_array

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, "
    "longest_match struct<length:int,start:int>"
)


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and chunk sizes for the overlap search.

    Attributes:
        window: Minimum match length in consecutive words. Shorter items must match in full.
        percent: Minimum percentage of matched words for a document to be contaminated.
        shard_bytes: Target bytes of text per suffix array. Does not affect results.
        benchmark_bytes: Bytes of benchmark text to broadcast at a time. A larger benchmark is split
            into blocks, each requiring one pass over the corpus. Does not affect results.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 8 << 20
    benchmark_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate each document with its overlap against a benchmark of ``item_id`` and ``text``.

    Text is tokenized on ASCII punctuation, whitespace and control characters, with ASCII letters
    lowercased. A word is a hit if it is part of a match for an item's window. Adds these columns:

    * ``n_words``, ``n_hit`` and ``hit_words``: word count, hit count and zero-based hit positions.
    * ``item_ids``: distinct ids of the matched items, as sorted strings.
    * ``longest_match``: ``length`` and ``start`` in words, or null. Ties go to the last match.
    * ``contaminated``: whether there is at least one hit and the hit rate reaches ``rule.percent``.

    Null or empty text in either input has no words, and long text is not truncated. Items with a
    null id produce hits but are omitted from ``item_ids``, and duplicate items are listed once.
    Duplicate documents each get a result. Other columns pass through unless their names collide
    with an output column. An empty benchmark produces no hits, and an empty corpus returns no rows.
    """
    overlap_df, overlap_col = _with_overlap(docs, benchmark, rule)
    overlap = F.col(overlap_col)
    return overlap_df.withColumns(
        {
            "n_words": overlap["n_words"],
            "n_hit": F.size(overlap["hit_words"]).cast("long"),
            "hit_words": F.sort_array(overlap["hit_words"]),
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(overlap["item_ids"]))
            ),
            "longest_match": overlap["longest_match"],
            "contaminated": _is_contaminated(overlap, rule),
        }
    ).drop(overlap_col)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the columns unchanged."""
    overlap_df, overlap_col = _with_overlap(docs, benchmark, rule)
    return overlap_df.filter(~_is_contaminated(F.col(overlap_col), rule)).drop(
        overlap_col
    )


def _is_contaminated(overlap: Column, rule: OverlapRule) -> Column:
    hit_count = F.size(overlap["hit_words"]).cast("long")
    return (hit_count > 0) & (100 * hit_count >= rule.percent * overlap["n_words"])


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, str]:
    """Add an overlap struct merged across all blocks, and return the DataFrame and column name."""
    overlap_col = temp_column_name()
    block_col = temp_column_name()
    blocks = _iter_benchmark_blocks(benchmark, rule.benchmark_bytes)
    overlap_df = with_struct_fields(
        docs,
        F.struct(_compute_block_overlap(docs, next(blocks), rule).alias(overlap_col)),
    )
    for block in blocks:
        overlap_df = with_struct_fields(
            materialize_step(overlap_df),
            F.struct(_compute_block_overlap(docs, block, rule).alias(block_col)),
        )
        old, new = F.col(overlap_col), F.col(block_col)
        merged = F.struct(
            old["n_words"].alias("n_words"),
            F.array_union(old["hit_words"], new["hit_words"]).alias("hit_words"),
            F.array_union(old["item_ids"], new["item_ids"]).alias("item_ids"),
            F.greatest(old["longest_match"], new["longest_match"]).alias(
                "longest_match"
            ),
        )
        overlap_df = overlap_df.withColumn(overlap_col, merged).drop(block_col)
    return overlap_df, overlap_col


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more blocks, each verified to fit in ``max_bytes`` or hold a single item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    size_expr = F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    pending = [(items.distinct(), 0)]
    while pending:
        block, depth = pending.pop()
        item_count, total_bytes = block.agg(F.count("*"), size_expr).first()
        if item_count <= 1 or total_bytes <= max_bytes:
            if item_count or not depth:
                yield block.toArrow()
        else:
            num_buckets = min(item_count, total_bytes // max_bytes + 1)
            bucket = F.pmod(
                F.xxhash64(F.lit(depth), F.to_json(F.struct("*"))), F.lit(num_buckets)
            )
            pending += [
                (block.filter(bucket == n), depth + 1) for n in range(num_buckets)
            ]


def _compute_block_overlap(
    docs: DataFrame, block: pa.Table, rule: OverlapRule
) -> Column:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(_OVERLAP_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = _BenchmarkPatterns(broadcast_block.value, rule.window)
        for texts in batches:
            shards = iter_text_chunks(texts, rule.shard_bytes)
            yield pa.concat_arrays([patterns.overlap(shard) for shard in shards])

    return search_shards(text_or_empty())


def _tokenize_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Tokenize the texts, returning all words in order and each text's word offsets."""
    tokenized = [
        PackedTexts.of(chunk).lower().words(_SEPARATORS)
        for chunk in iter_text_chunks(texts)
    ]
    word_counts = np.concatenate(
        [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in tokenized)]
    )
    return pa.chunked_array(
        [words.column() for words, _ in tokenized], pa.binary()
    ), lengths_to_offsets(word_counts)


class _BenchmarkPatterns:
    """A benchmark block encoded as search patterns."""

    def __init__(self, block: pa.Table, window: int) -> None:
        words, offsets = _tokenize_words(block["text"].combine_chunks())
        self._ids = block["item_id"].combine_chunks()
        self._window = window
        self._vocabulary = words.unique()
        self._patterns = self._numbered(words, offsets)
        word_counts = np.diff(offsets)
        self._item = lengths_to_segment_ids(word_counts + 1)
        # Minimum match length: the window size, or the full item if it is shorter.
        self._needed = np.full(len(self._patterns), window)
        self._needed[lengths_to_offsets(word_counts + 1)[:-1]] = np.minimum(
            word_counts, window
        )

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        """Search one shard and return an overlap struct for each text."""
        words, offsets = _tokenize_words(texts)
        shard = self._numbered(words, offsets)
        starts = offsets + np.arange(len(offsets))
        match_lengths, pairs = self._search(shard, starts)

        match_starts = np.flatnonzero(match_lengths)
        match_ends = np.zeros(len(shard), np.int32)
        match_ends[match_starts] = match_starts + match_lengths[match_starts]
        hit_indices = np.flatnonzero(
            np.maximum.accumulate(match_ends) > np.arange(len(shard), dtype=np.int32)
        )
        hit_offsets = np.searchsorted(hit_indices, starts)
        relative_positions = hit_indices - np.repeat(starts[:-1], np.diff(hit_offsets))

        text_indices = np.searchsorted(starts, match_starts, "right") - 1
        longest = np.zeros(len(texts), np.int64)
        length_and_start = (
            match_lengths[match_starts].astype(np.int64) << 32
            | match_starts - starts[text_indices]
        )
        np.maximum.at(longest, text_indices, length_and_start)
        longest_fields = [(longest >> 32).astype(np.int32), longest.astype(np.int32)]

        item_offsets = np.searchsorted(pairs >> 32, np.arange(len(starts)))
        fields = {
            "n_words": pa.array(np.diff(offsets)),
            "hit_words": to_list_array(
                hit_offsets, relative_positions.astype(np.int32)
            ),
            "item_ids": to_list_array(
                item_offsets, self._ids.take(pairs.astype(np.int32))
            ),
            "longest_match": pa.StructArray.from_arrays(
                longest_fields, ["length", "start"], mask=pa.array(longest == 0)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _search(
        self, shard: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search an encoded shard for matches that meet the minimum length.

        Returns the length of the longest match starting at each word, and the sorted pairs of
        matching text and item indices, packed as ``text << 32 | item``.
        """
        suffix_array = build_suffix_array(shard)
        match_lengths = np.zeros(len(shard), np.int32)
        pairs = [np.zeros(0, np.int64)]
        for length, pattern, low, high in search(
            shard, suffix_array, self._patterns, self._window
        ):
            valid_matches = np.flatnonzero(self._needed[pattern] <= length)
            distinct = valid_matches[
                np.unique(low[valid_matches], return_index=True)[1]
            ]
            match_lengths[
                suffix_array[expand_ranges(low[distinct], (high - low)[distinct])]
            ] = length

            window_matches = valid_matches[
                self._needed[pattern[valid_matches]] == length
            ]
            items, first_indices = np.unique(
                self._item[pattern[window_matches]], return_index=True
            )
            for item, item_matches in zip(
                items, np.split(window_matches, first_indices[1:])
            ):
                item_matches = item_matches[
                    np.unique(low[item_matches], return_index=True)[1]
                ]
                positions = suffix_array[
                    expand_ranges(
                        low[item_matches], high[item_matches] - low[item_matches]
                    )
                ]
                text_indices = np.unique(
                    np.searchsorted(starts, positions, "right") - 1
                )
                pairs.append(text_indices << 32 | item)
        return match_lengths, np.sort(np.concatenate(pairs))

    def _numbered(self, words: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
        """Encode words as token ids. A sentinel ends each text and replaces unknown words."""
        token_ids = pc.index_in(words, self._vocabulary).fill_null(SENTINEL).to_numpy()
        return np.insert(token_ids, offsets[1:], SENTINEL)
