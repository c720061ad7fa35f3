"""Remove all occurrences of repeated word sequences, detected by recompression.

Texts are parsed by :mod:`snapmart.llm.recompression`, which assigns identical passages the same
interior symbols in every task. Two corpus-wide aggregations follow:

1. *Filter.* Each window selects a high-level interior symbol as its anchor. If that symbol and its
   context occur only once in the corpus, every window that selected it is unique.
2. *Verify.* The remaining windows are encoded as their own symbol sequences and counted by a
   128-bit signature of that encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    PackedTexts,
    run_start_mask,
    build_keyed_batch,
    lengths_to_segment_ids,
    iter_row_chunks,
    runs,
    expand_ranges,
)
from snapmart.llm.documents import KEY_SCHEMA, select_keyed_texts
from snapmart.llm.recompression import Grammar
from snapmart.llm.repeats import (
    RANGE_SCHEMA,
    WORDS,
    remove_duplicate_spans,
    extract_uncovered_passages,
    find_unique_ranges,
)
from snapmart.llm.steps import materialize_step
from snapmart.sources.scratch import temporary_folder


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first and repeats within one text. Windows never cross documents and are
    evaluated against the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (in
    word offsets) and ``kept_text``, which preserves the whitespace after each remaining word.

    Null texts are treated as empty, texts shorter than the window are kept whole, and long texts
    are never truncated. Ids do not affect the result, so they may be null or non-unique. Duplicate
    rows count as repeats of each other, so all their windows are removed. Other columns pass
    through unless they share a name with an output column. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    with temporary_folder(docs.sparkSession) as steps:
        symbols = select_keyed_texts(docs).mapInArrow(
            partial(_interior_symbols, window=window), f"{RANGE_SCHEMA}, symbol long"
        )
        unique_ranges = materialize_step(find_unique_ranges(symbols, ["symbol"]), steps)
        passages = materialize_step(
            extract_uncovered_passages(docs, unique_ranges, WORDS, window), steps
        )
        signatures = passages.mapInArrow(
            partial(_compute_window_signatures, window=window),
            f"{KEY_SCHEMA}, start int, high long, low long",
        ).withColumn("end", F.col("start") + 1)
        retained_ranges = materialize_step(
            unique_ranges.unionByName(find_unique_ranges(signatures, ["high", "low"]))
        )
    return remove_duplicate_spans(docs, retained_ranges, WORDS, window)


def _build_grammar(
    texts: pa.Array, window: int
) -> tuple[Grammar, np.ndarray, np.ndarray, np.ndarray]:
    """Return one grammar for all texts, plus each window's row, grammar offset and text offset."""
    words, offsets = PackedTexts.of(texts).words()
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    rows = lengths_to_segment_ids(window_counts)
    starts = expand_ranges(offsets[:-1], window_counts)
    return (
        Grammar(words.hashes()),
        rows,
        starts,
        (starts - offsets[rows]).astype(np.int32),
    )


def _interior_symbols(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of consecutive windows that select the same interior symbol.

    Windows with no interior symbol are left to the verification step.
    """
    for docs in iter_row_chunks(batches):
        grammar, rows, starts, local_starts = _build_grammar(docs["text"], window)
        anchors, context_starts, context_ends = grammar.anchors(starts, window)
        run_starts, run_lengths = runs(run_start_mask(anchors))
        run_starts, run_lengths = (
            values[anchors[run_starts] >= 0] for values in (run_starts, run_lengths)
        )
        signatures, _ = grammar.signatures(
            context_starts[anchors[run_starts]], context_ends[anchors[run_starts]]
        )
        start = local_starts[run_starts]
        end = start + run_lengths.astype(np.int32)
        yield build_keyed_batch(
            docs,
            rows[run_starts],
            start=start,
            end=end,
            symbol=signatures.view(np.int64),
        )


def _compute_window_signatures(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for passages in iter_row_chunks(batches):
        grammar, rows, starts, local_starts = _build_grammar(passages["text"], window)
        high, low = (
            half.view(np.int64) for half in grammar.signatures(starts, starts + window)
        )
        start = passages["start"].to_numpy()[rows] + local_starts
        yield build_keyed_batch(passages, rows, start=start, high=high, low=low)
