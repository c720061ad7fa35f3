"""Shared helpers that turn window ranges into deduplicated text, at byte or word level.

Both deduplicators remove every unit (byte or word) covered by a repeated fixed-length window. Both
identify the *unique* (non-repeated) windows and never enumerate the duplicates. A unique window is
the only row in its group, so a plain aggregation finds it, and partial aggregation reduces even a
passage with a billion copies to one row per task before the shuffle.

A range is a row with a document key and the ``start`` and ``end`` of a run of consecutive windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from snapmart.llm.expressions import WORD_PATTERN, let

RANGE_SCHEMA = f"{KEY_SCHEMA}, start int, end int"


@dataclass(frozen=True)
class TextUnits:
    """A unit of text, with expressions to split text into units and to count and slice them."""

    name: str
    text_type: str
    split: Callable[[Column], Column]
    size: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]


BYTES = TextUnits(
    "bytes",
    "binary",
    lambda text: text.cast("binary"),
    F.length,
    lambda data, start, end: F.substring(data, start + 1, end - start),
)
WORDS = TextUnits(
    "words",
    "string",
    lambda text: F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0),
    F.size,
    lambda words, start, end: F.array_join(F.slice(words, start + 1, end - start), ""),
)


def find_unique_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ranges whose ``group_cols`` values occur exactly once, merging adjacent ranges."""
    unique_ranges = (
        ranges.groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            *(F.min(c).alias(c) for c in (*KEY, "start", "end")),
        )
        .filter(F.col("rows") == 1)
    )
    return _merge_ranges_per_document(unique_ranges, "ranges").select(
        *KEY, F.inline("ranges")
    )


def extract_uncovered_passages(
    docs: DataFrame, ranges: DataFrame, units: TextUnits, window: int
) -> DataFrame:
    """Return the key, ``start`` and ``text`` of each run of windows not covered by ``ranges``."""

    def extract_passages(tokens: Column) -> Column:
        def build_passage(gap: Column) -> Column:
            text = units.cut(tokens, gap["start"], gap["end"] + (window - 1))
            return F.struct(gap["start"].alias("start"), text.alias("text"))

        num_windows = units.size(tokens) - (window - 1)
        return F.transform(
            _complement_spans(F.coalesce("ranges", F.array()), num_windows),
            build_passage,
        )

    docs_with_ranges = select_keyed_texts(docs).join(
        _merge_ranges_per_document(ranges, "ranges"), list(KEY), "left"
    )
    return docs_with_ranges.select(
        *KEY, F.inline(let(units.split(F.col("text")), extract_passages))
    )


def remove_duplicate_spans(
    docs: DataFrame, unique_ranges: DataFrame, units: TextUnits, window: int
) -> DataFrame:
    """Add each text's size, ``n_removed``, ``removed_spans`` and the deduplicated ``kept_text``."""
    ranges_col = temp_column_name()

    def get_retained_spans(size: Column) -> Column:
        """Return the spans to retain. A unit is retained if every window covering it is unique."""

        def to_unit_span(window_range: Column) -> Column:
            start = window_range["start"]
            end = window_range["end"]
            return _make_span(
                F.when(start > 0, start + (window - 1)).otherwise(0),
                F.when(end + (window - 1) < size, end).otherwise(size),
            )

        spans = _drop_empty_spans(
            F.transform(F.coalesce(ranges_col, F.array()), to_unit_span)
        )
        return F.when(size >= window, spans).otherwise(
            F.array(_make_span(F.lit(0), size))
        )

    def build_result(tokens: Column, retained_spans: Column) -> Column:
        size = units.size(tokens)
        num_removed = F.aggregate(
            retained_spans, size, lambda acc, span: acc - (span["end"] - span["start"])
        )
        segments = F.transform(
            retained_spans,
            lambda s: units.cut(tokens, s["start"], s["end"]).cast("string"),
        )
        text = F.when(num_removed > 0, F.array_join(segments, "")).otherwise(
            text_or_empty()
        )
        return F.struct(
            size.cast("long").alias(f"n_{units.name}"),
            num_removed.cast("long").alias("n_removed"),
            _complement_spans(retained_spans, size).alias("removed_spans"),
            text.cast(units.text_type).alias("kept_text"),
        )

    fields = let(
        units.split(text_or_empty()),
        lambda tokens: let(
            get_retained_spans(units.size(tokens)),
            lambda spans: build_result(tokens, spans),
        ),
    )
    return with_struct_fields(
        join_on_document_key(
            docs, _merge_ranges_per_document(unique_ranges, ranges_col)
        ),
        fields,
    ).drop(ranges_col)


def _merge_ranges_per_document(ranges: DataFrame, output_col: str) -> DataFrame:
    """Merge adjacent ranges per document by dropping shared bounds. Ranges must be disjoint."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    outer_starts = F.array_except(starts, ends)
    outer_ends = F.array_except(ends, starts)
    merged = F.zip_with(
        F.sort_array(outer_starts), F.sort_array(outer_ends), _make_span
    )
    return ranges.groupBy(*KEY).agg(merged.alias(output_col))


def _complement_spans(spans: Column, size: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], size)
    return _drop_empty_spans(F.zip_with(starts, ends, _make_span))


def _drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["start"] < span["end"])


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
