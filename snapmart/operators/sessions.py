"""Sessionisation: split each key's events into sessions wherever inactivity exceeds a gap.

Sorting a key's events in one task fails for hot keys such as crawlers. Instead, events are bucketed
into time slots as long as the gap. A slot cannot contain more than one session, so it is aggregated
to one span before the shuffle. Only spans are sorted, and the time range bounds their count per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.calendar import time_slot

START = "session_start"
END = "session_end"
EVENTS = "events"


def sessionise(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, label: str
) -> DataFrame:
    """Return one row per session with its start, end and event count, excluding null keys.

    Events are deduplicated by key and timestamp, keeping the minimum ``label``. ``labels`` counts
    a session's distinct non-null labels, and ``first_label`` is the label of its first event.
    """
    slots = _assign_session_ids(
        _aggregate_slot_spans(events, keys, time_col, gap), keys, gap
    )
    distinct_events = events.groupBy(time_col, *keys).agg(F.min(label).alias(label))
    label_aggregates = F.count(label).alias("labels"), F.min_by(label, START).alias(
        "first_label"
    )
    return (
        _aggregate_slot_spans(distinct_events, [*keys, label], time_col, gap)
        .join(slots.select(*keys, "_slot", "_session"), [*keys, "_slot"])
        .groupBy(*keys, "_session", label)
        .agg(*_span_merge_aggregates())
        .groupBy(*keys, "_session")
        .agg(*_span_merge_aggregates(), *label_aggregates)
        .drop("_session")
    )


def extend_sessions(
    sessions: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add new or late events to existing sessions, extending, merging or creating sessions."""
    columns = [*keys, START, END, EVENTS]
    spans = sessions.select(*columns).union(
        _aggregate_slot_spans(events, keys, time_col, gap).select(*columns)
    )
    spans_with_ids = _assign_session_ids(spans, keys, gap)
    return (
        spans_with_ids.groupBy(*keys, "_session")
        .agg(*_span_merge_aggregates())
        .drop("_session")
    )


def _aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    return events.groupBy(*keys, time_slot(time_col, gap).alias("_slot")).agg(
        F.min(time_col).alias(START),
        F.max(time_col).alias(END),
        F.count("*").alias(EVENTS),
    )


def _assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Assign the same ``_session`` ID to spans that overlap or are within ``gap`` of each other."""
    window = Window.partitionBy(*keys).orderBy(START, END)
    previous_max_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("_opens", F.col(START) - previous_max_end > F.lit(gap))
    return flagged.withColumn("_session", F.count_if("_opens").over(window)).drop(
        "_opens"
    )


def _span_merge_aggregates() -> list[Column]:
    return [
        F.min(START).alias(START),
        F.max(END).alias(END),
        F.sum(EVENTS).alias(EVENTS),
    ]
