"""Type 2 slowly changing dimensions (SCD): one row per run of periods with unchanged attributes.

A run's start and end are both inclusive. There is no sentinel end date: a run is open if it ends in
the history's as-of period. Comparisons are null-safe, so a change to or from null starts a new run.
Snapshots have one row per key and period, so the number of periods bounds every window here.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.functions.calendar import Period, shift_period
from snapmart.operators.dimensions import collect_records
from snapmart.operators.joins import lookup_join

START, END = "start_date", "end_date"


@dataclass(frozen=True)
class HistorySpec:
    """A snapshot's key columns, period column and columns tracked for changes."""

    keys: tuple[str, ...]
    period: str
    tracked: tuple[str, ...]

    @property
    def run_columns(self) -> list[str]:
        return [*self.keys, *self.tracked, START, END]

    def in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.period)


def flag_changes(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``previous_<column>`` for each tracked column, and ``change_indicator`` (1 if changed)."""
    previous = F.col("_previous")
    has_changed = previous.isNotNull() & (previous != F.struct(*spec.tracked))
    return (
        snapshots.withColumn(
            "_previous", F.lag(F.struct(*spec.tracked)).over(spec.in_order())
        )
        .withColumns({f"previous_{name}": previous[name] for name in spec.tracked})
        .withColumn("change_indicator", has_changed.cast("int"))
        .drop("_previous")
    )


def assign_streaks(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Flag changes and add ``streak_identifier``, which numbers each key's runs from 0."""
    cumulative_window = spec.in_order().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    streak_id = F.sum("change_indicator").over(cumulative_window)
    return flag_changes(snapshots, spec).withColumn("streak_identifier", streak_id)


def collapse_runs(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per run, with a ``periods`` count and ``is_current`` marking a key's last run.

    A missing period does not break a run. The windows and the aggregation share one shuffle.
    """
    is_last = F.lead(spec.period).over(spec.in_order()).isNull()
    return (
        assign_streaks(snapshots.withColumn("_is_last", is_last), spec)
        .groupBy(*spec.keys, "streak_identifier", *spec.tracked)
        .agg(
            F.min(spec.period).alias(START),
            F.max(spec.period).alias(END),
            F.count("*").alias("periods"),
            F.bool_or("_is_last").alias("is_current"),
        )
        .drop("streak_identifier")
    )


def backfill_history(
    snapshots: DataFrame, spec: HistorySpec, as_of: Period
) -> DataFrame:
    """Build the history from all snapshots up to ``as_of``, adding it as the period column."""
    runs = collapse_runs(snapshots.filter(F.col(spec.period) <= as_of), spec)
    return runs.select(*spec.run_columns, F.lit(as_of).alias(spec.period))


def increment_history(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, period: Period
) -> DataFrame:
    """Merge one period's snapshot into the history as of the previous period.

    Unchanged open runs are extended, changed and new keys open a run, and keys missing from the
    snapshot are left as they are. The result has the history's schema, so increments can be chained.
    """
    is_unchanged = F.col("_old") == F.col("_new")
    return _merge_snapshot(
        history,
        snapshot,
        spec,
        period,
        extend=is_unchanged,
        split=~is_unchanged.eqNullSafe(True),
    ).withColumn(spec.period, F.lit(period))


def legacy_increment_history(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, period: Period
) -> DataFrame:
    """Reproduce the incremental merge of hand-written SQL using inner joins, ``=`` and ``<>``.

    This drops new keys, open runs of keys missing from the snapshot, and open runs whose comparison
    with the snapshot is null because of a null attribute. Use it only to reconcile a migration.
    """
    all_equal = reduce(
        operator.and_,
        (F.col("_old")[name] == F.col("_new")[name] for name in spec.tracked),
    )
    return _merge_snapshot(
        history, snapshot, spec, period, extend=all_equal, split=~all_equal
    )


def diff_histories(old: DataFrame, new: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the runs found in only one of two histories; ``change_kind`` is removed or added."""
    old_runs = old.select(*spec.run_columns, F.lit(-1).alias("_sign"))
    new_runs = new.select(*spec.run_columns, F.lit(1).alias("_sign"))
    net_counts = (
        old_runs.union(new_runs)
        .groupBy(*spec.run_columns)
        .agg(F.sum("_sign").alias("_balance"))
    )
    change_kind = (
        F.when(F.col("_balance") < 0, "removed").otherwise("added").alias("change_kind")
    )
    return net_counts.filter(F.col("_balance") != 0).select(
        *spec.run_columns, change_kind
    )


def join_history_as_of(
    facts: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    period: Column,
    output_col: str,
) -> DataFrame:
    """Join each fact to its key's run in effect at ``period``, if any, as the struct ``output_col``.

    Each key's runs are collected into an array and filtered after the join. This turns the
    point-in-time lookup into a many-to-one equi-join whose hot keys can be salted.
    """
    runs = collect_records(history, spec.keys, [START, END, *spec.tracked], "_runs")
    matching_runs = F.filter("_runs", lambda run: period.between(run[START], run[END]))
    return lookup_join(facts, runs, spec.keys).select(
        *facts.columns, F.get(matching_runs, 0).alias(output_col)
    )


def find_history_violations(
    history: DataFrame, spec: HistorySpec, as_of: Period
) -> DataFrame:
    """Return one row per invalid run and ``defect``, assuming the snapshots had no gaps.

    A run may end before it starts (``backwards``), have a ``gap`` or ``overlap`` with earlier runs,
    continue the previous run unchanged (``unmerged``), or be its key's last run without ending at
    ``as_of`` (``not_open``).
    """
    window = Window.partitionBy(*spec.keys).orderBy(START, END)
    start = F.col(START)
    end = F.col(END)
    state = F.struct(*spec.tracked)
    expected_start = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + 1
    )
    checks = {
        "backwards": end < start,
        "gap": start > expected_start,
        "overlap": start < expected_start,
        "unmerged": (start == expected_start) & (F.lag(state).over(window) == state),
        "not_open": F.lead(start).over(window).isNull() & (end != as_of),
    }
    defects = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    flagged = history.select(*spec.run_columns, defects.alias("defect"))
    return flagged.withColumn("defect", F.explode("defect"))


def _merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    spec: HistorySpec,
    period: Period,
    extend: Column,
    split: Column,
) -> DataFrame:
    """Join open runs (``_old``) with the snapshot (``_new``); closed runs bypass the shuffle."""
    is_open = F.col(END) == shift_period(period, -1)
    state = F.struct(*spec.tracked)
    open_runs = history.filter(is_open).select(
        *spec.keys, state.alias("_old"), START, END
    )
    new_states = snapshot.select(*spec.keys, state.alias("_new"))
    joined = open_runs.join(new_states, list(spec.keys), "full")

    def make_run(state_col: str, start: Column, end: Column) -> Column:
        return F.struct(
            F.col(state_col).alias("_state"), start.alias(START), end.alias(END)
        )

    as_of = F.lit(period)
    extended_run = F.array(make_run("_old", F.col(START), as_of))
    split_runs = F.array(
        make_run("_old", F.col(START), F.col(END)), make_run("_new", as_of, as_of)
    )
    merged = (
        joined.select(
            *spec.keys, F.inline(F.when(extend, extended_run).when(split, split_runs))
        )
        .filter(F.isnotnull("_state"))
        .select(*spec.keys, "_state.*", START, END)
    )
    return history.filter(~is_open).select(*spec.run_columns).unionByName(merged)
