"""Cumulative dimensions: one row per key and period, with the key's history to date in an array."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.calendar import (
    Period,
    explode_periods,
    explode_period_range,
    periods_between,
)
from snapmart.functions.tiers import Tier, assign_tier
from snapmart.operators.joins import repartition_to_buckets, lookup_join

IS_ACTIVE = "is_active"

RECORDS_PER_TASK = 2_000_000
"""Target number of nested records (about 100 bytes each) sorted per task in a bucketed write."""


@dataclass(frozen=True)
class Classification:
    """Defines a column ``name`` that holds the tier of a group's mean ``value``."""

    name: str
    value: str
    tiers: tuple[Tier, ...]

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(tier.label for tier in self.tiers)

    def of_group(self) -> Column:
        """Return an aggregate expression for the tier of a group's mean value."""
        return assign_tier(F.avg(self.value), self.tiers).alias(self.name)

    def of_latest_period(self, records: Column, period_field: str) -> Column:
        """Return the tier of the latest period with a value. Records must be sorted by period."""

        def make_accumulator(period: Column, total: Column, count: Column) -> Column:
            return F.struct(
                period.alias("period"), total.alias("total"), count.alias("count")
            )

        def merge_record(acc: Column, record: Column) -> Column:
            period = record[period_field]
            value = record[self.value].cast("double")
            return (
                F.when(value.isNull(), acc)
                .when(
                    period == acc["period"],
                    make_accumulator(period, acc["total"] + value, acc["count"] + 1),
                )
                .otherwise(make_accumulator(period, value, F.lit(1)))
            )

        def to_tier(acc: Column) -> Column:
            return assign_tier(F.try_divide(acc["total"], acc["count"]), self.tiers)

        initial_acc = make_accumulator(
            F.get(records, 0)[period_field], F.lit(0.0), F.lit(0)
        )
        return F.aggregate(records, initial_acc, merge_record, to_tier)


@dataclass(frozen=True)
class DimensionSpec:
    """Specification for building a cumulative dimension from facts.

    Attributes:
        keys: The columns that identify a dimension member. Facts with a null key are dropped.
        period: The period column of the facts.
        fields: The fact columns stored after the period in each nested record.
        records: The name of the array of records, sorted by period and then by ``fields``.
        snapshot_period: The name of the snapshot's period column.
        classes: Attributes derived per period from one of the fields, and carried forward otherwise.
    """

    keys: tuple[str, ...]
    period: str
    fields: tuple[str, ...]
    records: str
    snapshot_period: str
    classes: tuple[Classification, ...] = ()

    @property
    def record_fields(self) -> list[str]:
        return [self.period, *self.fields]

    @property
    def class_names(self) -> list[str]:
        return [classification.name for classification in self.classes]


def classify_by_average(
    df: DataFrame, keys: Sequence[str], classification: Classification, mean_col: str
) -> DataFrame:
    """Add the group mean (``mean_col``) and its tier to every row. Null keys also form groups.

    The means are aggregated and joined back, since a window would hold a whole group in one task.
    """
    keyed = df.withColumn("_group", F.struct(*keys))
    means = keyed.groupBy("_group").agg(F.avg(classification.value).alias(mean_col))
    tier = assign_tier(F.col(mean_col), classification.tiers).alias(classification.name)
    return lookup_join(keyed, means, ["_group"]).select(*df.columns, mean_col, tier)


def collect_records(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each group's rows into an array of structs, sorted ascending with nulls first."""
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    )


def advance_dimension(
    previous_snapshot: DataFrame | None,
    facts: DataFrame,
    spec: DimensionSpec,
    start: Period,
    end: Period,
    num_buckets: int | None = None,
) -> DataFrame:
    """Build the snapshots for periods ``start`` through ``end`` in one pass over the inputs.

    Active members get their new records and are reclassified; inactive members are carried forward.

    Args:
        previous_snapshot: The snapshot for the period before ``start``; only later facts are read.
            If None, start from an empty snapshot and read all facts up to ``end``.
        num_buckets: Partition the result by key into this many buckets. A previous snapshot with
            the same bucketing is not shuffled, unless the period range replicates its records so
            often that each bucket must be split across several tasks.
    """
    period = F.col(spec.period)
    in_range = (
        period <= end if previous_snapshot is None else period.between(start, end)
    )
    members = _collect_new_records(facts.filter(in_range), spec, num_buckets)
    if previous_snapshot is not None:
        existing = previous_snapshot.select(*spec.keys, spec.records, *spec.class_names)
        members = existing.join(members, list(spec.keys), "full")
    record_periods = _record_periods(previous_snapshot, facts.filter(in_range), spec)
    members = _repartition_for_snapshots(
        members, record_periods, spec, periods_between(start, end), num_buckets
    )
    return _build_snapshots(members, spec, explode_period_range(start, end))


def restate_dimension(
    latest_snapshot: DataFrame,
    late_facts: DataFrame,
    spec: DimensionSpec,
    periods: Sequence[Period],
    num_buckets: int | None = None,
) -> DataFrame:
    """Rebuild the snapshots for the given periods to include late-arriving facts.

    ``latest_snapshot`` must be at least as recent as every period, so that it has all their records.
    ``num_buckets`` works as in :func:`advance_dimension`.
    """
    existing = latest_snapshot.select(*spec.keys, spec.records)
    joined = existing.join(
        _collect_new_records(late_facts, spec, num_buckets), list(spec.keys), "full"
    )
    records = F.concat(
        F.coalesce(spec.records, F.array()), F.coalesce("_new", F.array())
    )
    members = joined.select(*spec.keys, F.sort_array(records).alias("_new"))
    record_periods = _record_periods(latest_snapshot, late_facts, spec)
    members = _repartition_for_snapshots(
        members, record_periods, spec, periods, num_buckets
    )
    return _build_snapshots(members, spec, explode_periods(periods))


def _record_periods(
    snapshot: DataFrame | None, facts: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the period of every fact and of every nested record in the snapshot."""
    fact_periods = facts.select(spec.period)
    if snapshot is None:
        return fact_periods
    return fact_periods.union(
        snapshot.select(F.explode(F.col(spec.records)[spec.period]))
    )


def _repartition_for_snapshots(
    members: DataFrame,
    record_periods: DataFrame,
    spec: DimensionSpec,
    periods: Sequence[Period],
    num_buckets: int | None,
) -> DataFrame:
    """Split each bucket across enough tasks for its snapshots, before exploding by period.

    A record is repeated in every snapshot from its period on, and a bucketed write sorts a task's
    entire output. With a multiple of ``num_buckets`` tasks, each still writes to only one bucket.
    """
    if not num_buckets or len(periods) < 2:
        return members
    snapshot_count = F.size(
        F.filter(F.lit(list(periods)), lambda period: period >= F.col(spec.period))
    )
    (total_records,) = (
        record_periods.groupBy(spec.period)
        .count()
        .agg(F.sum(snapshot_count * F.col("count")))
        .first()
    )
    tasks_per_bucket = math.ceil(
        (total_records or 0) / (num_buckets * RECORDS_PER_TASK)
    )
    return (
        repartition_to_buckets(members, spec.keys, num_buckets * tasks_per_bucket)
        if tasks_per_bucket > 1
        else members
    )


def _collect_new_records(
    facts: DataFrame, spec: DimensionSpec, num_buckets: int | None
) -> DataFrame:
    valid_facts = facts.dropna(subset=list(spec.keys))
    members = collect_records(valid_facts, spec.keys, spec.record_fields, "_new")
    return repartition_to_buckets(members, spec.keys, num_buckets)


def _build_snapshots(
    members: DataFrame, spec: DimensionSpec, periods: Column
) -> DataFrame:
    """Build snapshots from each member's ``_new`` records and any existing records and classes."""
    if spec.records not in members.columns:
        members = members.withColumns(
            dict.fromkeys([spec.records, *spec.class_names], F.lit(None))
        )
    as_of = F.col(spec.snapshot_period)
    new_records = F.col("_new")
    records_to_date = F.filter(
        F.coalesce(new_records, F.array()), lambda record: record[spec.period] <= as_of
    )
    class_cols = [
        F.coalesce(rule.of_latest_period(new_records, spec.period), rule.name).alias(
            rule.name
        )
        for rule in spec.classes
    ]
    return (
        members.withColumn(spec.snapshot_period, periods)
        .filter(
            F.isnotnull(spec.records) | (F.get(new_records, 0)[spec.period] <= as_of)
        )
        .withColumn("_new", records_to_date)
        .select(
            *spec.keys,
            *class_cols,
            F.concat(F.coalesce(spec.records, F.array()), new_records).alias(
                spec.records
            ),
            F.try_element_at(new_records, F.lit(-1))[spec.period]
            .eqNullSafe(as_of)
            .alias(IS_ACTIVE),
            as_of,
        )
    )


def dimension_as_of(facts: DataFrame, spec: DimensionSpec, period: Period) -> DataFrame:
    """Build one period's snapshot directly from the facts; equivalent to an incremental build."""
    return advance_dimension(None, facts, spec, period, period)


def attribute_snapshots(
    facts: DataFrame, spec: DimensionSpec, end: Period
) -> DataFrame:
    """Build all snapshots up to ``end`` without nested records, which SCD history does not need."""
    return forward_fill_periods(_classify_periods(facts, spec, end), spec, end)


def attributes_as_of(
    facts: DataFrame, spec: DimensionSpec, period: Period
) -> DataFrame:
    """Build one period's snapshot without the nested records."""
    latest_classes = [
        F.max_by(name, F.when(F.isnotnull(name), F.col(spec.period))).alias(name)
        for name in spec.class_names
    ]
    return (
        _classify_periods(facts, spec, period)
        .groupBy(*spec.keys, F.lit(period).alias(spec.snapshot_period))
        .agg(*latest_classes, (F.max(spec.period) == period).alias(IS_ACTIVE))
    )


def forward_fill_periods(
    active_periods: DataFrame, spec: DimensionSpec, end: Period
) -> DataFrame:
    """Add rows for each member's inactive periods up to ``end``, forward-filling its classes.

    The input has one row per member and active period, so the number of periods bounds each window.
    """
    window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    intervals = active_periods.select(
        *spec.keys,
        spec.period,
        *(
            F.last(name, ignorenulls=True).over(window).alias(name)
            for name in spec.class_names
        ),
        F.coalesce(F.lead(spec.period).over(window) - 1, F.lit(end)).alias("_until"),
    )
    exploded_periods = F.explode(F.sequence(spec.period, "_until"))
    filled = intervals.withColumn(spec.snapshot_period, exploded_periods)
    is_active = F.col(spec.snapshot_period) == F.col(spec.period)
    return filled.select(
        *spec.keys, spec.snapshot_period, *spec.class_names, is_active.alias(IS_ACTIVE)
    )


def _classify_periods(facts: DataFrame, spec: DimensionSpec, end: Period) -> DataFrame:
    eligible_facts = facts.dropna(subset=list(spec.keys)).filter(
        F.col(spec.period) <= end
    )
    class_cols = [classification.of_group() for classification in spec.classes]
    return eligible_facts.groupBy(*spec.keys, spec.period).agg(
        F.count("*").alias("_facts"), *class_cols
    )
