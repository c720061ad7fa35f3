"""The raw request log, partitioned by event date to allow partition pruning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapmart.operators.activity import DAY, filter_date_range
from snapmart.sources.inputs import SCHEMAS
from snapmart.sources.scratch import kept_on_disk
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse

DELIVERY_DATE = "delivery_date"

EVENT_LOG = TableSpec(
    "web_events_log",
    f"{SCHEMAS['web_events']}, {DAY} date, {DELIVERY_DATE} date",
    partition=DAY,
)
INGEST_MANIFEST = TableSpec(
    "web_events_receipts",
    f"{DELIVERY_DATE} date, {DAY} date, row_count bigint, checksum bigint",
)


def ingest(
    warehouse: Warehouse, events: DataFrame, start_date: date, end_date: date
) -> list[date]:
    """Ingest rows received from ``start_date`` to ``end_date`` and return the changed event dates.

    A delivery is all rows received on one day; no rows are deduplicated or dropped. The manifest
    records its row count and checksum per event date. Re-ingesting an unchanged delivery writes
    nothing, while a changed one replaces its previous rows on the event dates that differ. Only
    partitions in the range are scanned if ``events`` is partitioned by ``delivery_date``.
    """
    log_table = warehouse.table(EVENT_LOG)
    manifest = warehouse.table(INGEST_MANIFEST)
    incoming = _with_date_columns(
        filter_date_range(events, "received_at", start_date, end_date, DELIVERY_DATE)
    ).select(*log_table.schema.names)
    if not log_table.version() and not incoming.isEmpty():
        # The initial load has nothing to compare against, so write first, then build the manifest.
        log_table.append(incoming.hint("rebalance", DAY))
        changes = _build_manifest(log_table.read()).collect()
    elif DELIVERY_DATE in events.columns:
        changes = _write_changed_deliveries(log_table, manifest, incoming)
    else:
        # Filtering to the range needs a full scan of all deliveries, so persist to scan only once.
        with kept_on_disk(incoming):
            changes = _write_changed_deliveries(log_table, manifest, incoming)
    if changes:
        new_entries = warehouse.spark.createDataFrame(changes, manifest.schema)
        manifest.replace(
            manifest.read()
            .filter(~_matches_changes(changes))
            .union(new_entries)
            .coalesce(1)
        )
    return sorted({change[DAY] for change in changes})


def initialise_event_log(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Bulk load events into a new warehouse's event log in one pass and return the log."""
    log_table = warehouse.table(EVENT_LOG)
    if log_table.version():
        raise ValueError(
            f"{log_table.folder.path} is in use; add to it by ingesting deliveries"
        )
    log_table.append(_with_date_columns(events).hint("rebalance", DAY))
    return log_table.read()


def _write_changed_deliveries(
    log_table: Table, manifest: Table, incoming: DataFrame
) -> list[Row]:
    """Write the rows whose manifest entries are new or changed, and return those entries."""
    changes = _build_manifest(incoming).subtract(manifest.read()).collect()
    if not changes:
        return []

    changed_dates = {change[DAY] for change in changes}
    is_changed = _matches_changes(changes)
    existing = log_table.read(changed_dates)
    incoming = incoming.filter(is_changed)
    # Check the log rather than the manifest, since a run may have failed between the two writes.
    if existing.filter(
        F.col(DELIVERY_DATE).isin({c[DELIVERY_DATE] for c in changes}) & is_changed
    ).isEmpty():
        log_table.append(incoming.hint("rebalance", DAY))
    else:
        log_table.replace(
            existing.filter(~is_changed).unionByName(incoming).hint("rebalance", DAY),
            changed_dates,
        )
    return changes


def _build_manifest(events: DataFrame) -> DataFrame:
    return events.groupBy(DELIVERY_DATE, DAY).agg(
        F.count("*"), F.sum(F.hash(*events.columns))
    )


def _matches_changes(changes: list[Row]) -> Column:
    return F.concat_ws(" ", DELIVERY_DATE, DAY).isin(
        [f"{c[DELIVERY_DATE]} {c[DAY]}" for c in changes]
    )


def _with_date_columns(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {DAY: F.to_date("event_time"), DELIVERY_DATE: F.to_date("received_at")}
    )
