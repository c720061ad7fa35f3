"""End-to-end match analysis: read the CSV exports and write tables and reports."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.profile import cardinalities
from snapmart.plans.arena import leaderboards
from snapmart.plans.arena.exports import Exports
from snapmart.plans.arena.layout import (
    SORT_COLUMNS,
    build_sortable_view,
    write_sorted_copies,
)
from snapmart.plans.arena.view import (
    DEFAULT_BUCKET_COUNT,
    MATCH_VIEW,
    JoinInputs,
    get_join_inputs_with_counts,
    count_rows_per_match,
    match_view,
    profile_view,
    write_bucketed_tables,
    count_view_rows,
)
from snapmart.session import run_concurrently
from snapmart.sources.layouts import footprints, estimate_sort_partitions
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

LEADERS = TableSpec(
    "match_leaders", "board string, leader_id string, map_name string, score double"
)
CARDINALITIES = TableSpec(
    "match_view_cardinalities", "column_name string, distinct_count bigint"
)
FOOTPRINTS = TableSpec(
    "match_view_footprints",
    "layout string, row_count bigint, file_count bigint, total_size_bytes bigint",
)


class MatchReports(NamedTuple):
    """The three report tables written by the match analysis."""

    leaders: DataFrame
    cardinalities: DataFrame
    footprints: DataFrame


def analyse_matches(
    warehouse: Warehouse,
    csv_dir: str,
    buckets: int = DEFAULT_BUCKET_COUNT,
    medal: str = leaderboards.KILLING_SPREE,
    view_name: str = MATCH_VIEW.name,
    single_line: bool = False,
) -> MatchReports:
    """Bucket the CSV exports, register the match view, and write two sorted copies and reports.

    A rerun overwrites every table. ``single_line`` is passed to :meth:`Exports.from_csv`.
    """
    exports = Exports.from_csv(warehouse.spark, csv_dir, single_line)
    tables = write_bucketed_tables(warehouse, exports.typed(), buckets)
    counts = count_rows_per_match(tables.plain)
    view = match_view(tables.plain, tables.bucketed, counts)
    view.createOrReplaceTempView(view_name)
    join_inputs = get_join_inputs_with_counts(tables.plain, counts)

    def write_data_reports() -> list[DataFrame]:
        profile = profile_view(join_inputs, SORT_COLUMNS, cardinalities)
        return warehouse.replace_all(
            [
                (LEADERS, _build_leaderboards(join_inputs, medal)),
                (CARDINALITIES, profile),
            ]
        )

    def write_layout_reports() -> list[DataFrame]:
        # A bucketed join runs one task per bucket, regardless of its output size.
        has_enough_buckets = (
            estimate_sort_partitions(count_view_rows(counts)) <= buckets
        )
        sortable_view = (
            view if has_enough_buckets else build_sortable_view(tables.plain, counts)
        )
        sizes = footprints(write_sorted_copies(warehouse, sortable_view))
        return warehouse.replace_all([(FOOTPRINTS, sizes)])

    jobs = [write_data_reports, write_layout_reports]
    data_reports, layout_reports = run_concurrently(
        warehouse.spark, lambda job: job(), jobs
    )
    return MatchReports(*data_reports, *layout_reports)


def _build_leaderboards(join_inputs: JoinInputs, medal: str) -> DataFrame:
    boards = {
        "player": leaderboards.get_top_players_in_view(join_inputs),
        "playlist": leaderboards.get_top_playlists_in_view(join_inputs),
        "map": leaderboards.get_top_maps_in_view(join_inputs),
        "medal_map": leaderboards.get_top_maps_in_view(join_inputs, medal),
    }
    labelled = (
        board.withColumnRenamed(board.columns[0], "leader_id").withColumn(
            "board", F.lit(name)
        )
        for name, board in boards.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
