"""Entry points for the arena jobs and reports, which read their input tables from ``data_dir``.

Jobs that write tables use a new scratch warehouse and load their upstream dependencies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.profile import cardinalities, estimated_cardinalities
from snapmart.plans.arena import (
    deliveries,
    layout,
    leaderboards,
    players,
    recommendations,
    view,
    win_model,
)
from snapmart.plans.arena.analysis import analyse_matches
from snapmart.plans.arena.exports import (
    Exports,
    compute_control_totals,
    load_typed_tables,
)
from snapmart.sources import catalog
from snapmart.sources.inputs import read_input
from snapmart.sources.layouts import footprints, list_layout_files
from snapmart.sources.scratch import new_scratch_path
from snapmart.sources.tables import Table
from snapmart.sources.warehouse import Warehouse

HOLDOUT_START = "2023-02-01"


def match_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV, run the full match analysis on them, and return the leaders."""
    return analyse_matches(
        Warehouse.scratch(spark), _export_to_csv(spark, data_dir)
    ).leaders


def match_files_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV, load those files into typed tables, and return control totals."""
    warehouse = Warehouse.scratch(spark)
    load_typed_tables(
        warehouse, Exports.from_csv(spark, _export_to_csv(spark, data_dir))
    )
    return compute_control_totals(warehouse)


def match_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid input lines, quarantine invalid ones, and return each line's status."""
    lines = read_input(spark, data_dir, "match_detail_lines")
    return deliveries.ingest_lines(Warehouse.scratch(spark), lines)


def match_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write match details to a bucketed table, upsert the incoming lines, and return the result."""
    warehouse = Warehouse.scratch(spark)
    details = read_input(spark, data_dir, "match_details")
    warehouse.bucketed(deliveries.CURRENT_DETAILS).replace(
        details, view.DEFAULT_BUCKET_COUNT
    )
    return deliveries.upsert_match_details(
        warehouse, read_input(spark, data_dir, "match_detail_lines")
    )


def bucketed_match_join(
    spark: SparkSession, data_dir: str, buckets: int = view.DEFAULT_BUCKET_COUNT
) -> DataFrame:
    """Write co-bucketed match, player and medal tables, and join them without a shuffle."""
    stored = view.write_bucketed_tables(
        Warehouse.scratch(spark), _read_typed_exports(spark, data_dir), buckets
    )
    return view.join_on_match(stored)


def sql_over_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    question: str | None = None,
) -> DataFrame:
    """Publish the bucketed tables and run SQL on them; the default query summarises each match."""
    warehouse = Warehouse.scratch(spark)
    view.write_bucketed_tables(warehouse, _read_typed_exports(spark, data_dir))
    return catalog.query_database(
        spark, warehouse.publish(database), question or view.MATCH_SUMMARIES_SQL
    )


def match_view_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalised match view, with medal and map names."""
    return view.match_view(_read_typed_exports(spark, data_dir))


def match_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each match's join fan-out, or why it is excluded from the view."""
    return view.audit_join(_read_typed_exports(spark, data_dir))


def sql_over_match_view(
    spark: SparkSession,
    data_dir: str,
    name: str = "match_view",
    question: str | None = None,
) -> DataFrame:
    """Run SQL on the view; the default query finds the map and playlist with the most players."""
    question = question or leaderboards.BUSIEST_MAP_AND_PLAYLIST_SQL.format(view=name)
    return view.query_view(match_view_named(spark, data_dir), name, question)


def match_view_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each candidate sort column in the view."""
    return view.profile_view(
        _read_join_inputs(spark, data_dir), layout.SORT_COLUMNS, cardinalities
    )


def approx_view_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each ID column in the view."""
    return view.profile_view(
        _read_join_inputs(spark, data_dir), layout.ID_COLUMNS, estimated_cardinalities
    )


def sorted_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the view in two sort orders and summarise each copy for reconciliation."""
    return layout.summarise_copies(_build_sorted_copies(spark, data_dir))


def layout_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view's row count, file count and size in bytes for each of two sort orders."""
    return footprints(_build_sorted_copies(spark, data_dir))


def layout_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path and size of every data file in the view's two sorted copies."""
    return list_layout_files(_build_sorted_copies(spark, data_dir))


def sort_order_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the view's size under each candidate sort order and recommend the smallest."""
    return layout.recommend_sort_order(_read_typed_exports(spark, data_dir))


def top_player_by_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with the highest average kills per game."""
    return leaderboards.get_top_players(_read_typed_exports(spark, data_dir))


def top_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists with the most matches."""
    return leaderboards.get_top_playlists(_read_typed_exports(spark, data_dir))


def top_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maps with the most matches."""
    return leaderboards.get_top_maps(_read_typed_exports(spark, data_dir))


def top_map_for_medal(
    spark: SparkSession, data_dir: str, medal: str = leaderboards.KILLING_SPREE
) -> DataFrame:
    """Return the maps on which the given medal was earned most often."""
    return leaderboards.get_top_maps_for_medal(
        _read_typed_exports(spark, data_dir), medal
    )


def top_player_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy kills leaderboard, which weights each match by its medal row count."""
    return leaderboards.get_top_players_in_view(_read_join_inputs(spark, data_dir))


def top_playlist_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy playlist leaderboard, which counts view rows instead of matches."""
    return leaderboards.get_top_playlists_in_view(_read_join_inputs(spark, data_dir))


def top_map_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy map leaderboard, which counts view rows instead of matches."""
    return leaderboards.get_top_maps_in_view(_read_join_inputs(spark, data_dir))


def top_map_for_medal_compat(
    spark: SparkSession, data_dir: str, medal: str = leaderboards.KILLING_SPREE
) -> DataFrame:
    """Return the legacy medal leaderboard, which counts view rows instead of medals earned."""
    return leaderboards.get_top_maps_in_view(_read_join_inputs(spark, data_dir), medal)


def top_players_per_map(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the players with the most kills on each map."""
    return leaderboards.get_top_players_per_map(
        _read_typed_exports(spark, data_dir), top
    )


def map_playlist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and players per map and playlist, with subtotals and a grand total."""
    return leaderboards.compute_map_playlist_totals(
        _read_typed_exports(spark, data_dir)
    )


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, wins, kills, deaths and medals per player."""
    return players.compute_career_stats(
        *_read(spark, data_dir, "match_details", "medals_matches_players")
    )


def medal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of medals that are frequently earned together by one player in one match."""
    return players.find_frequent_medal_sets(
        read_input(spark, data_dir, "medals_matches_players")
    )


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating from team results, accounting for opponent strength."""
    return players.compute_elo_ratings(
        *_read(spark, data_dir, "match_details", "arena_matches")
    )


def match_win_model(
    spark: SparkSession, data_dir: str, since: str = HOLDOUT_START
) -> DataFrame:
    """Return each team's predicted win probability and actual result from ``since`` onwards."""
    appearances = players.build_appearances(
        *_read(spark, data_dir, "match_details", "arena_matches")
    )
    return win_model.backtest_wins(appearances, since)


def player_map_recommendations(
    spark: SparkSession, data_dir: str, before: str = HOLDOUT_START
) -> DataFrame:
    """Recommend up to five unplayed maps per player, based on matches before the cutoff date."""
    tables = _read(spark, data_dir, "match_details", "arena_matches", "maps")
    return recommendations.recommend_maps(*tables, before)


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def _read_typed_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports.from_parquet(spark, data_dir).typed()


def _read_join_inputs(spark: SparkSession, data_dir: str) -> view.JoinInputs:
    return view.get_join_inputs_with_counts(_read_typed_exports(spark, data_dir))


def _export_to_csv(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_scratch_path(spark, "exports")
    Exports.from_parquet(spark, data_dir).to_csv(csv_dir)
    return csv_dir


def _build_sorted_copies(spark: SparkSession, data_dir: str) -> dict[str, Table]:
    view_df = layout.build_sortable_view(_read_typed_exports(spark, data_dir))
    return layout.write_sorted_copies(Warehouse.scratch(spark), view_df)
