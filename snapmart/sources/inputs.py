"""Schemas and readers for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "actor_films": (
        "actor string, year int, film string, votes int, rating float, filmid string, "
        "loaded_on date"
    ),
    "web_events": (
        "user_id bigint, device_id bigint, host string, event_time timestamp_ntz, url string, "
        "referrer string, received_at timestamp_ntz"
    ),
    "devices": "device_id bigint, browser_type string, browser_version int",
    "game_details": (
        "game_id bigint, team_id bigint, player_id bigint, season int, player_name string, "
        "start_position string, seconds_played int, pts int, reb int, ast int, remark string, "
        "loaded_at timestamp_ntz"
    ),
    "arena_matches": (
        "match_id string, mapid string, playlist_id string, game_variant_id string, "
        "map_variant_id string, completion_date string"
    ),
    "match_details": (
        "match_id string, player_gamertag string, player_total_kills string, "
        "player_total_deaths string, did_win string, team_id string"
    ),
    "medals_matches_players": (
        "match_id string, player_gamertag string, medal_id string, count string"
    ),
    "medals": "medal_id string, name string, description string",
    "maps": "mapid string, name string, description string",
    "match_detail_lines": "file_name string, line_no bigint, raw_line string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream files from the folder ``<data_dir>/<name>.parquet`` as they arrive, oldest first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{name}.parquet")
    )
