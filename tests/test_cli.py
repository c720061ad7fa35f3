import pyarrow.parquet as pq
import pytest

from snapmart.cli import main
from snapmart.plans.actors.duckdb_sql import ACTORS_HISTORY_INCREMENT
from snapmart.plans.actors.history import ACTORS_HISTORY
from snapmart.plans.web.daily_loads import HOST_ACTIVITY
from snapmart.plans.web.duckdb_sql import (
    DEVICE_ACTIVITY_BITMASK,
    HOST_ACTIVITY_DAILY_LOAD,
)
from snapmart.streaming.arena import PlayerLeaderboard
from tests.support import make_arrow_table, assert_matches_sql, assert_rows, jan


def run(warehouse, data_dir, *commands):
    for command in commands:
        main(
            [
                "run",
                *command.split(),
                "--data",
                data_dir,
                "--warehouse",
                warehouse.root.path,
            ]
        )


def test_query_accepts_parameters_as_options(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "actors_as_of",
            "--data",
            odd_dir,
            "--year",
            "2018",
            "--output",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output).select("current_year").distinct(), [(2018,)])


def test_yearly_pipeline_end_to_end(warehouse, odd_dir):
    run(
        warehouse,
        odd_dir,
        "catch_up_actors 2018 2019",
        "load_actors 2019 --through 2020",
    )
    run(
        warehouse,
        odd_dir,
        "backfill_history 2020",
        "load_actors 2021",
        "increment_history 2021",
    )
    history_df = warehouse.table(ACTORS_HISTORY).read([2021])
    assert_matches_sql(history_df, ACTORS_HISTORY_INCREMENT, odd_dir)


def test_daily_pipeline_end_to_end(warehouse, odd_dir, tmp_path, capsys):
    backfill = "catch_up_activity 2023-01-29 2023-01-30"
    run(
        warehouse,
        odd_dir,
        backfill,
        "load_activity 2023-01-31",
        "repair_activity 2023-01-31",
    )
    hosts_df = warehouse.table(HOST_ACTIVITY).read([jan(31)])
    assert_matches_sql(hosts_df, HOST_ACTIVITY_DAILY_LOAD, odd_dir)

    run(warehouse, odd_dir, f"encode_activity 2023-01-31 --output {tmp_path / 'masks'}")
    bitmask_df = warehouse.spark.read.parquet(str(tmp_path / "masks"))
    assert_matches_sql(bitmask_df, DEVICE_ACTIVITY_BITMASK, odd_dir)

    run(warehouse, odd_dir, "list_obsolete")
    obsolete_paths = capsys.readouterr().out.split()
    assert obsolete_paths and all("load=00000002-" in path for path in obsolete_paths)


def test_loads_read_event_log_after_refresh_initializes_it(
    warehouse, odd_dir, empty_dir
):
    run(warehouse, odd_dir, "refresh_activity 2023-01-30 2023-01-30")
    run(warehouse, odd_dir, "ingest_events 2023-01-31 9999-12-31", "publish routine")
    run(warehouse, empty_dir, "repair_activity 2023-01-01 --through 2023-01-30")
    run(warehouse, empty_dir, "load_activity 2023-01-31")
    hosts_df = warehouse.spark.table(f"routine.{HOST_ACTIVITY.name}")
    assert_matches_sql(
        hosts_df.filter(hosts_df[0] == jan(31)), HOST_ACTIVITY_DAILY_LOAD, odd_dir
    )


def test_stream_stops_after_processing_available_data(warehouse, tmp_path):
    landing_dir = tmp_path / "match_details.parquet"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("match_details", [("m", "a", "4")]), landing_dir / "1.parquet"
    )
    run(warehouse, str(tmp_path), "stream_leaderboard --top 5")
    assert_rows(PlayerLeaderboard(warehouse).result(), [("a", 1, 4.0, 1)])


@pytest.mark.parametrize("kind", ["run", "query"])
def test_help_lists_subcommands(kind, capsys):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert "actors" in capsys.readouterr().out
