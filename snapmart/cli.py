"""Command-line interface that exposes each warehouse job and query as a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from snapmart.functions.calendar import periods_between
from snapmart.operators.activity import filter_date_range
from snapmart.plans import publishing
from snapmart.plans.actors import history
from snapmart.plans.actors import queries as actor_queries
from snapmart.plans.actors.dimension import (
    ACTORS,
    build_actors_load,
    restate_snapshots,
    build_yearly_states,
)
from snapmart.plans.arena import deliveries
from snapmart.plans.arena import queries as arena_queries
from snapmart.plans.arena.analysis import analyse_matches
from snapmart.plans.arena.exports import (
    Exports,
    compute_control_totals,
    load_typed_tables,
)
from snapmart.plans.arena.view import DEFAULT_BUCKET_COUNT
from snapmart.plans.cumulative import read_snapshot
from snapmart.plans.games import box_scores
from snapmart.plans.games import queries as game_queries
from snapmart.plans.web import daily_loads, event_log, repairs
from snapmart.plans.web import queries as web_queries
from snapmart.plans.web.devices import encode_activity_bitmasks
from snapmart.session import build_session, run_concurrently
from snapmart.sources.inputs import read_input_stream, read_input
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming import actors, arena, web
from snapmart.streaming.jobs import StreamJob
from snapmart.streaming.sinks import DEFAULT_DAILY_PARTS, DEFAULT_PARTS

QUERY_MODULES = (actor_queries, game_queries, web_queries, arena_queries, publishing)


class Jobs:
    """Jobs that maintain a persistent warehouse. Each public method is a subcommand."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._warehouse = Warehouse(spark, warehouse_dir)

    def load_actors(self, year: int, through: int | None = None) -> None:
        """Load or reload the actor snapshots for a year or year range."""
        build_actors_load(self._warehouse, self._read("actor_films")).load(
            year, through
        )

    def catch_up_actors(self, first: int, last: int, years_per_load: int = 10) -> None:
        """Load missing or incomplete actor snapshots in a year range."""
        load = build_actors_load(self._warehouse, self._read("actor_films"))
        load.catch_up(first, last, years_per_load)

    def restate_actors(self) -> None:
        """Restate all actor snapshots to include late-arriving credits."""
        restate_snapshots(self._warehouse, self._read("actor_films"))

    def backfill_history(self, year: int) -> None:
        """Backfill the SCD Type 2 actor history through the given year."""
        history.backfill_actor_history(
            self._warehouse, build_yearly_states(self._read("actor_films"), year), year
        )

    def increment_history(self, year: int) -> None:
        """Merge a year's stored actor snapshot into the previous year's history."""
        history.increment_actor_history(
            self._warehouse, read_snapshot(self._warehouse.table(ACTORS), year), year
        )

    def restate_history(self, year: int, loaded_after: date) -> DataFrame:
        """Restate a year's history with credits loaded after a date, and show changed versions."""
        return history.restate_actor_history(
            self._warehouse, self._read("actor_films"), year, loaded_after
        )

    def refresh_activity(self, first: date, through: date) -> None:
        """Ingest events received through the given date and refresh all affected snapshots."""
        inputs = map(self._read, ("web_events", "devices"))
        repairs.refresh_activity_tables(self._warehouse, *inputs, first, through)

    def ingest_events(self, first: date, last: date) -> None:
        """Ingest events received in a date range and print the affected event dates."""
        for day in event_log.ingest(
            self._warehouse, self._read("web_events"), first, last
        ):
            print(day)

    def load_activity(self, day: date, through: date | None = None) -> None:
        """Load or reload the three web activity snapshots for a date or date range."""
        loads = daily_loads.build_daily_loads(
            self._warehouse, self._events(), self._read("devices")
        )
        run_concurrently(self._spark, lambda load: load.load(day, through), loads)

    def catch_up_activity(
        self, first: date, last: date, days_per_load: int = 7
    ) -> None:
        """Load missing or incomplete web activity snapshots in a date range."""
        inputs = self._events(), self._read("devices")
        daily_loads.catch_up(self._warehouse, *inputs, first, last, days_per_load)

    def repair_activity(self, day: date, through: date | None = None) -> None:
        """Apply late-arriving events for a date or date range to all web activity snapshots."""
        days = periods_between(day, through or day)
        events = filter_date_range(self._events(), "event_time", day, days[-1])
        repairs.repair_all(self._warehouse, events, self._read("devices"), days)

    def encode_activity(self, day: date) -> DataFrame:
        """Show a day's stored date lists encoded as activity bitmasks."""
        snapshot = read_snapshot(self._warehouse.table(daily_loads.USER_DEVICES), day)
        return encode_activity_bitmasks(snapshot, day)

    def merge_box_scores(self) -> None:
        """Upsert incoming box scores into the warehouse table."""
        box_scores.upsert_box_scores(self._warehouse, self._read("game_details"))

    def load_match_files(self, single_line: bool = False) -> DataFrame:
        """Load the five match CSV files into typed tables, and show control totals."""
        load_typed_tables(
            self._warehouse, Exports.from_csv(self._spark, self._data_dir, single_line)
        )
        return compute_control_totals(self._warehouse)

    def analyse_matches(
        self, buckets: int = DEFAULT_BUCKET_COUNT, single_line: bool = False
    ) -> DataFrame:
        """Run the match analysis on the five match CSV files, and show the leaders."""
        reports = analyse_matches(
            self._warehouse, self._data_dir, buckets, single_line=single_line
        )
        return reports.leaders

    def ingest_match_lines(self) -> DataFrame:
        """Ingest or quarantine incoming match detail lines, and show counts by status."""
        statuses = deliveries.ingest_lines(
            self._warehouse, self._read("match_detail_lines")
        )
        return statuses.groupBy("status").count()

    def merge_match_lines(self, buckets: int = DEFAULT_BUCKET_COUNT) -> None:
        """Upsert incoming lines into the bucketed match details table, creating it if needed."""
        table = self._warehouse.bucketed(deliveries.CURRENT_DETAILS)
        if not table.exists():
            table.replace(self._read("match_details"), buckets)
        deliveries.upsert_match_details(
            self._warehouse, self._read("match_detail_lines")
        )

    def stream_requests(self, every: str | None = None) -> None:
        """Stream web events into a deduplicated request log."""
        self._follow(web.RequestLog(self._warehouse), every)

    def stream_device_datelists(
        self, parts: int = DEFAULT_PARTS, every: str | None = None
    ) -> None:
        """Stream web events and maintain the user and device date lists."""
        self._follow(web.DeviceDatelists(self._warehouse, parts), every)

    def stream_host_metrics(
        self, parts: int = DEFAULT_DAILY_PARTS, every: str | None = None
    ) -> None:
        """Stream web events and maintain daily hits and visitors per host."""
        self._follow(web.HostDailyMetrics(self._warehouse, parts), every)

    def stream_browser_requests(self, every: str | None = None) -> None:
        """Stream web events and maintain hourly request counts per browser."""
        self._follow(
            web.BrowserHourlyRequests(self._warehouse, self._read("devices")), every
        )

    def stream_sessions(self, every: str | None = None) -> None:
        """Stream web events and sessionize them by user."""
        self._follow(web.UserSessions(self._warehouse), every)

    def stream_history(
        self, year: int, parts: int = DEFAULT_PARTS, every: str | None = None
    ) -> None:
        """Stream credits and maintain the SCD Type 2 actor history through the given year."""
        self._follow(actors.ActorsHistory(self._warehouse, year, parts), every)

    def stream_leaderboard(
        self, top: int = 100, parts: int = DEFAULT_PARTS, every: str | None = None
    ) -> None:
        """Stream match details and maintain the leaderboard by average kills."""
        self._follow(arena.PlayerLeaderboard(self._warehouse, top, parts), every)

    def stream_medal_totals(
        self, parts: int = DEFAULT_PARTS, every: str | None = None
    ) -> None:
        """Stream match and medal records and maintain medal totals per map."""
        self._follow(arena.MapMedalTotals(self._warehouse, parts), every)

    def sql(self, question: str) -> DataFrame:
        """Run a Spark SQL query against the warehouse tables."""
        return self._warehouse.sql(question)

    def publish(self, database: str) -> None:
        """Register all warehouse tables in a Spark catalog database."""
        self._warehouse.publish(database)

    def list_obsolete(self) -> None:
        """Print paths that are no longer referenced by any table, without deleting them."""
        for path in self._warehouse.obsolete_paths():
            print(path)

    def _read(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def _events(self) -> DataFrame:
        """Read the warehouse event log if it exists, falling back to the input table."""
        if event_log.EVENT_LOG.name in self._warehouse.table_names():
            return self._warehouse.table(event_log.EVENT_LOG).read()
        return self._read("web_events")

    def _follow(self, job: StreamJob, every: str | None) -> None:
        streams = [
            read_input_stream(self._spark, self._data_dir, name) for name in job.inputs
        ]
        job.start(*streams, every=every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``run <job>`` and ``query <name>`` from the function signatures."""
    parser = argparse.ArgumentParser(prog="snapmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    run_parser = subparsers.add_parser(
        "run", help="keep a lasting warehouse up to date"
    )
    query_parser = subparsers.add_parser(
        "query", help="compute one result from the input tables"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")

    for job in _iter_public_functions(Jobs):
        command = _add_subcommand(job_subparsers.add_parser, job, bound_parameters=1)
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
    for module in QUERY_MODULES:
        for query in _iter_public_functions(module):
            _add_subcommand(query_subparsers.add_parser, query, bound_parameters=2)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show its result or write it to ``--output``."""
    options = vars(build_parser().parse_args(argv))
    kind, function, data_dir, output = map(
        options.pop, ("kind", "function", "data", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snapmart").setLevel(logging.INFO)

    spark = build_session(f"snapmart {function.__name__}")
    if kind == "run":
        result = function(Jobs(spark, data_dir, options.pop("warehouse")), **options)
    else:
        result = function(spark, data_dir, **options)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(50, truncate=60)


def _iter_public_functions(namespace: object) -> Iterator[Callable]:
    module = inspect.getmodule(namespace)
    for name, value in vars(namespace).items():
        if (
            inspect.isfunction(value)
            and inspect.getmodule(value) is module
            and name[0] != "_"
        ):
            yield value


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser],
    function: Callable,
    bound_parameters: int,
) -> argparse.ArgumentParser:
    """Add a subcommand with required parameters as positional arguments and the rest as options."""
    summary = inspect.getdoc(function)
    command = add_parser(function.__name__, help=summary, description=summary)
    command.set_defaults(function=function)
    command.add_argument("--data", default=".", help="folder of the input tables")
    command.add_argument("--output", help="write the result to this new Parquet folder")
    hints = get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[
        bound_parameters:
    ]:
        param_type, *_ = get_args(hints[parameter.name]) or [hints[parameter.name]]
        converter = date.fromisoformat if param_type is date else param_type
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, type=converter)
        elif param_type is bool:
            command.add_argument(option, action="store_true")
        else:
            command.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    return command
