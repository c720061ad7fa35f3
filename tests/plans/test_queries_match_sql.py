"""Check every deterministic query against its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapmart.plans import duckdb_sql as publishing_sql
from snapmart.plans import publishing
from snapmart.plans.actors import duckdb_sql as actors_sql
from snapmart.plans.actors import queries as actors
from snapmart.plans.arena import duckdb_sql as arena_sql
from snapmart.plans.arena import queries as arena
from snapmart.plans.games import duckdb_sql as games_sql
from snapmart.plans.games import queries as games
from snapmart.plans.web import duckdb_sql as web_sql
from snapmart.plans.web import queries as web
from snapmart.session import settings
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql

QUERY_MODULE_PAIRS = [
    (actors, actors_sql),
    (games, games_sql),
    (web, web_sql),
    (arena, arena_sql),
    (publishing, publishing_sql),
]

CASES = {
    name.lower(): (getattr(query_module, name.lower()), sql)
    for query_module, sql_module in QUERY_MODULE_PAIRS
    for name, sql in vars(sql_module).items()
    if name.isupper() and name[0] != "_" and hasattr(query_module, name.lower())
}

SETTINGS_BY_INPUT = {"sample_dir": {}, "odd_dir": LARGE_INPUT_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def run_comparison(name, data_dir, conf_overrides):
        query, sql = CASES[name]
        session = spark.newSession()
        with settings(session, conf_overrides):
            assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, fixture_name): pool.submit(
            run_comparison,
            name,
            request.getfixturevalue(fixture_name),
            SETTINGS_BY_INPUT[fixture_name],
        )
        for name, fixture_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_INPUT)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
