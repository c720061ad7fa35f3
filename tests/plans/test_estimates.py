"""Tests that approximate queries stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from snapmart.plans.arena import queries as arena
from snapmart.plans.arena.duckdb_sql import MATCH_VIEW_NAMED
from snapmart.plans.arena.layout import ID_COLUMNS
from snapmart.plans.web import audiences
from snapmart.plans.web import queries as web
from snapmart.plans.web.duckdb_sql import HITS
from tests.support import fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT event_time::DATE,
               list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6))
        FROM web_events GROUP BY ALL
    """
    delays = dict(fetch_sql_rows(sql, data_dir))
    result = web.approx_arrival_delays(spark, data_dir).collect()
    assert sorted(row.activity_date for row in result) == sorted(delays)
    for day, count, *estimates in result:
        assert count == len(delays[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays[day], estimate) + 1
            max_rank = bisect_right(delays[day], estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_monthly_visitors_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT host, date_trunc('month', activity_date)::DATE, count(*), count(DISTINCT user_id)
        FROM ({HITS}) GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sql, data_dir)}
    result = web.approx_host_monthly_visitors(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in result} == pytest.approx(exact, rel=0.05, abs=2)


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    sql = """
        SELECT host, list(DISTINCT user_id) FROM web_events
        WHERE host IS NOT NULL AND user_id IS NOT NULL
        GROUP BY host ORDER BY count(*) DESC, host LIMIT 20
    """
    users_by_host = {host: set(ids) for host, ids in fetch_sql_rows(sql, data_dir)}
    result = web.approx_host_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(users_by_host), 2)
    )
    for a, b, union_size, intersection_size in result:
        exact = len(users_by_host[a] | users_by_host[b]), len(
            users_by_host[a] & users_by_host[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(3, 0.05 * exact[0])
        )


def test_audience_overlap_is_within_tolerance_above_sketch_capacity(spark):
    a = spark.range(0, 200_000).selectExpr("'a' AS host", "id AS user_id")
    b = spark.range(150_000, 300_000).selectExpr("'b' AS host", "id AS user_id")
    (row,) = audiences.estimate_audience_overlap(a.union(b)).collect()
    assert row[2:] == pytest.approx((300_000, 50_000), abs=0.03 * 300_000)


def test_view_cardinalities_are_within_five_percent(spark, data_dir):
    count_exprs = ", ".join(f"count(DISTINCT {name})" for name in ID_COLUMNS)
    (exact,) = fetch_sql_rows(
        f"SELECT {count_exprs} FROM ({MATCH_VIEW_NAMED})", data_dir
    )
    result = dict(arena.approx_view_cardinality(spark, data_dir).collect())
    assert result == pytest.approx(dict(zip(ID_COLUMNS, exact)), rel=0.05)
