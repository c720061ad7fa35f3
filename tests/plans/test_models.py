"""ML queries outperform naive baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from snapmart.plans.actors import queries as actors
from snapmart.plans.actors.forecast import backtest_ratings
from snapmart.plans.arena import queries as arena
from snapmart.plans.arena.duckdb_sql import DECIDED_TEAMS
from snapmart.plans.arena.players import build_appearances
from snapmart.plans.arena.win_model import backtest_wins
from snapmart.plans.web import queries as web
from snapmart.plans.web import segments
from snapmart.plans.web.churn import backtest_churn
from snapmart.plans.web.duckdb_sql import DAILY_DEVICE_ACTIVITY, HOST_DAILY_METRICS
from snapmart.plans.web.forecast import forecast_hits
from snapmart.sources.inputs import read_input
from tests.support import assert_rows, jan, fetch_sql_rows

ACTUAL_RATINGS_SQL = """
    SELECT actor, avg(rating::DOUBLE) FILTER (year = 2021) AS actual FROM actor_films
    WHERE actor IS NOT NULL AND rating IS NOT NULL AND year >= 1970
    GROUP BY actor HAVING min(year) < 2021 AND actual IS NOT NULL
"""
CHURN_LABELS_SQL = f"""
    SELECT user_id, device_id, max(activity_date) <= DATE '2023-01-31'
    FROM ({DAILY_DEVICE_ACTIVITY})
    WHERE activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-02-07'
    GROUP BY user_id, device_id HAVING min(activity_date) <= DATE '2023-01-31'
"""
JANUARY_ACTIVE_DAYS_SQL = """
    SELECT user_id, list(DISTINCT event_time::DATE) FROM web_events
    WHERE user_id IS NOT NULL AND strftime(event_time, '%Y-%m') = '2023-01' GROUP BY user_id
"""
PLAYER_MAPS_SQL = """
    SELECT DISTINCT player_gamertag, mapid, completion_date < '2023-02-01'
    FROM match_details JOIN arena_matches USING (match_id) JOIN maps USING (mapid)
    WHERE player_gamertag IS NOT NULL AND completion_date IS NOT NULL
"""


@pytest.fixture(params=["large_sample_dir", "sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, sample_dir, large_sample_dir):
    """Whether model quality can be checked. Edge-case data is random, so only shape is checked."""
    return data_dir in (sample_dir, large_sample_dir)


def area_under_roc(rows):
    labels, scores = map(np.array, zip(*rows))
    positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_rating_forecast(spark, data_dir, has_signal):
    rows = actors.actor_rating_forecast(spark, data_dir).collect()
    assert_rows([row[:2] for row in rows], fetch_sql_rows(ACTUAL_RATINGS_SQL, data_dir))
    assert all(1 <= row.predicted_rating <= 10 for row in rows)
    if has_signal:
        actual, predicted = np.array([row[1:] for row in rows]).T
        assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.9 * actual.std()


def test_churn_model(spark, data_dir, has_signal):
    rows = web.device_churn_model(spark, data_dir).collect()
    assert_rows([row[:3] for row in rows], fetch_sql_rows(CHURN_LABELS_SQL, data_dir))
    assert all(0 <= row.churn_probability <= 1 for row in rows)
    if has_signal:
        assert area_under_roc(row[2:] for row in rows) >= 0.75
        assert (
            abs(np.mean([row.churned - row.churn_probability for row in rows])) <= 0.1
        )


def test_hits_forecast(spark, data_dir, has_signal):
    hits = Counter(
        {row[:2]: row[2] for row in fetch_sql_rows(HOST_DAILY_METRICS, data_dir)}
    )
    forecast_dates = [jan(31) + timedelta(days=offset) for offset in range(1, 8)]
    hosts = {host for host, day in hits if jan(1) <= day <= jan(31)}
    rows = web.host_hits_forecast(spark, data_dir).collect()
    expected = [
        (host, day, hits[host, day]) for host in hosts for day in forecast_dates
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted_hits < float("inf") for row in rows)
    if has_signal:
        baseline_error = sum(
            abs(actual - hits[host, day - timedelta(days=7)])
            for host, day, actual in expected
        )
        assert (
            sum(abs(row.actual_hits - row.predicted_hits) for row in rows)
            < baseline_error
        )


def test_activity_segments(spark, data_dir, has_signal):
    weekday_counts = Counter(jan(day).weekday() for day in range(1, 32))
    expected = [
        (
            user,
            [
                sum(day.weekday() == n for day in days) / weekday_counts[n]
                for n in range(7)
            ],
        )
        for user, days in fetch_sql_rows(JANUARY_ACTIVE_DAYS_SQL, data_dir)
    ]
    rows = web.user_activity_segments(spark, data_dir).collect()
    assert_rows([row[:2] for row in rows], expected)
    profiles = {tuple(row.profile) for row in rows}
    assert len({(*row.profile, row.segment) for row in rows}) == len(profiles)
    assert {row.segment for row in rows} == set(range(min(5, len(profiles))))
    if has_signal:
        points = np.array([row.profile for row in rows])
        labels = np.array([row[2] for row in rows])
        inertia = sum(
            points[labels == n].var(0).sum() * (labels == n).sum() for n in range(5)
        )
        assert inertia <= 0.5 * points.var(0).sum() * len(points)


def test_win_model(spark, data_dir, has_signal):
    rows = arena.match_win_model(spark, data_dir).collect()
    sql = f"SELECT match_id, team_id, won FROM ({DECIDED_TEAMS}) WHERE played_on >= '2023-02-01'"
    assert_rows([row[:3] for row in rows], fetch_sql_rows(sql, data_dir))
    probability_sums = Counter()
    for row in rows:
        probability_sums[row.match_id] += row.win_probability
    assert list(probability_sums.values()) == pytest.approx([1] * len(probability_sums))
    if has_signal:
        assert area_under_roc(row[2:] for row in rows) >= 0.7


def test_map_recommendations(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for player, mapid, is_train in fetch_sql_rows(PLAYER_MAPS_SQL, data_dir):
        (train if is_train else holdout)[player].add(mapid)
    player_counts = Counter(mapid for maps in train.values() for mapid in maps)
    popular_maps = sorted(
        player_counts, key=lambda mapid: (-player_counts[mapid], mapid)
    )
    candidates = {
        player: [m for m in popular_maps if m not in played]
        for player, played in train.items()
    }

    rows = arena.player_map_recommendations(spark, data_dir).collect()
    expected_ranks = [
        (player, n + 1)
        for player, maps in candidates.items()
        for n in range(len(maps[:5]))
    ]
    assert_rows([row[:2] for row in rows], expected_ranks)
    assert len({(player, mapid) for player, _, mapid in rows}) == len(rows)
    assert all(mapid in candidates[player] for player, _, mapid in rows)
    if len(train) >= 1000:
        baseline_hits = sum(
            len(holdout[name] & {*maps[:5]}) for name, maps in candidates.items()
        )
        assert (
            sum(mapid in holdout[player] for player, _, mapid in rows) > baseline_hits
        )


def test_empty_cluster_is_reseeded_with_farthest_profile(frame):
    profiles = frame("profile array<double>", [([0.0],), ([0.1],), ([1.0],)])
    assert segments.reseed_empty_clusters(profiles, [[0.2], [9.0]], 2) == [[0.2], [1.0]]


def test_target_year_ratings_do_not_leak_into_forecast(spark, sample_dir):
    credits = read_input(spark, sample_dir, "actor_films")
    perturbed_df = credits.withColumn(
        "rating", F.expr("if(year = 2021, 11 - rating, rating)")
    )
    original, perturbed = (backtest_ratings(df, 2021) for df in (credits, perturbed_df))
    assert_rows(perturbed.drop("actual_rating"), original.drop("actual_rating"))


def test_future_events_do_not_leak_into_churn_or_hit_predictions(spark, sample_dir):
    events = read_input(spark, sample_dir, "web_events")
    with_future, without_future = (
        {
            row[:2]: row.churn_probability
            for row in backtest_churn(df, jan(31)).collect()
        }
        for df in (events, events.where("to_date(event_time) <= '2023-01-31'"))
    )
    assert with_future == pytest.approx(without_future)

    daily_df = web.host_daily_metrics(spark, sample_dir)
    history_df = daily_df.where("activity_date <= '2023-01-31'")
    assert_rows(forecast_hits(daily_df, jan(31)), forecast_hits(history_df, jan(31)))


def test_same_day_results_do_not_leak_into_win_predictions(spark, sample_dir):
    tables = (
        read_input(spark, sample_dir, name)
        for name in ("match_details", "arena_matches")
    )
    appearances = build_appearances(*tables)
    reversed_results = appearances.where("played_on >= '2023-02-05'").withColumns(
        {"won": ~F.col("won"), "kills": F.col("deaths"), "deaths": F.col("kills")}
    )
    perturbed_df = appearances.where("played_on < '2023-02-05'").unionByName(
        reversed_results
    )
    original, perturbed = (
        {
            row[:2]: row.win_probability
            for row in backtest_wins(df, "2023-02-01").collect()
        }
        for df in (appearances.where("played_on <= '2023-02-05'"), perturbed_df)
    )
    assert {team: perturbed[team] for team in original} == pytest.approx(original)


def test_training_data_includes_earliest_weeks(spark, sample_dir):
    daily_df = web.host_daily_metrics(spark, sample_dir)
    perturbed_df = daily_df.withColumn(
        "hits", F.expr("if(activity_date = '2022-12-20', 9 * hits, hits)")
    )
    original, perturbed = (
        set(forecast_hits(df, jan(31)).collect()) for df in (daily_df, perturbed_df)
    )
    assert perturbed != original

    events = read_input(spark, sample_dir, "web_events")
    # Synthetic user-device pairs active only in the first days, before any late cutoff's month.
    churned_events = events.where("event_time < '2022-12-21'").withColumn(
        "user_id", -F.col("user_id") - 1
    )
    original, perturbed = (
        backtest_churn(df, date(2023, 2, 5)).agg(F.sum("churn_probability")).first()[0]
        for df in (events, events.union(churned_events))
    )
    assert perturbed != pytest.approx(original)
