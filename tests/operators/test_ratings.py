from snapmart.operators.ratings import elo_ratings
from tests.support import assert_rows, recorded_work


def test_elo_updates_use_ratings_from_start_of_period(frame):
    match_results = [(1, "a", "b"), (1, "a", "c"), (2, "b", "a")]
    appearances = [
        (period, match, player, player == winner)
        for match, (period, winner, loser) in enumerate(match_results)
        for player in (winner, loser)
    ]
    rating_delta = 32 / (1 + 10 ** (-32 / 400))
    assert_rows(
        elo_ratings(
            frame("period int, match int, player string, won boolean", appearances)
        ),
        [
            ("a", 1516 - rating_delta, 3),
            ("b", 1484 + rating_delta, 2),
            ("c", 1484.0, 1),
        ],
    )


def test_inactive_player_ratings_are_not_rescanned_every_period(spark, frame):
    num_players, num_periods = 2000, 12
    initial_rows = [(0, n // 2, str(n), n % 2 == 0) for n in range(num_players)]
    later_rows = [
        (period, -period, str(n), n == 0)
        for period in range(1, num_periods)
        for n in (0, 1)
    ]
    appearances = frame(
        "period int, match int, player string, won boolean", initial_rows + later_rows
    )
    with recorded_work(spark) as execution:
        ratings = elo_ratings(appearances)
    assert ratings.count() == num_players
    assert num_players <= execution.rows_read("/ratings") < 6 * num_players


def test_elo_does_not_broadcast_ratings_or_results(spark, frame):
    rows = [
        (period, period, player, player == "a")
        for period in range(3)
        for player in "ab"
    ]
    with recorded_work(spark) as execution:
        ratings = elo_ratings(
            frame("period int, match int, player string, won boolean", rows)
        )
    assert_rows(ratings.select("player", "appearances"), [("a", 3), ("b", 3)])
    assert execution.plans and not any(
        "BroadcastExchange" in plan for plan in execution.plans
    )
