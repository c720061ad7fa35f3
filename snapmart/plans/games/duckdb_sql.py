"""DuckDB reference SQL for independently validating the results of the box score jobs."""

GAME_DETAILS_DEDUP = """
    SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details
    ORDER BY loaded_at DESC, season NULLS LAST, player_name NULLS LAST, start_position NULLS LAST,
             seconds_played NULLS LAST, pts NULLS LAST, reb NULLS LAST, ast NULLS LAST,
             remark NULLS LAST
"""

_CURRENT = f"""
    SELECT * FROM ({GAME_DETAILS_DEDUP})
    WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
"""

GAME_DETAILS_UPSERT = f"""
    SELECT * FROM ({_CURRENT})
    JOIN (
        SELECT game_id, team_id, player_id,
               CASE WHEN max(loaded_at) < TIMESTAMP '2022-01-01' THEN 'kept'
                    WHEN min(loaded_at) >= TIMESTAMP '2022-01-01' THEN 'inserted'
                    ELSE 'updated' END AS outcome
        FROM game_details GROUP BY ALL
    ) USING (game_id, team_id, player_id)
"""

KEY_VIOLATIONS = """
    SELECT game_id, team_id, player_id,
           count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
           game_id IS NULL OR team_id IS NULL OR player_id IS NULL AS has_null
    FROM game_details whole_row
    GROUP BY game_id, team_id, player_id
    HAVING row_count > 1 OR has_null
"""

DOMAIN_VIOLATIONS = """
    SELECT 'game_details' AS table_name, 'start_position' AS column_name,
           start_position AS bad_value, count(*) AS row_count
    FROM game_details WHERE start_position NOT IN ('G', 'F', 'C') GROUP BY start_position
    UNION ALL
    SELECT 'match_details', 'did_win', did_win, count(*)
    FROM match_details WHERE did_win NOT IN ('0', '1') GROUP BY did_win
"""

PLAYER_SEASONS_CUMULATED = f"""
    SELECT player_id, list(struct_pack(season, games, pts, reb, ast) ORDER BY season) AS seasons,
           max(season) = 2022 AS is_active, 2022 - max(season) AS seasons_idle
    FROM (
        SELECT player_id, season, count(*) FILTER (seconds_played > 0) AS games,
               coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(reb), 0)::BIGINT AS reb,
               coalesce(sum(ast), 0)::BIGINT AS ast
        FROM ({_CURRENT}) WHERE season <= 2022 GROUP BY player_id, season
    )
    GROUP BY player_id
"""

TEAM_SEASON_STANDINGS = f"""
    WITH scores AS (
        SELECT game_id, team_id, coalesce(sum(pts), 0) AS score,
               max(max(season)) OVER game AS season, count(*) OVER game AS teams
        FROM ({_CURRENT}) GROUP BY game_id, team_id
        WINDOW game AS (PARTITION BY game_id)
    )
    SELECT own.season, own.team_id,
           count(*) FILTER (own.score > other.score) AS wins,
           count(*) FILTER (own.score = other.score) AS draws,
           count(*) FILTER (own.score < other.score) AS losses,
           sum(own.score)::BIGINT AS points_for, sum(other.score)::BIGINT AS points_against,
           (rank() OVER (PARTITION BY own.season ORDER BY wins DESC))::INT AS place
    FROM scores own
    JOIN scores other ON own.game_id = other.game_id AND own.team_id != other.team_id
    WHERE own.teams = 2 AND own.season IS NOT NULL
    GROUP BY own.season, own.team_id
"""
