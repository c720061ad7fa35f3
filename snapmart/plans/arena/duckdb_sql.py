"""DuckDB SQL equivalents of the arena queries, used to independently validate the Spark jobs."""


def _parse_int_sql(column: str) -> str:
    return f"""if(regexp_full_match({column}, '[0-9]{{1,9}}'), try_cast({column} AS INT), NULL)"""


def _leaders(scores_sql: str, score_column: str) -> str:
    return f"SELECT * FROM ({scores_sql}) QUALIFY {score_column} = max({score_column}) OVER ()"


_TABLES = ("arena_matches", "match_details", "medals_matches_players", "medals", "maps")

SCORED_PLAYER_ROWS = f"""
    SELECT match_id, player_gamertag, {_parse_int_sql("player_total_kills")} AS kills
    FROM match_details WHERE player_gamertag IS NOT NULL AND kills IS NOT NULL
"""

COUNTED_MEDAL_ROWS = f"""
    SELECT match_id, medal_id, {_parse_int_sql('"count"')} AS earned
    FROM medals_matches_players WHERE medal_id IS NOT NULL AND earned IS NOT NULL
"""

_MAPS_OF_MATCHES = """
    SELECT DISTINCT match_id, mapid, name AS map_name
    FROM arena_matches JOIN maps USING (mapid) WHERE match_id IS NOT NULL
"""

BUCKETED_MATCH_JOIN = f"""
    SELECT match_id, mapid, playlist_id, game_variant_id, map_variant_id, d.player_gamertag,
           {_parse_int_sql("player_total_kills")} AS player_total_kills,
           {_parse_int_sql("player_total_deaths")} AS player_total_deaths,
           {_parse_int_sql("did_win")} AS did_win, team_id, medal_id, {_parse_int_sql('"count"')} AS count_medals
    FROM arena_matches
    JOIN match_details d USING (match_id)
    JOIN medals_matches_players USING (match_id)
"""

MATCH_VIEW_NAMED = f"""
    SELECT j.*, medals.name AS medal_name, maps.name AS map_name
    FROM ({BUCKETED_MATCH_JOIN}) j JOIN medals USING (medal_id) JOIN maps USING (mapid)
"""


def _view_leaderboard_sql(
    columns: str, score_expr: str, condition: str = "true"
) -> str:
    scores_sql = f"SELECT {columns}, {score_expr} AS score FROM ({MATCH_VIEW_NAMED}) WHERE {condition}"
    return _leaders(f"{scores_sql} GROUP BY {columns}", "score")


TOP_PLAYER_COMPAT = _view_leaderboard_sql(
    "player_gamertag", "sum(player_total_kills)::DOUBLE / count(player_total_kills)"
)

TOP_PLAYLIST_COMPAT = _view_leaderboard_sql(
    "playlist_id", "count(*)", "playlist_id IS NOT NULL"
)

TOP_MAP_COMPAT = _view_leaderboard_sql("mapid, map_name", "count(*)")

TOP_MAP_FOR_MEDAL_COMPAT = _view_leaderboard_sql(
    "mapid, map_name", "count(*)", "medal_name = 'Killing Spree'"
)

_BOARDS = f"""
    SELECT 'player' AS board, player_gamertag AS leader_id, NULL::VARCHAR AS map_name, score
    FROM ({TOP_PLAYER_COMPAT})
    UNION ALL SELECT 'playlist', playlist_id, NULL, score FROM ({TOP_PLAYLIST_COMPAT})
    UNION ALL SELECT 'map', * FROM ({TOP_MAP_COMPAT})
    UNION ALL SELECT 'medal_map', * FROM ({TOP_MAP_FOR_MEDAL_COMPAT})
"""

_WITHOUT_EMPTY_TEXT = ", ".join(
    f"{table} AS (SELECT nullif(COLUMNS(*), '') FROM main.{table})" for table in _TABLES
)

MATCH_ANALYTICS_RUN = f"WITH {_WITHOUT_EMPTY_TEXT} SELECT * FROM ({_BOARDS})"

_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, nullif(cell, '') AS cell
        FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for table in _TABLES
)

MATCH_FILES_TYPED_LOAD = f"""
    SELECT table_name, column_name, count(present) AS row_count,
           count(present) - count(amount) AS null_count, count(cell) - count(amount) AS bad_count,
           coalesce(sum(amount), 0)::BIGINT AS total
    FROM (SELECT table_name, column_name FROM information_schema.columns)
    LEFT JOIN (
        SELECT *, true AS present,
               if(column_name IN ('player_total_kills', 'player_total_deaths', 'did_win', 'count'),
                  {_parse_int_sql("cell")}, length(cell)) AS amount
        FROM ({_CELLS})
    ) USING (table_name, column_name)
    WHERE table_name IN {_TABLES}
    GROUP BY table_name, column_name
"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_LINE = ",".join([_FIELD] * 6)

_PARSED_LINES = f"""
    SELECT file_name, line_no, f,
           CASE WHEN raw_line = '' THEN 'blank'
                WHEN NOT regexp_full_match(raw_line, '{_LINE}') THEN 'malformed'
                WHEN f IS NOT DISTINCT FROM ['match_id', 'player_gamertag', 'player_total_kills',
                                             'player_total_deaths', 'did_win', 'team_id']
                    THEN 'header'
                WHEN f[1] IS NULL OR f[2] IS NULL THEN 'no_key'
                WHEN NOT regexp_full_match(f[3], '[0-9]{{1,9}}')
                  OR NOT regexp_full_match(f[4], '[0-9]{{1,9}}')
                  OR f[5] NOT IN ('0', '1') THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM (
        SELECT *, [
            nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN [g.a, g.b, g.c, g.d, g.e, g.f]
        ] AS f
        FROM (
            SELECT *, regexp_extract(raw_line, '^{_LINE}$', ['a', 'b', 'c', 'd', 'e', 'f']) AS g
            FROM match_detail_lines
        )
    )
"""

MATCH_LINES_INGEST = f"""
    SELECT file_name, line_no, status, v[1] AS match_id, v[2] AS player_gamertag,
           v[3]::INT AS player_total_kills, v[4]::INT AS player_total_deaths, v[5]::INT AS did_win,
           v[6] AS team_id
    FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM ({_PARSED_LINES}))
"""

MATCH_DETAILS_UPSERT = f"""
    WITH latest AS (
        SELECT DISTINCT ON (match_id, player_gamertag)
               f[1] AS match_id, f[2] AS player_gamertag, f[3], f[4], f[5], f[6]
        FROM ({_PARSED_LINES}) WHERE status IN ('ok', 'bad_number')
        ORDER BY file_name DESC, line_no DESC
    )
    SELECT *, 'kept' AS outcome
    FROM match_details ANTI JOIN latest USING (match_id, player_gamertag)
    UNION ALL
    SELECT *, 'updated' FROM latest SEMI JOIN match_details USING (match_id, player_gamertag)
    UNION ALL
    SELECT *, 'inserted' FROM latest ANTI JOIN match_details USING (match_id, player_gamertag)
"""

MATCH_JOIN_AUDIT = f"""
    SELECT match_id, coalesce(COLUMNS('^(match|player|medal)_rows'), 0),
           coalesce(COLUMNS('^(unknown|view)_'), 0)
    FROM (
        SELECT match_id, count(*) AS match_rows, count(*) - count(maps.mapid) AS unknown_map_rows
        FROM arena_matches LEFT JOIN maps USING (mapid) GROUP BY match_id
    )
    FULL JOIN (
        SELECT match_id, count(*) AS player_rows FROM match_details GROUP BY match_id
    ) USING (match_id)
    FULL JOIN (
        SELECT match_id, count(*) AS medal_rows,
               count(*) - count(medals.medal_id) AS unknown_medal_rows
        FROM medals_matches_players LEFT JOIN medals USING (medal_id) GROUP BY match_id
    ) USING (match_id)
    LEFT JOIN (
        SELECT match_id, count(*) AS view_rows FROM ({MATCH_VIEW_NAMED}) GROUP BY match_id
    ) USING (match_id)
    WHERE match_id IS NOT NULL
"""

SQL_OVER_MATCH_VIEW = _leaders(
    f"""
    SELECT mapid, playlist_id, map_name, count(DISTINCT player_gamertag) AS players
    FROM ({MATCH_VIEW_NAMED}) WHERE playlist_id IS NOT NULL GROUP BY ALL
    """,
    "players",
)

MATCH_VIEW_CARDINALITY = f"""
    SELECT unnest(['playlist_id', 'mapid', 'player_gamertag', 'match_id']) AS column_name,
           unnest([count(DISTINCT playlist_id), count(DISTINCT mapid),
                   count(DISTINCT player_gamertag), count(DISTINCT match_id)]) AS distinct_count
    FROM ({MATCH_VIEW_NAMED})
"""

SORTED_LAYOUT_WRITE = f"""
    SELECT unnest(['low', 'high']) AS layout, mapid, playlist_id, count(*) AS row_count,
           count(DISTINCT player_gamertag) AS players,
           coalesce(sum(player_total_kills), 0)::BIGINT AS kills
    FROM ({MATCH_VIEW_NAMED}) GROUP BY mapid, playlist_id
"""

TOP_PLAYER_BY_KILLS = _leaders(
    f"""
    SELECT player_gamertag, sum(kills)::DOUBLE / count(*) AS avg_kills, count(*) AS games
    FROM ({SCORED_PLAYER_ROWS}) GROUP BY player_gamertag
    """,
    "avg_kills",
)

TOP_PLAYLIST = _leaders(
    """
    SELECT playlist_id, count(DISTINCT match_id) AS match_count
    FROM arena_matches WHERE match_id IS NOT NULL AND playlist_id IS NOT NULL GROUP BY playlist_id
    """,
    "match_count",
)

TOP_MAP = _leaders(
    f"SELECT mapid, map_name, count(*) AS match_count FROM ({_MAPS_OF_MATCHES}) GROUP BY ALL",
    "match_count",
)

TOP_MAP_FOR_MEDAL = _leaders(
    f"""
    SELECT mapid, map_name, sum(earned)::BIGINT AS medal_total
    FROM ({COUNTED_MEDAL_ROWS})
    JOIN medals USING (medal_id) JOIN ({_MAPS_OF_MATCHES}) USING (match_id)
    WHERE name = 'Killing Spree' GROUP BY ALL
    """,
    "medal_total",
)

TOP_PLAYERS_PER_MAP = f"""
    SELECT mapid, map_name, player_gamertag, sum(kills)::BIGINT AS kills,
           (rank() OVER (PARTITION BY mapid ORDER BY sum(kills) DESC))::INT AS place
    FROM ({SCORED_PLAYER_ROWS}) JOIN ({_MAPS_OF_MATCHES}) USING (match_id)
    GROUP BY mapid, map_name, player_gamertag
    QUALIFY place <= 3
"""

MAP_PLAYLIST_TOTALS = """
    SELECT ['map_playlist', 'map', 'playlist', 'all'][1 + grouping(mapid, playlist_id)] AS grain,
           mapid, playlist_id, count(DISTINCT match_id) AS match_count,
           count(DISTINCT player_gamertag) AS players
    FROM arena_matches LEFT JOIN match_details USING (match_id)
    WHERE match_id IS NOT NULL
    GROUP BY CUBE (mapid, playlist_id) HAVING match_count > 0
"""

PLAYER_CAREER_STATS = f"""
    SELECT careers.*, kills / nullif(deaths, 0) AS kill_death_ratio,
           coalesce(earned, 0)::BIGINT AS medal_total
    FROM (
        SELECT player_gamertag, count(DISTINCT match_id) AS match_count,
               count(DISTINCT match_id) FILTER (did_win = '1') AS wins,
               coalesce(sum({_parse_int_sql("player_total_kills")}), 0)::BIGINT AS kills,
               coalesce(sum({_parse_int_sql("player_total_deaths")}), 0)::BIGINT AS deaths
        FROM match_details WHERE match_id IS NOT NULL AND player_gamertag IS NOT NULL
        GROUP BY player_gamertag
    ) careers
    LEFT JOIN (
        SELECT player_gamertag, sum({_parse_int_sql('"count"')}) AS earned
        FROM medals_matches_players SEMI JOIN match_details USING (match_id, player_gamertag)
        GROUP BY player_gamertag
    ) USING (player_gamertag)
"""

MEDAL_COMBINATIONS = """
    WITH RECURSIVE items AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY match_id, player_gamertag) AS basket, medal_id
        FROM medals_matches_players
        WHERE match_id IS NOT NULL AND player_gamertag IS NOT NULL AND medal_id IS NOT NULL
    ),
    total AS (SELECT max(basket) AS n FROM items),
    sets(basket, medal_ids) AS (
        SELECT basket, [medal_id] FROM items
        UNION ALL
        SELECT basket, list_append(medal_ids, medal_id) AS grown
        FROM sets JOIN items USING (basket) WHERE medal_id > medal_ids[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, (SELECT n FROM total) / 500)
    )
    SELECT medal_ids, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
    FROM sets WHERE len(medal_ids) > 1 GROUP BY medal_ids
"""

DECIDED_TEAMS = """
    SELECT match_id, team_id, played_on, list(DISTINCT player_gamertag) AS players,
           bool_or(did_win IS NOT DISTINCT FROM '1') AS won
    FROM match_details
    JOIN (
        SELECT match_id, min(completion_date) AS played_on FROM arena_matches GROUP BY match_id
    ) USING (match_id)
    WHERE team_id IS NOT NULL AND player_gamertag IS NOT NULL AND played_on IS NOT NULL
    GROUP BY match_id, team_id, played_on
    WINDOW same_match AS (PARTITION BY match_id)
    QUALIFY count(*) OVER same_match = 2 AND sum(won::INT) OVER same_match = 1
"""

PLAYER_SKILL_RATINGS = f"""
    WITH RECURSIVE lineups AS (
        SELECT dense_rank() OVER (ORDER BY played_on) AS day, match_id, won,
               unnest(players) AS player_gamertag
        FROM ({DECIDED_TEAMS})
    ),
    ratings(day, player_gamertag, rating) AS (
        SELECT DISTINCT 1::BIGINT, player_gamertag, 1500::DOUBLE FROM lineups
        UNION ALL
        SELECT day + 1, player_gamertag, rating + 32 * coalesce(avg(
            won::INT - 1 / (1 + pow(10, if(won, losers - winners, winners - losers) / 400))
        ), 0)
        FROM (
            SELECT *, avg(rating) FILTER (won) OVER (PARTITION BY match_id) AS winners,
                   avg(rating) FILTER (NOT won) OVER (PARTITION BY match_id) AS losers
            FROM ratings LEFT JOIN lineups USING (day, player_gamertag)
            WHERE day <= (SELECT max(day) FROM lineups)
        )
        GROUP BY day, player_gamertag, rating
    )
    SELECT * FROM (SELECT player_gamertag, arg_max(rating, day) AS rating FROM ratings GROUP BY ALL)
    JOIN (SELECT player_gamertag, count(*) AS appearances FROM lineups GROUP BY ALL)
    USING (player_gamertag)
"""

SQL_OVER_BUCKETED_TABLES = f"""
    SELECT match_id, count(*) AS joined_rows, count(DISTINCT player_gamertag) AS players,
           count(DISTINCT medal_id) AS medal_kinds, max(player_total_kills) AS most_kills
    FROM ({BUCKETED_MATCH_JOIN}) GROUP BY match_id
"""
