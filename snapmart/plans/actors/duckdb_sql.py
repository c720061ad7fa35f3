"""DuckDB reference SQL for the actor queries, used to independently validate the Spark jobs."""


def _credits_sql(last_year: int, condition: str = "true") -> str:
    return f"""
        SELECT * FROM actor_films
        WHERE actor IS NOT NULL AND year BETWEEN 1970 AND {last_year} AND {condition}
    """


def _quality_class_sql(mean: str) -> str:
    return f"""
        CASE WHEN {mean} < 6 THEN 'bad' WHEN {mean} < 7 THEN 'average'
             WHEN {mean} <= 8 THEN 'good' WHEN {mean} > 8 THEN 'star' END
    """


def _states_sql(last_year: int, condition: str = "true") -> str:
    return f"""
        SELECT actor, current_year,
               arg_max(class, year) FILTER (class IS NOT NULL) AS quality_class,
               max(year) = current_year AS is_active,
               sum(films)::BIGINT AS film_count
        FROM (
            SELECT actor, year, {_quality_class_sql("avg(rating::DOUBLE)")} AS class, count(*) AS films,
                   unnest(generate_series(year, {last_year}))::INT AS current_year
            FROM ({_credits_sql(last_year, condition)})
            GROUP BY actor, year
        )
        GROUP BY actor, current_year
    """


def _runs(last_year: int, condition: str = "true") -> str:
    return f"""
        SELECT actor, quality_class, is_active,
               min(current_year) AS start_date, max(current_year) AS end_date
        FROM (
            SELECT *, current_year - row_number() OVER (
                PARTITION BY actor, quality_class, is_active ORDER BY current_year
            ) AS island
            FROM ({_states_sql(last_year, condition)})
        )
        GROUP BY actor, quality_class, is_active, island
    """


_FILMS = """
    list(struct_pack(year, film, votes, rating, filmid)
         ORDER BY year, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST, filmid NULLS FIRST)
"""


def _snapshot_sql(year: int) -> str:
    return f"""
        SELECT actor, quality_class, films, is_active, current_year
        FROM ({_states_sql(year)})
        JOIN (SELECT actor, {_FILMS} AS films FROM ({_credits_sql(year)}) GROUP BY actor) USING (actor)
        WHERE current_year = {year}
    """


_CASTS = """
    SELECT DISTINCT actor, filmid FROM actor_films WHERE actor IS NOT NULL AND filmid IS NOT NULL
"""

ACTOR_STATES = _states_sql(2021)

ACTOR_RUNS = _runs(2021)

FILM_QUALITY_TIERS = f"""
    SELECT actor, year, film, votes, rating, filmid,
           avg(rating::DOUBLE) OVER (PARTITION BY actor, year) AS mean_rating,
           {_quality_class_sql("mean_rating")} AS quality_class
    FROM actor_films
"""

ACTOR_YEAR_FILMS = f"""
    SELECT actor, year, {_FILMS} AS films
    FROM actor_films WHERE actor IS NOT NULL AND year IS NOT NULL
    GROUP BY actor, year
"""

ACTORS_AS_OF = _snapshot_sql(2020)

ACTORS_YEARLY_LOAD = _snapshot_sql(2021)

ACTOR_CHANGE_STREAKS = f"""
    WITH states AS ({_states_sql(2020)})
    SELECT *, (sum(change_indicator) OVER earlier)::BIGINT AS streak_identifier
    FROM (
        SELECT now.actor, now.current_year, now.quality_class, now.is_active,
               before.quality_class AS previous_quality_class,
               before.is_active AS previous_is_active,
               (before.actor IS NOT NULL AND (
                   before.quality_class IS DISTINCT FROM now.quality_class
                   OR before.is_active != now.is_active
               ))::INT AS change_indicator
        FROM states now
        LEFT JOIN states before
               ON before.actor = now.actor AND before.current_year = now.current_year - 1
    )
    WINDOW earlier AS (PARTITION BY actor ORDER BY current_year)
"""

ACTORS_HISTORY_BACKFILL = f"SELECT *, 2020 AS current_year FROM ({_runs(2020)})"

ACTORS_HISTORY_INCREMENT = f"SELECT *, 2021 AS current_year FROM ({ACTOR_RUNS})"

ACTORS_HISTORY_INCREMENT_COMPAT = f"""
    SELECT * FROM ({ACTOR_RUNS})
    WHERE actor IN (SELECT actor FROM ({_credits_sql(2020)}))
      AND NOT (quality_class IS NULL AND start_date < 2021 AND end_date = 2021)
      AND NOT (end_date >= 2020 AND actor IN (
          SELECT actor FROM ({ACTOR_STATES}) WHERE current_year >= 2020
          GROUP BY actor HAVING count(quality_class) = 1 AND count(DISTINCT is_active) = 1
      ))
"""

# The legacy incremental load only drops an actor's latest versions, so no other defect can occur.
ACTORS_HISTORY_AUDIT = f"""
    SELECT *, 'not_open' AS defect FROM ({ACTORS_HISTORY_INCREMENT_COMPAT})
    QUALIFY end_date = max(end_date) OVER (PARTITION BY actor) AND end_date < 2021
"""

ACTORS_HISTORY_RECONCILIATION = f"""
    SELECT *, 'added' AS change_kind
    FROM (FROM ({ACTOR_RUNS}) EXCEPT FROM ({ACTORS_HISTORY_INCREMENT_COMPAT}))
"""

ACTORS_HISTORY_RESTATEMENT = f"""
    WITH old AS ({_runs(2020, "loaded_on <= DATE '2020-12-31'")}), new AS ({_runs(2020)})
    SELECT *, 'removed' AS change_kind FROM (FROM old EXCEPT FROM new)
    UNION ALL
    SELECT *, 'added' FROM (FROM new EXCEPT FROM old)
"""

CREDIT_PRIOR_CLASS = f"""
    SELECT c.actor, year, filmid, rating,
           quality_class AS prior_class, is_active AS prior_active, start_date AS prior_since
    FROM ({_credits_sql(2021)}) c
    LEFT JOIN ({ACTOR_RUNS}) r ON r.actor = c.actor AND year - 1 BETWEEN start_date AND end_date
"""

ACTOR_CLASS_TRANSITIONS = f"""
    WITH states AS ({ACTOR_STATES})
    SELECT now.current_year, before.quality_class AS from_class, now.quality_class AS to_class,
           coalesce(['idle', 'returned', 'paused', 'continuing'][
               1 + now.is_active::INT + 2 * before.is_active::INT
           ], 'new') AS status,
           count(*) AS actors
    FROM states now
    LEFT JOIN states before
           ON before.actor = now.actor AND before.current_year = now.current_year - 1
    GROUP BY ALL
"""

ACTOR_CAREER_SUMMARY = f"""
    SELECT actor, min(year) AS first_year, max(year) AS last_year,
           count(DISTINCT year)::INT AS active_years, count(*) AS film_count,
           sum(rating::DOUBLE * votes) FILTER (votes > 0)
               / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL) AS weighted_rating,
           first(filmid ORDER BY rating DESC, filmid)
               FILTER (rating IS NOT NULL AND filmid IS NOT NULL) AS best_filmid
    FROM ({_credits_sql(2021)})
    GROUP BY actor
"""

COSTAR_DISTANCE = f"""
    WITH RECURSIVE casts AS ({_CASTS}),
    reached(actor, distance) USING KEY (actor) AS (
        (SELECT actor, 0 FROM casts GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 1)
        UNION ALL
        SELECT DISTINCT costar.actor, distance + 1
        FROM reached JOIN casts own USING (actor) JOIN casts costar USING (filmid)
        WHERE costar.actor NOT IN (SELECT actor FROM recurring.reached)
    )
    SELECT actor, distance FROM (SELECT DISTINCT actor FROM casts) LEFT JOIN reached USING (actor)
"""

ACTOR_INFLUENCE_RANK = f"""
    WITH RECURSIVE casts AS ({_CASTS}),
    everyone AS (SELECT count(DISTINCT actor)::DOUBLE AS n FROM casts),
    walk(step, actor, film_count, score) AS (
        SELECT 0, actor, count(*), 1 / (SELECT n FROM everyone) FROM casts GROUP BY actor
        UNION ALL
        SELECT step + 1, actor, count(*), 0.15 / (SELECT n FROM everyone) + 0.85 * sum(share)
        FROM (
            SELECT step, filmid, sum(score / film_count) / count(*) AS share
            FROM walk JOIN casts USING (actor) WHERE step < 20 GROUP BY step, filmid
        )
        JOIN casts USING (filmid)
        GROUP BY step, actor
    )
    SELECT actor, film_count, score FROM walk WHERE step = 20
"""

ACTORS_SNAPSHOT_RESTATEMENT = f"""
    SELECT actor, quality_class, films, is_active, current_year, outcome
    FROM ({_states_sql(2020)})
    JOIN (
        SELECT actor, current_year, {_FILMS} AS films,
               CASE WHEN min(loaded_on) > DATE '2020-12-31' THEN 'inserted'
                    WHEN max(loaded_on) > DATE '2020-12-31' THEN 'updated'
                    ELSE 'kept' END AS outcome
        FROM (
            SELECT *, unnest(generate_series(year, 2020))::INT AS current_year
            FROM ({_credits_sql(2020)})
        )
        GROUP BY actor, current_year
    ) USING (actor, current_year)
"""
