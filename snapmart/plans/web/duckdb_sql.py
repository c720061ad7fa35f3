"""DuckDB reference SQL for the web queries, used to independently validate the Spark jobs."""


def _days(start_expr: str, end_expr: str) -> str:
    return f"unnest(generate_series({start_expr}, {end_expr}, INTERVAL 1 DAY))::DATE"


_JANUARY_DAYS = _days("DATE '2023-01-01'", "DATE '2023-01-31'")

BROWSERS = """
    SELECT device_id, min(browser_type) AS browser_type FROM devices GROUP BY device_id
"""

WEB_EVENTS_DEDUP = """
    SELECT DISTINCT ON (user_id, device_id, event_time)
           *, count(*) OVER (PARTITION BY user_id, device_id, event_time) AS copies
    FROM web_events
    ORDER BY host NULLS LAST, url NULLS LAST, referrer NULLS LAST, received_at
"""

HITS = f"""
    SELECT host, user_id, event_time::DATE AS activity_date
    FROM ({WEB_EVENTS_DEDUP}) WHERE user_id IS NOT NULL AND host IS NOT NULL
"""

DAILY_DEVICE_ACTIVITY = """
    SELECT DISTINCT user_id, device_id, event_time::DATE AS activity_date
    FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
"""

DAILY_HOST_ACTIVITY = """
    SELECT DISTINCT host, event_time::DATE AS activity_date FROM web_events WHERE host IS NOT NULL
"""

_DAILY_USER_ACTIVITY = """
    SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events WHERE user_id IS NOT NULL
"""

EVENTS_WITH_BROWSER = f"""
    SELECT e.*, browser_type, b.device_id IS NOT NULL AS device_known
    FROM web_events e LEFT JOIN ({BROWSERS}) b ON e.device_id = b.device_id
"""

DEVICE_BROWSER_CONFLICTS = """
    SELECT device_id, count(*) AS value_count,
           list(browser_type ORDER BY browser_type) FILTER (browser_type IS NOT NULL)
               AS browser_types,
           (SELECT count(DISTINCT user_id) FROM web_events e WHERE e.device_id = d.device_id)
               AS affected_users
    FROM (SELECT device_id, browser_type FROM devices WHERE device_id IS NOT NULL GROUP BY ALL) d
    GROUP BY device_id HAVING value_count > 1
"""


def _device_datelists_sql(day: str) -> str:
    return f"""
        SELECT user_id, device_id,
               list(activity_date ORDER BY activity_date DESC) AS device_activity_datelist,
               DATE '{day}' AS current_date_
        FROM ({DAILY_DEVICE_ACTIVITY}) WHERE activity_date <= DATE '{day}'
        GROUP BY user_id, device_id
    """


DEVICE_DATELIST_AS_OF = _device_datelists_sql("2023-01-31")

USER_DEVICES_DAILY_LOAD = f"""
    SELECT user_id, device_id, browser_type, device_activity_datelist, current_date_
    FROM ({_device_datelists_sql("2023-01-01")}) LEFT JOIN ({BROWSERS}) USING (device_id)
"""

HOST_DATELIST_BACKFILL = f"""
    SELECT host, list(activity_date ORDER BY activity_date DESC) AS host_activity_datelist,
           current_date_
    FROM ({DAILY_HOST_ACTIVITY})
    JOIN (SELECT {_JANUARY_DAYS} AS current_date_) ON activity_date <= current_date_
    GROUP BY host, current_date_
"""

HOSTS_DAILY_LOAD = (
    f"FROM ({HOST_DATELIST_BACKFILL}) WHERE current_date_ = DATE '2023-01-01'"
)

LATE_EVENT_REPAIR = """
    SELECT user_id, device_id, list(day ORDER BY day DESC) AS device_activity_datelist,
           (count(*) FILTER (only_late))::INT AS added_dates
    FROM (
        SELECT user_id, device_id, event_time::DATE AS day,
               bool_and(received_at::DATE > event_time::DATE) AS only_late
        FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL
    )
    WHERE day <= DATE '2023-01-31'
    GROUP BY user_id, device_id
"""

LATE_EVENT_AUDIT = """
    SELECT activity_date, sum(copies)::BIGINT AS row_count, count(*) AS requests,
           count(*) FILTER (late > 0) AS late_requests, max(late)::INT AS max_days_late,
           count(DISTINCT (user_id, device_id)) FILTER (
               least_late > 0 AND user_id IS NOT NULL AND device_id IS NOT NULL
           ) AS missed_pairs
    FROM (
        SELECT *, min(late) OVER (PARTITION BY user_id, device_id, activity_date) AS least_late
        FROM (
            SELECT user_id, device_id, event_time::DATE AS activity_date, count(*) AS copies,
                   greatest(min(received_at)::DATE - event_time::DATE, 0) AS late
            FROM web_events GROUP BY user_id, device_id, event_time
        )
    )
    GROUP BY activity_date
"""


def _bitmasks_sql(top_bit: int) -> str:
    return f"""
        SELECT user_id, device_id,
               (coalesce(sum(1::BIGINT << ({top_bit} - 31 + day(activity_date)))
                   FILTER (activity_date >= DATE '2023-01-01'), 0) % 4294967296)::BIGINT
                   AS activity_mask,
               lpad(bin(activity_mask), 32, '0') AS activity_bits,
               activity_mask != 0 AS is_monthly_active
        FROM ({DAILY_DEVICE_ACTIVITY}) WHERE activity_date <= DATE '2023-01-31'
        GROUP BY user_id, device_id
    """


DEVICE_ACTIVITY_BITMASK = _bitmasks_sql(31)

DEVICE_ACTIVITY_BITMASK_COMPAT = _bitmasks_sql(32)

ACTIVE_DEVICES_BY_DAY = f"""
    WITH activity AS ({DAILY_DEVICE_ACTIVITY})
    SELECT day AS activity_date,
           (SELECT count(*) FROM activity a WHERE a.activity_date = day) AS active_pairs,
           (SELECT count(DISTINCT (user_id, device_id))
            FROM activity a WHERE a.activity_date <= day) AS known_pairs
    FROM (SELECT {_JANUARY_DAYS} AS day)
"""

BROWSER_ENGAGEMENT = f"""
    SELECT browser_type, active_days, count(*) AS users,
           count(*) FILTER (last_day >= DATE '2023-01-25') AS weekly_active_users
    FROM (
        SELECT browser_type, max(activity_date) AS last_day,
               (count(DISTINCT activity_date) FILTER (activity_date >= DATE '2023-01-01'))::INT
                   AS active_days
        FROM ({DAILY_DEVICE_ACTIVITY}) LEFT JOIN ({BROWSERS}) USING (device_id)
        WHERE activity_date <= DATE '2023-01-31'
        GROUP BY user_id, browser_type
    )
    GROUP BY browser_type, active_days
"""

HOST_DAILY_METRICS = f"""
    SELECT host, activity_date, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
    FROM ({HITS}) GROUP BY host, activity_date
"""


def _metric_arrays_sql(spans: str) -> str:
    """Return SQL for metric arrays per ``(host, first_day, current_date_)`` span in ``daily``."""
    return f"""
        WITH daily AS ({HOST_DAILY_METRICS})
        SELECT current_date_, date_trunc('month', current_date_)::DATE AS month_date, host,
               list(coalesce(hits, 0) ORDER BY activity_date) AS hit_array,
               list(coalesce(unique_visitors, 0) ORDER BY activity_date) AS unique_visitors_array
        FROM (SELECT *, {_days("first_day", "current_date_")} AS activity_date FROM ({spans}))
        LEFT JOIN daily USING (host, activity_date)
        GROUP BY current_date_, host
    """


HOST_ACTIVITY_DAILY_LOAD = _metric_arrays_sql("""
    SELECT DISTINCT host, DATE '2023-01-01' AS first_day, DATE '2023-01-31' AS current_date_
    FROM daily WHERE activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
""")

HOST_MONTH_ARRAYS = _metric_arrays_sql("""
    SELECT DISTINCT host, date_trunc('month', activity_date)::DATE AS first_day,
           least(last_day(activity_date), (SELECT max(event_time)::DATE FROM web_events))
               AS current_date_
    FROM daily
""")

HOST_ACTIVITY_COMPAT = _metric_arrays_sql("""
    SELECT host, min(activity_date) AS first_day, DATE '2023-01-31' AS current_date_
    FROM daily WHERE activity_date <= DATE '2023-01-31' GROUP BY host
""")

HOST_WEEKLY_TRAFFIC = f"""
    WITH weeks AS (
        SELECT host, date_trunc('week', activity_date)::DATE AS week_start,
               sum(hits)::BIGINT AS hits, sum(unique_visitors)::BIGINT AS visitor_days,
               first(activity_date ORDER BY hits DESC, activity_date) AS peak_date
        FROM ({HOST_DAILY_METRICS}) GROUP BY host, week_start
    )
    SELECT w.*, coalesce(p.hits, 0) AS previous_hits, w.hits / p.hits AS growth
    FROM weeks w LEFT JOIN weeks p ON p.host = w.host AND p.week_start = w.week_start - 7
"""

HOST_TRAFFIC_SPIKES = f"""
    WITH daily AS ({HOST_DAILY_METRICS}),
    calendar AS (
        SELECT host,
               {_days("min(activity_date) + 7", "(SELECT max(activity_date) FROM daily)")} AS day
        FROM daily GROUP BY host
    ),
    compared AS (
        SELECT c.host, day,
               coalesce(sum(hits) FILTER (activity_date = day), 0)::BIGINT AS hits,
               coalesce(sum(hits) FILTER (activity_date < day), 0)::BIGINT AS prior_hits,
               count(*) FILTER (activity_date < day) AS prior_days
        FROM calendar c JOIN daily d ON d.host = c.host AND activity_date BETWEEN day - 7 AND day
        GROUP BY c.host, day
    )
    SELECT host, day AS activity_date, if(hits = 0, 'outage', 'spike') AS kind, hits, prior_hits
    FROM compared
    WHERE (hits >= 20 AND 7 * hits > 3 * prior_hits) OR (hits = 0 AND prior_days = 7)
"""

ROLLING_ACTIVE_USERS = """
    WITH visits AS (
        SELECT DISTINCT host, user_id, event_time::DATE AS day
        FROM web_events WHERE user_id IS NOT NULL AND host IS NOT NULL
    )
    SELECT d.host, activity_date,
           count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
           count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
           count(DISTINCT user_id) AS monthly_users
    FROM (SELECT DISTINCT host, day AS activity_date FROM visits) d
    JOIN visits v ON v.host = d.host AND day BETWEEN activity_date - 30 AND activity_date
    GROUP BY d.host, activity_date
"""

USER_GROWTH_ACCOUNTING = f"""
    WITH activity AS ({_DAILY_USER_ACTIVITY})
    SELECT activity_date,
           count(*) FILTER (activity_date = first_day) AS new_users,
           count(*) FILTER (today AND yesterday) AS retained,
           count(*) FILTER (today AND NOT yesterday AND activity_date > first_day) AS resurrected,
           count(*) FILTER (yesterday AND NOT today) AS churned,
           count(*) FILTER (NOT yesterday AND NOT today) AS stale
    FROM (
        SELECT *, list_contains(days, activity_date) AS today,
               list_contains(days, activity_date - 1) AS yesterday
        FROM (
            SELECT min(day) AS first_day, list(day) AS days,
                   {_days("min(day)", "(SELECT max(day) FROM activity)")} AS activity_date
            FROM activity GROUP BY user_id
        )
    )
    GROUP BY activity_date
"""

WEEKLY_COHORT_RETENTION = f"""
    WITH weeks AS (
        SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM (
            SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week
            FROM ({_DAILY_USER_ACTIVITY})
        )
    ),
    grid AS (
        SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
               unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT
                   AS week_number
        FROM weeks GROUP BY cohort_week
    )
    SELECT g.cohort_week, week_number, cohort_size, count(user_id) AS active_users,
           count(user_id) / cohort_size AS retention
    FROM grid g
    LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND week = g.cohort_week + 7 * week_number
    GROUP BY g.cohort_week, week_number, cohort_size
"""

USER_ACTIVITY_STREAKS = f"""
    SELECT user_id, sum(days)::INT AS active_days, count(*)::INT AS streaks,
           max(days)::INT AS longest_streak,
           first(first_day ORDER BY days DESC, first_day) AS longest_start,
           coalesce(max(gap), 0)::INT AS longest_gap
    FROM (
        SELECT user_id, min(day) AS first_day, count(*) AS days,
               island - lag(island) OVER (PARTITION BY user_id ORDER BY island) AS gap
        FROM (
            SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS island
            FROM ({_DAILY_USER_ACTIVITY})
        )
        GROUP BY user_id, island
    )
    GROUP BY user_id
"""

USER_HOST_HISTORY = """
    WITH main_hosts AS (
        SELECT user_id, day, first(host ORDER BY requests DESC, host NULLS LAST) AS host
        FROM (
            SELECT user_id, event_time::DATE AS day, host, count(DISTINCT event_time) AS requests
            FROM web_events WHERE user_id IS NOT NULL GROUP BY ALL
        )
        GROUP BY user_id, day
    )
    SELECT user_id, host, min(day) AS start_date, max(day) AS end_date, count(*) AS active_days,
           max(day) = max(max(day)) OVER (PARTITION BY user_id) AS is_current
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
                  - row_number() OVER (PARTITION BY user_id, host ORDER BY day) AS island
        FROM main_hosts
    )
    GROUP BY user_id, host, island
"""

WEB_SESSIONS = f"""
    SELECT user_id, device_id, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS requests, count(DISTINCT host) AS hosts,
           first(host ORDER BY event_time) AS entry_host
    FROM (
        SELECT *, count(*) FILTER (event_time > previous + INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id, device_id ORDER BY event_time) AS session
        FROM (
            SELECT *, lag(event_time) OVER (PARTITION BY user_id, device_id ORDER BY event_time)
                          AS previous
            FROM ({WEB_EVENTS_DEDUP}) WHERE user_id IS NOT NULL AND device_id IS NOT NULL
        )
    )
    GROUP BY user_id, device_id, session
"""

VISITOR_IDENTITY_GROUPS = """
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL
    ),
    labels(user_id, group_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM pairs
        UNION ALL
        SELECT other.user_id, min(changed.group_id)
        FROM labels changed
        JOIN pairs own ON own.user_id = changed.user_id
        JOIN pairs other ON other.device_id = own.device_id
        JOIN recurring.labels held ON held.user_id = other.user_id
        WHERE changed.group_id < held.group_id
        GROUP BY other.user_id
    )
    SELECT * FROM labels
    JOIN (
        SELECT group_id, count(DISTINCT user_id) AS group_users,
               count(DISTINCT device_id) AS group_devices
        FROM labels JOIN pairs USING (user_id) GROUP BY group_id
    ) USING (group_id)
"""

APPROX_HOT_KEYS = """
    SELECT column_name, key_value, count(*) AS rows_estimate
    FROM (
        SELECT unnest(['user_id', 'device_id', 'host']) AS column_name,
               unnest([user_id::VARCHAR, device_id::VARCHAR, host]) AS key_value
        FROM web_events
    )
    GROUP BY column_name, key_value
    HAVING 100 * count(*) >= (SELECT count(*) FROM web_events)
"""

WEB_EVENTS_INGEST = """
    SELECT *, event_time::DATE AS activity_date, received_at::DATE AS delivery_date FROM web_events
"""

_LAST_EVENT_DAY = "(SELECT max(event_time)::DATE FROM web_events)"
_LAST_RUN_DAY = (
    "(SELECT greatest(max(received_at)::DATE, DATE '2023-01-31') FROM web_events)"
)

ACTIVITY_REFRESH_RUN = f"""
    SELECT user_id, device_id, browser_type,
           list(day ORDER BY day DESC) AS device_activity_datelist, current_date_,
           (count(*) FILTER (current_date_ <= DATE '2023-01-31' AND known_on > current_date_))::INT
               AS added_dates
    FROM (
        SELECT user_id, device_id, event_time::DATE AS day, min(received_at)::DATE AS known_on
        FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL
    )
    JOIN (SELECT {_days("DATE '2023-01-30'", _LAST_RUN_DAY)} AS current_date_)
      ON day <= current_date_
    LEFT JOIN ({BROWSERS}) USING (device_id)
    GROUP BY user_id, device_id, browser_type, current_date_
"""

HOST_DATELIST_REPAIR = f"""
    SELECT host, list(day ORDER BY day DESC) AS host_activity_datelist, current_date_,
           (count(*) FILTER (known_on > day))::INT AS added_dates
    FROM (
        SELECT host, event_time::DATE AS day, min(received_at)::DATE AS known_on
        FROM web_events WHERE host IS NOT NULL GROUP BY ALL
    )
    JOIN (SELECT {_days("DATE '2023-01-01'", _LAST_EVENT_DAY)} AS current_date_)
      ON day <= current_date_
    GROUP BY host, current_date_
"""

_MONTHS_TO_DATE = f"""
    SELECT host, date_trunc('month', since)::DATE AS first_day,
           {_days("since", f"least(last_day(since), {_LAST_EVENT_DAY})")} AS current_date_
    FROM (
        SELECT host, min(activity_date) AS since FROM daily
        GROUP BY host, date_trunc('month', activity_date)
    )
"""

HOST_ACTIVITY_REPAIR = f"""
    WITH punctual AS (
        SELECT host, day, count(*) AS hits
        FROM (
            SELECT min(host) AS host, event_time::DATE AS day FROM web_events
            WHERE user_id IS NOT NULL AND received_at::DATE <= event_time::DATE
            GROUP BY user_id, device_id, event_time
        )
        GROUP BY host, day
    )
    SELECT *, (list_sum(hit_array) - (
        SELECT coalesce(sum(hits), 0) FROM punctual p
        WHERE p.host = s.host AND day BETWEEN month_date AND current_date_
    ))::BIGINT AS added_hits
    FROM ({_metric_arrays_sql(_MONTHS_TO_DATE)}) s
"""
