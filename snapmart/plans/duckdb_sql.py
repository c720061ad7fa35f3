"""DuckDB reference SQL for independently validating the published tables' row counts."""

from snapmart.plans.actors.duckdb_sql import ACTOR_RUNS, ACTOR_STATES
from snapmart.plans.web.duckdb_sql import (
    DAILY_DEVICE_ACTIVITY,
    DAILY_HOST_ACTIVITY,
    HITS,
)


def _snapshot_keys_sql(activity_sql: str, keys: str) -> str:
    return f"""
        SELECT DISTINCT {keys}, day FROM ({activity_sql})
        JOIN (VALUES (DATE '2023-01-30'), (DATE '2023-01-31')) days(day) ON activity_date <= day
    """


_ROWS = {
    "actors": ACTOR_STATES,
    "actors_history_scd": ACTOR_RUNS,
    "user_devices_cumulated": _snapshot_keys_sql(
        DAILY_DEVICE_ACTIVITY, "user_id, device_id"
    ),
    "hosts_cumulated": _snapshot_keys_sql(DAILY_HOST_ACTIVITY, "host"),
    "host_activity_reduced": _snapshot_keys_sql(
        f"FROM ({HITS}) WHERE activity_date >= DATE '2023-01-01'", "host"
    ),
}

WAREHOUSE_CATALOG_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _ROWS.items()
)
