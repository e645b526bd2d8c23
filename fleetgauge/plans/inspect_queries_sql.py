"""DuckDB SQL for the intermediate steps of the user, queue and query reports."""

from fleetgauge.plans.profiles_sql import (
    QUERY_PROFILE,
    QUERY_SCAN_PROFILE,
    RUNNING_SCANS,
    UNFILLED_PROFILE,
)
from fleetgauge.plans.shared_sql import LOCAL_START, POLLED_QUERIES

_POLLED_QUERY = "cluster_name, snapshot_ts, query_id"

FILTER_RUNNING = (
    "SELECT DISTINCT * FROM recent_queries WHERE rtrim(status, ' ') = 'Running'"
)

RUNNING_BY_USER = f"""
    SELECT cluster_name, snapshot_ts, rtrim(user_name, ' ') AS user_name, count(*) AS n
    FROM (SELECT DISTINCT * FROM ({FILTER_RUNNING})) WHERE user_name IS NOT NULL GROUP BY ALL
"""


def _filter_state_sql(state: str) -> str:
    return f"SELECT DISTINCT * FROM queue_state WHERE rtrim(state, ' ') = '{state}'"


def _queue_aggregate_sql(state: str, agg_expr: str) -> str:
    return f"SELECT cluster_name, snapshot_ts, service_class, {agg_expr} FROM ({_filter_state_sql(state)}) GROUP BY ALL"


FILTER_QUEUE_STATE = _filter_state_sql("QueuedWaiting")

QUEUE_RUNNING_COUNT = _queue_aggregate_sql("Running", "count(*) AS n")
QUEUE_WAITING_COUNT = _queue_aggregate_sql("QueuedWaiting", "count(*) AS n")
QUEUE_RETURNING_COUNT = _queue_aggregate_sql("Returning", "count(*) AS n")
QUEUE_RUNNING_TIME = _queue_aggregate_sql("Running", "avg(exec_time) AS avg_us")
QUEUE_WAITING_TIME = _queue_aggregate_sql("QueuedWaiting", "avg(queue_time) AS avg_us")
QUEUE_RETURNING_TIME = _queue_aggregate_sql("Returning", "avg(exec_time) AS avg_us")

TO_LOCAL_TIME = f"SELECT {_POLLED_QUERY}, wlm_start_time, {LOCAL_START} AS starttime FROM {POLLED_QUERIES}"

SCALE_UNITS = f"SELECT {_POLLED_QUERY}, queue_time, exec_time FROM ({UNFILLED_PROFILE})"

JOIN_USERS = """
    SELECT DISTINCT s.cluster_name, snapshot_ts, query_id, segment, step, userid, trim(object_name, ' ') AS username
    FROM query_steps s
    LEFT JOIN catalog_objects u ON u.cluster_name = s.cluster_name AND u.kind = 'user' AND u.oid = s.userid
"""

JOIN_STEPS = (
    f"SELECT {_POLLED_QUERY}, workmem, num_diskhits, username FROM ({UNFILLED_PROFILE})"
)
QUERY_WORKMEM = f"SELECT {_POLLED_QUERY}, workmem FROM ({UNFILLED_PROFILE})"
QUERY_DISK_HITS = f"SELECT {_POLLED_QUERY}, num_diskhits FROM ({UNFILLED_PROFILE})"

FILTER_BROADCAST_PLANS = (
    "SELECT DISTINCT * FROM plan_nodes WHERE plannode LIKE '%DS_BCAST_INNER%'"
)

JOIN_RUNNING_PLANS = f"""
    SELECT cluster_name, query_id, nodeid, plannode, logged_at, max(snapshot_ts) AS last_running_ts
    FROM plan_nodes JOIN {POLLED_QUERIES} USING (cluster_name, query_id)
    WHERE state = 'Running' AND logged_at <= snapshot_ts GROUP BY ALL
"""

INNER_BROADCAST_COUNT = f"""
    SELECT cluster_name, query_id, count(*) AS inner_bcast_count
    FROM ({JOIN_RUNNING_PLANS}) WHERE plannode LIKE '%DS_BCAST_INNER%' GROUP BY ALL
"""

BROADCAST_ROWS = """
    SELECT cluster_name, query_id, sum(row_count)::BIGINT AS bcast_rows
    FROM (SELECT DISTINCT * FROM broadcasts) GROUP BY ALL
"""

JOIN_BROADCAST_ROWS = f"SELECT {_POLLED_QUERY}, bcast_rows FROM ({UNFILLED_PROFILE})"
JOIN_BROADCAST_COUNTS = (
    f"SELECT {_POLLED_QUERY}, inner_bcast_count FROM ({UNFILLED_PROFILE})"
)

FILL_QUERY_NULLS = f"""
    SELECT filled.*, filled IS DISTINCT FROM unfilled AS was_filled
    FROM ({QUERY_PROFILE}) filled JOIN ({UNFILLED_PROFILE}) unfilled USING ({_POLLED_QUERY})
"""

SORT_QUERY_PROFILE = f"SELECT * FROM ({QUERY_PROFILE}) ORDER BY {_POLLED_QUERY}"

JOIN_RUNNING_SCANS = f"""
    SELECT cluster_name, query_id, snapshot_ts, tablename, count(*) AS n_scans,
           count(*) FILTER (is_rrscan = 't') AS n_ranged, count(row_count) AS n_counted,
           sum(row_count)::DOUBLE AS total_rows, count(secs) AS n_finished, sum(secs)::BIGINT AS total_seconds
    FROM ({RUNNING_SCANS}) GROUP BY ALL
"""

RANGE_SCAN_PCT = (
    f"SELECT {_POLLED_QUERY}, tablename, range_scan_pct FROM ({QUERY_SCAN_PROFILE})"
)
SCAN_AVERAGES = f"SELECT {_POLLED_QUERY}, tablename, rows_scan, avg_time FROM ({QUERY_SCAN_PROFILE})"

SORT_SCAN_PROFILE = (
    f"SELECT * FROM ({QUERY_SCAN_PROFILE}) ORDER BY {_POLLED_QUERY}, tablename"
)
