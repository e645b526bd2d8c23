"""DuckDB reference queries for the steps from samples and reports to gauges, points and history rows."""

from fleetgauge.plans.histories_sql import (
    QUERY_HISTORY,
    SCAN_HISTORY,
    SCAN_HISTORY_APPEND,
    TABLE_HISTORY,
)
from fleetgauge.plans.inspect_queries_sql import RUNNING_BY_USER
from fleetgauge.plans.monitoring_sql import (
    ALL_METRICS,
    DISK_METRICS,
    QUEUE_STATE_METRICS,
    USER_ACTIVITY,
    USER_METRICS,
)
from fleetgauge.plans.nodes_sql import (
    CONFIGURED_NODES,
    EXPECTED_READINGS,
    LAGGED_SAMPLES,
)
from fleetgauge.plans.profiles_sql import QUERY_PROFILE
from fleetgauge.plans.shared_sql import (
    ACCEPTED_SAMPLES,
    STEP_ROWS,
    as_gauges,
    unix_seconds,
)

READ_NODE_SAMPLES = f"SELECT * FROM {ACCEPTED_SAMPLES}"

NODE_NAMES = CONFIGURED_NODES

NODE_METRIC_GRID = EXPECTED_READINGS

FILTER_LAGGED_MINUTE = LAGGED_SAMPLES

NODE_METRIC_AVERAGE = f"""
    SELECT cluster_name, snapshot_ts, node, metric, avg(value) FILTER (received_at <= snapshot_ts) AS value
    FROM ({LAGGED_SAMPLES}) GROUP BY ALL
"""


def _minute_means_sql(condition: str) -> str:
    return f"""
        SELECT cluster_name, node, metric, date_trunc('minute', sample_ts) AS minute_start, count(*) AS n_samples,
               avg(value) AS value
        FROM {ACCEPTED_SAMPLES} WHERE {condition} GROUP BY ALL
    """


NODE_MINUTE_WINDOWS = _minute_means_sql("true")

SETTLED_NODE_WINDOWS = _minute_means_sql(
    "received_at BETWEEN sample_ts AND minute_start + INTERVAL 4 MINUTE"
)

TO_METRIC_FRAME = f"""
    SELECT cluster_name, snapshot_ts, 'RunningQueries' AS metric, user_name AS metric_key, n::DOUBLE AS value
    FROM ({RUNNING_BY_USER})
"""

DEFAULT_WHEN_EMPTY = USER_METRICS

UNION_METRICS = f"SELECT * FROM ({ALL_METRICS}) WHERE report IN ('user_activity', 'queue_metrics', 'query_series')"

TO_GAUGES = as_gauges(UNION_METRICS)

EPOCH_SECONDS = f"SELECT DISTINCT cluster_name, snapshot_ts, {unix_seconds('snapshot_ts')} AS epoch FROM polls"

TO_POINTS = f"""
    SELECT 'warehouse.' || metric AS metric, {unix_seconds("snapshot_ts")} AS timestamp, value,
           (CASE WHEN metric_key IS NULL THEN json_object('ClusterIdentifier', cluster_name)
                 ELSE json_object('ClusterIdentifier', cluster_name, 'service_class', metric_key) END)::VARCHAR AS tags
    FROM ({QUEUE_STATE_METRICS})
"""

WRITE_GAUGES = rf"""
    SELECT gauge_name || ':' || value::BIGINT || '|g' AS value FROM ({USER_ACTIVITY})
    WHERE NOT regexp_matches(gauge_name, '[:|\r\n]')
"""

ROUTE_OUTPUTS = f"""
    SELECT cluster_name, sink, metric, count(*) AS n_records
    FROM (SELECT *, 'gauges' AS sink FROM ({QUEUE_STATE_METRICS})
          UNION ALL SELECT *, unnest(['gauges', 'points']) FROM ({DISK_METRICS}))
    GROUP BY ALL
"""

TO_HISTORY_ROWS = f"SELECT * EXCLUDE (snapshot_ts), snapshot_ts AS last_modified_on FROM ({QUERY_PROFILE})"

MERGE_QUERY_HISTORY = f"""
    SELECT h.* REPLACE (r.state AS state)
    FROM ({QUERY_HISTORY}) h JOIN ({TO_HISTORY_ROWS}) r USING (cluster_name, query_id, last_modified_on)
"""

CLOSE_FINISHED_QUERIES = QUERY_HISTORY

ACCUMULATE_DISK_HITS = f"""
    SELECT cluster_name, query_id, count(*) FILTER (is_diskbased = 't') AS num_diskhits,
           min(snapshot_ts) FILTER (is_diskbased = 't') AS first_spill_ts, max(snapshot_ts) AS last_seen_ts
    FROM {STEP_ROWS} GROUP BY ALL
"""

MERGE_SCAN_HISTORY = SCAN_HISTORY

MERGE_TABLE_HISTORY = TABLE_HISTORY

WRITE_HISTORY = SCAN_HISTORY_APPEND
