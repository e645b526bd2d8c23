"""DuckDB SQL for the node metric jobs. For the percentile job, the query returns the underlying sample values."""

from fleetgauge.plans.profiles_sql import QUERY_PROFILE
from fleetgauge.plans.shared_sql import (
    ACCEPTED_SAMPLES,
    HARDWARE_METRIC_UNITS,
    OK_POLLS,
    QUEUE_ROWS,
    STEP_ROWS,
)

CONFIGURED_NODES = """
    SELECT cluster_name, snapshot_ts, CASE WHEN i = num_nodes - 1 THEN 'Leader' ELSE 'Compute-' || i END AS node
    FROM (SELECT *, unnest(range(num_nodes)) AS i FROM (SELECT DISTINCT * FROM polls))
"""

EXPECTED_READINGS = f"SELECT *, unnest((SELECT list(metric) FROM {HARDWARE_METRIC_UNITS})) AS metric FROM ({CONFIGURED_NODES})"

LAGGED_SAMPLES = f"""
    SELECT cluster_name, snapshot_ts, node, metric, sample_ts, value, received_at
    FROM ({CONFIGURED_NODES}) JOIN {ACCEPTED_SAMPLES} USING (cluster_name, node)
    WHERE sample_ts >= snapshot_ts - INTERVAL 4 MINUTE AND sample_ts < snapshot_ts - INTERVAL 3 MINUTE
"""

NODE_METRICS = f"""
    SELECT cluster_name, snapshot_ts, metric, node AS metric_key, avg(value) AS value
    FROM ({LAGGED_SAMPLES}) WHERE received_at <= snapshot_ts GROUP BY ALL
"""

MISSING_NODE_METRICS = f"""
    SELECT cluster_name, snapshot_ts, node, metric, CASE WHEN count(value) > 0 THEN 'late' ELSE 'absent' END AS reason
    FROM ({EXPECTED_READINGS}) LEFT JOIN ({LAGGED_SAMPLES}) USING (cluster_name, snapshot_ts, node, metric)
    GROUP BY ALL HAVING count(*) FILTER (received_at <= snapshot_ts) = 0
"""

NODE_METRIC_DOWNSAMPLE = " UNION ALL ".join(
    f"""
    SELECT '{resolution}' AS resolution, cluster_name, node, metric,
           time_bucket(INTERVAL {bucket_size}, sample_ts) AS bucket_start, count(*) AS n_samples, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS avg_value, last(value ORDER BY sample_ts, value) AS last_value
    FROM {ACCEPTED_SAMPLES} GROUP BY ALL
    """
    for resolution, bucket_size in {
        "5m": "5 MINUTE",
        "1h": "1 HOUR",
        "1d": "1 DAY",
    }.items()
)

NODE_METRIC_VALUES = f"""
    SELECT metric, CASE WHEN node = 'Leader' THEN 'leader' ELSE 'compute' END AS node_role, list(value) AS observed
    FROM {ACCEPTED_SAMPLES} GROUP BY ALL
"""

NODE_IMBALANCE = f"""
    WITH means AS (
        SELECT cluster_name, metric, date_trunc('hour', sample_ts) AS hour_start, node, avg(value) AS node_mean
        FROM {ACCEPTED_SAMPLES} WHERE starts_with(node, 'Compute-') GROUP BY ALL
    )
    SELECT *, CASE WHEN peer_mean > 0 THEN node_mean / peer_mean END AS ratio
    FROM (SELECT n.*, count(p.node) AS n_peers, avg(p.node_mean) AS peer_mean
          FROM means n
          LEFT JOIN means p ON p.cluster_name = n.cluster_name AND p.metric = n.metric
                           AND p.hour_start = n.hour_start AND p.node <> n.node
          GROUP BY ALL)
"""

CLUSTER_LOAD_TIMELINE = f"""
    WITH users AS (
        SELECT cluster_name, snapshot_ts, count(DISTINCT rtrim(user_name, ' ')) AS n_users
        FROM recent_queries WHERE rtrim(status, ' ') = 'Running' GROUP BY ALL
    ),
    software AS (
        SELECT cluster_name, snapshot_ts, coalesce(max(n_users), 0) AS n_users,
               count(*) FILTER (state = 'Running') AS n_running, count(*) FILTER (state = 'QueuedWaiting') AS n_waiting,
               count(*) FILTER (state = 'Returning') AS n_returning, coalesce(sum(workmem), 0) AS workmem,
               coalesce(sum(num_diskhits), 0)::BIGINT AS num_diskhits
        FROM {OK_POLLS}
        LEFT JOIN users USING (cluster_name, snapshot_ts)
        LEFT JOIN ({QUERY_PROFILE}) USING (cluster_name, snapshot_ts)
        GROUP BY ALL
    ),
    hardware AS (
        SELECT cluster_name, snapshot_ts, avg(value) FILTER (metric = 'CPUUtilization') AS cpu_pct,
               max(value) FILTER (metric = 'PercentageDiskSpaceUsed') AS disk_pct,
               max(value) FILTER (metric = 'WriteLatency') AS write_latency
        FROM ({NODE_METRICS}) WHERE metric_key <> 'Leader' GROUP BY ALL
    )
    SELECT * FROM software LEFT JOIN hardware USING (cluster_name, snapshot_ts)
"""

LOAD_HARDWARE_CORRELATION = f"""
    WITH loads AS (
        SELECT cluster_name, date_trunc('minute', snapshot_ts) AS clock_minute,
               unnest(['running', 'spills']) AS load_kind, unnest([coalesce(running, 0), coalesce(spills, 0)]) AS x
        FROM {OK_POLLS}
        LEFT JOIN (SELECT cluster_name, snapshot_ts, count(*) AS running FROM {QUEUE_ROWS} WHERE state = 'Running'
                   GROUP BY ALL) USING (cluster_name, snapshot_ts)
        LEFT JOIN (SELECT cluster_name, snapshot_ts, count(*) AS spills FROM {STEP_ROWS} WHERE is_diskbased = 't'
                   GROUP BY ALL) USING (cluster_name, snapshot_ts)
    ),
    levels AS (
        SELECT cluster_name, date_trunc('minute', sample_ts) AS clock_minute, metric, avg(value) AS y
        FROM {ACCEPTED_SAMPLES} WHERE starts_with(node, 'Compute-') GROUP BY ALL
    )
    SELECT cluster_name, load_kind, metric, count(*) AS n_polls,
           CASE WHEN count(*) >= 3 AND max(x) - min(x) > 1e-9 * max(abs(x)) AND max(y) - min(y) > 1e-9 * max(abs(y))
                THEN round(corr(x, y), 6) END AS correlation
    FROM loads JOIN levels USING (cluster_name, clock_minute) GROUP BY ALL
"""
