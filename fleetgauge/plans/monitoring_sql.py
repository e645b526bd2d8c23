"""DuckDB SQL for the gauges and points exported by the monitoring jobs."""

from fleetgauge.plans.histories_sql import QUERY_HISTORY, SCAN_HISTORY, TABLE_HISTORY
from fleetgauge.plans.nodes_sql import NODE_METRICS
from fleetgauge.plans.shared_sql import (
    OK_POLLS_SEMI_JOIN,
    POLLS_NUMBERED_WITH_GAPS,
    QUEUE_ROWS,
    STEP_ROWS,
    as_gauges,
    unix_seconds,
    with_default_metrics,
)
from fleetgauge.plans.storage_sql import CARRY_FORWARD

USER_METRICS = with_default_metrics(
    f"""
    SELECT cluster_name, snapshot_ts, 'RunningQueries' AS metric, rtrim(user_name, ' ') AS metric_key,
           count(*)::DOUBLE AS value
    FROM (SELECT DISTINCT * FROM recent_queries) {OK_POLLS_SEMI_JOIN}
    WHERE rtrim(status, ' ') = 'Running' AND user_name IS NOT NULL GROUP BY ALL
    """,
    ["RunningQueries"],
)

_QUEUE_MEASURES = {
    "WlmRunningQueries": ("Running", "count(*)"),
    "WlmRunningQueriesAvgTime": ("Running", "avg(exec_time)"),
    "WlmQueuedQueries": ("QueuedWaiting", "count(*)"),
    "WlmQueuedQueriesAvgTime": ("QueuedWaiting", "avg(queue_time)"),
    "WlmReturningQueries": ("Returning", "count(*)"),
    "WlmReturningQueriesAvgTime": ("Returning", "avg(exec_time)"),
}

QUEUE_STATE_METRICS = with_default_metrics(
    " UNION ALL ".join(f"""
        SELECT cluster_name, snapshot_ts, '{metric}' AS metric, service_class::VARCHAR AS metric_key,
               {agg_expr}::DOUBLE AS value
        FROM {QUEUE_ROWS} WHERE state = '{state}' GROUP BY ALL HAVING {agg_expr} IS NOT NULL
        """ for metric, (state, agg_expr) in _QUEUE_MEASURES.items()),
    list(_QUEUE_MEASURES),
)

QUERY_METRICS = f"""
    SELECT * FROM (
        SELECT cluster_name, snapshot_ts, 'QueryLevelMetrics.' || query_id AS metric,
               unnest(['workmem', 'num_diskhits']) AS metric_key,
               unnest([sum(workmem) / 1e9, count(*) FILTER (is_diskbased = 't')]) AS value
        FROM (SELECT DISTINCT cluster_name, snapshot_ts, query_id FROM {QUEUE_ROWS})
        LEFT JOIN {STEP_ROWS} USING (cluster_name, snapshot_ts, query_id)
        GROUP BY cluster_name, snapshot_ts, query_id
    ) WHERE value IS NOT NULL
"""

DISK_METRICS = f"""
    SELECT cluster_name, snapshot_ts, 'DiskSchemaUsage' AS metric,
           CASE WHEN mbytes > 0 THEN schema_name END AS metric_key, pct AS value
    FROM ({CARRY_FORWARD}) WHERE pct IS NOT NULL
"""

ALL_METRICS = " UNION ALL ".join(
    f"SELECT '{report}' AS report, * FROM ({metrics_sql})"
    for report, metrics_sql in {
        "user_activity": USER_METRICS,
        "queue_metrics": QUEUE_STATE_METRICS,
        "query_series": QUERY_METRICS,
        "node_health": NODE_METRICS,
        "carry_forward": DISK_METRICS,
    }.items()
)

USER_ACTIVITY = as_gauges(USER_METRICS)

QUEUE_METRICS = as_gauges(QUEUE_STATE_METRICS)

QUERY_SERIES = as_gauges(QUERY_METRICS)

SNAPSHOT_GAUGES = (
    f"({USER_ACTIVITY}) UNION ALL ({QUEUE_METRICS}) UNION ALL ({QUERY_SERIES})"
)

NODE_HEALTH = as_gauges(NODE_METRICS)

EXPORTABLE_GAUGES = rf"""
    SELECT cluster_name, snapshot_ts, gauge_name, value FROM ({as_gauges(ALL_METRICS)})
    WHERE NOT regexp_matches(gauge_name, '[:|\r\n]')
"""

POINT_FIELDS = f"""
    'warehouse.' || metric AS metric, {unix_seconds("snapshot_ts")} AS timestamp, value, cluster_name AS cluster_tag
"""

DISK_USAGE_POINTS = f"""
    SELECT {POINT_FIELDS}, metric_key AS schema_tag,
           count(*) OVER (PARTITION BY cluster_name, snapshot_ts) AS batch_size
    FROM ({DISK_METRICS})
"""

QUEUE_AND_NODE_POINTS = " UNION ALL ".join(
    f"""
    SELECT {POINT_FIELDS}, CASE WHEN metric_key IS NOT NULL THEN '{tag}' END AS tag_name, metric_key AS tag_value
    FROM ({metrics_sql})
    """
    for tag, metrics_sql in {
        "service_class": QUEUE_STATE_METRICS,
        "Node": NODE_METRICS,
    }.items()
)

HISTORY_RECORDS = f"""
    SELECT cluster_name, 'history' AS sink, 'query_history' AS report, last_modified_on AS snapshot_ts,
           query_id::VARCHAR AS name, state AS item, num_diskhits::DOUBLE AS value FROM ({QUERY_HISTORY})
    UNION ALL SELECT cluster_name, 'history', 'scan_history', last_modified_on, query_id || '/' || queue, tablename,
                     rows_scan FROM ({SCAN_HISTORY})
    UNION ALL SELECT cluster_name, 'history', 'table_history', last_modified_on, schemaname, tablename, m1_num_scan
              FROM ({TABLE_HISTORY})
"""

MONITORING_RECORDS = f"""
    SELECT cluster_name, 'gauges' AS sink, report, snapshot_ts, metric AS name, metric_key AS item, value
    FROM ({as_gauges(ALL_METRICS)})
    UNION ALL SELECT cluster_name, 'points', 'disk_usage_points', snapshot_ts, metric, metric_key, value
              FROM ({DISK_METRICS})
    UNION ALL {HISTORY_RECORDS}
"""

MONITORING_RUN = f"""
    SELECT cluster_name, sink, report, count(*) AS n_records, {unix_seconds("min(ts)")} AS first_epoch,
           {unix_seconds("max(ts)")} AS last_epoch
    FROM (
        SELECT cluster_name, 'gauges' AS sink, report, snapshot_ts AS ts FROM ({ALL_METRICS})
        UNION ALL SELECT cluster_name, 'points', 'disk_usage_points', snapshot_ts FROM ({DISK_METRICS})
        UNION ALL SELECT cluster_name, 'history', 'query_history', last_modified_on FROM ({QUERY_HISTORY})
        UNION ALL SELECT cluster_name, 'history', 'scan_history', last_modified_on FROM ({SCAN_HISTORY})
        UNION ALL SELECT cluster_name, 'history', 'table_history', last_modified_on FROM ({TABLE_HISTORY})
    ) GROUP BY cluster_name, sink, report
"""

GAUGE_ALERTS = f"""
    WITH rules(rule, metric, above, min_polls) AS (
        VALUES ('processor saturated', 'CPUUtilization', 80, 3), ('disk nearly full', 'PercentageDiskSpaceUsed', 85, 3),
               ('queue congested', 'WlmQueuedQueries', 2, 3), ('long waits', 'WlmQueuedQueriesAvgTime', 60000000, 2)
    ),
    breaches AS (
        SELECT *, n - row_number() OVER (PARTITION BY cluster_name, rule, metric_key ORDER BY n) AS island
        FROM (({QUEUE_STATE_METRICS}) UNION ALL ({NODE_METRICS}))
        JOIN rules USING (metric) JOIN {POLLS_NUMBERED_WITH_GAPS} USING (cluster_name, snapshot_ts)
        WHERE value > above
    )
    SELECT cluster_name, rule, metric, metric_key, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
           count(*) AS n_polls, max(value) AS peak_value
    FROM breaches GROUP BY cluster_name, rule, metric, metric_key, island HAVING count(*) >= max(min_polls)
"""
