"""Fragments of DuckDB SQL that several jobs' statements share.

The statements take the plainest route, such as joining before grouping, so that they check the jobs' faster ones.
"""

OK_POLLS = "(SELECT DISTINCT * FROM polls WHERE ok)"

OK_POLLS_SEMI_JOIN = f"SEMI JOIN {OK_POLLS} USING (cluster_name, snapshot_ts)"

# The number `n` skips a value wherever ok polls are more than five minutes apart.
POLLS_NUMBERED_WITH_GAPS = f"""(
    SELECT cluster_name, snapshot_ts, sum(step) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS n
    FROM (SELECT *, CASE WHEN lag(snapshot_ts) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts)
                              >= snapshot_ts - INTERVAL 5 MINUTE THEN 1 ELSE 2 END AS step
          FROM {OK_POLLS})
)"""

QUEUE_ROWS = f"""(
    SELECT * REPLACE (rtrim(state, ' ') AS state) FROM (SELECT DISTINCT * FROM queue_state) {OK_POLLS_SEMI_JOIN}
)"""

STEP_ROWS = f"(SELECT DISTINCT * FROM query_steps {OK_POLLS_SEMI_JOIN})"

POLLED_QUERIES = f"""(
    SELECT * FROM {QUEUE_ROWS}
    QUALIFY row_number() OVER (
        PARTITION BY cluster_name, snapshot_ts, query_id
        ORDER BY state DESC, service_class DESC, exec_time DESC NULLS LAST, queue_time DESC NULLS LAST,
                 slot_count DESC NULLS LAST, wlm_start_time DESC NULLS LAST
    ) = 1
)"""

LOCAL_START = "timezone('Asia/Calcutta', timezone('UTC', wlm_start_time))"

SCAN_ROWS = """(
    SELECT *, trim(perm_table_name, ' ') AS tablename,
           CASE WHEN endtime > TIMESTAMP '2001-01-01'
                THEN date_diff('second', date_trunc('second', starttime), date_trunc('second', endtime)) END AS secs
    FROM (SELECT DISTINCT * FROM scans)
)"""

BROADCAST_LINES = (
    "(SELECT DISTINCT * FROM plan_nodes WHERE plannode LIKE '%DS_BCAST_INNER%')"
)

HARDWARE_METRIC_UNITS = """(
    SELECT * FROM (VALUES
        ('CPUUtilization', 'Percent'), ('PercentageDiskSpaceUsed', 'Percent'),
        ('NetworkReceiveThroughput', 'Bytes/Second'), ('NetworkTransmitThroughput', 'Bytes/Second'),
        ('ReadThroughput', 'Bytes/Second'), ('WriteThroughput', 'Bytes/Second'),
        ('ReadIOPS', 'Count/Second'), ('WriteIOPS', 'Count/Second'),
        ('ReadLatency', 'Seconds'), ('WriteLatency', 'Seconds')
    ) pairs(metric, unit)
)"""

ACCEPTED_SAMPLES = f"""(
    SELECT DISTINCT * FROM node_samples SEMI JOIN {HARDWARE_METRIC_UNITS} USING (metric, unit)
    WHERE node IS NOT NULL AND isfinite(value)
)"""

HORIZON_LENGTHS = {
    "m1": "1 MONTH",
    "w1": "7 DAY",
    "d1": "24 HOUR",
    "h6": "6 HOUR",
    "h3": "3 HOUR",
}

REPORT_TIME = "TIMESTAMP '2024-03-31 12:00:00'"


def unix_seconds(ts: str) -> str:
    """Whole Unix seconds, rounded down."""
    return f"epoch(date_trunc('second', {ts}))::BIGINT"


def with_default_metrics(metrics: str, names: list[str]) -> str:
    """A metric frame plus a keyless 0 for each ok poll and name that it lacks."""
    return f"""
        WITH found AS ({metrics})
        SELECT * FROM found
        UNION ALL
        SELECT cluster_name, snapshot_ts, metric, NULL, 0
        FROM (SELECT cluster_name, snapshot_ts, unnest({names}) AS metric FROM {OK_POLLS})
        ANTI JOIN found USING (cluster_name, snapshot_ts, metric)
    """


def as_gauges(metrics: str) -> str:
    """A metric frame with default keys and gauge names."""
    return f"""
        SELECT *, concat_ws('.', 'warehouse', metric, metric_key, cluster_name) AS gauge_name
        FROM (SELECT * REPLACE (coalesce(metric_key, 'default') AS metric_key) FROM ({metrics}))
    """
