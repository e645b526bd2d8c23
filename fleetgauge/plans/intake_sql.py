"""DuckDB SQL for the summary counts returned by the ingestion jobs."""

from fleetgauge.plans.shared_sql import (
    HARDWARE_METRIC_UNITS,
    OK_POLLS_SEMI_JOIN,
    REPORT_TIME,
)

# Table name -> (event-time column, space-padded columns).
_TABLES = {
    "polls": ("snapshot_ts", []),
    "recent_queries": ("snapshot_ts", ["user_name", "status"]),
    "queue_state": ("snapshot_ts", ["state"]),
    "query_steps": ("snapshot_ts", []),
    "scans": ("starttime", ["perm_table_name"]),
    "broadcasts": ("logged_at", []),
    "plan_nodes": ("logged_at", []),
    "catalog_objects": ("NULL", ["object_name"]),
    "table_slices": ("snapshot_ts", ["table_name"]),
    "blocks": ("snapshot_ts", []),
    "table_info": ("snapshot_ts", ["schema_name", "table_name"]),
    "node_samples": ("sample_ts", []),
}


def _has_padding_sql(columns: list[str]) -> str:
    return " OR ".join(f"ends_with({column}, ' ')" for column in columns) or "false"


TELEMETRY_INGEST = " UNION ALL ".join(f"""
    SELECT '{table}' AS relation, cluster_name, sum(n_copies)::BIGINT AS n_read, count(*) AS n_stored,
           count(*) FILTER ({_has_padding_sql(padded_cols)}) AS n_trimmed, count(DISTINCT {time_col}::DATE) AS n_days
    FROM (SELECT *, count(*) AS n_copies FROM {table} GROUP BY ALL) GROUP BY cluster_name
    """ for table, (time_col, padded_cols) in _TABLES.items())

DROP_FAILED_POLLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS relation, cluster_name,
           CASE ok WHEN true THEN 'kept' WHEN false THEN 'failed' ELSE 'unlisted' END AS verdict,
           count(*) AS n_rows, count(DISTINCT snapshot_ts) AS n_polls, max(snapshot_ts) AS last_ts
    FROM (SELECT DISTINCT * FROM {table}) LEFT JOIN (SELECT DISTINCT * FROM polls) USING (cluster_name, snapshot_ts)
    GROUP BY ALL
    """
    for table in (
        "recent_queries",
        "queue_state",
        "query_steps",
        "table_slices",
        "blocks",
        "table_info",
    )
)

NODE_SAMPLE_INTAKE = f"""
    SELECT cluster_name, metric,
           CASE WHEN p.unit IS NULL THEN 'unknown_metric' WHEN s.unit IS DISTINCT FROM p.unit THEN 'wrong_unit'
                WHEN node IS NULL THEN 'no_node' WHEN isfinite(value) THEN 'accepted' ELSE 'no_value' END AS verdict,
           count(*) AS n_samples, sum(n_copies - 1)::BIGINT AS n_repeats,
           count(*) FILTER (received_at > sample_ts + INTERVAL 3 MINUTE) AS n_late
    FROM (SELECT *, count(*) AS n_copies FROM node_samples GROUP BY ALL) s LEFT JOIN {HARDWARE_METRIC_UNITS} p USING (metric)
    GROUP BY ALL
"""

_RETENTION_CUTOFFS = f"""(
    SELECT cluster_name, min(last_read) AS boundary
    FROM (SELECT cluster_name, kind, max(snapshot_ts) AS last_read
          FROM (SELECT cluster_name, snapshot_ts, 'disk' AS kind FROM table_slices
                UNION SELECT cluster_name, snapshot_ts, 'tables' FROM table_info) {OK_POLLS_SEMI_JOIN}
          WHERE snapshot_ts <= {REPORT_TIME} GROUP BY ALL)
    GROUP BY ALL
)"""

_EFFECTIVE_CUTOFF = f"coalesce(boundary, {REPORT_TIME})"

_IS_RETAINED_QUERY = f"""(cluster_name, query_id) IN (
    SELECT (cluster_name, query_id) FROM queue_state LEFT JOIN {_RETENTION_CUTOFFS} USING (cluster_name)
    WHERE snapshot_ts >= {_EFFECTIVE_CUTOFF}
)"""

_RETENTION_PREDICATES = dict.fromkeys(
    _TABLES, f"snapshot_ts >= {_EFFECTIVE_CUTOFF}"
) | {
    "catalog_objects": "true",
    "node_samples": f"sample_ts >= {_EFFECTIVE_CUTOFF} - INTERVAL 4 MINUTE",
    "scans": f"starttime >= {_EFFECTIVE_CUTOFF} - INTERVAL 31 DAY OR {_IS_RETAINED_QUERY}",
    "broadcasts": f"logged_at >= {_EFFECTIVE_CUTOFF} OR {_IS_RETAINED_QUERY}",
    "plan_nodes": f"logged_at >= {_EFFECTIVE_CUTOFF} OR {_IS_RETAINED_QUERY}",
}

ARCHIVE_RETENTION = " UNION ALL ".join(f"""
    SELECT '{table}' AS relation, cluster_name, count(*) FILTER (stays) AS n_kept,
           count(*) FILTER (NOT stays) AS n_expired, min({time_col}::TIMESTAMP) FILTER (stays) AS oldest_ts
    FROM (SELECT DISTINCT *, {_RETENTION_PREDICATES[table]} AS stays FROM {table} LEFT JOIN {_RETENTION_CUTOFFS} USING (cluster_name))
    GROUP BY cluster_name
    """ for table, (time_col, _) in _TABLES.items())
