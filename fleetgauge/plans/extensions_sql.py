"""DuckDB reference queries for the two example metrics."""

from fleetgauge.plans.shared_sql import (
    QUEUE_ROWS,
    STEP_ROWS,
    as_gauges,
    with_default_metrics,
)

SQL_METRIC = f"""
    SELECT cluster_name, snapshot_ts, service_class, count(*) AS n_queries,
           sum(coalesce(slot_count, 0))::BIGINT AS slots, max(exec_time) / 1e6 AS longest_seconds
    FROM {QUEUE_ROWS} WHERE state = 'Running' AND exec_time >= 300000000 GROUP BY ALL
"""

_SPILLED_STEPS = f"""
    SELECT cluster_name, snapshot_ts, 'SpilledSteps' AS metric, step_label AS metric_key, count(*)::DOUBLE AS value
    FROM {STEP_ROWS} WHERE is_diskbased = 't' AND step_label IS NOT NULL GROUP BY ALL
"""

CUSTOM_METRIC = as_gauges(with_default_metrics(_SPILLED_STEPS, ["SpilledSteps"]))
