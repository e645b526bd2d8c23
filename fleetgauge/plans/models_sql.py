"""DuckDB SQL for the closed-form anomaly scores and the evaluation data for the trained models."""

from fleetgauge.plans.shared_sql import ACCEPTED_SAMPLES, QUEUE_ROWS, STEP_ROWS

NODE_ANOMALY_SCORES = f"""
    WITH points AS (
        SELECT cluster_name, node, date_trunc('minute', sample_ts) AS minute_start,
               ln(avg(value) FILTER (metric = 'CPUUtilization')) AS x,
               ln(avg(value) FILTER (metric = 'ReadLatency')) AS y,
               ln(avg(value) FILTER (metric = 'WriteLatency')) AS z
        FROM {ACCEPTED_SAMPLES} WHERE value > 0 GROUP BY ALL HAVING x + y + z IS NOT NULL
    ),
    models AS (
        SELECT cluster_name, node, count(*) AS n_minutes, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
               var_pop(x) + 0.001 AS xx, var_pop(y) + 0.001 AS yy, var_pop(z) + 0.001 AS zz,
               covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz
        FROM points GROUP BY ALL
    )
    SELECT cluster_name, node, minute_start, n_minutes,
           1 + (dx * dx * (yy * zz - yz * yz) + dy * dy * (xx * zz - xz * xz) + dz * dz * (xx * yy - xy * xy)
                + 2 * dx * dy * (xz * yz - xy * zz) + 2 * dx * dz * (xy * yz - xz * yy)
                + 2 * dy * dz * (xy * xz - xx * yz))
             / (xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz) + xz * (xy * yz - xz * yy)) AS score
    FROM (SELECT *, x - mx AS dx, y - my AS dy, z - mz AS dz FROM points JOIN models USING (cluster_name, node))
"""

TEST_SPILL_LABELS = f"""
    SELECT cluster_name, query_id, count(*) FILTER (is_diskbased = 't') > 0 AS spilled
    FROM {STEP_ROWS} GROUP BY ALL HAVING min(snapshot_ts) >= TIMESTAMP '2024-03-28'
"""

TEST_RUNTIMES = f"""
    SELECT cluster_name, query_id, max(exec_time) / 1e6 AS exec_seconds
    FROM {QUEUE_ROWS} WHERE exec_time > 0 GROUP BY ALL HAVING min(snapshot_ts) >= TIMESTAMP '2024-03-28'
"""

TRAIN_MEAN_LOG_RUNTIME = f"""
    SELECT avg(log_seconds) AS mean FROM (
        SELECT cluster_name, query_id, ln(1 + max(exec_time) / 1e6) AS log_seconds
        FROM {QUEUE_ROWS} WHERE exec_time > 0 GROUP BY ALL HAVING min(snapshot_ts) < TIMESTAMP '2024-03-28'
    )
"""
