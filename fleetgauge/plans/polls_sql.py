"""DuckDB SQL for the collector schedule, outage and polling coverage jobs."""

from fleetgauge.plans.shared_sql import OK_POLLS, QUEUE_ROWS, SCAN_ROWS

SAMPLE_POLLS = """
    SELECT * FROM (
        SELECT cluster_name, snapshot_ts,
               unnest(['user_activity', 'queue_metrics', 'query_profile', 'query_scan_profile', 'schema_disk_usage',
                       'table_usage']) AS report,
               unnest([1, 1, 1, 1, 100, 1000]) AS period, poll_index, ok
        FROM (SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) - 1 AS poll_index
              FROM (SELECT DISTINCT * FROM polls))
    ) WHERE poll_index % period = 0
"""

COLLECTOR_OUTAGES = f"""
    WITH gaps AS (
        SELECT cluster_name, snapshot_ts AS last_ok_ts,
               lead(snapshot_ts) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS next_ok_ts,
               (epoch_us(next_ok_ts) - epoch_us(snapshot_ts)) / 1e6 AS gap_seconds
        FROM {OK_POLLS} QUALIFY gap_seconds > 120
    ),
    seen AS (SELECT DISTINCT cluster_name, snapshot_ts, query_id FROM queue_state),
    counted AS (
        SELECT *, (SELECT count(DISTINCT snapshot_ts) FROM polls p WHERE p.cluster_name = g.cluster_name
                   AND NOT ok AND snapshot_ts > last_ok_ts AND snapshot_ts < next_ok_ts) AS n_failed
        FROM gaps g
    )
    SELECT g.*, count(b.query_id) AS n_in_flight, count(b.query_id) - count(a.query_id) AS n_lost
    FROM counted g
    LEFT JOIN seen b ON b.cluster_name = g.cluster_name AND b.snapshot_ts = last_ok_ts
    LEFT JOIN seen a ON a.cluster_name = g.cluster_name AND a.snapshot_ts = next_ok_ts AND a.query_id = b.query_id
    GROUP BY ALL
"""

POLL_COVERAGE = f"""
    SELECT cluster_name, day, count(*) AS n_logged, count(polled) AS n_polled, count(polled) / count(*) AS coverage,
           coalesce(sum(n_rows), 0)::BIGINT AS rows_scanned,
           coalesce(sum(n_rows) FILTER (polled IS NULL), 0)::BIGINT AS rows_unseen
    FROM (SELECT cluster_name, query_id, min(logged_at)::DATE AS day FROM plan_nodes GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT cluster_name, query_id, true AS polled FROM {QUEUE_ROWS}) USING (cluster_name, query_id)
    LEFT JOIN (SELECT cluster_name, query_id, sum(row_count) AS n_rows FROM {SCAN_ROWS} GROUP BY ALL)
         USING (cluster_name, query_id)
    GROUP BY ALL
"""
