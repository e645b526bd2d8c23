"""DuckDB SQL reference queries for the disk usage jobs."""

from fleetgauge.plans.shared_sql import OK_POLLS_SEMI_JOIN, OK_POLLS

BLOCK_COUNTS = "SELECT cluster_name, snapshot_ts, tbl AS table_id, count(*) AS mbytes FROM blocks GROUP BY ALL"

CATALOGED_TABLES = """
    SELECT DISTINCT s.cluster_name, s.snapshot_ts, s.id AS table_id, trim(n.object_name, ' ') AS schema_name
    FROM table_slices s
    JOIN catalog_objects t ON t.cluster_name = s.cluster_name AND t.kind = 'table' AND t.oid = s.id
    JOIN catalog_objects n ON n.cluster_name = s.cluster_name AND n.kind = 'schema' AND n.oid = t.relnamespace
    JOIN catalog_objects d ON d.cluster_name = s.cluster_name AND d.kind = 'database' AND d.oid = s.db_id
"""

SCHEMA_DISK_USAGE = f"""
    WITH captures AS (SELECT * FROM {OK_POLLS} SEMI JOIN table_slices USING (cluster_name, snapshot_ts)),
    sizes AS (
        SELECT cluster_name, snapshot_ts, schema_name, sum(mbytes)::BIGINT AS mbytes
        FROM ({CATALOGED_TABLES}) JOIN ({BLOCK_COUNTS}) USING (cluster_name, snapshot_ts, table_id)
        GROUP BY ALL
    )
    SELECT sizes.*, mbytes * 100 / nullif(total_disk_space_mb, 0) AS pct
    FROM sizes JOIN captures USING (cluster_name, snapshot_ts)
    UNION ALL
    SELECT cluster_name, snapshot_ts, 'default', 0, 0 FROM captures ANTI JOIN sizes USING (cluster_name, snapshot_ts)
"""

CARRY_FORWARD = f"""
    WITH disk AS ({SCHEMA_DISK_USAGE}),
    sourced AS (
        SELECT p.cluster_name, p.snapshot_ts, max(d.snapshot_ts) AS source_ts
        FROM polls p JOIN disk d ON d.cluster_name = p.cluster_name AND d.snapshot_ts <= p.snapshot_ts
        GROUP BY ALL
    )
    SELECT s.cluster_name, s.snapshot_ts, schema_name, source_ts, mbytes, pct
    FROM sourced s JOIN disk d ON d.cluster_name = s.cluster_name AND d.snapshot_ts = s.source_ts
"""

SCHEMA_GROWTH = f"""
    WITH disk AS ({SCHEMA_DISK_USAGE}),
    steps AS (
        SELECT *, lag(snapshot_ts) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS prev_ts
        FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM disk)
        QUALIFY prev_ts IS NOT NULL
    ),
    later AS (SELECT * FROM steps JOIN disk USING (cluster_name, snapshot_ts) WHERE mbytes > 0),
    earlier AS (
        SELECT s.*, schema_name, mbytes
        FROM steps s JOIN disk d ON d.cluster_name = s.cluster_name AND d.snapshot_ts = s.prev_ts
        WHERE mbytes > 0
    )
    SELECT cluster_name, snapshot_ts, schema_name, prev_ts,
           coalesce(l.mbytes, 0) AS mbytes, coalesce(e.mbytes, 0) AS prev_mbytes,
           CASE WHEN e.mbytes IS NULL THEN 'new' WHEN l.mbytes IS NULL THEN 'gone' ELSE 'kept' END AS status,
           (coalesce(l.mbytes, 0) - coalesce(e.mbytes, 0))
               / ((epoch_us(snapshot_ts) - epoch_us(prev_ts)) / 86400e6) AS mb_per_day
    FROM later l FULL JOIN earlier e USING (cluster_name, snapshot_ts, prev_ts, schema_name)
"""

ROW_TOTALS = """
    SELECT cluster_name, snapshot_ts, id AS table_id, max(trim(table_name, ' ')) AS tablename, count(*) AS n_slices,
           sum(row_count)::BIGINT AS total_rows, max(row_count) AS max_slice_rows
    FROM table_slices GROUP BY ALL
"""

TABLE_STORAGE = f"""
    SELECT * FROM ({ROW_TOTALS}) JOIN ({BLOCK_COUNTS}) USING (cluster_name, snapshot_ts, table_id) {OK_POLLS_SEMI_JOIN}
"""

SLICE_DISK_BALANCE = f"""
    WITH cells AS (SELECT cluster_name, snapshot_ts, slice, tbl, count(*) AS n FROM blocks {OK_POLLS_SEMI_JOIN} GROUP BY ALL)
    SELECT cluster_name, snapshot_ts, slice, sum(n)::BIGINT AS mbytes,
           sum(n) / avg(sum(n)) OVER (PARTITION BY cluster_name, snapshot_ts) AS balance,
           first(tbl ORDER BY n DESC, tbl) AS top_table_id, max(n) AS top_table_mbytes
    FROM cells GROUP BY cluster_name, snapshot_ts, slice
"""

DISK_FULL_FORECAST = f"""
    WITH sizes AS (
        SELECT cluster_name, snapshot_ts, total_disk_space_mb, count(*) AS mbytes,
               epoch_us(snapshot_ts)::HUGEINT AS t
        FROM blocks JOIN {OK_POLLS} USING (cluster_name, snapshot_ts)
        GROUP BY cluster_name, snapshot_ts, total_disk_space_mb
    ),
    fitted AS (
        SELECT cluster_name, count(*) AS n_captures, max(snapshot_ts) AS last_ts,
               last(mbytes ORDER BY snapshot_ts) AS used_mb,
               last(total_disk_space_mb ORDER BY snapshot_ts) AS capacity_mb,
               (count(*) * sum(t * mbytes) - sum(t) * sum(mbytes))
                   / nullif(count(*) * sum(t * t) - sum(t) * sum(t), 0) * 86400e6 AS mb_per_day
        FROM sizes GROUP BY ALL
    )
    SELECT *, CASE WHEN mb_per_day > 0 AND capacity_mb > 0
                   THEN greatest((capacity_mb - used_mb) / mb_per_day, 0) END AS days_to_full
    FROM fitted
"""
