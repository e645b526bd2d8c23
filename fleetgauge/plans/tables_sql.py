"""DuckDB SQL reference queries for the table jobs."""

from fleetgauge.plans.shared_sql import HORIZON_LENGTHS, OK_POLLS_SEMI_JOIN, SCAN_ROWS

LISTED_TABLES = f"""
    SELECT cluster_name, table_id, snapshot_ts AS as_of, trim(schema_name, ' ') AS schemaname,
           trim(table_name, ' ') AS tablename, pct_used AS pct_mem_used, unsorted AS unsorted_rows,
           stats_off AS statistics, encoded AS is_encoded, diststyle,
           CASE WHEN contains(sortkey1, 'INTERLEAVED') THEN 'INTERLEAVED' ELSE sortkey1 END AS sortkey1,
           skew_sortkey1, skew_rows
    FROM (SELECT DISTINCT * FROM table_info) {OK_POLLS_SEMI_JOIN}
"""

CURRENT_TABLES = f"SELECT * FROM ({LISTED_TABLES}) QUALIFY as_of = max(as_of) OVER (PARTITION BY cluster_name)"

HORIZON_MEASURES = ", ".join(
    f"""nullif(count(*) FILTER (starttime > as_of - INTERVAL {length}), 0) AS {name}_num_scan,
        avg(row_count) FILTER (starttime > as_of - INTERVAL {length}) AS {name}_row_scan,
        avg(secs) FILTER (starttime > as_of - INTERVAL {length}) AS {name}_avg_time"""
    for name, length in HORIZON_LENGTHS.items()
)


def build_table_usage_sql(tables_sql: str) -> str:
    """Build SQL that adds scan metrics for every lookback horizon to the rows of `tables_sql`."""
    return f"""
        SELECT t.*, {HORIZON_MEASURES}
        FROM ({tables_sql}) t
        LEFT JOIN (SELECT * FROM {SCAN_ROWS} WHERE secs IS NOT NULL) s
               ON s.cluster_name = t.cluster_name AND s.tablename = t.tablename AND starttime < as_of
        GROUP BY ALL
    """


TABLE_USAGE = build_table_usage_sql(CURRENT_TABLES)

RANK_TABLE_USAGE = f"""
    WITH counted AS (
        SELECT cluster_name, table_id, schemaname, tablename, unnest({list(HORIZON_LENGTHS)}) AS horizon,
               unnest([{", ".join(f"coalesce({name}_num_scan, 0)" for name in HORIZON_LENGTHS)}]) AS num_scan
        FROM ({TABLE_USAGE})
    )
    SELECT cluster_name, horizon, side,
           (row_number() OVER (PARTITION BY cluster_name, horizon, side
                               ORDER BY sign * num_scan, schemaname, tablename, table_id))::INT AS rank,
           table_id, schemaname, tablename, num_scan
    FROM (SELECT *, unnest(['most', 'least']) AS side, unnest([-1, 1]) AS sign FROM counted)
    QUALIFY rank <= 10
"""

TABLE_MAINTENANCE_RANKING = f"""
    SELECT *, (row_number() OVER (PARTITION BY cluster_name, task ORDER BY score DESC, table_id))::INT AS rank
    FROM (SELECT cluster_name, unnest(['resort', 'analyze']) AS task, table_id, schemaname, tablename,
                 unnest([unsorted_rows * w1_num_scan, statistics * w1_num_scan]) AS score
          FROM ({TABLE_USAGE}))
    WHERE isfinite(score) AND score > 0
"""

UNUSED_TABLES = f"""
    SELECT * FROM (
        SELECT cluster_name, table_id, as_of, schemaname, tablename,
               (SELECT max(starttime) FROM {SCAN_ROWS} s
                WHERE s.cluster_name = t.cluster_name AND s.tablename = t.tablename
                  AND starttime > TIMESTAMP '2001-01-01' AND starttime < as_of) AS last_scan_ts,
               (SELECT count(*) FROM blocks b
                WHERE b.cluster_name = t.cluster_name AND b.snapshot_ts = as_of AND b.tbl = table_id) AS mbytes
        FROM ({CURRENT_TABLES}) t
    ) WHERE last_scan_ts IS NULL OR last_scan_ts <= as_of - INTERVAL 7 DAY
"""

SORT_KEY_EFFECTIVENESS = f"""
    SELECT cluster_name, table_id, schemaname, tablename,
           CASE WHEN sortkey1 IS NULL THEN 'none' WHEN sortkey1 = 'INTERLEAVED' THEN 'interleaved'
                ELSE 'compound' END AS sort_kind,
           count(*) AS n_scans, count(DISTINCT query_id) AS n_queries,
           100 * count(*) FILTER (is_rrscan = 't') / count(*) AS range_scan_pct,
           coalesce(sum(row_count) FILTER (is_rrscan IS DISTINCT FROM 't'), 0)::BIGINT AS full_scan_rows
    FROM ({CURRENT_TABLES}) JOIN {SCAN_ROWS} USING (cluster_name, tablename)
    WHERE starttime > as_of - INTERVAL 7 DAY AND starttime < as_of
    GROUP BY ALL
"""

TABLE_DESIGN_CHANGES = f"""
    WITH listed AS (SELECT DISTINCT * FROM table_info {OK_POLLS_SEMI_JOIN}),
    captures AS (
        SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS n
        FROM (SELECT DISTINCT cluster_name, snapshot_ts FROM listed)
    ),
    runs AS (
        SELECT cluster_name, table_id, diststyle, sortkey1, encoded, island, min(snapshot_ts) AS valid_from,
               max(n) + 1 AS n
        FROM (SELECT *, n - row_number() OVER (PARTITION BY cluster_name, table_id, diststyle, sortkey1, encoded
                                               ORDER BY n) AS island
              FROM listed JOIN captures USING (cluster_name, snapshot_ts))
        GROUP BY cluster_name, table_id, diststyle, sortkey1, encoded, island
    )
    SELECT cluster_name, table_id,
           (row_number() OVER (PARTITION BY cluster_name, table_id ORDER BY valid_from))::INT AS version_no,
           r.diststyle, r.sortkey1, r.encoded, valid_from, snapshot_ts AS valid_to,
           CASE WHEN table_name IS NOT NULL THEN 'changed' WHEN snapshot_ts IS NOT NULL THEN 'dropped' END AS ended_by
    FROM runs r LEFT JOIN captures USING (cluster_name, n) LEFT JOIN listed USING (cluster_name, table_id, snapshot_ts)
"""
