"""DuckDB SQL reference queries for the scan log jobs. References for approximate results return exact values."""

from fleetgauge.plans.shared_sql import HORIZON_LENGTHS, REPORT_TIME, SCAN_ROWS
from fleetgauge.plans.tables_sql import HORIZON_MEASURES

SCAN_HORIZON_STATS = " UNION ALL ".join(f"""
    SELECT cluster_name, tablename, '{name}' AS horizon, count(*) AS num_scan, avg(row_count) AS row_scan,
           avg(secs) AS avg_time
    FROM {SCAN_ROWS}
    WHERE tablename <> '' AND secs IS NOT NULL
      AND starttime > {REPORT_TIME} - INTERVAL {length} AND starttime < {REPORT_TIME}
    GROUP BY cluster_name, tablename
    """ for name, length in HORIZON_LENGTHS.items())


def build_rolling_usage_sql(period: int) -> str:
    """Build SQL that computes scan metrics for each lookback horizon at every `period`-th poll."""
    return f"""
        WITH refreshes AS (
            SELECT cluster_name, snapshot_ts AS as_of FROM (SELECT DISTINCT * FROM polls)
            QUALIFY (row_number() OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) - 1) % {period} = 0 AND ok
        )
        SELECT cluster_name, as_of, tablename, {HORIZON_MEASURES}
        FROM refreshes JOIN {SCAN_ROWS} USING (cluster_name)
        WHERE tablename <> '' AND secs IS NOT NULL AND starttime > as_of - INTERVAL 1 MONTH AND starttime < as_of
        GROUP BY ALL
    """


ROLLING_TABLE_USAGE = build_rolling_usage_sql(60)

FREQUENT_TABLES = """
    SELECT cluster_name, trim(perm_table_name, ' ') AS tablename,
           (sum(count(*)) OVER (PARTITION BY cluster_name))::BIGINT AS n_total, count(*) AS est_scans
    FROM scans WHERE trim(perm_table_name, ' ') <> ''
    GROUP BY 1, 2 QUALIFY est_scans * 100 >= n_total
"""

PEAK_SCAN_CONCURRENCY = f"""
    WITH changes AS (
        SELECT cluster_name, tablename, unnest([starttime, endtime]) AS ts, unnest([1, -1]) AS change
        FROM {SCAN_ROWS} WHERE tablename <> '' AND starttime > TIMESTAMP '2001-01-01' AND endtime > starttime
    ),
    levels AS (
        SELECT *, sum(change) OVER in_time AS level, epoch_us(lead(ts) OVER in_time) - epoch_us(ts) AS micros
        FROM changes WINDOW in_time AS (PARTITION BY cluster_name, tablename ORDER BY ts)
    )
    SELECT cluster_name, tablename, count(*) // 2 AS n_scans, max(level)::BIGINT AS peak_scans,
           first(ts ORDER BY level DESC, ts) AS peak_ts, (sum(micros) FILTER (level > 0))::BIGINT AS busy_micros
    FROM levels GROUP BY ALL
"""

SCAN_DURATIONS = f"""
    SELECT cluster_name, tablename, list(epoch_us(endtime) - epoch_us(starttime)) AS observed
    FROM {SCAN_ROWS} WHERE tablename <> '' AND starttime > TIMESTAMP '2001-01-01' AND endtime >= starttime
    GROUP BY ALL
"""

EXACT_DISTINCT_READERS = f"""
    SELECT cluster_name, tablename, n_days, count(DISTINCT starttime::DATE) AS active_days,
           count(DISTINCT query_id) AS n_queries, count(DISTINCT userid) AS n_users
    FROM (SELECT *, unnest([1, 7, 31]) AS n_days FROM {SCAN_ROWS})
    WHERE tablename <> '' AND ({REPORT_TIME})::DATE - starttime::DATE BETWEEN 0 AND n_days - 1
    GROUP BY ALL
"""

TABLE_READS = f"""
    SELECT DISTINCT cluster_name, query_id, tablename FROM {SCAN_ROWS}
    SEMI JOIN (SELECT cluster_name, trim(object_name, ' ') AS tablename FROM catalog_objects WHERE kind = 'table')
         USING (cluster_name, tablename)
"""

TABLES_SCANNED_TOGETHER = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY cluster_name, tablename) AS n FROM ({TABLE_READS}))
    SELECT cluster_name, a.tablename AS table_a, b.tablename AS table_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
           count(*) / (a.n + b.n - count(*)) AS overlap
    FROM counted a JOIN counted b USING (cluster_name, query_id)
    WHERE a.tablename < b.tablename GROUP BY 1, 2, 3, a.n, b.n
"""

TABLE_AFFINITY_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT cluster_name, unnest([table_a, table_b]) AS here, unnest([table_b, table_a]) AS there
        FROM ({TABLES_SCANNED_TOGETHER}) WHERE n_both >= 3
    ),
    reached AS (
        SELECT cluster_name, tablename, tablename AS here FROM ({TABLE_READS})
        UNION
        SELECT cluster_name, tablename, there FROM reached JOIN links USING (cluster_name, here)
    )
    SELECT *, count(*) OVER (PARTITION BY cluster_name, group_name) AS group_size,
           (SELECT count(*) FROM links l WHERE l.cluster_name = g.cluster_name AND l.here = g.tablename) AS n_links
    FROM (SELECT cluster_name, tablename, min(here) AS group_name FROM reached GROUP BY ALL) g
"""

SCAN_SLICE_SKEW = """
    WITH counted AS (
        SELECT DISTINCT *, trim(perm_table_name, ' ') AS tablename,
                        (epoch_us(endtime) - epoch_us(starttime)) / 1e6 AS secs
        FROM scans WHERE starttime > '2001-01-01' AND endtime >= starttime AND row_count >= 0 AND tablename <> ''
    ),
    passes AS (
        SELECT cluster_name, tablename, query_id, segment, step, max(row_count) AS most, avg(row_count) AS mean,
               max(secs) AS longest, avg(secs) AS mean_secs
        FROM counted GROUP BY ALL
    ),
    hottest AS (
        SELECT cluster_name, tablename, slice AS hot_slice FROM counted GROUP BY cluster_name, tablename, slice
        QUALIFY row_number() OVER (PARTITION BY cluster_name, tablename ORDER BY sum(row_count) DESC, slice) = 1
    )
    SELECT cluster_name, tablename, count(*) AS n_passes, sum(most) / nullif(sum(mean), 0) AS row_skew,
           sum(longest) AS slowest_seconds, sum(mean_secs) AS even_seconds, hot_slice
    FROM passes JOIN hottest USING (cluster_name, tablename) GROUP BY ALL
"""
