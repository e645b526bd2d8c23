"""DuckDB reference queries for the history tables."""

from fleetgauge.plans.profiles_sql import QUERY_SCAN_PROFILE, build_query_history_sql
from fleetgauge.plans.shared_sql import HORIZON_LENGTHS, OK_POLLS, REPORT_TIME
from fleetgauge.plans.tables_sql import LISTED_TABLES, build_table_usage_sql

QUERY_HISTORY = build_query_history_sql("true")

QUERY_HISTORY_INCREMENT = f"""
    SELECT cluster_name, query_id,
           CASE WHEN b.state IS NULL THEN 'insert' WHEN a.last_modified_on > b.last_modified_on THEN 'update'
                ELSE 'close' END AS change,
           b.state AS old_state, b.num_diskhits AS old_num_diskhits,
           a.state, a.username, a.num_diskhits, a.last_modified_on
    FROM ({QUERY_HISTORY}) a
    LEFT JOIN ({build_query_history_sql(f"snapshot_ts < {REPORT_TIME}")}) b USING (cluster_name, query_id)
    WHERE a.state IS DISTINCT FROM b.state OR a.last_modified_on IS DISTINCT FROM b.last_modified_on
"""

QUERY_HISTORY_BACKFILL = f"""
    SELECT *, (SELECT count(DISTINCT snapshot_ts) FROM queue_state q JOIN {OK_POLLS} USING (cluster_name, snapshot_ts)
               WHERE q.cluster_name = h.cluster_name AND q.query_id = h.query_id
                 AND received_at > snapshot_ts + INTERVAL 3 MINUTE) AS late_polls
    FROM ({QUERY_HISTORY}) h
"""

HISTORY_DATABASE_UPSERT = f"""
    SELECT * REPLACE (left(state, 255) AS state, left(username, 255) AS username) FROM ({QUERY_HISTORY})
"""

SCAN_HISTORY_APPEND = f"SELECT * EXCLUDE (snapshot_ts), snapshot_ts AS last_modified_on FROM ({QUERY_SCAN_PROFILE})"

SCAN_HISTORY = f"""
    SELECT * REPLACE (first_value(query_start_time) OVER (same_key ORDER BY last_modified_on) AS query_start_time)
    FROM ({SCAN_HISTORY_APPEND})
    WINDOW same_key AS (PARTITION BY cluster_name, query_id, queue, tablename)
    QUALIFY last_modified_on = max(last_modified_on) OVER same_key
"""


def _table_history_sql(direction: str) -> str:
    return f"""
        SELECT * EXCLUDE (table_id, as_of), as_of AS last_modified_on FROM ({build_table_usage_sql(LISTED_TABLES)})
        QUALIFY row_number() OVER (PARTITION BY cluster_name, schemaname, tablename
                                   ORDER BY as_of {direction}, table_id DESC) = 1
    """


def with_sentinels(usage_sql: str) -> str:
    """Wrap a table usage query to replace missing values with the sentinel."""
    avg_columns = [
        f"{name}_{measure}"
        for name in HORIZON_LENGTHS
        for measure in ("row_scan", "avg_time")
    ]
    double_columns = [
        "pct_mem_used",
        "unsorted_rows",
        "statistics",
        "skew_sortkey1",
        "skew_rows",
        *avg_columns,
    ]
    fill_exprs = [
        *(
            f"CASE WHEN NOT isnan({column}) THEN {column} ELSE 19700101 END AS {column}"
            for column in double_columns
        ),
        *(
            f"coalesce({name}_num_scan, 19700101) AS {name}_num_scan"
            for name in HORIZON_LENGTHS
        ),
        *(
            f"coalesce({column}, '19700101') AS {column}"
            for column in ("is_encoded", "diststyle", "sortkey1")
        ),
    ]
    return f"SELECT * REPLACE ({', '.join(fill_exprs)}) FROM ({usage_sql})"


TABLE_HISTORY = _table_history_sql("DESC")

TABLE_HISTORY_INSERT_ONLY = with_sentinels(_table_history_sql("ASC"))
