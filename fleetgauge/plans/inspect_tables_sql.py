"""DuckDB SQL for the intermediate steps of the disk and table reports."""

from fleetgauge.plans.histories_sql import with_sentinels
from fleetgauge.plans.shared_sql import (
    HORIZON_LENGTHS,
    OK_POLLS,
    REPORT_TIME,
    SCAN_ROWS,
)
from fleetgauge.plans.storage_sql import (
    BLOCK_COUNTS,
    CATALOGED_TABLES,
    ROW_TOTALS,
    SCHEMA_DISK_USAGE,
)
from fleetgauge.plans.tables_sql import CURRENT_TABLES, TABLE_USAGE

READ_TELEMETRY = "SELECT * FROM scans"

STRIP_PADDING = "SELECT *, trim(object_name, ' ') AS name FROM catalog_objects"

TABLE_ROW_TOTALS = ROW_TOTALS

TABLE_BLOCK_COUNTS = BLOCK_COUNTS

JOIN_CATALOG = CATALOGED_TABLES

JOIN_BLOCKS = f"SELECT * FROM ({CATALOGED_TABLES}) JOIN ({BLOCK_COUNTS}) USING (cluster_name, snapshot_ts, table_id)"

SCHEMA_MEGABYTES = f"""
    SELECT cluster_name, snapshot_ts, schema_name, sum(mbytes)::BIGINT AS mbytes FROM ({JOIN_BLOCKS}) GROUP BY ALL
"""

PERCENT_OF_CAPACITY = f"""
    SELECT cluster_name, snapshot_ts, count(*) AS mbytes, total_disk_space_mb,
           100 * count(*) / nullif(total_disk_space_mb, 0) AS pct
    FROM blocks JOIN {OK_POLLS} USING (cluster_name, snapshot_ts)
    GROUP BY cluster_name, snapshot_ts, total_disk_space_mb
"""

SORT_SCHEMA_USAGE = f"SELECT * FROM ({SCHEMA_DISK_USAGE}) ORDER BY cluster_name, snapshot_ts, mbytes, schema_name"

NORMALIZE_SORTKEY = """
    SELECT DISTINCT cluster_name, snapshot_ts, table_id, sortkey1,
           CASE WHEN contains(sortkey1, 'INTERLEAVED') THEN 'INTERLEAVED' ELSE sortkey1 END AS reported_sortkey
    FROM table_info
"""

TABLE_HEALTH = CURRENT_TABLES

SORT_TABLE_HEALTH = f"SELECT * FROM ({CURRENT_TABLES}) ORDER BY cluster_name, schemaname, tablename, table_id"

HORIZON_START = f"""
    SELECT cluster_name, snapshot_ts,
           {", ".join(f"snapshot_ts - INTERVAL {length} AS {name}_start" for name, length in HORIZON_LENGTHS.items())}
    FROM {OK_POLLS}
"""

SCAN_SECONDS = f"SELECT cluster_name, query_id, slice, segment, step, tablename, secs AS seconds FROM {SCAN_ROWS}"

DISTINCT_GROUPS = f"SELECT DISTINCT cluster_name, query_id, tablename FROM {SCAN_ROWS}"

FILTER_SCAN_HORIZON = f"""
    SELECT cluster_name, query_id, slice, segment, step, tablename, starttime, row_count, secs AS seconds
    FROM {SCAN_ROWS}
    WHERE secs IS NOT NULL AND starttime > {REPORT_TIME} - INTERVAL 1 MONTH AND starttime < {REPORT_TIME}
"""

JOIN_TABLE_SCANS = TABLE_USAGE

FILL_TABLE_SENTINEL = with_sentinels(TABLE_USAGE)
