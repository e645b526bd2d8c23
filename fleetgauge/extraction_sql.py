"""DuckDB SQL for the control totals of the six warehouse reports."""

from fleetgauge.plans.monitoring_sql import QUEUE_STATE_METRICS, USER_METRICS
from fleetgauge.plans.profiles_sql import QUERY_PROFILE, QUERY_SCAN_PROFILE
from fleetgauge.plans.storage_sql import SCHEMA_DISK_USAGE
from fleetgauge.plans.tables_sql import TABLE_USAGE


def control_totals(table_usage_sql: str) -> str:
    """Build the query for control totals per report, cluster and poll, using the given table usage query."""
    return " UNION ALL ".join(
        f"""
        SELECT '{report_name}' AS report, cluster_name, {time_col} AS snapshot_ts, count(*) AS n_rows,
               coalesce(sum({control_expr}), 0)::DOUBLE AS total
        FROM ({report_sql}) GROUP BY ALL
        """
        for report_name, report_sql, time_col, control_expr in [
            ("user_activity", USER_METRICS, "snapshot_ts", "value"),
            ("queue_metrics", QUEUE_STATE_METRICS, "snapshot_ts", "value"),
            (
                "query_profile",
                QUERY_PROFILE,
                "snapshot_ts",
                "bcast_rows + inner_bcast_count + num_diskhits",
            ),
            ("query_scan_profile", QUERY_SCAN_PROFILE, "snapshot_ts", "rows_scan"),
            ("schema_disk_usage", SCHEMA_DISK_USAGE, "snapshot_ts", "mbytes"),
            ("table_usage", table_usage_sql, "as_of", "m1_num_scan"),
        ]
    )


CONTROL_TOTALS = control_totals(TABLE_USAGE)
