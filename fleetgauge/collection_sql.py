"""DuckDB SQL for the state of each scheduled report at every poll."""

from collections.abc import Mapping

from fleetgauge.extraction_sql import control_totals
from fleetgauge.plans.tables_sql import LISTED_TABLES, build_table_usage_sql


def report_states(periods: Mapping[str, int], failure_predicate: str = "NOT ok") -> str:
    """Build a query with one row per poll and `report`. `failure_predicate` matches the pairs with a failed read."""
    return f"""
        WITH numbered AS (
            SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) - 1 AS poll_index
            FROM (SELECT DISTINCT * FROM polls)
        ),
        judged AS (
            SELECT cluster_name, snapshot_ts, report,
                   CASE WHEN poll_index % period > 0 THEN 'not_due'
                        WHEN {failure_predicate} THEN 'failed' ELSE 'refreshed' END AS status
            FROM (SELECT *, unnest({list(periods)}) AS report, unnest({list(periods.values())}) AS period FROM numbered)
        ),
        sourced AS (
            SELECT *, max(snapshot_ts) FILTER (status = 'refreshed')
                      OVER (PARTITION BY cluster_name, report ORDER BY snapshot_ts) AS source_ts
            FROM judged
        ),
        totals AS (
            WITH polls AS (SELECT * EXCLUDE (poll_index) REPLACE (true AS ok) FROM numbered)
            SELECT * RENAME (snapshot_ts AS source_ts) FROM ({control_totals(build_table_usage_sql(LISTED_TABLES))})
        )
        SELECT s.*, if(s.source_ts IS NULL, NULL, coalesce(n_rows, 0)) AS n_rows,
               if(s.source_ts IS NULL, NULL, coalesce(total, 0)) AS total
        FROM sourced s LEFT JOIN totals USING (cluster_name, report, source_ts)
    """
