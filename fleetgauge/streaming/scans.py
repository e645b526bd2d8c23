"""Streaming jobs over the scan log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, floor_time, seconds
from fleetgauge.operators.scans import (
    enrich_scans,
    is_valid_timestamp,
    filter_named_scans,
)
from fleetgauge.schemas import SCANS, TABLE_NAME_KEY
from fleetgauge.store import Store
from fleetgauge.streaming.runner import LiveResult, RunningSums, follow

# Sliding window length in hours. Windows slide by one hour and end on the hour.
WINDOW_HOURS = 3

_WINDOW_KEY = [*TABLE_NAME_KEY, "window_end"]
_AGGREGATE_COLUMNS = ["num_scan", "n_counted", "total_rows", "total_seconds"]


def _filter_finished_scans(scans: DataFrame) -> DataFrame:
    finished_scans = enrich_scans(
        filter_named_scans(scans).where(is_valid_timestamp("endtime"))
    )
    return finished_scans.select(
        *SCANS.key, "tablename", "starttime", "row_count", "seconds"
    )


def _compute_window_partials(scans: DataFrame) -> DataFrame:
    """Emit each hour's partial aggregates once per window that contains it. `RunningSums` sums them per window."""
    window_ends = F.array(
        *(
            F.col("hour") + seconds(offset * HOUR)
            for offset in range(1, WINDOW_HOURS + 1)
        )
    )
    return (
        scans.groupBy(
            *TABLE_NAME_KEY, floor_time(F.col("starttime"), HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("num_scan"),
            F.count("row_count").alias("n_counted"),
            F.sum(F.col("row_count").cast("double")).alias("total_rows"),
            F.sum("seconds").alias("total_seconds"),
        )
        .select(
            *TABLE_NAME_KEY,
            F.explode(window_ends).alias("window_end"),
            *_AGGREGATE_COLUMNS
        )
    )


def stream_table_scan_windows(
    scans: DataFrame, path: str, interval: str | None = None
) -> LiveResult:
    """Maintain scan metrics over three-hour sliding windows, updating a window whenever a late scan arrives for it.

    Each row has the count, mean row count and mean duration in seconds of a table's finished scans that started in
    the window.
    """
    schema = _filter_finished_scans(scans).schema
    measures = {
        "num_scan": F.col("num_scan"),
        "row_scan": F.try_divide("total_rows", "n_counted"),
        "avg_time": F.col("total_seconds") / F.col("num_scan"),
    }

    def create_window_sums(store: Store) -> RunningSums:
        return RunningSums(
            store,
            "table_scan_windows",
            schema,
            "starttime",
            _compute_window_partials,
            _WINDOW_KEY,
            measures,
        )

    return follow([scans], path, create_window_sums, interval, _filter_finished_scans)
