"""Table usage metrics derived from the scan log alone: scan frequency, duration and distinct readers."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import count_or_null, zero_if_null, quantile_columns
from fleetgauge.functions.text import is_set, strip_padding
from fleetgauge.functions.times import (
    DAY,
    HORIZONS,
    HOUR,
    MINUTE,
    PLACEHOLDER_CUTOFF,
    Horizon,
    horizon_start,
    timestamp_literal,
    previous_microsecond,
    micros_between,
    period_index,
    scan_seconds,
    seconds_between,
)
from fleetgauge.primitives.intervals import snap_to_marks, compute_range_sums
from fleetgauge.primitives.joins import broadcast_if_small, salted_join
from fleetgauge.schemas import CLUSTER, SCANS, TABLE_NAME_KEY
from fleetgauge.session import checkpoint

# HyperLogLog sketches with 2^14 buckets use at most 16 KB and estimate distinct counts with a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def is_valid_timestamp(column: str) -> Column:
    """Check whether a scan's start or end time is a real timestamp rather than the placeholder."""
    return F.col(column) > timestamp_literal(PLACEHOLDER_CUTOFF)


def enrich_scans(scans: DataFrame) -> DataFrame:
    """Add the trimmed `tablename`, the `is_ranged` flag and the duration in `seconds` (null for unfinished scans)."""
    return scans.withColumns(
        {
            "tablename": strip_padding("perm_table_name"),
            "is_ranged": is_set("is_rrscan"),
            "seconds": F.when(
                is_valid_timestamp("endtime"),
                scan_seconds(F.col("starttime"), F.col("endtime")),
            ),
        }
    )


def deduplicate_scans(scans: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return one row per scan, with its `tablename` and any `extra_cols` from `enrich_scans`."""
    return SCANS.distinct(enrich_scans(scans), "tablename", *extra_cols)


def filter_named_scans(scans: DataFrame) -> DataFrame:
    """Drop scans of intermediate results whose table name is null or blank."""
    return scans.where(strip_padding("perm_table_name") != "")


def finished_scans(scans: DataFrame) -> DataFrame:
    """Return one row per finished scan, with its `tablename`, `starttime`, `row_count` and `seconds`."""
    return deduplicate_scans(
        scans.where(is_valid_timestamp("endtime")), "starttime", "row_count", "seconds"
    )


def earliest_horizon_start(as_of: Column, horizons: Sequence[Horizon]) -> Column:
    """Return the start time of the longest horizon."""
    return F.least(as_of, *(horizon_start(as_of, horizon) for horizon in horizons))


def started_within(as_of: Column, horizons: Sequence[Horizon]) -> Column:
    """Check whether a scan started within any horizon ending at `as_of`. Both bounds are exclusive."""
    return (F.col("starttime") > earliest_horizon_start(as_of, horizons)) & (
        F.col("starttime") < as_of
    )


def horizon_spans(
    refreshes: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Return the range of scan start times (`first_ts`, `last_ts`) covered by each cluster's refreshes (`as_of`)."""
    first_ts = F.min(earliest_horizon_start(F.col("as_of"), horizons))
    return refreshes.groupBy(CLUSTER).agg(
        first_ts.alias("first_ts"), F.max("as_of").alias("last_ts")
    )


def filter_within_spans(scans: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the scans that started within their cluster's time range from `horizon_spans`."""
    joined_df = scans.join(broadcast_if_small(spans, spans.count()), CLUSTER)
    return joined_df.where(
        F.col("starttime").between(F.col("first_ts"), F.col("last_ts"))
    ).select(*scans.columns)


def filter_scan_horizon(
    scans: DataFrame, as_of: datetime | str, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Return the finished scans that started within any of the horizons."""
    return finished_scans(
        scans.where(started_within(timestamp_literal(as_of), horizons))
    )


def scan_aggregates(condition: Column, prefix: str = "") -> list[Column]:
    """Build the count, mean rows and mean seconds of finished scans matching `condition`; all null if none match."""
    return [
        count_or_null(condition).alias(f"{prefix}num_scan"),
        F.avg(F.when(condition, F.col("row_count"))).alias(f"{prefix}row_scan"),
        F.avg(F.when(condition, F.col("seconds"))).alias(f"{prefix}avg_time"),
    ]


def scan_horizon_stats(
    scans: DataFrame, as_of: datetime | str, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Compute scan statistics per table name and non-empty horizon, in a single pass over the log."""
    horizon_structs = [
        F.struct(
            F.lit(horizon.name).alias("horizon"),
            *scan_aggregates(started_within(timestamp_literal(as_of), [horizon])),
        )
        for horizon in horizons
    ]
    return (
        filter_scan_horizon(filter_named_scans(scans), as_of, horizons)
        .groupBy(*TABLE_NAME_KEY)
        .agg(F.array(*horizon_structs).alias("horizons"))
        .select(*TABLE_NAME_KEY, F.inline("horizons"))
        .where(F.col("num_scan").isNotNull())
    )


def rolling_table_usage(
    scans: DataFrame,
    refreshes: DataFrame,
    horizons: Sequence[Horizon] = HORIZONS,
    blank_names: bool = False,
) -> DataFrame:
    """Compute horizon metrics for every scanned table name at each of its cluster's distinct refresh times (`as_of`).

    With hourly refreshes, a scan falls in about 720 monthly horizons, but it is processed only once: scans are
    pre-aggregated between horizon boundaries, and each horizon is the difference of two cumulative sums.
    Scans with a blank table name are included only if `blank_names` is set.
    """
    as_of = F.col("as_of")
    starts = {horizon.name: horizon_start(as_of, horizon) for horizon in horizons}
    bounds_df = refreshes.select(
        CLUSTER,
        F.explode(F.array(previous_microsecond(as_of), *starts.values())).alias(
            "mark_ts"
        ),
    )
    finished_df = finished_scans(
        scans.dropna(subset="perm_table_name")
        if blank_names
        else filter_named_scans(scans)
    )
    subtotals_df = checkpoint(
        snap_to_marks(finished_df, "starttime", bounds_df, HOUR)
        .groupBy(*TABLE_NAME_KEY, "mark_ts")
        .agg(
            F.count("*").alias("n_scans"),
            F.count("row_count").alias("n_counted"),
            F.sum(F.col("row_count").cast("decimal(20,0)")).alias("total_rows"),
            F.sum("seconds").alias("total_seconds"),
        )
    )

    # Join each refresh only to the tables scanned in the weeks its horizons cover.
    week_seconds = 7 * DAY
    table_weeks_df = subtotals_df.select(
        *TABLE_NAME_KEY, period_index(F.col("mark_ts"), week_seconds).alias("week")
    ).distinct()
    weeks = F.sequence(
        period_index(earliest_horizon_start(as_of, horizons), week_seconds),
        period_index(as_of, week_seconds),
    )
    refresh_weeks_df = refreshes.select(CLUSTER, as_of, F.explode(weeks).alias("week"))
    probes_df = (
        salted_join(table_weeks_df, refresh_weeks_df, [CLUSTER, "week"])
        .select(CLUSTER, as_of, "tablename")
        .distinct()
    )

    metric_cols = []
    for name in starts:
        totals = F.col(name)
        metric_cols += [
            F.nullifzero(totals["n_scans"]).alias(f"{name}_num_scan"),
            F.try_divide(
                totals["total_rows"].cast("double"), totals["n_counted"]
            ).alias(f"{name}_row_scan"),
            F.try_divide(totals["total_seconds"], totals["n_scans"]).alias(
                f"{name}_avg_time"
            ),
        ]
    return (
        compute_range_sums(
            probes_df, starts, previous_microsecond(as_of), subtotals_df, TABLE_NAME_KEY
        )
        .where(sum(F.col(name)["n_scans"] for name in starts) > 0)
        .select(*probes_df.columns, *metric_cols)
    )


def scan_time_percentiles(scans: DataFrame) -> DataFrame:
    """Compute median and tail scan durations per table, in microseconds."""
    start, end = F.col("starttime"), F.col("endtime")
    valid_df = filter_named_scans(scans).where(
        is_valid_timestamp("starttime") & (end >= start)
    )
    return (
        deduplicate_scans(valid_df, micros_between(start, end).alias("micros"))
        .groupBy(*TABLE_NAME_KEY)
        .agg(
            F.count("*").alias("n_scans"),
            F.max("micros").alias("max_micros"),
            *quantile_columns("micros", "_micros"),
        )
    )


def frequent_tables(scans: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find the tables with at least `min_percent` of their cluster's named scan rows, including duplicates.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch would.
    """
    counts_df = (
        enrich_scans(filter_named_scans(scans))
        .groupBy(*TABLE_NAME_KEY)
        .agg(F.count("*").alias("est_scans"))
    )
    totals_df = counts_df.groupBy(CLUSTER).agg(F.sum("est_scans").alias("n_total"))
    return (
        salted_join(counts_df, totals_df, [CLUSTER])
        .where(F.col("est_scans") * 100 >= F.col("n_total") * min_percent)
        .select(*TABLE_NAME_KEY, "n_total", "est_scans")
    )


def _concurrency_blocks(scans: DataFrame, block_seconds: int) -> DataFrame:
    """Run a sweep line per table and time block. Concurrency levels are relative to the start of the block."""
    start = F.col("starttime")
    end = F.col("endtime")
    event_ts = F.col("at")
    level = F.col("level")
    valid_df = deduplicate_scans(
        filter_named_scans(scans).where(
            is_valid_timestamp("starttime") & (end > start)
        ),
        start,
        end,
    )
    events = [
        F.struct(ts.alias("at"), F.lit(delta).alias("change"))
        for ts, delta in ((start, 1), (end, -1))
    ]
    deltas_df = (
        valid_df.select(*TABLE_NAME_KEY, F.inline(F.array(*events)))
        .groupBy(*TABLE_NAME_KEY, event_ts)
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_scans"),
        )
        .withColumn("block", period_index(event_ts, block_seconds))
    )
    block_window = Window.partitionBy(*TABLE_NAME_KEY, "block").orderBy(event_ts)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deltas_df.withColumns(
            {
                "level": F.sum("change").over(running_window),
                "until": F.lead(event_ts).over(block_window),
            }
        )
        .withColumns(
            {
                "lowest": F.min(level).over(full_window),
                "highest": F.max(level).over(full_window),
            }
        )
        .groupBy(*TABLE_NAME_KEY, "block", "lowest", "highest")
        .agg(
            F.sum("n_scans").alias("n_scans"),
            F.sum("change").alias("change"),
            F.min(event_ts).alias("first_ts"),
            F.max(event_ts).alias("last_ts"),
            F.min(F.when(level == F.col("highest"), event_ts)).alias("highest_ts"),
            F.sum(
                F.when(
                    level == F.col("lowest"), micros_between(event_ts, F.col("until"))
                )
            ).alias("micros_at_lowest"),
        )
    )


def peak_scan_concurrency(
    scans: DataFrame, block_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compute each table's peak number of concurrent scans, when it first occurred, and the total busy time.

    Uses a sweep line over start and end events, partitioned into time blocks to spread a hot table across tasks.
    A second sweep over the block summaries gives each block's starting concurrency. Absolute concurrency is never
    negative, so a block can be idle only while it is at its minimum level.
    """
    table_window = Window.partitionBy(*TABLE_NAME_KEY).orderBy("block")
    start_level = F.col("level_after") - F.col("change")
    idle_micros = F.when(start_level + F.col("lowest") == 0, F.col("micros_at_lowest"))
    busy_until = F.when(F.col("level_after") > 0, F.col("next_ts")).otherwise(
        F.col("last_ts")
    )
    peak_level = start_level + F.col("highest")
    return (
        _concurrency_blocks(scans, block_seconds)
        .withColumns(
            {
                "level_after": F.sum("change").over(table_window),
                "next_ts": F.lead("first_ts").over(table_window),
            }
        )
        .groupBy(*TABLE_NAME_KEY)
        .agg(
            F.sum("n_scans").alias("n_scans"),
            F.max(peak_level).alias("peak_scans"),
            F.min_by("highest_ts", F.struct(-peak_level, "highest_ts")).alias(
                "peak_ts"
            ),
            F.sum(
                micros_between(F.col("first_ts"), busy_until)
                - zero_if_null(idle_micros)
            ).alias("busy_micros"),
        )
    )


def scan_slice_skew(scans: DataFrame) -> DataFrame:
    """Measure each table's scan skew across slices and how long its steps wait for the slowest slice.

    A *pass* is one step's scans of a table, one per slice. `row_skew` is the sum of the passes' maximum row counts
    divided by the sum of their means. `slowest_seconds` and `even_seconds` sum the passes' maximum and mean durations,
    and `hot_slice` read the most rows. Scans without a table name, a valid row count or valid timestamps are excluded.
    """
    start, end = F.col("starttime"), F.col("endtime")
    valid_df = filter_named_scans(scans).where(
        is_valid_timestamp("starttime") & (end >= start) & (F.col("row_count") >= 0)
    )
    deduplicated_df = checkpoint(
        deduplicate_scans(
            valid_df, "row_count", seconds_between(start, end).alias("elapsed")
        )
    )
    pass_stats_df = deduplicated_df.groupBy(
        *TABLE_NAME_KEY, "query_id", "segment", "step"
    ).agg(
        F.max("row_count").cast("double").alias("most_rows"),
        F.avg("row_count").alias("mean_rows"),
        F.max("elapsed").alias("longest"),
        F.avg("elapsed").alias("mean_time"),
    )
    skew = F.try_divide(F.sum("most_rows"), F.sum("mean_rows"))
    totals_df = pass_stats_df.groupBy(*TABLE_NAME_KEY).agg(
        F.count("*").alias("n_passes"),
        F.when(skew < 1, 1.0).otherwise(skew).alias("row_skew"),
        F.sum("longest").alias("slowest_seconds"),
        F.sum("mean_time").alias("even_seconds"),
    )
    slice_load_df = deduplicated_df.groupBy(*TABLE_NAME_KEY, "slice").agg(
        F.sum(F.col("row_count").cast("decimal(20,0)")).alias("load")
    )
    hot_slice = F.min_by("slice", F.struct(-F.col("load"), "slice")).alias("hot_slice")
    return totals_df.join(
        slice_load_df.groupBy(*TABLE_NAME_KEY).agg(hot_slice), TABLE_NAME_KEY
    )


def daily_scan_counts(scans: DataFrame) -> DataFrame:
    """Return the row count (including duplicates) and the earliest and latest start time per `scan_day`."""
    start = F.col("starttime")
    return scans.groupBy(start.cast("date").alias("scan_day")).agg(
        F.count("*").alias("n_rows"),
        F.min(start).alias("first_ts"),
        F.max(start).alias("last_ts"),
    )


def daily_reader_sketches(scans: DataFrame) -> DataFrame:
    """Build fixed-size HyperLogLog sketches of the distinct queries and users per table and day."""
    enriched_df = enrich_scans(filter_named_scans(scans)).withColumn(
        "scan_day", F.col("starttime").cast("date")
    )
    return enriched_df.groupBy(*TABLE_NAME_KEY, "scan_day").agg(
        F.hll_sketch_agg("query_id", SKETCH_LG_CONFIG_K).alias("queries"),
        F.hll_sketch_agg("userid", SKETCH_LG_CONFIG_K).alias("users"),
    )


def table_distinct_readers(
    sketches: DataFrame, last_day: date, periods: Sequence[int] = (1, 7, 31)
) -> DataFrame:
    """Estimate distinct queries and users per table for each trailing period (in days) ending on `last_day`."""
    age_days = F.date_diff(F.lit(last_day), "scan_day")
    return (
        sketches.where(
            F.col("scan_day").between(
                F.date_sub(F.lit(last_day), max(periods) - 1), F.lit(last_day)
            )
        )
        .withColumn("n_days", F.explode(F.lit(list(periods))))
        .where(age_days < F.col("n_days"))
        .groupBy(*TABLE_NAME_KEY, "n_days")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("queries")).alias("est_queries"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users"),
        )
    )
