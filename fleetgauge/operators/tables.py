"""Table health, design and usage, derived from the table listings and the scan log.

The scan log omits schema names, so tables with the same name in different schemas match the same scans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, zero_if_null
from fleetgauge.functions.text import normalize_sortkey, sort_kind, strip_padding
from fleetgauge.functions.times import HORIZONS, Horizon, horizon_start
from fleetgauge.operators.polls import polls_with_snapshots, to_poll_intervals
from fleetgauge.operators.scans import (
    enrich_scans,
    deduplicate_scans,
    finished_scans,
    is_valid_timestamp,
    scan_aggregates,
)
from fleetgauge.operators.storage import table_block_counts
from fleetgauge.primitives.joins import salted_join
from fleetgauge.primitives.ordering import (
    merge_runs,
    with_global_rank,
    get_top_k_per_group,
)
from fleetgauge.schemas import CLUSTER, POLL_KEY, TABLE_INFO, TABLE_NAME_KEY

# Represents a missing numeric or string value in the legacy table history format.
MISSING_SENTINEL = 19700101

WEEK = Horizon("w1", hours=7 * 24)

_TABLE_AS_OF_KEY = [*TABLE_NAME_KEY, "as_of"]


def latest_listings(table_info: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each cluster's latest successful poll that includes a table listing."""
    return (
        polls_with_snapshots(polls, table_info)
        .groupBy(CLUSTER)
        .agg(F.max("snapshot_ts").alias("snapshot_ts"))
    )


def table_health(table_info: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per table and poll in `listings`, with report column names and the poll time as `as_of`."""
    health = TABLE_INFO.distinct(
        table_info,
        strip_padding("schema_name").alias("schemaname"),
        strip_padding("table_name").alias("tablename"),
        F.col("pct_used").alias("pct_mem_used"),
        F.col("unsorted").alias("unsorted_rows"),
        F.col("stats_off").alias("statistics"),
        F.col("encoded").alias("is_encoded"),
        "diststyle",
        normalize_sortkey(F.col("sortkey1")).alias("sortkey1"),
        "skew_sortkey1",
        "skew_rows",
    )
    value_columns = [
        column for column in health.columns if column not in TABLE_INFO.key
    ]
    listed_tables = salted_join(
        health, listings.select(*POLL_KEY), POLL_KEY, "left_semi"
    )
    return listed_tables.select(
        CLUSTER, "table_id", F.col("snapshot_ts").alias("as_of"), *value_columns
    )


def _match_scans_to_horizons(
    health: DataFrame, scans: DataFrame, horizons: Sequence[Horizon] = ()
) -> DataFrame:
    """Join each scan to every later `as_of` reported for its table name, and flag the horizons that contain it."""
    as_of = F.col("as_of")
    scan_start = F.col("starttime")
    horizon_starts = {
        horizon.name: horizon_start(as_of, horizon) for horizon in horizons
    }
    table_snapshots = (
        health.select(*_TABLE_AS_OF_KEY).distinct().withColumns(horizon_starts)
    )
    prior_scans = salted_join(scans, table_snapshots, TABLE_NAME_KEY).where(
        scan_start < as_of
    )
    return prior_scans.withColumns(
        {name: scan_start > F.col(name) for name in horizon_starts}
    )


def join_table_scans(
    health: DataFrame, scans: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Add three scan aggregates per horizon, relative to each table's `as_of`. Horizons without scans get nulls.

    The log is read once for all horizons. To evaluate the same tables at many timestamps, use `rolling_table_usage`.
    """
    aggregates = [
        scan_aggregates(F.col(horizon.name), f"{horizon.name}_") for horizon in horizons
    ]
    stats = (
        _match_scans_to_horizons(health, finished_scans(scans), horizons)
        .groupBy(*_TABLE_AS_OF_KEY)
        .agg(*(expr for horizon_exprs in aggregates for expr in horizon_exprs))
    )
    stat_columns = [
        column for column in stats.columns if column not in _TABLE_AS_OF_KEY
    ]
    return health.join(stats, _TABLE_AS_OF_KEY, "left").select(
        *health.columns, *stat_columns
    )


def current_health(table_info: DataFrame, polls: DataFrame) -> DataFrame:
    """Return table health from each cluster's latest listing."""
    return table_health(table_info, latest_listings(table_info, polls))


def sort_table_health(health: DataFrame) -> DataFrame:
    """Sort by cluster, schema and table."""
    return health.orderBy(CLUSTER, "schemaname", "tablename", "table_id")


def fill_table_sentinel(usage: DataFrame) -> DataFrame:
    """Replace null and NaN with the sentinel. For export only: unscanned tables would rank as the most scanned."""
    return usage.fillna(MISSING_SENTINEL).fillna(str(MISSING_SENTINEL))


def rank_table_usage(
    usage: DataFrame, horizons: Sequence[Horizon] = HORIZONS, k: int = 10
) -> DataFrame:
    """Return the `k` most and `k` least scanned tables per cluster and horizon. Null scan counts are treated as 0."""
    table_columns = ["table_id", "schemaname", "tablename"]
    scan_counts = [
        zero_if_null(f"{horizon.name}_num_scan").alias(horizon.name)
        for horizon in horizons
    ]
    candidates = (
        usage.select(CLUSTER, *table_columns, *scan_counts)
        .unpivot([CLUSTER, *table_columns], None, "horizon", "num_scan")
        .withColumn("side", F.explode(F.lit(["most", "least"])))
        .withColumn(
            "standing",
            F.when(F.col("side") == "most", -F.col("num_scan")).otherwise(
                F.col("num_scan")
            ),
        )
    )
    group_key = [CLUSTER, "horizon", "side"]
    ranked = get_top_k_per_group(
        candidates, group_key, ["standing", "schemaname", "tablename", "table_id"], k
    )
    return ranked.select(*group_key, "rank", *table_columns, "num_scan")


def table_maintenance_ranking(usage: DataFrame) -> DataFrame:
    """Rank tables for re-sorting and for a statistics refresh.

    The score is the unsorted percentage or the statistics staleness, multiplied by the weekly scan count.
    """
    table_columns = ["table_id", "schemaname", "tablename"]
    n_scans = F.col(f"{WEEK.name}_num_scan")
    scores = [
        (F.col("unsorted_rows") * n_scans).alias("resort"),
        (F.col("statistics") * n_scans).alias("analyze"),
    ]
    candidates = (
        usage.select(CLUSTER, *table_columns, *scores)
        .unpivot([CLUSTER, *table_columns], None, "task", "score")
        .where(is_finite(F.col("score")) & (F.col("score") > 0))
    )
    ranked = with_global_rank(
        candidates, [CLUSTER, "task"], [F.desc("score"), F.asc("table_id")]
    )
    return ranked.select(CLUSTER, "task", *table_columns, "score", "rank")


def find_unused_tables(
    health: DataFrame, scans: DataFrame, blocks: DataFrame, idle_for: Horizon = WEEK
) -> DataFrame:
    """Return tables with no scans, finished or not, within `idle_for`, along with their size in megabytes."""
    scan_starts = enrich_scans(scans.where(is_valid_timestamp("starttime"))).select(
        *TABLE_NAME_KEY, "starttime"
    )
    last_scans = (
        _match_scans_to_horizons(health, scan_starts.distinct())
        .groupBy(*_TABLE_AS_OF_KEY)
        .agg(F.max("starttime").alias("last_scan_ts"))
    )
    sizes = table_block_counts(blocks).withColumnRenamed("snapshot_ts", "as_of")
    join_key = [CLUSTER, "table_id", "as_of"]
    last_scan = F.col("last_scan_ts")
    return (
        health.join(last_scans, _TABLE_AS_OF_KEY, "left")
        .where(
            last_scan.isNull() | (last_scan <= horizon_start(F.col("as_of"), idle_for))
        )
        .join(sizes, join_key, "left")
        .select(
            *join_key,
            "schemaname",
            "tablename",
            last_scan,
            zero_if_null("mbytes").alias("mbytes"),
        )
    )


def sort_key_effectiveness(
    health: DataFrame, scans: DataFrame, horizon: Horizon = WEEK
) -> DataFrame:
    """Return the percentage of range-restricted scans and the rows read by full scans for each scanned table."""
    unique_scans = deduplicate_scans(scans, "starttime", "row_count", "is_ranged")
    stats = (
        _match_scans_to_horizons(health, unique_scans, [horizon])
        .where(horizon.name)
        .groupBy(*_TABLE_AS_OF_KEY)
        .agg(
            F.count("*").alias("n_scans"),
            F.count_distinct("query_id").alias("n_queries"),
            (F.count_if("is_ranged") * 100.0 / F.count("*")).alias("range_scan_pct"),
            zero_if_null(F.sum(F.when(~F.col("is_ranged"), F.col("row_count")))).alias(
                "full_scan_rows"
            ),
        )
    )
    return health.join(stats, _TABLE_AS_OF_KEY).select(
        CLUSTER,
        "table_id",
        "schemaname",
        "tablename",
        sort_kind(F.col("sortkey1")).alias("sort_kind"),
        "n_scans",
        "n_queries",
        "range_scan_pct",
        "full_scan_rows",
    )


def table_design_changes(table_info: DataFrame, polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each table's design.

    A version ends when a listing shows a different design or no longer includes the table.
    """
    table_key = [CLUSTER, "table_id"]
    design_columns = ["diststyle", "sortkey1", "encoded"]
    spans = to_poll_intervals(
        TABLE_INFO.distinct(table_info, *design_columns),
        polls_with_snapshots(polls, table_info),
    )
    next_start = F.lead("first_ts").over(
        Window.partitionBy(*table_key).orderBy("run_no")
    )
    ended_by = F.when(next_start == F.col("reach_ts"), "changed").when(
        F.col("reach_ts").isNotNull(), "dropped"
    )
    return merge_runs(spans, table_key, same=design_columns).select(
        *table_key,
        F.col("run_no").alias("version_no"),
        *design_columns,
        F.col("first_ts").alias("valid_from"),
        F.col("reach_ts").alias("valid_to"),
        ended_by.alias("ended_by"),
    )
