"""Build metric DataFrames and convert them to gauges and time-series points.

A metric DataFrame has one row per poll, metric and key. A null key marks a metric's default row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from fleetgauge.functions.numbers import is_finite, plain_decimal
from fleetgauge.functions.times import epoch_seconds
from fleetgauge.operators.polls import ok_polls
from fleetgauge.primitives.joins import union_by_name
from fleetgauge.schemas import (
    CLUSTER,
    DOUBLE,
    LONG,
    POLL_KEY,
    TEXT,
    TIMESTAMP,
    schema_of,
)

METRIC_SCHEMA = schema_of(
    cluster_name=TEXT, snapshot_ts=TIMESTAMP, metric=TEXT, metric_key=TEXT, value=DOUBLE
)
POINT_SCHEMA = schema_of(
    metric=TEXT, timestamp=LONG, value=DOUBLE, tags=MapType(TEXT, TEXT)
)

# Metric naming used by the gauge collector and the time-series store.
DEFAULT_PREFIX = "warehouse"
DEFAULT_KEY = "default"
CLUSTER_TAG = "ClusterIdentifier"


def to_metric_frame(
    df: DataFrame, key: Column, measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot columns into metric rows, dropping null values. `measures` maps metric names to source columns."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"), F.col(column).cast("double").alias("value")
        )
        for name, column in measures.items()
    ]
    return (
        df.select(
            *POLL_KEY,
            key.cast("string").alias("metric_key"),
            F.inline(F.array(*metric_structs))
        )
        .where(F.col("value").isNotNull())
        .select(*METRIC_SCHEMA.names)
    )


def fill_missing_metrics(
    metrics: DataFrame, polls: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Keep the named metrics from successful polls, adding one zero-valued row for each metric missing from a poll.

    Without the default, a gauge keeps its stale value after the cluster goes idle. A window partitioned by poll and
    metric reads the metrics once; joins would either read them twice or limit parallelism to the polls' few tasks.
    """
    defaults = ok_polls(polls).select(
        "*",
        F.explode(F.lit(list(metric_names))).alias("metric"),
        F.lit(0.0).alias("value"),
        F.lit(True).alias("is_default"),
    )
    window = Window.partitionBy(*POLL_KEY, "metric")
    is_default = F.col("is_default")
    should_keep = F.when(is_default, F.count("*").over(window) == 1).otherwise(
        F.count(is_default).over(window) > 0
    )
    return (
        union_by_name([metrics, defaults])
        .withColumn("is_kept", should_keep)
        .where("is_kept")
        .select(*METRIC_SCHEMA.names)
    )


def union_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union metric DataFrames without deduplicating, recording each row's source in the `report` column."""
    return union_by_name(
        df.select(F.lit(name).alias("report"), *METRIC_SCHEMA.names)
        for name, df in reports.items()
    )


def gauge_name(prefix: str, key_col: str) -> Column:
    """Build the gauge name `<prefix>.<metric>.<key>.<cluster>`, without escaping."""
    return F.concat_ws(".", F.lit(prefix), "metric", key_col, CLUSTER)


def to_gauges(metrics: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Fill null metric keys with `DEFAULT_KEY` and add `gauge_name`."""
    return metrics.fillna({"metric_key": DEFAULT_KEY}).withColumn(
        "gauge_name", gauge_name(prefix, "metric_key")
    )


def format_gauge_line() -> Column:
    """Serialize a gauge in the collector's text format, or return null if its name or value cannot be represented."""
    name, value = F.col("gauge_name"), F.col("value")
    is_valid = ~name.rlike(r"[:|\r\n]") & is_finite(value)
    return F.when(
        is_valid, F.concat(name, F.lit(":"), plain_decimal(value), F.lit("|g"))
    )


def to_points(
    metrics: DataFrame, tag_name: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Add a time-series `point` struct, tagged with the cluster and, for non-default rows, the metric key."""
    tags = F.create_map(F.lit(CLUSTER_TAG), CLUSTER, F.lit(tag_name), "metric_key")
    point = F.struct(
        F.concat_ws(".", F.lit(prefix), "metric").alias("metric"),
        epoch_seconds(F.col("snapshot_ts")).alias("timestamp"),
        "value",
        F.map_filter(tags, lambda _, value: value.isNotNull()).alias("tags"),
    )
    return metrics.withColumn("point", point)


def points_to_json(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Serialize points to one JSON array (`payload`) per poll and metric. Each is one request to the time-series store.

    An array holds one point per schema, queue or node of a single cluster, so it doesn't grow with telemetry volume.
    """
    json_points = F.array_join(F.sort_array(F.collect_list(F.to_json("point"))), ",")
    return points.groupBy(*extra_keys, *POLL_KEY, "metric").agg(
        F.count("*").alias("n_points"),
        F.concat(F.lit("["), json_points, F.lit("]")).alias("payload"),
    )


def points_from_json(
    payloads: DataFrame, payload_col: str = "value", keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse JSON arrays into one row per point, with `keep_cols` and the source array's length as `batch_size`."""
    parsed = payloads.select(
        *keep_cols,
        F.from_json(payload_col, ArrayType(POINT_SCHEMA), {"mode": "FAILFAST"}).alias(
            "points"
        )
    )
    with_batch_size = parsed.withColumn("batch_size", F.size("points").cast("bigint"))
    return with_batch_size.select(*keep_cols, F.inline("points"), "batch_size")


def extract_key_tag() -> Column:
    """Return the `key` and `value` of a point's non-cluster tag, or null for a default row."""
    return F.get(
        F.map_entries(F.map_filter("tags", lambda name, _: name != CLUSTER_TAG)), 0
    )
