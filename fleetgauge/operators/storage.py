"""Disk usage and growth per table, schema and slice. Each disk block is one megabyte."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import (
    least_squares_slope,
    zero_if_null,
    percent_of_capacity,
)
from fleetgauge.functions.text import strip_padding
from fleetgauge.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    days_between,
    micros_between,
)
from fleetgauge.operators.catalog import select_catalog_objects
from fleetgauge.operators.metrics import DEFAULT_KEY, to_metric_frame
from fleetgauge.operators.polls import (
    polls_with_snapshots,
    drop_failed_polls,
    ok_polls,
    with_next_poll,
)
from fleetgauge.primitives.joins import salted_join
from fleetgauge.schemas import CLUSTER, POLL_KEY

DISK_USAGE_METRIC = "DiskSchemaUsage"

CAPTURED_TABLE_KEY = [*POLL_KEY, "table_id"]


def table_block_counts(blocks: DataFrame) -> DataFrame:
    """Return the size in megabytes (`mbytes`) of each table at each poll."""
    return blocks.groupBy(*POLL_KEY, F.col("tbl").alias("table_id")).agg(
        F.count("*").alias("mbytes")
    )


def table_row_totals(table_slices: DataFrame) -> DataFrame:
    """Aggregate slices to one row per poll and table, to avoid fan-out when joining to blocks."""
    return table_slices.groupBy(*POLL_KEY, F.col("id").alias("table_id")).agg(
        F.max(strip_padding("table_name")).alias("tablename"),
        F.count("*").alias("n_slices"),
        F.sum("row_count").alias("total_rows"),
        F.max("row_count").alias("max_slice_rows"),
    )


def join_blocks(tables: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each table's `mbytes`. The inner join drops tables without blocks."""
    return tables.join(table_block_counts(blocks), CAPTURED_TABLE_KEY)


def table_storage(
    table_slices: DataFrame, blocks: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the row count and size in megabytes of every stored table at each successful poll."""
    return drop_failed_polls(join_blocks(table_row_totals(table_slices), blocks), polls)


def join_catalog(table_slices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up `schema_name` per poll and table, dropping tables whose schema or database is not in the catalog."""
    databases = select_catalog_objects(catalog, "database", "db_id", "database_name")
    schemas = select_catalog_objects(catalog, "schema", "relnamespace", "schema_name")
    tables = select_catalog_objects(
        catalog, "table", "table_id", "tablename", "relnamespace"
    ).drop("tablename")
    table_schemas = salted_join(tables, schemas, [CLUSTER, "relnamespace"]).drop(
        "relnamespace"
    )
    table_keys = table_slices.select(*POLL_KEY, F.col("id").alias("table_id"), "db_id")
    matched = (
        salted_join(table_keys, databases, [CLUSTER, "db_id"], "left_semi")
        .select(*CAPTURED_TABLE_KEY)
        .distinct()
    )
    return matched.join(table_schemas, [CLUSTER, "table_id"]).select(
        *CAPTURED_TABLE_KEY, "schema_name"
    )


def schema_megabytes(table_sizes: DataFrame) -> DataFrame:
    """Sum `mbytes` per poll and schema name. Schemas with the same name in different databases are combined."""
    return table_sizes.groupBy(*POLL_KEY, "schema_name").agg(
        F.sum("mbytes").alias("mbytes")
    )


def schema_disk_usage(
    table_slices: DataFrame, blocks: DataFrame, catalog: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return megabytes and percent of capacity per snapshot and schema, or one 0 MB row if a snapshot has no schema."""
    sizes = schema_megabytes(join_blocks(join_catalog(table_slices, catalog), blocks))
    pct = percent_of_capacity(F.col("mbytes"), F.col("total_disk_space_mb"))
    return (
        polls_with_snapshots(polls, table_slices, "total_disk_space_mb")
        .join(sizes, POLL_KEY, "left")
        .select(
            *POLL_KEY,
            F.coalesce("schema_name", F.lit(DEFAULT_KEY)).alias("schema_name"),
            zero_if_null("mbytes").alias("mbytes"),
            F.when(F.col("mbytes").isNull(), 0.0).otherwise(pct).alias("pct"),
        )
    )


def sort_schema_usage(usage: DataFrame) -> DataFrame:
    """Sort schemas by ascending size within each snapshot."""
    return usage.orderBy(*POLL_KEY, "mbytes", "schema_name")


def disk_usage_metrics(usage: DataFrame) -> DataFrame:
    """Convert schema disk usage to a metric frame.

    Default rows are identified by their size of 0 MB, because a real schema may have the same name as the default key.
    """
    return to_metric_frame(
        usage,
        F.when(F.col("mbytes") > 0, F.col("schema_name")),
        {DISK_USAGE_METRIC: "pct"},
    )


def schema_growth(usage: DataFrame) -> DataFrame:
    """Compute each schema's growth between consecutive `schema_disk_usage` snapshots."""
    snapshot_pairs = (
        with_next_poll(usage.select(*POLL_KEY).distinct())
        .where(F.col("next_ts").isNotNull())
        .select(CLUSTER, F.col("snapshot_ts").alias("prev_ts"), "next_ts")
        .withColumn("snapshot_ts", F.explode(F.array("prev_ts", "next_ts")))
    )

    def sum_mbytes_at(ts_column: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("snapshot_ts") == F.col(ts_column), F.col("mbytes")))
        )

    current_mb = F.col("mbytes")
    prev_mb = F.col("prev_mbytes")
    return (
        salted_join(usage.where(current_mb > 0).drop("pct"), snapshot_pairs, POLL_KEY)
        .groupBy(CLUSTER, "next_ts", "schema_name", "prev_ts")
        .agg(
            sum_mbytes_at("next_ts").alias("mbytes"),
            sum_mbytes_at("prev_ts").alias("prev_mbytes"),
        )
        .withColumnRenamed("next_ts", "snapshot_ts")
        .withColumn(
            "status",
            F.when(prev_mb == 0, "new").when(current_mb == 0, "gone").otherwise("kept"),
        )
        .withColumn(
            "mb_per_day",
            (current_mb - prev_mb)
            / days_between(F.col("prev_ts"), F.col("snapshot_ts")),
        )
    )


def slice_disk_balance(blocks: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each slice's disk usage relative to the cluster mean, and the largest table on that slice."""
    per_slice = (
        blocks.groupBy(*POLL_KEY, "slice", "tbl")
        .count()
        .groupBy(*POLL_KEY, "slice")
        .agg(
            F.sum("count").alias("mbytes"),
            F.min_by("tbl", F.struct(-F.col("count"), "tbl")).alias("top_table_id"),
            F.max("count").alias("top_table_mbytes"),
        )
    )
    # Blocks are already aggregated, so each window partition holds only one row per slice.
    balance = F.col("mbytes") / F.avg("mbytes").over(Window.partitionBy(*POLL_KEY))
    return drop_failed_polls(per_slice, polls).select(
        *POLL_KEY,
        "slice",
        "mbytes",
        balance.alias("balance"),
        "top_table_id",
        "top_table_mbytes",
    )


def cluster_disk_use(blocks: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the used `mbytes` and the configured capacity at each successful poll with block data."""
    sizes = blocks.groupBy(*POLL_KEY).agg(F.count("*").alias("mbytes"))
    return sizes.join(ok_polls(polls, "total_disk_space_mb"), POLL_KEY)


def forecast_disk_full(blocks: DataFrame, polls: DataFrame) -> DataFrame:
    """Estimate the days until each cluster reaches its configured capacity, using a least-squares fit of disk usage."""
    # Measure time relative to the cluster's latest poll to keep the regression inputs small.
    latest_polls = polls.groupBy(CLUSTER).agg(F.max("snapshot_ts").alias("origin_ts"))
    trends = (
        salted_join(cluster_disk_use(blocks, polls), latest_polls, [CLUSTER])
        .withColumn("micros", micros_between(F.col("origin_ts"), F.col("snapshot_ts")))
        .groupBy(CLUSTER)
        .agg(
            F.count("*").alias("n_captures"),
            F.max("snapshot_ts").alias("last_ts"),
            F.max_by("mbytes", "snapshot_ts").alias("used_mb"),
            F.max_by("total_disk_space_mb", "snapshot_ts").alias("capacity_mb"),
            (least_squares_slope("micros", "mbytes") * (DAY * MICROS_PER_SECOND)).alias(
                "mb_per_day"
            ),
        )
    )
    growth_rate = F.col("mb_per_day")
    capacity = F.col("capacity_mb")
    days_remaining = F.greatest((capacity - F.col("used_mb")) / growth_rate, F.lit(0.0))
    return trends.withColumn(
        "days_to_full", F.when((growth_rate > 0) & (capacity > 0), days_remaining)
    )
