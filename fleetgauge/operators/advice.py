"""Recommend distribution styles and sort keys that reduce broadcasts and full scans in the observed workload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.text import (
    filter_columns,
    inner_join_column,
    is_colocated_join,
    scanned_table,
)
from fleetgauge.operators.plan_trees import broadcast_scans
from fleetgauge.operators.polls import ok_polls
from fleetgauge.operators.profiles import sum_broadcast_rows, filter_broadcast_plans
from fleetgauge.operators.scans import deduplicate_scans
from fleetgauge.operators.storage import table_block_counts
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.schemas import CLUSTER, PLAN_NODES, POLL_KEY, QUERY_KEY, TABLE_NAME_KEY
from fleetgauge.session import checkpoint

# The distribution style that replicates the table to every compute node.
DISTSTYLE_ALL = "ALL"

_QUERY_TABLE_KEY = [*QUERY_KEY, "tablename"]


def _top_column_per_table(column_usage: DataFrame) -> DataFrame:
    """Return the `column` with the highest total `n_rows` per table, along with its row and query counts."""
    candidate = F.struct("column_rows", "column_queries", "column")
    return (
        column_usage.where(F.col("column").isNotNull())
        .groupBy(*TABLE_NAME_KEY, "column")
        .agg(
            F.sum("n_rows").alias("column_rows"),
            F.count_distinct("query_id").alias("column_queries"),
        )
        .groupBy(*TABLE_NAME_KEY)
        .agg(F.max(candidate).alias("best"))
        .select(*TABLE_NAME_KEY, "best.*")
    )


def _extract_plan_scans(plan_nodes: DataFrame, *extra_cols: Column) -> DataFrame:
    scans = plan_nodes.select(
        *QUERY_KEY, scanned_table(F.col("plannode")).alias("tablename"), *extra_cols
    )
    return scans.where(F.col("tablename").isNotNull())


def attribute_broadcast_rows(plan_nodes: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Return the join `column` and broadcast row count (`n_rows`) for each broadcast join and inner-side table.

    The broadcast log doesn't identify individual joins, so a query's rows are split evenly among them.
    """
    join_columns = PLAN_NODES.distinct(
        filter_broadcast_plans(plan_nodes),
        inner_join_column(F.col("info")).alias("column"),
    )
    joins = checkpoint(
        broadcast_scans(plan_nodes).join(join_columns, list(PLAN_NODES.key))
    )
    rows_per_join = (
        joins.groupBy(*QUERY_KEY)
        .count()
        .join(sum_broadcast_rows(broadcasts), QUERY_KEY, "left")
        .select(
            *QUERY_KEY,
            F.ceil(zero_if_null("bcast_rows") / F.col("count")).alias("n_rows")
        )
    )
    return salted_join(joins, rows_per_join, QUERY_KEY, ways=LIGHT_SALT_WAYS).select(
        *_QUERY_TABLE_KEY, "column", "n_rows"
    )


def _with_replication_cost(
    health: DataFrame, blocks: DataFrame, polls: DataFrame
) -> DataFrame:
    """Add the megabytes needed to replicate a table to every compute node (`copy_mb`) and cluster usage (`used_mb`)."""
    table_sizes = table_block_counts(blocks)
    disk_usage = table_sizes.groupBy(*POLL_KEY).agg(F.sum("mbytes").alias("used_mb"))
    clusters = disk_usage.join(ok_polls(polls, "num_nodes"), POLL_KEY)
    tables = health.withColumnRenamed("as_of", "snapshot_ts").join(
        table_sizes, [*POLL_KEY, "table_id"], "left"
    )
    extra_replicas = F.greatest(F.col("num_nodes").cast("bigint") - 2, F.lit(1))
    return salted_join(tables, clusters, POLL_KEY, "left").withColumn(
        "copy_mb", zero_if_null("mbytes") * extra_replicas
    )


def _count_collocated_queries(health: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """For each table with a distribution key, count the queries that scan it and use a collocated join on that key."""
    dist_keys = health.select(
        *TABLE_NAME_KEY,
        "table_id",
        F.regexp_extract("diststyle", r"KEY\((.*?)\)", 1).alias("column")
    )
    collocated_joins = plan_nodes.where(is_colocated_join(F.col("plannode"))).select(
        *QUERY_KEY, inner_join_column(F.col("info")).alias("column")
    )
    return (
        salted_join(
            _extract_plan_scans(plan_nodes).distinct(),
            dist_keys.where(F.col("column") != ""),
            TABLE_NAME_KEY,
        )
        .join(collocated_joins.distinct(), [*QUERY_KEY, "column"], "left_semi")
        .groupBy(CLUSTER, "table_id")
        .agg(F.count("*").alias("served_queries"))
    )


def _build_recommendations(
    candidates: DataFrame, aspect: str, **columns: Column
) -> DataFrame:
    id_cols = [
        CLUSTER,
        "table_id",
        "schemaname",
        "tablename",
        F.lit(aspect).alias("aspect"),
    ]
    recommendations = candidates.select(
        *id_cols, *(value.alias(name) for name, value in columns.items())
    )
    return recommendations.where(
        (F.col("rows_addressed") > 0)
        & ~F.col("recommended").eqNullSafe(F.col("current"))
    )


def recommend_distribution_styles(
    health: DataFrame,
    plan_nodes: DataFrame,
    broadcasts: DataFrame,
    blocks: DataFrame,
    polls: DataFrame,
    max_copy_share: float = 0.01,
) -> DataFrame:
    """Recommend a new distribution style for each broadcast table.

    Replication is recommended if it increases cluster disk usage by at most the fraction `max_copy_share`. For larger
    tables, the join column with the most broadcast rows is recommended as the distribution key, unless the current key
    benefits at least as many queries.
    """
    broadcast_rows = checkpoint(attribute_broadcast_rows(plan_nodes, broadcasts))
    totals = broadcast_rows.groupBy(*TABLE_NAME_KEY).agg(
        F.sum("n_rows").alias("table_rows"),
        F.count_distinct("query_id").alias("table_queries"),
    )
    can_replicate = F.col("copy_mb") <= max_copy_share * zero_if_null("used_mb")
    candidates = (
        _with_replication_cost(health, blocks, polls)
        .where(~F.col("diststyle").eqNullSafe(DISTSTYLE_ALL))
        .join(totals, TABLE_NAME_KEY)
        .join(_top_column_per_table(broadcast_rows), TABLE_NAME_KEY, "left")
        .join(
            _count_collocated_queries(health, plan_nodes), [CLUSTER, "table_id"], "left"
        )
        .withColumn("replicate", can_replicate & F.col("used_mb").isNotNull())
        .where(
            F.col("replicate")
            | (F.col("column_queries") > zero_if_null("served_queries"))
        )
    )

    def choose_by_diststyle(if_replicated: Column, if_keyed: Column) -> Column:
        return F.when(F.col("replicate"), if_replicated).otherwise(if_keyed)

    return _build_recommendations(
        candidates,
        "diststyle",
        current=F.col("diststyle"),
        recommended=choose_by_diststyle(
            F.lit(DISTSTYLE_ALL), F.format_string("KEY(%s)", "column")
        ),
        n_queries=choose_by_diststyle(F.col("table_queries"), F.col("column_queries")),
        rows_addressed=choose_by_diststyle(F.col("table_rows"), F.col("column_rows")),
        rows_observed=F.col("table_rows"),
        extra_mbytes=choose_by_diststyle(F.col("copy_mb"), F.lit(0)),
        reason=choose_by_diststyle(
            F.lit("small enough to copy to every node, which ends its broadcasts"),
            F.lit(
                "too large to copy; more of its broadcast rows are joined on this column than on any other"
            ),
        ),
    )


def recommend_sort_keys(
    health: DataFrame, plan_nodes: DataFrame, scans: DataFrame
) -> DataFrame:
    """Recommend the filter column with the most full-scan rows as each table's sort key.

    Changing the sort key loses the range scans on the current key, so the new key must cover more rows than those
    scans read.
    """
    row_count = F.col("row_count")
    is_ranged = F.col("is_ranged")
    reads = checkpoint(
        deduplicate_scans(scans.where(row_count > 0), row_count, is_ranged)
        .groupBy(*_QUERY_TABLE_KEY)
        .agg(
            F.sum(F.when(~is_ranged, row_count)).alias("n_rows"),
            F.sum(F.when(is_ranged, row_count)).alias("ranged_rows"),
        )
    )
    totals = reads.groupBy(*TABLE_NAME_KEY).agg(
        F.sum("n_rows").alias("table_rows"),
        zero_if_null(F.sum("ranged_rows")).alias("ranged_rows"),
    )
    filters = (
        _extract_plan_scans(plan_nodes, filter_columns(F.col("info")).alias("columns"))
        .select(*_QUERY_TABLE_KEY, F.explode("columns").alias("column"))
        .distinct()
    )
    candidates = (
        health.join(totals, TABLE_NAME_KEY)
        .join(
            _top_column_per_table(
                reads.where(F.col("n_rows") > 0).join(filters, _QUERY_TABLE_KEY)
            ),
            TABLE_NAME_KEY,
        )
        .where(
            F.col("sortkey1").isNull() | (F.col("column_rows") > F.col("ranged_rows"))
        )
    )
    return _build_recommendations(
        candidates,
        "sortkey",
        current=F.col("sortkey1"),
        recommended=F.col("column"),
        n_queries=F.col("column_queries"),
        rows_addressed=F.col("column_rows"),
        rows_observed=F.col("table_rows"),
        extra_mbytes=F.lit(0),
        reason=F.lit(
            "more of its full-scan rows are filtered on this column than on any other"
        ),
    )


def table_design_advice(
    health: DataFrame,
    scans: DataFrame,
    plan_nodes: DataFrame,
    broadcasts: DataFrame,
    blocks: DataFrame,
    polls: DataFrame,
) -> DataFrame:
    """Return at most one recommendation per table and `aspect` ('diststyle' or 'sortkey'), with supporting metrics.

    `rows_observed` counts the table's broadcast or full-scan rows. `rows_addressed` counts the subset targeted by the
    recommendation, and is an upper bound on the rows saved.
    """
    return union_by_name(
        [
            recommend_distribution_styles(
                health, plan_nodes, broadcasts, blocks, polls
            ),
            recommend_sort_keys(health, plan_nodes, scans),
        ]
    )
