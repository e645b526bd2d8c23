"""Table affinity analysis: find tables that are queried together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.catalog import select_catalog_objects
from fleetgauge.operators.scans import enrich_scans
from fleetgauge.primitives.graphs import (
    symmetrize_edges,
    connected_components,
    count_cooccurrences,
    find_frequent_pairs,
)
from fleetgauge.primitives.joins import salted_join
from fleetgauge.schemas import CLUSTER, TABLE_NAME_KEY
from fleetgauge.session import checkpoint


def table_reads(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per query and scanned catalog table. Tables with the same name in a cluster are treated as one."""
    tables = select_catalog_objects(catalog, "table", "table_id", "tablename").select(
        *TABLE_NAME_KEY
    )
    reads = enrich_scans(scans).select(*TABLE_NAME_KEY, "query_id").distinct()
    return checkpoint(salted_join(reads, tables, TABLE_NAME_KEY, "left_semi"))


def _count_queries_per_table(reads: DataFrame) -> DataFrame:
    return reads.groupBy(*TABLE_NAME_KEY).agg(F.count("*").alias("n_queries"))


def table_cooccurrence(reads: DataFrame) -> DataFrame:
    """Return pairs of tables read by the same query, with the Jaccard similarity (`overlap`) of their query sets."""
    pairs = count_cooccurrences(reads, [CLUSTER], "query_id", "tablename")
    query_counts = _count_queries_per_table(reads)
    for table_col, count_col in (("low", "n_a"), ("high", "n_b")):
        pairs = salted_join(
            pairs,
            query_counts.toDF(CLUSTER, table_col, count_col),
            [CLUSTER, table_col],
        )
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    pair_cols = [F.col("low").alias("table_a"), F.col("high").alias("table_b")]
    return pairs.select(
        CLUSTER, *pair_cols, "n_both", "n_a", "n_b", jaccard.alias("overlap")
    )


def table_affinity_groups(reads: DataFrame, min_shared: int = 3) -> DataFrame:
    """Group tables into connected components. Two tables share an edge if at least `min_shared` queries read both."""
    tables = _count_queries_per_table(reads)
    edges = checkpoint(
        find_frequent_pairs(reads, [CLUSTER], "query_id", "tablename", min_shared)
    )
    degrees = (
        symmetrize_edges(edges, [CLUSTER])
        .groupBy(CLUSTER, "node")
        .count()
        .toDF(*TABLE_NAME_KEY, "n_links")
    )
    components = connected_components(edges, [CLUSTER]).toDF(
        *TABLE_NAME_KEY, "group_name"
    )
    grouped = tables.join(components, TABLE_NAME_KEY, "left").select(
        *TABLE_NAME_KEY, F.coalesce("group_name", "tablename").alias("group_name")
    )
    group_sizes = grouped.groupBy(CLUSTER, "group_name").agg(
        F.count("*").alias("group_size")
    )
    return (
        salted_join(grouped, group_sizes, [CLUSTER, "group_name"])
        .join(degrees, TABLE_NAME_KEY, "left")
        .select(*TABLE_NAME_KEY, "group_name", "group_size", "n_links")
        .fillna({"n_links": 0})
    )
