"""Tree operations on query plans. Missing nodes can split a plan into several trees, and invalid ids can form cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.text import is_broadcast_join, scanned_table
from fleetgauge.operators.profiles import filter_broadcast_plans
from fleetgauge.primitives.forests import find_roots, propagate_to_ancestors
from fleetgauge.primitives.joins import salted_join
from fleetgauge.schemas import PLAN_NODES, QUERY_KEY, TABLE_NAME_KEY
from fleetgauge.session import checkpoint

PLAN_NODE_KEY = [*QUERY_KEY, "node"]


def _lines(plan_nodes: DataFrame) -> DataFrame:
    return plan_nodes.withColumnsRenamed({"nodeid": "node", "parentid": "parent"})


def plan_tree_depth(plan_nodes: DataFrame) -> DataFrame:
    """Return the root, depth, ancestor broadcast join count and leaf flag of each plan node reachable from a root."""
    weight = is_broadcast_join(F.col("plannode")).cast("int").alias("weight")
    return find_roots(
        _lines(plan_nodes).select(*PLAN_NODE_KEY, "parent", weight), QUERY_KEY
    ).select(
        *QUERY_KEY,
        F.col("node").alias("nodeid"),
        F.col("root").alias("root_nodeid"),
        F.col("depth").cast("int"),
        F.col("weight_above").cast("int").alias("bcast_above"),
        "is_leaf",
    )


def broadcast_scans(plan_nodes: DataFrame) -> DataFrame:
    """Return one row per broadcast join (`nodeid`, `logged_at`) and table scanned anywhere on its inner side.

    The inner side is the subtree rooted at the join's child with the highest id. Detaching each such child from its
    parent lets a root lookup find every node's nearest enclosing inner side. The scanned tables are then propagated
    up the much smaller forest of joins nested in each other's inner sides.
    """
    broadcast_joins = _lines(
        PLAN_NODES.distinct(filter_broadcast_plans(plan_nodes), "logged_at")
    )
    all_nodes = PLAN_NODES.distinct(
        plan_nodes, "parentid", scanned_table(F.col("plannode")).alias("tablename")
    )
    nodes = _lines(
        salted_join(
            all_nodes,
            broadcast_joins.select(*QUERY_KEY).distinct(),
            QUERY_KEY,
            "left_semi",
        )
    )
    inner_roots = (
        nodes.groupBy(*QUERY_KEY, "parent")
        .agg(F.max("node").alias("node"))
        .join(
            broadcast_joins.select(*QUERY_KEY, F.col("node").alias("parent")),
            [*QUERY_KEY, "parent"],
            "left_semi",
        )
        .withColumnRenamed("parent", "heads_join")
    )
    annotated_nodes = checkpoint(nodes.join(inner_roots, PLAN_NODE_KEY, "left"))

    subtrees = annotated_nodes.select(
        *PLAN_NODE_KEY,
        F.when(F.col("heads_join").isNull(), F.col("parent")).alias("parent"),
    )
    root_to_join = annotated_nodes.where(F.col("heads_join").isNotNull()).select(
        *QUERY_KEY, F.col("node").alias("root"), F.col("heads_join").alias("parent")
    )
    node_to_join = (
        find_roots(subtrees.withColumn("weight", F.lit(0)), QUERY_KEY)
        .join(root_to_join, [*QUERY_KEY, "root"])
        .select(*PLAN_NODE_KEY, "parent")
    )
    scans = annotated_nodes.where(F.col("tablename").isNotNull()).select(
        *PLAN_NODE_KEY, "tablename"
    )
    tables_by_join = node_to_join.join(scans, PLAN_NODE_KEY).select(
        *QUERY_KEY, F.col("parent").alias("node"), "tablename"
    )
    join_hierarchy = node_to_join.join(broadcast_joins, PLAN_NODE_KEY, "left_semi")
    return (
        propagate_to_ancestors(tables_by_join, join_hierarchy, QUERY_KEY)
        .join(broadcast_joins, PLAN_NODE_KEY)
        .withColumnRenamed("node", "nodeid")
    )


def broadcast_source_tables(plan_nodes: DataFrame) -> DataFrame:
    """Count the joins and queries that planned to broadcast each table, and return the latest planning time."""
    return (
        broadcast_scans(plan_nodes)
        .groupBy(*TABLE_NAME_KEY)
        .agg(
            F.count("*").alias("n_joins"),
            F.count_distinct("query_id").alias("n_queries"),
            F.max("logged_at").alias("last_planned_ts"),
        )
    )
