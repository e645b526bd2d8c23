"""Node names and the catalog of hardware metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite

# Monitored hardware metrics and their required units.
HARDWARE_UNITS = {
    "CPUUtilization": "Percent",
    "PercentageDiskSpaceUsed": "Percent",
    "NetworkReceiveThroughput": "Bytes/Second",
    "NetworkTransmitThroughput": "Bytes/Second",
    "ReadThroughput": "Bytes/Second",
    "WriteThroughput": "Bytes/Second",
    "ReadIOPS": "Count/Second",
    "WriteIOPS": "Count/Second",
    "ReadLatency": "Seconds",
    "WriteLatency": "Seconds",
}

# Metrics that indicate high load on a node.
LOAD_METRICS = ("CPUUtilization", "ReadLatency", "WriteLatency")

# A cluster of n nodes has one leader and compute nodes numbered from 0 to n - 2.
LEADER = "Leader"
COMPUTE_PREFIX = "Compute-"

# Node counts are entered manually and can be far too large, so node names are generated in blocks of this size.
NODES_PER_BLOCK = 4096

ACCEPTED = "accepted"


def expected_unit(metric: Column) -> Column:
    """Return the required unit for a metric, or null if the metric is not monitored."""
    return F.try_element_at(
        F.create_map(
            *(F.lit(item) for pair in HARDWARE_UNITS.items() for item in pair)
        ),
        metric,
    )


def sample_validation_status() -> Column:
    """Return the first rejection reason for a hardware sample, or 'accepted' if it is valid."""
    unit = expected_unit(F.col("metric"))
    return (
        F.when(unit.isNull(), "unknown_metric")
        .when(~unit.eqNullSafe(F.col("unit")), "wrong_unit")
        .when(F.col("node").isNull(), "no_node")
        .when(~is_finite(F.col("value")), "no_value")
        .otherwise(ACCEPTED)
    )


def is_compute_node(node: Column) -> Column:
    """Return whether `node` is a compute node, which stores data and runs query steps."""
    return node.startswith(COMPUTE_PREFIX)


def node_names(num_nodes: Column, first: Column | int = 0) -> Column:
    """Return one block of node names from index `first`, or an empty array if none remain. The leader comes last."""

    def format_node_name(node_index: Column) -> Column:
        return F.when(node_index == num_nodes - 1, LEADER).otherwise(
            F.concat(F.lit(COMPUTE_PREFIX), node_index.cast("string"))
        )

    last = first + F.least(num_nodes - first, F.lit(NODES_PER_BLOCK)) - 1
    return F.when(
        num_nodes > first, F.transform(F.sequence(F.lit(first), last), format_node_name)
    ).otherwise(F.array())


def is_configured_node(node: Column, num_nodes: Column) -> Column:
    """Return whether `node` is a valid name in a cluster of `num_nodes` nodes, without building the list of names."""
    node_index = F.regexp_extract(
        node, rf"\A{COMPUTE_PREFIX}(0|[1-9][0-9]*)\z", 1
    ).try_cast("int")
    return F.when(node == LEADER, num_nodes >= 1).otherwise(
        node_index.cast("bigint") + 2 <= num_nodes
    )
