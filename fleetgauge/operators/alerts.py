"""Alert rules evaluated on metric DataFrames."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.polls import MAX_POLL_GAP, ok_polls, to_poll_intervals
from fleetgauge.primitives.ordering import merge_runs
from fleetgauge.schemas import CLUSTER


class AlertRule(NamedTuple):
    """A rule that fires when a `metric` series exceeds the `above` threshold for at least `min_polls` consecutive polls."""

    name: str
    metric: str
    above: float
    min_polls: int = 3


DEFAULT_RULES = (
    AlertRule("processor saturated", "CPUUtilization", 80),
    AlertRule("disk nearly full", "PercentageDiskSpaceUsed", 85),
    AlertRule("queue congested", "WlmQueuedQueries", 2),
    AlertRule("long waits", "WlmQueuedQueriesAvgTime", 60_000_000, min_polls=2),
)


def gauge_alerts(
    metrics: DataFrame, polls: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per rule, series and alert episode. A successful poll with no datapoint ends the episode."""
    rule_checks = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.min_polls).alias("min_polls"),
            ((F.col("metric") == rule.metric) & (F.col("value") > rule.above)).alias(
                "breached"
            ),
        )
        for rule in rules
    ]
    breaches = (
        metrics.where(F.col("metric").isin(*(rule.metric for rule in rules)))
        .select("*", F.inline(F.array(*rule_checks)))
        .where("breached")
        .withColumnRenamed("value", "peak_value")
    )
    series_key = [CLUSTER, "rule", "metric", "metric_key"]
    intervals = to_poll_intervals(breaches, ok_polls(polls), MAX_POLL_GAP)
    return (
        merge_runs(
            intervals,
            series_key,
            measures={"n_polls": F.sum, "peak_value": F.max, "min_polls": F.max},
        )
        .where(F.col("n_polls") >= F.col("min_polls"))
        .select(*series_key, "first_ts", "last_ts", "n_polls", "peak_value")
    )
