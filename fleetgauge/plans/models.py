"""Jobs that train and apply models on telemetry data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import reports
from fleetgauge.models import admission, anomalies, classes
from fleetgauge.plans.defaults import TRAINING_CUTOFF
from fleetgauge.sources.telemetry import Telemetry


def spill_risk_model(
    spark: SparkSession, source: str, *, cutoff: datetime | str = TRAINING_CUTOFF
) -> DataFrame:
    """Train a disk spill classifier on queries before `cutoff` and score the later queries."""
    telemetry = Telemetry.open(spark, source)
    return admission.predict_spill_risk(
        telemetry.query_steps,
        telemetry.queue_state,
        telemetry.plan_nodes,
        telemetry.polls,
        cutoff,
    )


def runtime_model(
    spark: SparkSession, source: str, *, cutoff: datetime | str = TRAINING_CUTOFF
) -> DataFrame:
    """Train a runtime model on query plans before `cutoff` and predict the runtime of later queries."""
    telemetry = Telemetry.open(spark, source)
    return admission.predict_runtime(
        telemetry.queue_state, telemetry.plan_nodes, telemetry.polls, cutoff
    )


def workload_classes(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Cluster the fleet's queries into `k` classes by resource usage to guide queue configuration."""
    telemetry = Telemetry.open(spark, source).without("plan_nodes", "catalog_objects")
    return classes.workload_classes(reports.query_history(telemetry), k)


def node_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-minute anomaly scores for CPU utilization and disk latency against each node's own baseline."""
    return anomalies.node_anomaly_scores(Telemetry.open(spark, source).node_samples)
