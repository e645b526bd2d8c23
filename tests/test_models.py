"""Tests for the ML models: accuracy on held-out queries, data leakage and insufficient training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.models import admission, classes
from fleetgauge.plans import models, models_sql
from fleetgauge.sources.telemetry import Telemetry
from tests.compare import assert_matches_sql, assert_rows, run_sql, collect_tuples
from tests.fleet import at


def test_spill_risk_model_meets_min_auc_on_test_set(spark, sample_data):
    source = sample_data("sf0.01")
    scored = models.spill_risk_model(spark, source)
    assert_matches_sql(scored.drop("risk"), source, models_sql.TEST_SPILL_LABELS)
    spilled, risk = map(
        np.array, zip(*collect_tuples(scored, "spilled", "risk"), strict=True)
    )
    assert ((risk >= 0) & (risk <= 1)).all()
    roc_auc = (np.sign(risk[spilled, None] - risk[~spilled]).mean() + 1) / 2
    assert roc_auc >= 0.75


def test_runtime_model_beats_mean_baseline_on_test_set(spark, sample_data):
    source = sample_data("sf0.01")
    scored = models.runtime_model(spark, source)
    assert_matches_sql(
        scored.drop("predicted_seconds"), source, models_sql.TEST_RUNTIMES
    )
    actual, predicted = np.log1p(
        collect_tuples(scored, "exec_seconds", "predicted_seconds")
    ).T
    ((train_mean,),) = collect_tuples(
        run_sql(source, models_sql.TRAIN_MEAN_LOG_RUNTIME)
    )
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - train_mean
    )


def test_predictions_ignore_test_labels_and_duplicate_rows(spark, awkward):
    telemetry = Telemetry.open(spark, awkward)
    cutoff = "2024-03-29"
    steps = telemetry.query_steps
    queue = telemetry.queue_state
    plans = telemetry.plan_nodes
    polls = telemetry.polls
    is_test_query = F.col("query_id").between(30, 99)
    modified_steps = steps.withColumn(
        "is_diskbased", F.when(is_test_query, "f").otherwise(F.col("is_diskbased"))
    )
    modified_queue = queue.withColumn(
        "exec_time", F.col("exec_time") * F.when(is_test_query, 9).otherwise(1)
    )

    def round_scores(scored):
        return scored.select("cluster_name", "query_id", F.round(scored.columns[-1], 4))

    assert_rows(
        round_scores(
            admission.predict_spill_risk(
                modified_steps, modified_queue, plans.union(plans), polls, cutoff
            )
        ),
        round_scores(admission.predict_spill_risk(steps, queue, plans, polls, cutoff)),
    )
    assert_rows(
        round_scores(
            admission.predict_runtime(modified_queue, plans.union(plans), polls, cutoff)
        ),
        round_scores(admission.predict_runtime(queue, plans, polls, cutoff)),
    )


@pytest.mark.parametrize(
    ("cutoff", "expected_seconds"), [(at(-5), 0.0), (at(0), 3.0)], ids=["none", "one"]
)
def test_too_few_training_examples(spark, fleet, cutoff, expected_seconds):
    for query, minute in enumerate((-1, 0, 1)):
        fleet.poll(minute).add(
            "queue_state", snapshot_ts=at(minute), query_id=query, exec_time=3_000_000
        )
        fleet.add(
            "query_steps",
            snapshot_ts=at(minute),
            query_id=query,
            is_diskbased="tf"[query % 2],
        )
    source = fleet.add("plan_nodes", plannode="Sort (cost=0.00..9.00 rows=9)").deliver()
    (risk,) = {
        risk
        for (risk,) in collect_tuples(
            models.spill_risk_model(spark, source, cutoff=cutoff), "risk"
        )
    }
    assert 0 <= risk <= 1
    predicted = (
        models.runtime_model(spark, source, cutoff=cutoff)
        .select("predicted_seconds")
        .distinct()
    )
    assert_rows(predicted, [(expected_seconds,)])


def test_multivariate_outlier_scores_highest_despite_typical_individual_values(
    spark, fleet
):
    loads = [(10 + minute, 10 + minute) for minute in range(40)] + [(12, 47)]
    for minute, (cpu, latency) in enumerate(loads):
        fleet.add("node_samples", sample_ts=at(minute), value=float(cpu))
        for metric in ("ReadLatency", "WriteLatency"):
            fleet.add(
                "node_samples",
                sample_ts=at(minute),
                metric=metric,
                unit="Seconds",
                value=latency / 1000,
            )
    scores = collect_tuples(
        models.node_anomaly_scores(spark, fleet.deliver()).orderBy("minute_start"),
        "score",
    )
    features = np.log([(cpu, latency, latency) for cpu, latency in loads])
    features -= features.mean(axis=0)
    precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(3))
    assert np.allclose(
        np.ravel(scores), 1 + (features @ precision * features).sum(axis=1)
    )
    assert np.argmax(scores) == 40
