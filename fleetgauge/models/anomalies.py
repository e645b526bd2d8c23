"""Per-minute anomaly scores, relative to each node's baseline CPU load and disk latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.hardware import LOAD_METRICS
from fleetgauge.functions.times import MINUTE, floor_time
from fleetgauge.operators.nodes import NODE_KEY, filter_valid_samples
from fleetgauge.primitives.joins import salted_join

# Added to each variance, so that a node with few or constant readings still has an invertible covariance matrix.
VARIANCE_FLOOR = 0.001


def build_minute_features(node_samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the log of each metric's mean per node and minute.

    Only positive samples are used, and minutes missing any of `metrics` are dropped.
    """
    metric, value = F.col("metric"), F.col("value")
    return (
        filter_valid_samples(node_samples.where(metric.isin(*metrics) & (value > 0)))
        .groupBy(
            *NODE_KEY, floor_time(F.col("sample_ts"), MINUTE).alias("minute_start")
        )
        .agg(
            *(
                F.log(F.avg(F.when(metric == name, value))).alias(name)
                for name in metrics
            )
        )
        .dropna(subset=list(metrics))
    )


def _cholesky_col(row: int, column: int) -> Column:
    return F.col(f"factor_{row}_{column}")


def fit_node_models(features: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute each node's observation count, feature means, and the Cholesky factor of its covariance matrix."""
    lower_triangle = [
        (row, column) for row in range(len(metrics)) for column in range(row + 1)
    ]
    models = features.groupBy(*NODE_KEY).agg(
        F.count("*").alias("n_minutes"),
        *(F.avg(name).alias(f"mean_{name}") for name in metrics),
        *(
            F.covar_pop(metrics[row], metrics[column]).alias(
                f"covariance_{row}_{column}"
            )
            for row, column in lower_triangle
        ),
    )
    for row, column in lower_triangle:
        partial_sum = sum(
            _cholesky_col(row, k) * _cholesky_col(column, k) for k in range(column)
        )
        residual = F.col(f"covariance_{row}_{column}") - partial_sum
        entry = (
            F.sqrt(residual + VARIANCE_FLOOR)
            if row == column
            else residual / _cholesky_col(column, column)
        )
        models = models.withColumn(f"factor_{row}_{column}", entry)
    return models


def node_anomaly_scores(
    node_samples: DataFrame, metrics: Sequence[str] = LOAD_METRICS
) -> DataFrame:
    """Score each minute as 1 plus its squared Mahalanobis distance from its own node's mean."""
    features = build_minute_features(node_samples, metrics)
    scored = salted_join(features, fit_node_models(features, metrics), NODE_KEY)
    # Whiten by forward substitution with the Cholesky factor, which reduces Mahalanobis distance to Euclidean.
    for row, name in enumerate(metrics):
        partial_sum = sum(
            _cholesky_col(row, k) * F.col(f"whitened_{k}") for k in range(row)
        )
        whitened = (F.col(name) - F.col(f"mean_{name}") - partial_sum) / _cholesky_col(
            row, row
        )
        scored = scored.withColumn(f"whitened_{row}", whitened)
    score = 1 + sum(F.col(f"whitened_{row}") ** 2 for row in range(len(metrics)))
    return scored.select(*NODE_KEY, "minute_start", "n_minutes", score.alias("score"))
