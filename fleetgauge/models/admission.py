"""Predict a query's disk spill risk and runtime before it runs.

Both models use only features available at admission: the query's plan, its cluster, and its first observed queue and
slot count. They train on queries first seen before a cutoff and score the later ones.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, scale_units
from fleetgauge.functions.text import (
    estimated_cost,
    estimated_rows,
    is_broadcast_join,
    is_set,
)
from fleetgauge.functions.times import MICROS_PER_SECOND, timestamp_literal
from fleetgauge.operators.polls import drop_failed_polls
from fleetgauge.schemas import CLUSTER, PLAN_NODES, POLLED_QUERY_KEY, QUERY_KEY
from fleetgauge.session import checkpoint

# Clusters and queues are hashed into this many indicator features, so the model's size doesn't grow with the fleet.
NUM_CATEGORY_FEATURES = 512
REGULARIZATION = 0.001

# Cap on log-scale predictions (about 300,000 years), so that exponentiating them can't overflow.
MAX_LOG_SECONDS = 30.0


def _log_scale(value: Column) -> Column:
    return F.log1p(F.when(is_finite(value) & (value > 0), value).otherwise(0))


def plan_features(plan_nodes: DataFrame) -> DataFrame:
    """Build log-scaled features for each query from its planner estimates and plan structure."""
    line = F.col("plannode")
    lines = PLAN_NODES.distinct(
        plan_nodes,
        estimated_cost(line).alias("cost"),
        estimated_rows(line).alias("n_rows"),
        line.contains("Scan on ").alias("is_scan"),
        line.contains("Hash (").alias("is_hash"),
        line.contains("DS_DIST_BOTH").alias("is_redistribution"),
        is_broadcast_join(line).alias("is_broadcast"),
    )
    aggregations = {
        "cost": F.max("cost"),
        "widest_rows": F.max("n_rows"),
        "scanned_rows": F.sum(F.when(F.col("is_scan"), F.col("n_rows"))),
        "hashed_rows": F.sum(F.when(F.col("is_hash"), F.col("n_rows"))),
        "lines": F.count("*"),
        "redistributions": F.count_if("is_redistribution"),
        "broadcasts": F.count_if("is_broadcast"),
    }
    return lines.groupBy(*QUERY_KEY).agg(
        (F.count("cost") > 0).cast("double").alias("has_estimates"),
        *(_log_scale(expr).alias(f"log_{name}") for name, expr in aggregations.items()),
    )


def with_features(
    examples: DataFrame, queue_state: DataFrame, plan_nodes: DataFrame, polls: DataFrame
) -> DataFrame:
    """Add the `features` vector to each query.

    Only the first observed queue and slot count are used, since later values would cause target leakage.
    """
    first_seen = F.min(F.struct("snapshot_ts", "service_class", "slot_count"))
    admission_state = (
        drop_failed_polls(
            queue_state.select(
                *POLLED_QUERY_KEY, "service_class", "slot_count"
            ).distinct(),
            polls,
        )
        .groupBy(*QUERY_KEY)
        .agg(
            first_seen["service_class"].cast("string").alias("queue"),
            F.log(F.greatest(first_seen["slot_count"], F.lit(1))).alias("log_slots"),
        )
    )
    plan_stats = plan_features(plan_nodes)
    numeric_cols = [
        "log_slots",
        *(column for column in plan_stats.columns if column not in QUERY_KEY),
    ]
    raw_features = checkpoint(
        examples.join(admission_state, QUERY_KEY, "left")
        .join(plan_stats, QUERY_KEY, "left")
        .fillna(0.0, numeric_cols)
    )
    hasher = FeatureHasher(
        inputCols=[CLUSTER, "queue"],
        outputCol="categories",
        numFeatures=NUM_CATEGORY_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(raw_features)).select(
        *examples.columns, "features"
    )


def _train_test_split(
    examples: DataFrame, cutoff: datetime | str
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("first_ts") < timestamp_literal(cutoff)
    return examples.where(is_before_cutoff), examples.where(~is_before_cutoff)


def predict_spill_risk(
    query_steps: DataFrame,
    queue_state: DataFrame,
    plan_nodes: DataFrame,
    polls: DataFrame,
    cutoff: datetime | str,
) -> DataFrame:
    """Predict spill probability with logistic regression for queries first seen at or after `cutoff`.

    Returns the predicted probability (`risk`) and the actual outcome (`spilled`) for each query.
    """
    observed = query_steps.select(
        *POLLED_QUERY_KEY, is_set("is_diskbased").alias("spilled")
    ).distinct()
    outcomes = (
        drop_failed_polls(observed, polls)
        .groupBy(*QUERY_KEY)
        .agg(
            F.min("snapshot_ts").alias("first_ts"),
            F.bool_or("spilled").alias("spilled"),
        )
        .withColumn("label", F.col("spilled").cast("double"))
    )
    train, test = _train_test_split(
        with_features(outcomes, queue_state, plan_nodes, polls), cutoff
    )
    n_examples, n_spilled = train.agg(F.count("*"), F.count_if("spilled")).first()
    if 0 < n_spilled < n_examples:
        model = LogisticRegression(regParam=REGULARIZATION, maxIter=50, tol=1e-5).fit(
            train
        )
        scored = model.transform(test).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = test.withColumn("risk", F.lit((n_spilled + 1) / (n_examples + 2)))
    return scored.select(*QUERY_KEY, "spilled", "risk")


def predict_runtime(
    queue_state: DataFrame,
    plan_nodes: DataFrame,
    polls: DataFrame,
    cutoff: datetime | str,
) -> DataFrame:
    """Predict runtime with log-scale ridge regression for queries first seen at or after `cutoff`.

    Returns `predicted_seconds` and the maximum observed execution time (`exec_seconds`) for each query.
    """
    observed = (
        queue_state.where(F.col("exec_time") > 0)
        .select(*POLLED_QUERY_KEY, "exec_time")
        .distinct()
    )
    outcomes = (
        drop_failed_polls(observed, polls)
        .groupBy(*QUERY_KEY)
        .agg(
            F.min("snapshot_ts").alias("first_ts"),
            scale_units(F.max("exec_time"), MICROS_PER_SECOND).alias("exec_seconds"),
        )
        .withColumn("label", F.log1p("exec_seconds"))
    )
    train, test = _train_test_split(
        with_features(outcomes, queue_state, plan_nodes, polls), cutoff
    )
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(0.0))
    else:
        scored = (
            LinearRegression(regParam=REGULARIZATION, solver="normal")
            .fit(train)
            .transform(test)
        )
    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_SECONDS))
    return scored.select(
        *QUERY_KEY, "exec_seconds", F.expm1(clipped).alias("predicted_seconds")
    )
