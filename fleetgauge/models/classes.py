"""Cluster queries into workload classes by resource usage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.workload import RESOURCE_MEASURES
from fleetgauge.schemas import QUERY_KEY
from fleetgauge.session import checkpoint, map_concurrently


def workload_classes(
    query_history: DataFrame, k: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Cluster all queries with k-means on their log-scaled, standardized resource metrics.

    A single run can converge to a poor local optimum, so one model is fitted per seed and the one with the lowest
    training cost is kept. Classes are numbered in ascending order of resource usage.
    """
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))).alias(name)
        for name in RESOURCE_MEASURES
    ]
    queries = checkpoint(query_history.select(*QUERY_KEY, *log_cols))
    moments = queries.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in RESOURCE_MEASURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        single_class_cols = {
            "class_id": F.lit(0),
            "class_size": F.lit(queries.count()).cast("bigint"),
        }
        return queries.select(*QUERY_KEY).withColumns(single_class_cols)

    standardized_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(RESOURCE_MEASURES, moments, strict=True)
    ]
    features = queries.select(
        *QUERY_KEY, array_to_vector(F.array(*standardized_cols)).alias("features")
    )
    # Unlike the block solver, the row solver handles inputs with fewer than k distinct points.
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-2, solver="row") for seed in seeds
    ]
    models = map_concurrently(
        features.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)

    centroid_sums = [float(centroid.sum()) for centroid in model.clusterCenters()]
    sorted_indices = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    class_ids = [
        sorted_indices.index(centroid_index)
        for centroid_index in range(len(centroid_sums))
    ]
    centroid_index = F.col("prediction")
    return model.transform(features).select(
        *QUERY_KEY,
        F.lit(class_ids)[centroid_index].alias("class_id"),
        F.lit(list(model.summary.clusterSizes))[centroid_index]
        .cast("bigint")
        .alias("class_size"),
    )
