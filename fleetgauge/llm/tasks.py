"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import sanitized_text
from fleetgauge.llm.texts import Texts, iter_text_chunks
from fleetgauge.session import is_local

Batches = Iterator[pa.RecordBatch]


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, it is shipped with `--py-files`."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `func(batch)` over all batches. Partial sums are aggregated in Spark, so only the total is collected."""

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(map(func, filter(len, batches)), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {
                "place": np.flatnonzero(partial_sum),
                "value": partial_sum[partial_sum != 0],
            }
        )

    sums = (
        map_batches(df, sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def apply_text_udf(func: Callable[[Texts], pa.Array], return_type: str) -> Column:
    """Apply `func` to each row's full `text` as an Arrow UDF, processing rows in bounded chunks."""
    _add_package_to_worker_path(SparkSession.active())

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return text_udf(sanitized_text())


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def runs(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows with equal keys into `(key, batches)` pairs without materializing any group."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            columns = [column_to_numpy(batch, key) for key in key_cols]
            boundaries = (
                np.flatnonzero(
                    np.any([column[1:] != column[:-1] for column in columns], axis=0)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield tuple(column[start].item() for column in columns), batch[
                    start:end
                ]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def probe_shards(
    df: DataFrame,
    key_cols: Sequence[str],
    probe_func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call `probe_func(build_batch, probe_batches)` for each shard, identified by the integer columns `key_cols`.

    The boolean `visitor` column is true for probe-side rows and false for build-side rows. Only the build side is
    held in memory, so the caller must bound its size. The probe side is streamed and can be any size.
    """

    def probe_partition(batches: Batches) -> Batches:
        for _, shard_batches in runs(batches, key_cols):
            sides = runs(shard_batches, ["visitor"])
            (is_probe_only,), build_batches = next(sides)
            if not is_probe_only:
                build_batch = pa.concat_batches(list(build_batches))
                yield from probe_func(
                    build_batch,
                    (batch for _, probe_batches in sides for batch in probe_batches),
                )

    # Shards are small but compute-heavy, so set the partition count explicitly to keep AQE from coalescing them.
    partitioned_df = df.repartition(shuffle_partitions(df), *key_cols)
    return map_batches(
        partitioned_df.sortWithinPartitions(*key_cols, "visitor"),
        probe_partition,
        schema,
    )
