"""Helpers for skewed joins, repartitioning and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.session import checkpoint

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# The lookup is replicated once per salt bucket, so use fewer buckets when it is not much smaller than the other side.
SALT_WAYS = 16
LIGHT_SALT_WAYS = 4

# About 30 MB of cluster names and ids.
MAX_BROADCAST_KEYS = 500_000

# A task that deduplicates and aggregates this many log rows uses about 100 MB of memory.
ROWS_PER_TASK = 200_000


def _fits_broadcast_limit(lookup: DataFrame) -> bool:
    """Return whether the planner's file-based size estimate for `lookup` is within the broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    ways: int = SALT_WAYS,
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup on a potentially skewed key, such as the cluster or a table name.

    A lookup within Spark's broadcast threshold needs no salt, since `rows` is not shuffled. Otherwise, each key is
    spread over `ways` partitions. Both sides come directly from a shuffle, so adaptive query execution (AQE) can split
    those partitions further. The salt is a hash of the row, which keeps task retries deterministic. Duplicate rows
    therefore land in the same partition, so deduplicate or aggregate them first.
    """
    if _fits_broadcast_limit(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(ways)).cast("int")
    )
    # Unlike explode, unpivot multiplies the size estimate that the planner compares with the broadcast threshold.
    salts = {f"_salt_{salt}": F.lit(salt) for salt in range(ways)}
    replicated_lookup = (
        lookup.withColumns(salts)
        .unpivot(lookup.columns, list(salts), "_copy", "_salt")
        .drop("_copy")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to `keys` if its row count `n_keys` is small. This affects the plan, never the result."""
    return F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys` ahead of an aggregation or window on them, scaling the partition count with `n_rows`.

    AQE would size partitions by compressed bytes and never exceed the configured number of shuffle partitions.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, n_rows // ROWS_PER_TASK + 1), *keys)


class KeyFilter:
    """Filters large tables by a set of keys. The keys are counted first and broadcast only if the set is small."""

    def __init__(self, keys: DataFrame):
        self.keys = checkpoint(keys.distinct())
        id_cols = [name for name, dtype in keys.dtypes if dtype == "bigint"]
        n_keys, *id_ranges = self.keys.agg(
            F.count("*"), *(F.array(F.min(name), F.max(name)) for name in id_cols)
        ).first()
        self._lookup = broadcast_if_small(self.keys, n_keys)
        self._n_keys = n_keys
        # Ids mostly increase over time, so a range predicate lets the Parquet reader skip older files.
        self._in_range = [
            F.col(name).between(*bounds)
            for name, bounds in zip(id_cols, id_ranges, strict=True)
        ]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of the keys."""
        return self._within_range(rows).join(
            self._lookup, self.keys.columns, "left_semi"
        )

    def keep_in_bounded_tasks(self, rows: DataFrame) -> DataFrame:
        """Filter like `keep`, sizing partitions for a downstream per-key aggregation that runs in the join's tasks.

        AQE would size those tasks by compressed bytes, far below the aggregation's memory use, so the partition count
        is derived from the row count instead. Hot keys with too many rows for one task use a broadcast join.
        Even a small key set can match many rows, so the count is skipped only if the table is also small.
        """
        can_broadcast = self._n_keys <= MAX_BROADCAST_KEYS
        if can_broadcast and _fits_broadcast_limit(rows):
            return self.keep(rows)
        key_cols = self.keys.columns
        rows = self.keep(rows) if can_broadcast else self._within_range(rows)
        key_counts = rows.groupBy(*key_cols).count()
        n_rows, max_rows_per_key = key_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not n_rows:
            return self.keep(rows)
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = max(shuffle_partitions, (n_rows + self._n_keys) // ROWS_PER_TASK + 1)

        def repartition_and_filter(df: DataFrame) -> DataFrame:
            if can_broadcast:
                return repartition_by_row_count(df, key_cols, n_rows)
            # Spark would push a semi-join below the repartition and shuffle twice. Distinct keys allow an inner join.
            return df.repartition(n_tasks, *key_cols).join(
                self.keys.hint("shuffle_hash"), key_cols
            )

        if max_rows_per_key <= ROWS_PER_TASK:
            return repartition_and_filter(rows)
        hot_keys = checkpoint(
            key_counts.where(F.col("count") > ROWS_PER_TASK).select(*key_cols)
        )
        hot_rows = rows.join(F.broadcast(self.keep(hot_keys)), key_cols, "left_semi")
        return repartition_and_filter(
            rows.join(F.broadcast(hot_keys), key_cols, "left_anti")
        ).unionByName(hot_rows)

    def _within_range(self, rows: DataFrame) -> DataFrame:
        for predicate in self._in_range:
            rows = rows.where(predicate)
        return rows


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition ahead of a fan-out. AQE sees only the size before the fan-out and would coalesce the partitions."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark optimizes away a repartition on the preceding grouping columns, so partition on their hash instead.
    return rows.repartition(shuffle_partitions, F.xxhash64(*rows.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
