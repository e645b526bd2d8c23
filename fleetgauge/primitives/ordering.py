"""Ranking, lag/lead lookups and interval merging for groups that are too large for one task.

A window over a whole group runs in a single task. These helpers split each group into ordered blocks instead: one
window runs within each block, and a second runs over one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.times import DAY, period_index
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join
from fleetgauge.session import checkpoint

Aggregate = Callable[[Column | str], Column]


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    agg_fn: Aggregate,
    value: Column,
) -> DataFrame:
    """Add `agg_fn(value)` over the preceding rows in the same block (`_near`) and all preceding blocks (`_far`)."""
    block_key = [*keys, "_block"]
    with_block = df.withColumn("_block", block)
    prior_blocks = (
        with_block.groupBy(*block_key)
        .agg(agg_fn(value).alias("_far"))
        .withColumn(
            "_far", agg_fn("_far").over(_preceding_rows_window(keys, ["_block"]))
        )
    )
    return with_block.withColumn(
        "_near", agg_fn(value).over(_preceding_rows_window(block_key, order_by))
    ).join(prior_blocks, block_key)


def with_row_number_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, ordered by `time_col`, which must be unique within a group."""
    aggregated = _aggregate_preceding(
        df, keys, period_index(F.col(time_col), DAY), [time_col], F.sum, F.lit(1)
    )
    return aggregated.select(
        *df.columns, (zero_if_null("_near") + zero_if_null("_far")).alias(output_col)
    )


def with_latest_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    condition: Column,
) -> DataFrame:
    """Add the timestamp of the group's latest row that satisfies `condition`, at or before each row."""
    candidate = F.when(condition, F.col(time_col))
    aggregated = _aggregate_preceding(
        df, keys, period_index(F.col(time_col), DAY), [time_col], F.max, candidate
    )
    return aggregated.select(
        *df.columns, F.coalesce(candidate, "_near", "_far").alias(output_col)
    )


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    condition: Column | None = None,
) -> DataFrame:
    """Add the timestamp of the group's next row that satisfies the optional `condition`, or null if there is none."""
    candidate = (
        F.col(time_col) if condition is None else F.when(condition, F.col(time_col))
    )
    aggregated = _aggregate_preceding(
        df,
        keys,
        -period_index(F.col(time_col), DAY),
        [F.desc(time_col)],
        F.min,
        candidate,
    )
    return aggregated.select(*df.columns, F.coalesce("_near", "_far").alias(output_col))


def with_previous_id(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add the next smaller `id_col` value, or null for the minimum. Ids must be integers and unique within a group."""
    aggregated = _aggregate_preceding(
        df, keys, F.shiftright(id_col, 16), [id_col], F.max, F.col(id_col)
    )
    return aggregated.select(*df.columns, F.coalesce("_near", "_far").alias(output_col))


def with_global_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's one-based `rank` within its group. `order_by` must define a total order.

    Range partitions serve as blocks, so blocks are balanced for any value distribution. Partition boundaries are
    sampled, so the checkpoint pins them before the data is read twice.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    aggregated = _aggregate_preceding(
        partitioned, keys, F.col("_range"), order_by, F.sum, F.lit(1)
    )
    return aggregated.select(
        *df.columns,
        (zero_if_null("_near") + zero_if_null("_far") + 1).cast("int").alias("rank"),
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Compute each group's median of `value_col`, averaging the two middle values for an even row count.

    Spark's built-in median would collect all of a group's values in one task.
    """
    ranked = with_global_rank(df, keys, [value_col, tiebreak_col])
    with_size = salted_join(
        ranked,
        df.groupBy(*keys).agg(F.count("*").alias("_size")),
        keys,
        ways=LIGHT_SALT_WAYS,
    )
    is_middle_row = (2 * F.col("rank").cast("long") - F.col("_size")).between(0, 2)
    return (
        with_size.where(is_middle_row)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(value_col))
    )


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their one-based `rank`. `order_by` must define a total order.

    Up to the window group limit threshold, Spark limits each group to `k` rows per task before the shuffle, so a large
    group never ends up in one task. For a larger `k`, all rows are ranked in blocks.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_global_rank(df, keys, order_by)
    return ranked.where(F.col("rank") <= k)


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    same: Sequence[str] = (),
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Merge each group's time intervals into maximal runs (gaps and islands), numbered by `run_no` from 1.

    An interval spans `first_ts` to `last_ts`. A later interval extends it if it starts at or before `reach_ts` and has
    null-safe equal values in the `same` columns. `measures` maps additional columns to aggregate functions, which must
    give the same result when applied in stages: intervals are merged within each day first, then across days.
    """

    def merge(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        order_by = ["first_ts", "last_ts"]
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        continues_run = F.col("first_ts") <= F.max("reach_ts").over(
            _preceding_rows_window(partition_by, order_by)
        )
        for column in same:
            continues_run &= F.col(column).eqNullSafe(F.lag(column).over(window))
        return (
            df.withColumn("_starts", F.when(continues_run, 0).otherwise(1))
            .withColumn("run_no", F.sum("_starts").over(window).cast("int"))
            .groupBy(*partition_by, "run_no", *same)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.max_by("reach_ts", "last_ts").alias("reach_ts"),
                *(
                    agg_fn(name).alias(name)
                    for name, agg_fn in (measures or {}).items()
                ),
            )
        )

    daily_runs = merge(
        intervals.withColumn("_day", period_index(F.col("first_ts"), DAY)),
        [*keys, "_day"],
    )
    return merge(daily_runs, keys)
