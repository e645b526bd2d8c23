"""As-of and time-range aggregates over event logs.

Joining each timestamp to all earlier log rows would pair every poll with every row of a busy query or table. Instead,
the log is pre-aggregated to one row per interval between timestamps (`tallies`), and totals are computed from those.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.times import (
    DAY,
    MINUTE,
    from_epoch_seconds,
    previous_microsecond,
    period_index,
)
from fleetgauge.primitives.joins import repartition_by_row_count, union_by_name
from fleetgauge.schemas import CLUSTER
from fleetgauge.session import checkpoint

# Segment tree leaves span one minute and each parent has 16 children, so a top-level node spans about 45 days.
TREE_FANOUT = 16
TREE_LEVELS = 5


def snap_to_marks(
    events: DataFrame,
    time: str,
    marks: DataFrame,
    block_seconds: int = MINUTE,
    keys: Sequence[str] = (CLUSTER,),
    n_rows: int = 0,
) -> DataFrame:
    """Add `mark_ts`: the key's first mark at or after `time` in the event's block, or else the end of that block.

    `marks` holds the cutoff timestamps as `keys` and `mark_ts`; duplicates are allowed. An event is at or before a mark
    if and only if its `mark_ts` is, so grouping events by `mark_ts` preserves the totals as of every mark. Events are
    joined only to marks in the same block, which also spreads a hot key across join partitions.

    Pass the number of events and marks as `n_rows` to scale the join's partition count with the input. A downstream
    aggregation that groups by `keys` and the added block index, `mark_block`, reuses that partitioning.
    """
    if DAY % block_seconds:
        raise ValueError("block_seconds must divide a day")
    block_key = [*keys, "mark_block"]

    def partition_by_block(df: DataFrame, time_col: str) -> DataFrame:
        return repartition_by_row_count(
            df.withColumn("mark_block", period_index(F.col(time_col), block_seconds)),
            block_key,
            n_rows,
        )

    intervals = (
        partition_by_block(marks, "mark_ts")
        .distinct()
        .select(
            *(F.col(name).alias(f"_gap_{name}") for name in block_key),
            F.lag("mark_ts")
            .over(Window.partitionBy(*block_key).orderBy("mark_ts"))
            .alias("_after"),
            F.col("mark_ts").alias("_until"),
        )
    )
    join_conditions = [
        *(F.col(name) == F.col(f"_gap_{name}") for name in block_key),
        F.col("_after").isNull() | (F.col(time) > F.col("_after")),
        F.col(time) <= F.col("_until"),
    ]
    block_end = previous_microsecond(
        from_epoch_seconds((F.col("mark_block") + 1) * block_seconds)
    )
    return (
        partition_by_block(events, time)
        .join(intervals, join_conditions, "left")
        .select(
            *events.columns,
            "mark_block",
            F.coalesce("_until", block_end).alias("mark_ts"),
        )
    )


def _get_measure_columns(tallies: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in tallies.columns if column not in (*keys, "mark_ts")]


def totals_as_of(
    probes: DataFrame, time: str, tallies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the running totals of `tallies` for each probe's key as of its `time` (inclusive), or null if there are none.

    `tallies` has `keys`, `mark_ts` and the columns to sum. One window covers a key's probes and tallies within a day,
    and a second covers the key's daily totals, so neither grows with the raw event count. The number of sort tasks
    scales with the number of probes and tallies to keep task size bounded.
    """
    measures = _get_measure_columns(tallies, keys)
    day_key = [*keys, "_day"]
    tagged_probes = probes.withColumns({"mark_ts": F.col(time), "_probe": F.lit(True)})
    timeline = checkpoint(
        union_by_name([tagged_probes, tallies]).withColumn(
            "_day", period_index(F.col("mark_ts"), DAY)
        )
    )
    n_rows = timeline.count()
    by_day = repartition_by_row_count(timeline, day_key, n_rows)

    daily_totals = by_day.groupBy(*day_key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        repartition_by_row_count(daily_totals, keys, n_rows)
        .select(
            *day_key,
            *(
                F.sum(name).over(prior_days_window).alias(f"_before_{name}")
                for name in measures
            ),
        )
        .dropna("all", subset=[f"_before_{name}" for name in measures])
    )
    intraday_window = (
        Window.partitionBy(*day_key)
        .orderBy("mark_ts", F.asc_nulls_first("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def add_prior_total(name: str) -> Column:
        return F.coalesce(
            F.col(name) + F.col(f"_before_{name}"), name, f"_before_{name}"
        ).alias(name)

    return (
        by_day.withColumns(
            {name: F.sum(name).over(intraday_window) for name in measures}
        )
        .where("_probe")
        .join(prior_totals, day_key, "left")
        .select(*probes.columns, *map(add_prior_total, measures))
    )


def compute_range_sums(
    probes: DataFrame,
    starts: Mapping[str, Column],
    end: Column,
    tallies: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """For each distinct probe, sum its key's `tallies` over the range (start, `end`] for each of `starts`.

    Each name in `starts` becomes a struct column of sums, with 0 for an empty range. The sums are differences of
    running totals, so the measures must be integers or decimals.
    """
    bounds = probes.select(
        "*", F.posexplode(F.array(end, *starts.values())).alias("_bound", "_bound_ts")
    )

    def total_at(bound: int, measure: str) -> Column:
        return zero_if_null(F.max(F.when(F.col("_bound") == bound, F.col(measure))))

    def sums_after(bound: int) -> Column:
        return F.struct(
            *(
                (total_at(0, name) - total_at(bound, name)).alias(name)
                for name in _get_measure_columns(tallies, keys)
            )
        )

    return (
        totals_as_of(bounds, "_bound_ts", tallies, keys)
        .groupBy(*probes.columns)
        .agg(
            *(
                sums_after(bound).alias(name)
                for bound, name in enumerate(starts, start=1)
            )
        )
    )


def with_segment_tree_nodes(tallies: DataFrame) -> DataFrame:
    """Explode each row of `tallies` into one row per segment tree node (`level`, `position`) containing its `mark_ts`.

    The tree supports range aggregates that running totals cannot, such as a maximum. `mark_ts` is kept only at
    level 0, where a range can end inside a node.
    """
    minute = period_index(F.col("mark_ts"), MINUTE)
    positions = F.array(
        *(F.floor(minute / TREE_FANOUT**level) for level in range(TREE_LEVELS))
    )
    return tallies.select(
        "*", F.posexplode(positions).alias("level", "position")
    ).withColumn("mark_ts", F.when(F.col("level") == 0, F.col("mark_ts")))


def join_segment_tree(
    ranges: DataFrame, after: Column, until: Column, tree: DataFrame
) -> DataFrame:
    """Left-join each range (`after`, `until`] to the rows of its cluster's `tree` that cover it without overlap.

    Both endpoints must be among the marks used to build the tree. The number of matches is logarithmic in the range's
    length: the leaf rows of its first and last minutes, plus the largest fully covered nodes between them.
    """
    first_minute = F.col("_first")
    last_minute = F.col("_last")
    level = F.col("level")

    def get_covered_bounds(node_width: Column) -> tuple[Column, Column]:
        return F.ceil((first_minute + 1) / node_width), F.floor(
            last_minute / node_width
        )

    def list_positions(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())

    start, stop = get_covered_bounds(F.pow(TREE_FANOUT, level))
    parent_start, parent_stop = get_covered_bounds(F.pow(TREE_FANOUT, level + 1))
    interior_positions = F.when(
        (parent_start < parent_stop) & (level < TREE_LEVELS - 1),
        F.concat(
            list_positions(start, parent_start * TREE_FANOUT),
            list_positions(parent_stop * TREE_FANOUT, stop),
        ),
    ).otherwise(list_positions(start, stop))
    boundary_positions = F.when(
        level == 0, F.array_distinct(F.array(first_minute, last_minute))
    ).otherwise(F.array())

    covering_nodes = (
        ranges.withColumns(
            {
                "_first": period_index(after, MINUTE),
                "_last": period_index(until, MINUTE),
            }
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TREE_LEVELS - 1))))
        .withColumn(
            "position", F.explode(F.concat(boundary_positions, interior_positions))
        )
    )
    key_aliases = {CLUSTER: "_cluster", "level": "_level", "position": "_position"}
    join_conditions = [
        F.col(left_col) == F.col(right_col)
        for left_col, right_col in key_aliases.items()
    ]
    join_conditions.append(
        F.col("mark_ts").isNull()
        | ((F.col("mark_ts") > after) & (F.col("mark_ts") <= until))
    )
    return covering_nodes.join(
        tree.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop("_first", "_last", "level", "position", "mark_ts", *key_aliases.values())
