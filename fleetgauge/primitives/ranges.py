"""Range joins implemented as equi-joins on bins, to avoid comparing each id with every range in its group.

Ids are grouped into bins of width 1, 16, 256 and so on. Each range uses the widest bins whose boundaries it crosses,
and spans at most 16 of them. It covers a prefix, a suffix or all of each bin, so a bin's minimum and maximum ids
determine whether the range contains any of its ids. Ids are therefore aggregated to those two per bin before the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bin width grows by 4 bits (one hexadecimal digit) per level.
_LEVEL_BITS = 4


def _bin(id_col: str) -> Column:
    return F.call_function("shiftright", F.col(id_col), F.col("_shift"))


def join_ranges_to_bins(
    ranges: DataFrame, ids: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Join each range to the non-empty bins it spans, adding each bin's `least_id` and `greatest_id`."""
    shift = _LEVEL_BITS * (
        F.length(F.hex(F.col("first_id").bitwiseXOR(F.col("last_id")))) - 1
    )
    with_shift = ranges.withColumn("_shift", shift)
    used_shifts = F.lit(
        [shift for (shift,) in with_shift.select("_shift").distinct().collect()]
    ).cast("array<int>")
    bins = (
        ids.select(*keys, id_col, F.explode(used_shifts).alias("_shift"))
        .groupBy(*keys, "_shift", _bin(id_col).alias("_bin"))
        .agg(F.min(id_col).alias("least_id"), F.max(id_col).alias("greatest_id"))
    )
    range_bins = F.explode(F.sequence(_bin("first_id"), _bin("last_id")))
    return (
        with_shift.withColumn("_bin", range_bins)
        .join(bins, [*keys, "_shift", "_bin"])
        .drop("_shift", "_bin")
    )


def filter_ranges_containing_ids(
    ranges: DataFrame, ids: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the distinct ranges [`first_id`, `last_id`] that contain an `id_col` value with matching keys."""
    contains_id = (F.col("least_id") <= F.col("last_id")) & (
        F.col("greatest_id") >= F.col("first_id")
    )
    return (
        join_ranges_to_bins(ranges, ids, keys, id_col)
        .where(contains_id)
        .select(*ranges.columns)
        .distinct()
    )
