"""Nearest-timestamp matching without joining each row to every candidate within the tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    seconds,
)
from fleetgauge.primitives.joins import union_by_name

# Time block length as a multiple of the tolerance. Candidates within tolerance of an adjacent block are copied to it.
TOLERANCES_PER_BLOCK = 8


def find_nearest_matches(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Return each probe's nearest candidate with equal keys within `tolerance` seconds as `partner`, null on a tie.

    Unmatched probes are dropped. Both inputs have `keys`, an `id` and a timestamp `ts`; an id may have multiple rows.
    Candidates are aggregated to one row per key and timestamp, whose minimum and maximum ids reveal ties. Each probe
    then checks only the previous and next candidate, so a burst of rows costs a sort rather than a quadratic join.
    """
    ts, time_key = F.col("ts"), [*keys, "ts"]
    block_seconds = TOLERANCES_PER_BLOCK * max(tolerance, 1)
    blocks = F.array(
        period_index(ts - seconds(tolerance), block_seconds),
        period_index(ts + seconds(tolerance), block_seconds),
    )
    candidate = F.struct(ts, F.min("id").alias("low"), F.max("id").alias("high"))
    candidates_by_ts = candidates.groupBy(*time_key).agg(candidate.alias("offer"))
    timeline = union_by_name(
        [
            candidates_by_ts.withColumn("block", F.explode(F.array_distinct(blocks))),
            probes.select(*time_key, "id")
            .dropna(subset=time_key)
            .withColumn("block", period_index(ts, block_seconds)),
        ]
    )
    window = Window.partitionBy(*keys, "block")
    prev_and_next = F.array(
        *(
            F.last("offer", True).over(window.orderBy(order))
            for order in (ts.asc(), ts.desc())
        )
    )
    distance = F.abs(micros_between(ts, F.col("near.ts")))
    neighbours = (
        timeline.withColumn("sides", prev_and_next)
        .where(F.col("offer").isNull())
        .select("id", ts, F.explode("sides").alias("near"))
        .where(distance <= tolerance * MICROS_PER_SECOND)
        .select("id", distance.alias("distance"), "near.low", "near.high")
    )
    min_id = F.min(F.struct("distance", "low"))["low"]
    max_id = F.max(F.struct(-F.col("distance"), "high"))["high"]
    return neighbours.groupBy("id").agg(
        F.when(min_id == max_id, min_id).alias("partner")
    )
