"""Streaming jobs over node hardware samples."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.hardware import ACCEPTED, sample_validation_status
from fleetgauge.functions.times import MINUTE, floor_time, timestamp_literal, seconds
from fleetgauge.operators.metrics import DEFAULT_PREFIX, gauge_name
from fleetgauge.operators.nodes import (
    NODE_KEY,
    SERIES_KEY,
    ALLOWED_LATENESS,
    INACTIVITY_GAP,
    sessionize_activity,
    node_silences,
    node_activity_spans,
)
from fleetgauge.periods import Period
from fleetgauge.primitives.joins import salted_join
from fleetgauge.schemas import CLUSTER, DOUBLE, NODE_SAMPLES, TEXT, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint
from fleetgauge.store import Store
from fleetgauge.streaming.runner import LiveResult, RunningSums, follow

_MINUTE_KEY = [*SERIES_KEY, "minute_start"]

_SILENCE_SCHEMA = schema_of(
    cluster_name=TEXT,
    node=TEXT,
    silent_from=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_seconds=DOUBLE,
)
_ACTIVE_INTERVAL_SCHEMA = schema_of(
    cluster_name=TEXT,
    node=TEXT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_seconds=DOUBLE,
)


def _filter_accepted_samples(samples: DataFrame) -> DataFrame:
    return samples.where(sample_validation_status() == ACCEPTED).select(
        *NODE_SAMPLES.columns
    )


def _aggregate_by_minute(distinct_samples: DataFrame) -> DataFrame:
    grouped = distinct_samples.groupBy(
        *SERIES_KEY, floor_time(F.col("sample_ts"), MINUTE).alias("minute_start")
    )
    return grouped.agg(F.count("*").alias("n_samples"), F.sum("value").alias("total"))


def _minute_measures() -> dict[str, Column]:
    return {
        "n_samples": F.col("n_samples"),
        "value": F.col("total") / F.col("n_samples"),
    }


def _arrival_deadline(allowed_lateness: int) -> Column:
    """Return the latest arrival time at which a sample is still included in its minute window."""
    return floor_time(F.col("sample_ts"), MINUTE) + seconds(MINUTE + allowed_lateness)


def _filter_on_time_samples(samples: DataFrame, allowed_lateness: int) -> DataFrame:
    """Drop late samples, and future-dated ones so that a node's clock skew cannot finalize windows early."""
    return samples.where(
        F.col("received_at").between(
            F.col("sample_ts"), _arrival_deadline(allowed_lateness)
        )
    )


def compute_node_minute_windows(samples: DataFrame) -> DataFrame:
    """Compute the count and mean of accepted samples per node, metric and one-minute tumbling window."""
    return (
        _aggregate_by_minute(_filter_accepted_samples(samples).distinct())
        .withColumns(_minute_measures())
        .drop("total")
    )


def compute_finalized_node_windows(
    samples: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Compute per-minute means of samples that arrived at most `allowed_lateness` seconds after their window ended."""
    return compute_node_minute_windows(
        _filter_on_time_samples(samples, allowed_lateness)
    )


def node_minutes(store: Store) -> RunningSums:
    """Open the stored per-minute means of accepted samples."""
    schema = NODE_SAMPLES.schema
    measures = _minute_measures()
    return RunningSums(
        store,
        "node_minutes",
        schema,
        "sample_ts",
        _aggregate_by_minute,
        _MINUTE_KEY,
        measures,
    )


def stream_node_minutes(
    samples: DataFrame, path: str, interval: str | None = None
) -> LiveResult:
    """Maintain a table of per-minute means, updating a window whenever a late sample arrives for it."""
    return follow([samples], path, node_minutes, interval, _filter_accepted_samples)


class FinalizedMinuteWindows:
    """Maintains finalized per-minute means, buffering samples until their window's arrival deadline has passed.

    The watermark is the latest event time of any included sample, across all clusters. A window is finalized once the
    watermark is strictly past its deadline. The sample that advanced it arrived after all of the window's on-time
    samples, so the result doesn't depend on how samples with equal arrival times are split across batches.
    """

    def __init__(
        self,
        store: Store,
        prefix: str = DEFAULT_PREFIX,
        allowed_lateness: int = ALLOWED_LATENESS,
    ):
        self.prefix = prefix
        self.settling_time = allowed_lateness
        self.waiting = store.create_table("waiting_samples", NODE_SAMPLES.schema)
        schema = self._means(self.waiting.read()).schema
        self.settled = store.create_table(
            "settled_minutes", schema, by_day_of="minute_start"
        )

    def _means(self, samples: DataFrame) -> DataFrame:
        return compute_node_minute_windows(samples).withColumn(
            "gauge_name", gauge_name(self.prefix, "node")
        )

    def _is_settled_by(self, samples: DataFrame) -> Column:
        return _arrival_deadline(self.settling_time) < timestamp_literal(
            samples.agg(F.max("sample_ts")).first()[0] or datetime.min
        )

    def update(self, batch_df: DataFrame) -> None:
        # The buffer always contains the latest sample, so it determines which windows are already finalized.
        buffered_df = self.waiting.read()
        new_df = _filter_accepted_samples(
            _filter_on_time_samples(batch_df, self.settling_time)
        ).where(~self._is_settled_by(buffered_df))
        samples = checkpoint(buffered_df.union(new_df).distinct())
        is_finalized = self._is_settled_by(samples)
        self.settled.append(self._means(samples.where(is_finalized)))
        self.waiting.replace(samples.where(~is_finalized))

    def read(self) -> DataFrame:
        return self.settled.read()


def stream_settled_node_minutes(
    samples: DataFrame,
    path: str,
    interval: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> LiveResult:
    """Write finalized per-minute means to an append-only table. Samples must be delivered in arrival order."""
    return follow(
        [samples], path, lambda store: FinalizedMinuteWindows(store, prefix), interval
    )


class NodeSilences:
    """Maintains node inactivity gaps and the activity sessions between them, the only state new samples can change."""

    def __init__(self, store: Store, silence: int = INACTIVITY_GAP):
        self.silence = silence
        self.stretches = store.create_table(
            "node_activity", _ACTIVE_INTERVAL_SCHEMA, by_day_of="resumed_at"
        )
        self.silences = store.create_table(
            "node_silences", _SILENCE_SCHEMA, by_day_of="resumed_at"
        )

    def update(self, batch_df: DataFrame) -> None:
        """Merge a batch of samples into the stored sessions and gaps. The merge is idempotent.

        Sessions whose following gap ended before their cluster's earliest new sample cannot change and are skipped.
        """
        new_spans = checkpoint(node_activity_spans(batch_df, self.silence))
        earliest_df = new_spans.groupBy(CLUSTER).agg(
            F.min("first_ts").alias("earliest_ts")
        )
        is_affected = F.col("resumed_at").isNull() | (
            F.col("resumed_at") >= F.col("earliest_ts")
        )
        recent_df = self.stretches.read_parts(
            self.stretches.parts_in(Period.of(new_spans, "first_ts").and_later())
        )
        affected_df = checkpoint(
            salted_join(recent_df, earliest_df, [CLUSTER]).where(is_affected)
        )
        recomputed_df = checkpoint(
            sessionize_activity(
                new_spans.unionByName(affected_df.select(*new_spans.columns)),
                self.silence,
            )
        )
        self.stretches.upsert(
            recomputed_df, [*NODE_KEY, "first_ts"], replacing=affected_df
        )
        new_gaps, old_gaps = (
            node_silences(sessions, self.silence)
            for sessions in (recomputed_df, affected_df)
        )
        self.silences.upsert(new_gaps, [*NODE_KEY, "silent_from"], replacing=old_gaps)

    def read(self) -> DataFrame:
        return self.silences.read()


def stream_node_silences(
    samples: DataFrame,
    path: str,
    interval: str | None = None,
    silence: int = INACTIVITY_GAP,
) -> LiveResult:
    """Maintain a table of gaps in which a node sent no samples. A late sample can shorten, split or remove a gap."""
    return follow([samples], path, lambda store: NodeSilences(store, silence), interval)
