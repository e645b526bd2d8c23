"""Tracking of each scheduled report's status and latest successful refresh at every poll."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import timestamp_literal
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.primitives.ordering import with_latest_time
from fleetgauge.schemas import CLUSTER, DOUBLE, LONG, TEXT, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint, create_empty_df
from fleetgauge.store import Store

REFRESHED = "refreshed"
FAILED = "failed"
NOT_DUE = "not_due"

_SCHEMA = schema_of(
    cluster_name=TEXT,
    snapshot_ts=TIMESTAMP,
    report=TEXT,
    status=TEXT,
    source_ts=TIMESTAMP,
    n_rows=LONG,
    total=DOUBLE,
)
_SERIES_KEY = [CLUSTER, "report"]
_MEASURES = ["n_rows", "total"]


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct(*_SCHEMA.names), "snapshot_ts")
    return (
        states_df.groupBy(*_SERIES_KEY).agg(latest_state.alias("last")).select("last.*")
    )


def _forward_fill_states(
    previous_df: DataFrame, outcomes_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Forward-fill the latest refresh time and its totals onto each outcome, seeded from `previous_df`."""
    seed_df = previous_df.dropna(subset="source_ts").select(
        *_SERIES_KEY, F.col("source_ts").alias("snapshot_ts"), *_MEASURES
    )
    is_refresh = F.col("status").isNull() | (F.col("status") == REFRESHED)
    events_df = union_by_name([outcomes_df, seed_df.drop(*_MEASURES)])
    filled_df = with_latest_time(
        events_df, _SERIES_KEY, "snapshot_ts", "source_ts", is_refresh
    )
    refresh_totals_df = union_by_name([totals_df, seed_df]).withColumnRenamed(
        "snapshot_ts", "source_ts"
    )
    states_df = salted_join(
        filled_df.dropna(subset="status"),
        refresh_totals_df,
        [*_SERIES_KEY, "source_ts"],
        "left",
        LIGHT_SALT_WAYS,
    )
    zero_if_refreshed = F.when(F.col("source_ts").isNotNull(), 0)
    return states_df.withColumns(
        {name: F.coalesce(name, zero_if_refreshed) for name in _MEASURES}
    ).select(*_SCHEMA.names)


class ReportStates:
    """One state row per poll and report, partitioned by day.

    Each cluster's `latest` states are also stored separately, as the starting point for polls that arrive in order.
    """

    def __init__(self, store: Store):
        self.store = store
        self._all = store.create_table("states", _SCHEMA, by_day_of="snapshot_ts")
        self._latest = store.create_table("latest_states", _SCHEMA)

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        return self._all.read(period=period)

    def latest(self) -> DataFrame:
        """Return the states at each cluster's latest poll, which show how stale its reports are."""
        return self._latest.read()

    def restate(
        self, period: Period, outcomes_df: DataFrame, totals_df: DataFrame
    ) -> None:
        """Recompute states from the start of `period`, given the `status` per poll and report and the refresh totals."""
        start_ts = period.spans[0][0]
        previous_df = (
            create_empty_df(self.store.spark, _SCHEMA)
            if period == ALL_TIME
            else checkpoint(self._just_before(start_ts))
        )
        states_df = checkpoint(
            _forward_fill_states(previous_df, outcomes_df, totals_df)
        )
        with self.store.transaction():
            if period == ALL_TIME:
                self._all.replace(states_df)
            else:
                key = [*_SERIES_KEY, "snapshot_ts"]
                affected_period = Period.of(states_df, "snapshot_ts")
                self._all.revise(
                    affected_period,
                    lambda existing_df: union_by_name(
                        [existing_df.join(states_df, key, "left_anti"), states_df]
                    ),
                )
            self._latest.replace(
                _get_latest_states(union_by_name([previous_df, states_df]))
            )

    def _just_before(self, cutoff: datetime) -> DataFrame:
        """Return each cluster's last states before `cutoff`, trying `latest`, the previous day, then all history."""
        latest_df = self.latest()
        for period in (
            Period(()),
            Period.between(cutoff - timedelta(days=1), cutoff),
            Period.between(last=cutoff),
        ):
            earlier_df = latest_df.union(self.read(period)).where(
                F.col("snapshot_ts") < timestamp_literal(cutoff)
            )
            if latest_df.join(
                earlier_df.select(CLUSTER).distinct(), CLUSTER, "left_anti"
            ).isEmpty():
                break
        return _get_latest_states(earlier_df)
