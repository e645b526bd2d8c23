"""Incremental telemetry collection driven by the report refresh schedule.

Reading disk usage and listing tables are expensive, so those reports are due only every 100 or 1,000 polls, and a
snapshot is fetched only when a due report depends on it. A failed read affects only the dependent reports, which keep
their last successful result.

A run has three steps: archive each table with its read log, archive the polls, and write each report with a log of its
processed polls. Each step processes only what it has not yet recorded, so an interrupted run can safely be retried. A
late-arriving poll shifts the schedule for subsequent polls, and any that become due as a result are backfilled.

Nothing before a run's earliest new poll can change, so schedules, control totals and report states are computed only
from that poll onward. Any history needed comes from each cluster's poll count and latest report states.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.extraction import WAREHOUSE_REPORTS, control_totals
from fleetgauge.operators.polls import REFRESH_PERIODS, sample_polls
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.primitives.joins import salted_join, union_by_name
from fleetgauge.schemas import (
    CLUSTER,
    LONG,
    POLL_KEY,
    POLLS,
    RELATIONS_BY_NAME,
    TEXT,
    TIMESTAMP,
    Relation,
    schema_of,
)
from fleetgauge.session import checkpoint, map_concurrently, create_empty_df
from fleetgauge.sinks.incremental import AppendOnlyReport, Report
from fleetgauge.sinks.report_states import FAILED, NOT_DUE, REFRESHED, ReportStates
from fleetgauge.sources.archive import add_rows
from fleetgauge.sources.database import Database
from fleetgauge.sources.retention import get_expired_polls_table
from fleetgauge.sources.telemetry import Telemetry, get_archive_table
from fleetgauge.sources.warehouse import ReadError, Source, fetch, open_source
from fleetgauge.store import Store, Table

_COUNTS_SCHEMA = schema_of(cluster_name=TEXT, n_polls=LONG)
_READS_SCHEMA = schema_of(cluster_name=TEXT, snapshot_ts=TIMESTAMP, error=TEXT)
_REPORT_KEY = [*POLL_KEY, "report"]


class ScheduledReport(NamedTuple):
    """A report function that computes rows for each poll in a batch, and its input tables."""

    compute: Report
    tables: tuple[str, ...]


SCHEDULED_REPORTS = {
    "user_activity": ScheduledReport(reports.user_activity, ("recent_queries",)),
    "queue_metrics": ScheduledReport(reports.queue_metrics, ("queue_state",)),
    "query_profile": ScheduledReport(
        reports.query_profile,
        ("queue_state", "query_steps", "catalog_objects", "broadcasts", "plan_nodes"),
    ),
    "query_scan_profile": ScheduledReport(
        reports.query_scan_profile, ("queue_state", "scans")
    ),
    "schema_disk_usage": ScheduledReport(
        reports.schema_disk_usage, ("table_slices", "blocks", "catalog_objects")
    ),
    "table_usage": ScheduledReport(
        reports.table_usage_at_each_listing, ("table_info", "scans")
    ),
}


def _read_log_table(archive_table: Table) -> Table:
    """Return a table's read log: one row per poll read, with `error` set on failure. It is committed with the data."""
    return archive_table.store.create_table(
        "reads", _READS_SCHEMA, by_day_of="snapshot_ts"
    )


def _poll_counts_table(polls_table: Table) -> Table:
    """Return the table of per-cluster poll counts, including expired polls, as of the last collector run."""
    return polls_table.store.create_table("counts", _COUNTS_SCHEMA)


def _update_poll_counts(
    polls: DataFrame, *base_counts: DataFrame, sign: int = 1
) -> DataFrame:
    """Count distinct polls per cluster and add them to `base_counts`, or subtract them if `sign` is -1."""
    deltas = POLLS.distinct(polls).select(CLUSTER, F.lit(sign).alias("n_polls"))
    return (
        union_by_name([deltas, *base_counts])
        .groupBy(CLUSTER)
        .agg(F.sum("n_polls").alias("n_polls"))
    )


def _filter_expired_polls(source_polls: DataFrame, expired_table: Table) -> DataFrame:
    """Drop expired polls so they are not re-ingested from a source with longer retention than the archive."""
    if expired_table.is_new:
        return source_polls
    is_unexpired = F.col("last_ts").isNull() | (F.col("snapshot_ts") > F.col("last_ts"))
    return (
        salted_join(source_polls, expired_table.read(), [CLUSTER], "left")
        .where(is_unexpired)
        .select(*source_polls.columns)
    )


class Collector:
    """Archives telemetry and refreshes reports. `periods` maps each report to its refresh interval in polls.

    Reports omitted from `periods` are never due. A poll's snapshots are archived only if a due report needs them.
    If `periods` changes or another job modifies the archived polls, the next run reschedules all polls.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        output: str,
        periods: Mapping[str, int] = REFRESH_PERIODS,
    ):
        if (
            not periods
            or periods.keys() - SCHEDULED_REPORTS.keys()
            or min(periods.values()) < 1
        ):
            raise ValueError(
                f"Give a period of 1 or more for some of {', '.join(SCHEDULED_REPORTS)}"
            )
        self.spark = spark
        self.archive = archive
        self.output = output
        self.periods = periods
        self._telemetry = Telemetry.from_archive(spark, archive)
        self._schedule = " ".join(
            f"{report_name}/{period}" for report_name, period in sorted(periods.items())
        )
        self._readers: dict[str, list[str]] = {}
        for report_name in periods:
            for table_name in SCHEDULED_REPORTS[report_name].tables:
                self._readers.setdefault(table_name, []).append(report_name)

    def collect(self, source: Source) -> None:
        """Archive due snapshots that have not been read yet, along with new log and catalog rows."""
        polls_table, update_period = (
            get_archive_table(self.spark, self.archive, POLLS),
            ALL_TIME,
        )
        source_polls = _filter_expired_polls(
            fetch(POLLS.name, lambda: source.read(POLLS)).distinct(),
            get_expired_polls_table(polls_table),
        )
        if self._wrote_last(polls_table):
            new_polls = source_polls.join(
                polls_table.read(period=Period.of(source_polls, "snapshot_ts")),
                POLL_KEY,
                "left_anti",
            )
            update_period = Period.of(new_polls, "snapshot_ts").and_later()
        prior_counts = self._count_before(polls_table, update_period)
        archive_only_polls = polls_table.read(period=update_period).join(
            source_polls, POLL_KEY, "left_anti"
        )
        known_polls = checkpoint(
            union_by_name(
                [
                    source_polls,
                    archive_only_polls.withColumn(
                        "error", F.lit("the source has forgotten the poll")
                    ),
                ]
            )
        )
        recent_polls = update_period.keep(known_polls, "snapshot_ts")
        due_reports = checkpoint(sample_polls(recent_polls, self.periods, prior_counts))

        def collect_table(table_name: str) -> None:
            dependent_reports = due_reports.where(
                F.col("report").isin(self._readers[table_name])
            )
            self._collect_table(
                source,
                RELATIONS_BY_NAME[table_name],
                recent_polls.join(dependent_reports, POLL_KEY, "left_semi"),
                known_polls,
                update_period,
            )

        map_concurrently(self.spark, collect_table, self._readers)
        failure_counts = self.failed_reads(update_period).groupBy(*POLL_KEY).count()
        is_ok = F.col("ok") & F.col("count").isNull()
        polls_with_status = (
            update_period.keep(source_polls, "snapshot_ts")
            .join(failure_counts, POLL_KEY, "left")
            .withColumn("ok", is_ok)
        )
        with polls_table.store.transaction():
            add_rows(polls_table, polls_with_status.select(*POLLS.columns), POLLS)
            _poll_counts_table(polls_table).replace(
                _update_poll_counts(recent_polls, prior_counts)
            )
            polls_table.store.version.notes[self._schedule] = (
                polls_table.store.version.number
            )

    def _wrote_last(self, polls_table: Table) -> bool:
        """Return whether the current version of the polls table was written by a run with this schedule."""
        return (
            polls_table.store.version.notes.get(self._schedule)
            == polls_table.store.version.number
        )

    def _count_before(self, polls_table: Table, update_period: Period) -> DataFrame:
        """Count polls per cluster before `update_period`, using stored counts where possible to avoid a full scan."""
        expired_counts = (
            get_expired_polls_table(polls_table).read().select(*_COUNTS_SCHEMA.names)
        )
        if update_period == ALL_TIME:
            return expired_counts
        total_counts = (
            _poll_counts_table(polls_table).read()
            if self._wrote_last(polls_table)
            else _update_poll_counts(polls_table.read(), expired_counts)
        )
        return checkpoint(
            _update_poll_counts(
                polls_table.read(period=update_period), total_counts, sign=-1
            )
        )

    def _collect_table(
        self,
        source: Source,
        relation: Relation,
        due_polls: DataFrame,
        known_polls: DataFrame,
        update_period: Period,
    ) -> None:
        archive_table = get_archive_table(self.spark, self.archive, relation)
        read_log = _read_log_table(archive_table)
        pending_polls = due_polls.join(
            read_log.read(period=update_period), POLL_KEY, "left_anti"
        )
        log_entries = checkpoint(
            pending_polls.select(
                *POLL_KEY, F.coalesce("error", source.failure(relation)).alias("error")
            )
        )
        readable_polls = log_entries.where(F.col("error").isNull()).select(*POLL_KEY)
        with archive_table.store.transaction():
            try:
                if not relation.is_snapshot:
                    add_rows(
                        archive_table,
                        fetch(relation.name, lambda: source.read(relation)),
                        relation,
                    )
                elif not readable_polls.isEmpty():
                    snapshots = fetch(
                        relation.name,
                        lambda: source.read_snapshots(
                            relation, readable_polls, known_polls
                        ),
                    )
                    add_rows(archive_table, snapshots, relation)
            except ReadError as error:
                log_entries = log_entries.fillna({"error": str(error)})
            read_log.append(log_entries)

    def failed_reads(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the cluster, poll, `table` and `error` of each failed read, optionally limited to `period`."""

        def get_table_failures(table_name: str) -> DataFrame:
            log_entries = _read_log_table(
                get_archive_table(
                    self.spark, self.archive, RELATIONS_BY_NAME[table_name]
                )
            ).read(period=period)
            return log_entries.where(F.col("error").isNotNull()).select(
                *POLL_KEY, F.lit(table_name).alias("table"), "error"
            )

        return union_by_name(map(get_table_failures, self._readers))

    def _outcomes(self, polls_table: Table, update_period: Period) -> DataFrame:
        """Return the `status` of each report for every archived poll in `update_period`."""
        polls = polls_table.read(period=update_period)
        table_reports = self._readers.items()
        due_reports = sample_polls(
            polls, self.periods, self._count_before(polls_table, update_period)
        )
        reports_by_table = F.create_map(
            *(F.lit(item) for pair in table_reports for item in pair)
        )
        failed_reports = self.failed_reads(update_period).select(
            *POLL_KEY, F.explode(reports_by_table[F.col("table")]).alias("report")
        )
        status_flags = [
            polls.select(
                *POLL_KEY,
                F.explode(F.lit(list(self.periods))).alias("report"),
                F.lit(True).alias("listed"),
            ),
            due_reports.select(*_REPORT_KEY, F.lit(True).alias("due")),
            failed_reports.withColumn("spoilt", F.lit(True)),
        ]
        status = (
            F.when(F.count("due") == 0, NOT_DUE)
            .when(F.count("spoilt") > 0, FAILED)
            .otherwise(REFRESHED)
        )
        report_statuses = (
            union_by_name(status_flags)
            .groupBy(*_REPORT_KEY)
            .agg(status.alias("status"), F.max("listed").alias("listed"))
        )
        return checkpoint(report_statuses.where("listed").drop("listed"))

    def report(self, report_name: str) -> AppendOnlyReport:
        """Return the stored report, which holds the rows from every poll at which it was refreshed."""
        store = Store(self.spark, f"{self.output}/{report_name}")
        compute = SCHEDULED_REPORTS[report_name].compute
        if report_name in store.version.tables:
            schema = store.table(report_name).schema
        else:
            schema = compute(
                Telemetry(
                    lambda relation, _: create_empty_df(self.spark, relation.schema)
                )
            ).schema
        return AppendOnlyReport(
            store, report_name, compute, schema, WAREHOUSE_REPORTS[report_name].time
        )

    def states(self) -> ReportStates:
        """Return the state of every report at each poll, as of the last refresh."""
        return ReportStates(Store(self.spark, f"{self.output}/states"))

    def refresh(self) -> DataFrame:
        """Write each report for the polls where it is due and all its inputs are available, then return all states.

        The result has one row per poll and report, with its `status`, the latest refresh time (`source_ts`), and that
        refresh's `n_rows` and control `total`. The last three columns are null before the first refresh.
        """
        polls_table = get_archive_table(self.spark, self.archive, POLLS)
        states = self.states()
        last_processed_version = states.store.version.notes.get(self._schedule)
        update_period = (
            polls_table.period_appended(last_processed_version).and_later()
            if last_processed_version
            else ALL_TIME
        )
        if not update_period.spans:
            return states.read()
        report_statuses = self._outcomes(polls_table, update_period)

        def write_report(report_name: str) -> DataFrame:
            report = self.report(report_name)
            polls_to_refresh = report_statuses.where(
                (F.col("status") == REFRESHED) & (F.col("report") == report_name)
            )
            polls = (
                polls_table.read(period=update_period)
                .join(polls_to_refresh, POLL_KEY, "left_semi")
                .withColumn("ok", F.lit(True))
            )
            report.table.share_folders(polls_to_refresh)
            report.update(self._telemetry, polls)
            return control_totals(report_name, report.table.read(period=update_period))

        totals = union_by_name(map_concurrently(self.spark, write_report, self.periods))
        with states.store.transaction():
            states.restate(update_period, report_statuses, totals)
            states.store.version.notes = {
                self._schedule: polls_table.store.version.number
            }
        return states.read()


def scheduled_collection(
    spark: SparkSession,
    source: Source | Database | str,
    archive: str,
    output: str,
    periods: Mapping[str, int] = REFRESH_PERIODS,
) -> DataFrame:
    """Collect scheduled telemetry from a database or directory and refresh the reports that are due.

    Safe to rerun. Each report is written to a table of the same name in the store at `<output>/<report>`. Returns one
    row per poll and report with its status (refreshed, failed or not due) and the row count of its latest result.
    """
    collector = Collector(spark, archive, output, periods)
    collector.collect(open_source(spark, source))
    return collector.refresh()
