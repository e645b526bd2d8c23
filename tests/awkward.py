"""Generate a small synthetic fleet that covers the edge cases the schemas allow.

Timestamps lie on a coarse grid, so rows fall exactly on window and horizon boundaries, including during the Central
European daylight saving gap. Names are padded, empty or need escaping in the output formats, nullable columns are
often null, rows are duplicated, polls arrive late, and plans have gaps, cycles and sparse node ids.
"""

import math
from datetime import datetime, timedelta
from itertools import product
from random import Random

from fleetgauge.functions.hardware import HARDWARE_UNITS
from tests.fleet import UNFINISHED_END_TIME, Fleet, at

CLUSTERS = ["alpha", "Alpha", "", "größe/β=1%"]
NAMES = [
    "ann",
    "ann  ",
    " ann",
    "Ann",
    "",
    "  ",
    "NULL",
    "a.b:c|d",
    'q"\\,\r\n\t',
    "größe",
    "𝒳",
    "\uffee",
    "x" * 300,
]
STATES = [
    "Running",
    "Running   ",
    "Running",
    "QueuedWaiting",
    "QueuedWaiting ",
    "Returning",
    "running",
    " Running",
]
PLAN_LINES = [
    "-> Hash Join DS_BCAST_INNER (cost=0.00..9.50 rows=70)",
    "-> Hash Join DS-BCAST\nINNER",
    "-> hash join ds_bcast_inner",
    "-> Hash (cost=0.00..1.00 rows=3)",
    "Seq Scan on cut off",
    "-> Seq Scan on  (cost=0.00..0.00 rows=1)",
    "DS_BCAST_INNER Seq Scan on a\nb (cost=1) Seq Scan on c (cost=2)",
    *(f"-> Seq Scan on {name} (cost=0.00..38.00 rows=3800)" for name in NAMES[:4]),
]
PERIOD_STARTS = [
    datetime(2024, 3, 10, 1, 57),
    datetime(2024, 3, 27, 23, 56),
    datetime(2024, 3, 30, 23, 55),
    datetime(2024, 3, 31, 2, 55),
    datetime(2024, 3, 31, 11, 55),
]
MICROSECOND = timedelta(microseconds=1)


class EdgeCaseClusterBuilder:
    """Adds one cluster's rows to a fleet."""

    def __init__(self, fleet: Fleet, name: str, rng: Random):
        self.fleet = fleet
        self.name = name
        self.random = rng
        self.poll_times: list[datetime] = []

    def add(self, table: str, allow_duplicates: bool = True, **values: object) -> None:
        copies = self.pick(1, 1, 1, 2, 3) if allow_duplicates else 1
        self.fleet.add(table, copies, cluster_name=self.name, **values)

    def pick(self, *options):
        return self.random.choice(options)

    def some(self, options, max_size: int) -> list:
        return self.random.sample(list(options), self.random.randint(0, max_size))

    def near(self, base_ts: datetime, *offsets_seconds: int) -> datetime:
        return (
            base_ts
            + timedelta(seconds=self.pick(*offsets_seconds))
            + MICROSECOND * self.pick(0, 0, 0, 1, -1)
        )

    def build(self) -> None:
        self.catalog()
        for period_index, snapshot_ts in enumerate(PERIOD_STARTS):
            query_ids = [
                1,
                2**40,
                *range(10 * period_index + 10, 10 * period_index + 14),
            ]
            for _ in range(self.random.randint(6, 16)):
                self.poll(snapshot_ts, query_ids)
                snapshot_ts += timedelta(
                    seconds=self.pick(60, 60, 60, 60, 30, 0.25, 120, 121, 300, 301)
                )
            for query_id in query_ids[2:]:
                self.logs(query_id, self.poll_times[-6:])
        for query_id in (1, 2**40, *range(900, 912)):
            self.logs(query_id, self.poll_times)
        self.jam(self.poll_times[-5:-1])

    def jam(self, poll_times: list[datetime]) -> None:
        for snapshot_ts, query_id in product(poll_times, range(500, 512)):
            self.add(
                "queue_state",
                False,
                snapshot_ts=snapshot_ts,
                query_id=query_id,
                state="QueuedWaiting",
                queue_time=query_id,
            )

    def catalog(self) -> None:
        oids_by_kind = {
            "user": range(1, 7),
            "database": [1],
            "schema": range(1, 5),
            "table": range(1, 15),
        }
        for kind, oids in oids_by_kind.items():
            for oid in oids:
                name = (
                    self.pick(*NAMES, "default")
                    if kind == "schema"
                    else self.pick(*NAMES)
                )
                schema_oid = self.pick(1, 2, 3, 4, 9, None) if kind == "table" else None
                self.add(
                    "catalog_objects",
                    False,
                    kind=kind,
                    oid=oid,
                    object_name=name,
                    relnamespace=schema_oid,
                )

    def poll(self, snapshot_ts: datetime, query_ids: list[int]) -> None:
        self.poll_times.append(snapshot_ts)
        if self.random.random() < 0.93:
            self.add(
                "polls",
                snapshot_ts=snapshot_ts,
                ok=self.random.random() < 0.85,
                num_nodes=self.pick(3, 3, 3, 4, 1, 0, -2, None),
                total_disk_space_mb=self.pick(500, 500, 3, 0, None),
                received_at=self.near(snapshot_ts, 5, 5, 180, 86_400 * 25),
            )
        for pid in self.some(range(9), 4):
            self.add(
                "recent_queries",
                snapshot_ts=snapshot_ts,
                pid=pid,
                starttime=self.near(snapshot_ts, -7),
                user_name=self.pick(*NAMES, None),
                status=self.pick("Running", "Running  ", "Done", "running"),
                duration=self.pick(0, 2**50, None),
                query_text=self.pick(
                    *NAMES, None, "\\N", "#\r", '""', "select 1;\n" * 2000
                ),
            )
        for query_id in self.some(query_ids, len(query_ids)):
            self.query(snapshot_ts, query_id)
        if self.random.random() < 0.2:
            self.capture(snapshot_ts)
            self.idle_tables(snapshot_ts)
        self.samples(snapshot_ts)

    def query(self, snapshot_ts: datetime, query_id: int) -> None:
        for _ in range(self.pick(0, 1, 1, 1, 2, 3)):
            self.add(
                "queue_state",
                snapshot_ts=snapshot_ts,
                query_id=query_id,
                service_class=self.pick(6, 6, 6, 14),
                state=self.pick(*STATES, "z" * 300),
                wlm_start_time=self.pick(self.near(snapshot_ts, -90, -30), None),
                slot_count=self.pick(1, 2, -1, None),
                queue_time=self.pick(0, 1_500_000, 200_000_000, 7, None),
                exec_time=self.pick(0, 2_000_000, 299_999_999, 300_000_000, -5, None),
            )
        for step in self.some(range(4), 3):
            self.add(
                "query_steps",
                snapshot_ts=snapshot_ts,
                query_id=query_id,
                step=step,
                userid=self.pick(*range(1, 9), None),
                step_label=self.pick("sort", "sort ", "Hash", "", None),
                workmem=self.pick(0, 500_000_000, 3, None),
                is_diskbased=self.pick("t", "t", "f", "T", "t ", None),
            )

    def capture(self, snapshot_ts: datetime) -> None:
        for table_id in self.some(range(1, 17), 14):
            for slice_id in self.some(range(3), 2):
                slice_values = {
                    "id": table_id,
                    "slice": slice_id,
                    "db_id": self.pick(1, 1, 2),
                    "row_count": self.pick(0, 8, None),
                }
                self.add(
                    "table_slices",
                    False,
                    snapshot_ts=snapshot_ts,
                    table_name=self.pick(*NAMES),
                    **slice_values,
                )
            for block in self.some(range(6), 4):
                self.add(
                    "blocks",
                    False,
                    snapshot_ts=snapshot_ts,
                    tbl=table_id,
                    slice=block % 3,
                    blocknum=block,
                )
            self.add(
                "table_info",
                snapshot_ts=snapshot_ts,
                table_id=table_id,
                schema_name=self.pick("s", "s ", "S"),
                table_name=NAMES[table_id % len(NAMES)],
                pct_used=self.pick(1.5, math.nan, None),
                unsorted=self.pick(0.0, 10.0, 20.0, math.inf, None),
                stats_off=self.pick(10.0, -1.0, math.nan, None),
                encoded=self.pick("Y", "Y", "Y", None),
                diststyle=self.pick("EVEN", "EVEN", "EVEN", "KEY(a)", None),
                sortkey1=["a", "INTERLEAVED(a)", "interleaved", None][table_id % 4],
                skew_sortkey1=self.pick(2.0, None),
            )

    def idle_tables(self, snapshot_ts: datetime) -> None:
        week_before = snapshot_ts - timedelta(days=7)
        for i, scan_ts in enumerate(
            (week_before, week_before + MICROSECOND, snapshot_ts, UNFINISHED_END_TIME)
        ):
            name = f"idle {i} at {snapshot_ts}"
            self.add(
                "table_info",
                False,
                snapshot_ts=snapshot_ts,
                table_id=100 + i,
                table_name=name,
            )
            self.add(
                "scans", False, query_id=800, perm_table_name=name, starttime=scan_ts
            )
        self.add("blocks", False, snapshot_ts=snapshot_ts, tbl=100)

    def samples(self, snapshot_ts: datetime) -> None:
        for node in self.some(
            [
                "Compute-0",
                "Compute-1",
                "Compute-2",
                "Compute-01",
                "Leader",
                "leader",
                "",
                None,
            ],
            5,
        ):
            sample_ts = self.near(snapshot_ts, -240, -180, -210, -60, 0)
            for metric in [
                "CPUUtilization",
                "ReadLatency",
                "WriteLatency",
                self.pick(*HARDWARE_UNITS, "Other"),
            ] * 2:
                deadline = sample_ts.replace(second=0, microsecond=0) + timedelta(
                    minutes=4
                )
                self.add(
                    "node_samples",
                    node=node,
                    metric=metric,
                    unit=self.pick(
                        *[HARDWARE_UNITS.get(metric)] * 12, "Furlongs", None
                    ),
                    sample_ts=sample_ts,
                    value=self.pick(
                        *[self.random.uniform(0, 99)] * 9,
                        0.0,
                        -1.0,
                        math.nan,
                        math.inf,
                        None,
                    ),
                    received_at=self.pick(
                        self.near(sample_ts, 0, 20, 180, 3600),
                        self.near(snapshot_ts, 0),
                        deadline,
                    ),
                )

    def logs(self, query_id: int, poll_times: list[datetime]) -> None:
        for step in self.some(range(40), 30):
            poll_ts = self.pick(*poll_times)
            month_before = poll_ts.replace(month=2, day=min(poll_ts.day, 29))
            start_ts = self.near(
                self.pick(poll_ts, poll_ts, month_before),
                0,
                0,
                -1,
                -60,
                -10_800,
                -86_400,
                -604_800,
            )
            end_ts = self.pick(
                *[self.near(start_ts, 0, 1, 59, 60, 1200, -3)] * 6,
                UNFINISHED_END_TIME,
                None,
            )
            self.add(
                "scans",
                query_id=query_id,
                step=step,
                userid=self.pick(1, 2, None),
                perm_table_name=self.pick(*NAMES, None),
                row_count=self.pick(0, 1, 10, 2**45, None),
                starttime=self.pick(*[start_ts] * 15, UNFINISHED_END_TIME),
                endtime=end_ts,
                is_rrscan=self.pick("t", "f", None),
            )
        for step in self.some(range(9), 5):
            logged_at = self.near(self.pick(*poll_times), 0, -600, -45, 9)
            self.add(
                "broadcasts",
                query_id=query_id,
                step=step,
                row_count=self.pick(0, 10, 20, None),
                logged_at=logged_at,
            )
        id_stride = self.pick(1, 1, 100, -(2**33))
        for line in self.some(range(1, 16), 15):
            self.add(
                "plan_nodes",
                query_id=query_id,
                nodeid=line * id_stride,
                parentid=self.pick(
                    line - 1, line - 1, line // 2, line // 2, self.random.randint(1, 15)
                )
                * id_stride,
                plannode=self.pick(*PLAN_LINES, None),
                info=self.pick(
                    'Cond: ("outer".a = "inner".b)', "Filter: (b > 1)", None
                ),
                logged_at=self.near(self.pick(*poll_times), 0, -45),
            )


def _add_recurring_plan(fleet: Fleet, cluster_name: str) -> None:
    """Add unpolled queries whose plans differ only in ids and estimates, both before and within the last week."""
    for run, id_stride in enumerate([1, 100, 2**33, 1, 7]):
        start_ts = at(days=4 * run - 17)
        query_key = {"cluster_name": cluster_name, "query_id": 2**40 + run}
        for line in (1, 2, 3):
            node_ids = {"nodeid": line * id_stride, "parentid": line // 2 * id_stride}
            fleet.add(
                "plan_nodes",
                2,
                **query_key,
                **node_ids,
                plannode=f"Step {line} (cost={run})",
                logged_at=start_ts,
            )
        fleet.add(
            "scans",
            **query_key,
            starttime=start_ts,
            endtime=start_ts + timedelta(seconds=run),
            row_count=run or None,
        )


def add_edge_case_clusters(fleet: Fleet, seed: int) -> Fleet:
    """Populate a fleet with edge-case rows, deterministically for a given seed."""
    rng = Random(seed)
    for name in CLUSTERS:
        EdgeCaseClusterBuilder(fleet, name, rng).build()
    for rows in fleet.pending.values():
        rng.shuffle(rows)
    for name in CLUSTERS:
        _add_recurring_plan(fleet, name)
    return fleet
