"""Tests for slowdown root-cause analysis and table design advice, using data with known problems."""

from collections import defaultdict
from random import Random

from fleetgauge.operators import slowdowns
from fleetgauge.plans import profiles, tables
from tests.compare import assert_rows, collect_tuples
from tests.fleet import at, create_df


def running(fleet, minute, query, user, gigabytes):
    fleet.add("queue_state", snapshot_ts=at(minute), query_id=query, slot_count=1)
    fleet.add(
        "query_steps",
        snapshot_ts=at(minute),
        query_id=query,
        userid=user,
        workmem=gigabytes * 10**9,
    )


def test_slowdown_is_attributed_to_new_query_rather_than_heavy_baseline_query(
    spark, fleet
):
    for oid, name in enumerate(("steady", "newcomer")):
        fleet.add("catalog_objects", kind="user", oid=oid, object_name=name)
        fleet.add("catalog_objects", kind="table", oid=oid, object_name=f"{name}_table")
        fleet.add("scans", query_id=oid, perm_table_name=f"{name}_table", row_count=100)
    fleet.add("scans", query_id=1, perm_table_name="Scratch Result", row_count=10**6)
    fleet.add("catalog_objects", kind="table", oid=9, object_name="read_afterwards")
    fleet.add(
        "scans",
        query_id=1,
        perm_table_name="read_afterwards",
        row_count=10**6,
        starttime=at(12, seconds=1),
    )
    fleet.add("plan_nodes", query_id=1, plannode="Hash Join DS_BCAST_INNER")
    for minute in range(20):
        is_slow = minute in (10, 11, 12)
        running(fleet.poll(minute), minute, query=0, user=0, gigabytes=50)
        if is_slow:
            running(fleet, minute, query=1, user=1, gigabytes=20)
        if is_slow or minute == 3:
            for query_id in range(100, 105):
                fleet.add(
                    "queue_state",
                    snapshot_ts=at(minute),
                    query_id=query_id,
                    state="QueuedWaiting",
                )
        fleet.add("node_samples", sample_ts=at(minute), value=95.0)
        fleet.add(
            "node_samples",
            sample_ts=at(minute),
            node="Compute-1",
            value=80.0 if is_slow else 10.0,
        )
    causes_df = profiles.slowdown_causes(spark, fleet.deliver())
    periods_df = causes_df.select(
        "period_start", "period_end", "n_polls", "peak_held_up"
    ).distinct()
    assert_rows(periods_df, [(at(10), at(12), 3, 5)])
    assert_rows(
        causes_df.select("kind", "rank", "suspect"),
        [
            ("query", 1, "1"),
            ("user", 1, "newcomer"),
            ("table", 1, "newcomer_table"),
            ("node", 1, "Compute-1"),
        ],
    )
    assert_rows(
        causes_df.where("kind = 'query'").select("main_resource"),
        [("broadcast_joins",)],
    )


def test_detects_sustained_backlog_as_one_period_and_ignores_noise(spark, fleet):
    rng = Random(0)
    queue_depths = {
        "jam": [0] * 40 + [50] * 60,
        "late jam": [rng.randint(3, 8) for _ in range(700)] + [40] * 100 + [5] * 10,
        "even noise": [rng.randint(0, 10) for _ in range(1000)],
        "rare waits": [rng.choice([0, 0, 0, 0, 1, 2]) for _ in range(1000)],
    }
    rows = []
    for cluster, depths in queue_depths.items():
        fleet.poll(*range(len(depths)), cluster_name=cluster)
        rows += [
            (cluster, at(minute), "QueuedWaiting", 0)
            for minute, n in enumerate(depths)
            for _ in range(n)
        ]
    profile_df = create_df(
        spark,
        "cluster_name string, snapshot_ts timestamp_ntz, state string, num_diskhits long",
        rows,
    )
    assert_rows(
        slowdowns.detect_slow_periods(profile_df, fleet.telemetry(spark).polls),
        [("jam", at(40), at(99), 60, 50), ("late jam", at(700), at(799), 100, 40)],
    )


def test_causes_are_ranked_without_gaps_on_edge_case_data(spark, awkward):
    loads_by_group = defaultdict(dict)
    causes_df = profiles.slowdown_causes(spark, awkward, k=3).dropna(subset="kind")
    for *group, rank, excess in collect_tuples(
        causes_df, "cluster_name", "period_start", "kind", "rank", "excess_load"
    ):
        loads_by_group[tuple(group)][rank] = excess
    assert loads_by_group
    for load_by_rank in loads_by_group.values():
        ranked_loads = [load_by_rank[rank] for rank in range(1, len(load_by_rank) + 1)]
        assert (
            len(ranked_loads) <= 3
            and ranked_loads == sorted(ranked_loads, reverse=True)
            and ranked_loads[-1] > 0
        )


def listed(fleet, table_id, table_name, size_mb, **table_properties):
    fleet.add(
        "table_info", table_id=table_id, table_name=table_name, **table_properties
    )
    for _ in range(size_mb):
        fleet.add("blocks", tbl=table_id)


def add_join(fleet, query, inner_table, join_key, strategy="DS_BCAST_INNER", rows=100):
    condition = f'Cond: ("outer".{join_key} = "inner".{join_key})'
    fleet.add(
        "plan_nodes",
        query_id=query,
        nodeid=1,
        plannode=f"Hash Join {strategy}",
        info=condition,
    )
    for node_id, table in ((2, "outer_side"), (3, inner_table)):
        fleet.add(
            "plan_nodes",
            query_id=query,
            nodeid=node_id,
            parentid=1,
            plannode=f"Seq Scan on {table} (cost=1)",
        )
    if strategy == "DS_BCAST_INNER":
        fleet.add("broadcasts", query_id=query, row_count=rows, copies=2)


ADVICE_COLUMNS = [
    "tablename",
    "aspect",
    "current",
    "recommended",
    "n_queries",
    "rows_addressed",
    "rows_observed",
]


def test_recommends_replication_or_distkey_by_table_size_unless_current_key_is_better(
    spark, fleet
):
    designs = {
        "small": (1, "EVEN"),
        "large": (50, "EVEN"),
        "served": (50, "KEY(k)"),
        "copied": (1, "ALL"),
    }
    for table_id, (name, (size_mb, diststyle)) in enumerate(designs.items()):
        listed(fleet, table_id, name, size_mb, diststyle=diststyle)
        add_join(fleet, 10 * table_id, name, "a", rows=300)
        add_join(fleet, 10 * table_id + 1, name, "b")
    listed(fleet, 9, "outer_side", 50, diststyle="EVEN")
    add_join(fleet.poll(0), 99, "served", "k", "DS_DIST_NONE")
    assert_rows(
        tables.table_design_advice(spark, fleet.deliver()).select(
            *ADVICE_COLUMNS, "extra_mbytes"
        ),
        [
            ("small", "diststyle", "EVEN", "ALL", 2, 400, 400, 1),
            ("large", "diststyle", "EVEN", "KEY(a)", 1, 300, 400, 0),
        ],
    )


def test_recommends_sort_key_only_when_benefit_exceeds_cost(spark, fleet):
    filters_by_table = {
        ("unsorted", None): [("a", 500, "f"), ("b", 100, "f")],
        ("badly_sorted", "b"): [("a", 500, "f"), ("b", 10, "t")],
        ("well_sorted", "b"): [("a", 50, "f"), ("b", 900, "t")],
        ("already_sorted", "a"): [("a", 500, "f")],
    }
    for table_id, ((name, sortkey), filters) in enumerate(filters_by_table.items()):
        listed(fleet, table_id, name, 1, sortkey1=sortkey)
        for query_id, (column, n_rows, is_rrscan) in enumerate(
            filters, start=10 * table_id
        ):
            plan_node = {
                "plannode": f"Seq Scan on {name} (cost=1)",
                "info": f"Filter: ({column} > 1)",
            }
            fleet.add("plan_nodes", query_id=query_id, **plan_node)
            fleet.add(
                "scans",
                query_id=query_id,
                perm_table_name=name,
                row_count=n_rows,
                is_rrscan=is_rrscan,
                copies=2,
            )
    assert_rows(
        tables.table_design_advice(spark, fleet.poll(0).deliver()).select(
            ADVICE_COLUMNS
        ),
        [
            ("unsorted", "sortkey", None, "a", 1, 500, 600),
            ("badly_sorted", "sortkey", "b", "a", 1, 500, 500),
        ],
    )


def test_advice_is_unique_per_table_and_aspect_and_never_a_no_op_on_edge_case_data(
    spark, awkward
):
    advice = tables.table_design_advice(spark, awkward).toArrow()
    keys = collect_tuples(advice, "cluster_name", "table_id", "aspect")
    assert keys and len(keys) == len(set(keys))
    for current, recommended, addressed, observed in collect_tuples(
        advice, *ADVICE_COLUMNS[2:4], *ADVICE_COLUMNS[5:]
    ):
        assert recommended not in (None, current) and 0 < addressed <= observed
