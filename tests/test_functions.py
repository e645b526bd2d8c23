"""Tests for column expressions against hand-computed values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions import hardware, numbers, text, times
from tests.compare import collect_tuples
from tests.fleet import at, create_df


@pytest.fixture
def check(spark):
    def assert_expression(data_type, expression, expected):
        df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert [
            value
            for (value,) in collect_tuples(df.select(expression(F.col("x")).alias("y")))
        ] == list(expected.values())

    return assert_expression


def test_epoch_seconds_round_down_and_ignore_session_time_zone(check):
    berlin_dst_gap = datetime(2024, 3, 31, 2, 30, 0, 999_999)
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 5)
    check(
        "timestamp_ntz",
        times.epoch_seconds,
        {berlin_dst_gap: 1_711_852_200, before_1970: -1},
    )
    check(
        "timestamp_ntz",
        lambda ts: times.floor_time(ts, times.HOUR),
        {berlin_dst_gap: datetime(2024, 3, 31, 2)},
    )


def test_one_month_lookback_is_clamped_to_month_end(check):
    expected = {
        datetime(2024, 3, day, hour): datetime(2024, 2, 29, hour)
        for day, hour in ((30, 23), (31, 1))
    }
    check(
        "timestamp_ntz", lambda ts: times.horizon_start(ts, times.HORIZONS[0]), expected
    )


def test_scan_seconds_count_boundaries_crossed(check):
    expected = {at(seconds=1.1): 1, at(seconds=0): 0, at(seconds=-2): -2}
    check(
        "timestamp_ntz",
        lambda end: times.scan_seconds(times.timestamp_literal(at(seconds=0.9)), end),
        expected,
    )


def test_micros_between_is_exact_over_centuries(check):
    start = datetime(1700, 1, 1)
    end = datetime(2400, 1, 1, 0, 0, 0, 1)
    expected = (end - start).days * times.DAY * times.MICROS_PER_SECOND + 1
    check(
        "timestamp_ntz",
        lambda ts: times.micros_between(times.timestamp_literal(start), ts),
        {end: expected},
    )


def test_local_time_and_time_zone_aware_literals(check):
    check(
        "timestamp_ntz",
        times.to_local_time,
        {datetime(2024, 1, 1, 20): datetime(2024, 1, 2, 1, 30), None: None},
    )
    check(
        "int",
        lambda _: times.timestamp_literal("2024-01-01T01:00+02:00"),
        {0: datetime(2023, 12, 31, 23)},
    )


def test_strip_padding_removes_only_spaces(check):
    check("string", text.strip_padding, {" a ": "a", "\ta\n ": "\ta\n", " ": " "})
    check("string", lambda name: text.strip_padding(name, "right"), {" a  ": " a"})


def test_sort_keys(check):
    check(
        "string",
        text.normalize_sortkey,
        {"INTERLEAVED(a)": "INTERLEAVED", "interleaved": "interleaved", None: None},
    )
    check(
        "string",
        text.sort_kind,
        {"INTERLEAVED(a)": "interleaved", "a": "compound", None: "none"},
    )


def test_broadcast_marker_accepts_any_separator_but_is_case_sensitive(check):
    check(
        "string",
        text.is_broadcast_join,
        {"x DS_BCAST_INNER y": True, "DSxBCAST\nINNER": True},
    )
    check(
        "string",
        text.is_broadcast_join,
        {"ds_bcast_inner": False, "BCAST": False, None: False},
    )


def test_plan_text_parsing(check):
    scans = {
        "-> Seq Scan on a b (cost=1) (cost=2)": "a b",
        "Seq Scan on  (cost=": "",
        "Seq Scan on t": None,
    }
    check("string", text.scanned_table, {**scans, None: None})
    check(
        "string",
        text.inner_join_column,
        {'Cond: ("outer".a = "inner".größe)': "größe", "Filter: (a = 1)": None},
    )
    filters = {
        "Filter: ((a = 1) OR (a = 2) OR (b IS NOT NULL))": ["a", "b"],
        "Filter: ((kind)::text = '(not_a_column = 1)'::text)": ["kind"],
        "Filter: (" + "(a = 1) OR " * 5000 + "(last > 0))": ["a", "last"],
    }
    check("string", text.filter_columns, filters)


def test_statement_shape_normalizes_literals(check):
    long_list = ", ".join(map(str, range(20_000)))
    statements = [
        "SELECT a1 FROM t WHERE b IN (1.5, 'x') AND c = 'it''s -- text' /* it's a comment */",
        f"select a1\nfrom t -- why\nwhere b in ({long_list}) and c = 7",
    ]
    check(
        "string",
        text.statement_shape,
        dict.fromkeys(statements, "select a1 from t where b in ( ? ) and c = ?"),
    )


def test_plain_decimals_have_no_exponent(check):
    expected = {
        1e7: "10000000",
        0.0: "0",
        -2.5: "-2.5",
        1e-9: "0",
        1 / 3: "0.333333",
        1e40: "1" + "0" * 40,
    }
    check("double", numbers.plain_decimal, expected)


def test_is_finite_and_percent_of_capacity(check):
    check(
        "double",
        numbers.is_finite,
        {-1.0: True, math.nan: False, math.inf: False, -math.inf: False, None: False},
    )
    check(
        "bigint",
        lambda capacity: numbers.percent_of_capacity(F.lit(3), capacity),
        {200: 1.5, 0: None, None: None},
    )


def test_node_names(check):
    check(
        "int",
        hardware.node_names,
        {
            3: ["Compute-0", "Compute-1", "Leader"],
            1: ["Leader"],
            0: [],
            -1: [],
            None: [],
        },
    )
    expected = {
        "Compute-1": True,
        "Leader": True,
        "Compute-2": False,
        "Compute-01": False,
        "Compute-1\n": False,
    }
    check(
        "string",
        lambda node: hardware.is_configured_node(node, F.lit(3)).eqNullSafe(True),
        expected,
    )


def test_node_names_are_generated_in_blocks(check):
    last_block = {4098: ["Compute-4096", "Leader"], 4096: []}
    check(
        "int",
        lambda num_nodes: hardware.node_names(num_nodes, hardware.NODES_PER_BLOCK),
        last_block,
    )
    check(
        "int",
        lambda num_nodes: F.size(hardware.node_names(num_nodes)),
        {2**31 - 1: hardware.NODES_PER_BLOCK},
    )


def test_statement_shape_replaces_literals_but_distinguishes_identifiers(check):
    # These statements are synthetic test data.
    equivalent = ["x = 5", "x = -5", "x = 1e5", "x=5", "X=+.5E-3;"]
    equivalent += [r"x = 'it\'s a'", "x = 'it''s -- a' -- b", "x/* ' */= 'cut"]
    expected = dict.fromkeys(
        [*equivalent, "x = '" + "long''" * 20_000 + "'"], "x = ?"
    ) | {
        'from "2023"': 'from "2023"',
        'FROM "2024"': 'from "2024"',
        "from Café1": "from café1",
        "from café2": "from café2",
        'select "A, ""b"" ? , ? = - ?"': 'select "A, ""b"" ? , ? = - ?"',
        "a-1 <= b - -2": "a - ? <= b - ?",
        "x in (1,-2, 'a') and y between -1 and -3": "x in ( ? ) and y between ? and ?",
        "": "",
        None: None,
    }
    check("string", text.statement_shape, expected)
