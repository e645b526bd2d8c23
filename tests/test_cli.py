"""Tests for the command-line interface."""

import pytest

from fleetgauge.cli import build_parser, main
from fleetgauge.jobs import STREAMS, batch_jobs
from tests.compare import assert_rows
from tests.fleet import at


def test_help_lists_every_job_and_stream():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in (*batch_jobs(), *STREAMS))


def test_passes_options_to_job_and_saves_result(spark, fleet, output):
    source = fleet.add("scans", starttime=at(days=3)).deliver()
    main(
        ["scan_horizon_stats", source, "--as-of", "2024-04-05T00:00", "--save", output]
    )
    assert_rows(spark.read.parquet(output).select("horizon"), [("m1",), ("w1",)])


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["sample_polls", "anywhere", "--prefix", "p"])
    assert "--prefix" in capsys.readouterr().err
