"""Tests that long gauge names and formatted lines are not shuffled."""

import pytest
from pyspark.sql import DataFrameWriter

from fleetgauge.operators.metrics import METRIC_SCHEMA
from fleetgauge.sinks.metrics import GaugeSink
from fleetgauge.store import Store
from tests.compare import get_physical_plan, collect_tuples
from tests.fleet import at, create_df


@pytest.fixture
def written_plans(spark, output, monkeypatch):
    """Capture the physical plans that write a single gauge's record and its text line."""
    save, plans = DataFrameWriter.save, []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, path: plans.append(get_physical_plan(self._df))
        or save(self, path),
    )
    metrics = create_df(
        spark, METRIC_SCHEMA.toDDL(), [("c", at(0), "load", "k", 1.5)]
    ).localCheckpoint()
    sink = GaugeSink(Store(spark, output))
    sink.write({"report": metrics})
    assert collect_tuples(sink.read_text()) == [("warehouse.load.k.c:1.5|g",)]
    return plans


def test_lines_are_written_without_a_shuffle(written_plans):
    assert "Exchange" not in written_plans[1]


def test_names_and_lines_are_formatted_after_the_shuffle(written_plans):
    (shuffle,) = [
        block for block in written_plans[0].split("\n\n") if ") Exchange" in block
    ]
    assert "gauge_name" not in shuffle and "line" not in shuffle
