"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetgauge.session import build_session
from tests.awkward import add_edge_case_clusters
from tests.fleet import Fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # The tests run thousands of tiny stages, which the JVM's optimising compiler only slows down.
    jvm_options = "-Xmx6g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as 'sf0.01', to its sample telemetry directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case telemetry and return its directory."""
    return add_edge_case_clusters(
        Fleet(tmp_path_factory.mktemp("awkward")), seed=1
    ).deliver()


@pytest.fixture
def fleet(tmp_path: Path) -> Fleet:
    """Return an empty fleet for the test to populate."""
    return Fleet(tmp_path / "telemetry")


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return the path of an output directory that doesn't exist yet."""
    return str(tmp_path / "output")
