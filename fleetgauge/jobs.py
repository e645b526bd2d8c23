"""Registry of batch and streaming jobs by name, used by the CLI and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetgauge import plans
from fleetgauge.schemas import (
    BROADCASTS,
    NODE_SAMPLES,
    POLLS,
    QUERY_STEPS,
    SCANS,
    Relation,
)
from fleetgauge.streaming import nodes, polls, scans, spills
from fleetgauge.streaming.runner import LiveResult

Job = Callable[..., DataFrame]


class Stream(NamedTuple):
    """A streaming job and its input tables, in the order of its leading positional arguments."""

    start: Callable[..., LiveResult]
    follows: tuple[Relation, ...]


STREAMS = {
    stream.start.__name__: stream
    for stream in (
        Stream(polls.stream_monitoring, (POLLS,)),
        Stream(polls.stream_monitoring_gauges, (POLLS,)),
        Stream(polls.stream_query_history, (POLLS,)),
        Stream(polls.stream_scan_history, (POLLS,)),
        Stream(polls.stream_table_history, (POLLS,)),
        Stream(polls.stream_queue_backlogs, (POLLS,)),
        Stream(spills.stream_disk_hits, (QUERY_STEPS,)),
        Stream(spills.stream_spills_after_broadcast, (QUERY_STEPS, BROADCASTS)),
        Stream(nodes.stream_node_minutes, (NODE_SAMPLES,)),
        Stream(nodes.stream_settled_node_minutes, (NODE_SAMPLES,)),
        Stream(nodes.stream_node_silences, (NODE_SAMPLES,)),
        Stream(scans.stream_table_scan_windows, (SCANS,)),
    )
}


def batch_jobs() -> dict[str, Job]:
    """Discover the public functions in `fleetgauge.plans` whose first two parameters are `spark` and `source`."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_public_module_function = (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            )
            if is_public_module_function and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "source"]:
                jobs_by_name[name] = member
    return jobs_by_name
