"""Run a batch or streaming job on a directory of warehouse telemetry."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.collection import scheduled_collection
from fleetgauge.extraction import database_to_reports
from fleetgauge.jobs import STREAMS, Stream, batch_jobs
from fleetgauge.session import build_session
from fleetgauge.sources.database import Database
from fleetgauge.sources.files import stream_telemetry
from fleetgauge.sources.telemetry import Telemetry, detect_source_format, get_table_path

# Jobs that ingest a source into an archive: name -> (job, source parser, source help text).
EXTRACTIONS = {
    database_to_reports.__name__: (
        database_to_reports,
        Database,
        "JDBC URL of the source database",
    ),
    scheduled_collection.__name__: (
        scheduled_collection,
        str,
        "JDBC URL, or folder of raw telemetry",
    ),
}

# Job parameters exposed as CLI options: name -> (value parser, help text).
OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "output": (str, "folder that the job writes to and resumes from"),
    "prefix": (str, "first part of every metric name"),
    "time_zone": (str, "zone in which start times are shown"),
    "as_of": (datetime.fromisoformat, "UTC time at which the horizons end"),
    "cutoff": (
        datetime.fromisoformat,
        "UTC time that divides the earlier polls from the later ones",
    ),
    "last_day": (date.fromisoformat, "last day of every period"),
    "k": (int, "number of ranks or classes"),
    "period": (int, "polls between two refreshes"),
    "max_gap": (int, "longest pause between polls, in seconds, that is not a gap"),
    "late_after": (int, "seconds after which a poll counts as late"),
    "overlap": (int, "seconds by which the second run reaches back"),
    "reach": (
        int,
        "most seconds between a statement's start and the queueing of its query",
    ),
    "min_percent": (float, "least share of a cluster's scans"),
    "min_shared": (int, "queries that two tables must share to be linked"),
    "state": (str, "query state"),
    "table": (str, "name of the table"),
    "database": (Database, "JDBC URL"),
    "statement": (str, "Spark SQL query"),
    "inputs": (
        lambda names: names.split(","),
        "tables that the statement reads, separated by commas",
    ),
    "parameters": (json.loads, "values for the statement's markers, as a JSON object"),
    "interval": (
        str,
        "pause between batches, such as '60 seconds'; without it the stream ends once caught up",
    ),
    "silence": (int, "seconds without a sample after which a node is silent"),
    "window": (int, "seconds before a spill in which broadcasts count"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each supported job parameter."""
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in {
        **batch_jobs(),
        **{name: stream.start for name, stream in STREAMS.items()},
    }.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            help=f"folder of raw telemetry{'' if name in STREAMS else ', or an archive'}",
        )
        if name in STREAMS:
            subparser.add_argument(
                "--output",
                dest="path",
                metavar="OUTPUT",
                required=True,
                help=OPTIONS["output"][1],
            )
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                arg_type, help_text = OPTIONS[parameter]
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
                )

    for name, (job, arg_type, help_text) in EXTRACTIONS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", type=arg_type, help=help_text)
        subparser.add_argument(
            "--archive", required=True, help="archive that the extract is added to"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that the reports are written to"
        )
        if job is scheduled_collection:
            help_text = (
                "polls between two refreshes of each wanted report, as a JSON object"
            )
            subparser.add_argument(
                "--periods", type=json.loads, default=argparse.SUPPRESS, help=help_text
            )

    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--save",
            help="new folder to write the result to as Parquet, in place of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
    return parser


def _run_stream(
    spark: SparkSession, source: str, stream: Stream, options: dict[str, object]
) -> DataFrame:
    file_format = detect_source_format(spark, source)
    input_streams = [
        stream_telemetry(
            spark, get_table_path(source, relation, file_format), relation, file_format
        )
        for relation in stream.follows
    ]
    if "telemetry" in inspect.signature(stream.start).parameters:
        options["telemetry"] = Telemetry.open(spark, source)
    return stream.start(*input_streams, **options).wait()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = vars(build_parser().parse_args(argv))
    job_name, source, save_path, num_rows = (
        options.pop(key) for key in ("job", "source", "save", "show")
    )
    spark = SparkSession.getActiveSession() or build_session()
    if job_name in STREAMS:
        result = _run_stream(spark, source, STREAMS[job_name], options)
    elif job_name in EXTRACTIONS:
        result = EXTRACTIONS[job_name][0](spark, source, **options)
    else:
        result = batch_jobs()[job_name](spark, source, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
