"""Helpers for building small telemetry datasets. All names and numbers in the tests are synthetic."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.schemas import RELATIONS_BY_NAME
from fleetgauge.sources.telemetry import Telemetry

NOON = datetime(2024, 3, 31, 12)
UNFINISHED_END_TIME = datetime(2000, 1, 1)

_DEFAULTS = {
    "polls": {"ok": True, "num_nodes": 3, "total_disk_space_mb": 200},
    "recent_queries": {"starttime": NOON, "status": "Running"},
    "queue_state": {"service_class": 6, "state": "Running"},
    "query_steps": {"segment": 0, "is_diskbased": "f"},
    "scans": {
        "slice": 0,
        "segment": 0,
        "perm_table_name": "t",
        "starttime": NOON,
        "endtime": NOON,
        "is_rrscan": "f",
    },
    "broadcasts": {"slice": 0, "segment": 0},
    "plan_nodes": {"parentid": 0},
    "catalog_objects": {},
    "table_slices": {"db_id": 1, "table_name": "t"},
    "blocks": {"slice": 0, "col": 0},
    "table_info": {"schema_name": "s", "table_name": "t"},
    "node_samples": {
        "node": "Compute-0",
        "metric": "CPUUtilization",
        "unit": "Percent",
        "sample_ts": NOON,
    },
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from noon on 2024-03-31."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class Fleet:
    """Builds test telemetry and writes it to a directory in one or more batches."""

    def __init__(self, folder: Path):
        self.source = str(folder)
        self.pending: dict[str, list[dict]] = {name: [] for name in RELATIONS_BY_NAME}
        self._serials = count(1)
        self._deliveries = count()

    def add(self, table: str, copies: int = 1, **values: object) -> "Fleet":
        """Add a row. Omitted columns get a default value, or a unique one if they identify rows."""
        row_id = next(self._serials)
        row = {
            "cluster_name": "c",
            "snapshot_ts": NOON,
            "logged_at": NOON,
            "query_id": 1,
        }
        row |= dict.fromkeys(
            ("pid", "step", "slice", "blocknum", "nodeid", "table_id"), row_id
        )
        row |= _DEFAULTS[table] | values
        row.setdefault("received_at", row.get("sample_ts", row["snapshot_ts"]))
        unknown_columns = set(values) - set(RELATIONS_BY_NAME[table].columns)
        assert not unknown_columns, f"{table} has no columns {unknown_columns}"
        self.pending[table] += [row] * copies
        return self

    def poll(self, *minutes: float, **values: object) -> "Fleet":
        """Add one poll at each of the given minute offsets from noon."""
        for minute in minutes:
            self.add("polls", snapshot_ts=at(minute), **values)
        return self

    def deliver(self) -> str:
        """Write the pending rows as a new batch of Parquet files and return the source directory."""
        batch_id = next(self._deliveries)
        for name, rows in self.pending.items():
            if rows or batch_id == 0:
                table_dir = Path(self.source, f"{name}.parquet")
                table_dir.mkdir(parents=True, exist_ok=True)
                table = pa.Table.from_pylist(
                    rows, to_arrow_schema(RELATIONS_BY_NAME[name].schema)
                )
                # Spark ignores hidden files, so a running stream never reads a partially written file.
                pq.write_table(table, table_dir / ".writing")
                (table_dir / ".writing").rename(table_dir / f"{batch_id}.parquet")
                rows.clear()
        return self.source

    def telemetry(self, spark: SparkSession) -> Telemetry:
        """Write the pending rows and open the directory as a telemetry source."""
        return Telemetry.open(spark, self.deliver())
