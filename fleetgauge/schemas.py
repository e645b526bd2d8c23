"""Schemas and deduplication keys for the twelve telemetry tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

# Ids and names are scoped to a cluster, so every key starts with the cluster name.
CLUSTER = "cluster_name"
POLL_KEY = [CLUSTER, "snapshot_ts"]
QUERY_KEY = [CLUSTER, "query_id"]
POLLED_QUERY_KEY = [CLUSTER, "snapshot_ts", "query_id"]
TABLE_NAME_KEY = [CLUSTER, "tablename"]

# Archived with each row to distinguish a redelivered duplicate from a row that differed only in its padding.
SPACES_REMOVED = "spaces_removed"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(
    actual_schema: StructType, expected_schema: StructType, label: str
) -> None:
    """Raise a `SchemaError` listing any expected columns that are missing or have the wrong data type."""
    actual_types: Mapping[str, str] = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")


@dataclass(frozen=True)
class Relation:
    """The definition of a telemetry table.

    Rows with the same `key` are redelivered duplicates; without a key, all columns are compared.
    `time_column` holds the row's timestamp, and `padded` lists the columns that the warehouse pads with spaces.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = "snapshot_ts"
    padded: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def identity(self) -> list[str]:
        """The deduplication columns: the key if defined, otherwise all columns."""
        return list(self.key) or self.columns

    @property
    def is_snapshot(self) -> bool:
        """Whether the table holds per-poll snapshots, as opposed to a log, the catalog or the polls themselves."""
        return self.time_column == "snapshot_ts" and self.identity != POLL_KEY

    @property
    def is_query_log(self) -> bool:
        """Whether the table holds query log records, which are written independently of polling."""
        return "query_id" in self.columns and not self.is_snapshot

    def distinct(self, df: DataFrame, *extra_columns: str | Column) -> DataFrame:
        """Deduplicate rows, selecting only `identity` and `extra_columns` to avoid reading or shuffling the rest."""
        padding_columns = [name for name in df.columns if name == SPACES_REMOVED]
        return (
            df.select(*self.identity, *padding_columns, *extra_columns)
            .distinct()
            .drop(SPACES_REMOVED)
        )


POLLS = Relation(
    "polls",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        ok=BOOLEAN,
        num_nodes=INT,
        total_disk_space_mb=LONG,
        received_at=TIMESTAMP,
    ),
    key=(CLUSTER, "snapshot_ts"),
)

RECENT_QUERIES = Relation(
    "recent_queries",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        pid=LONG,
        starttime=TIMESTAMP,
        user_name=TEXT,
        status=TEXT,
        duration=LONG,
        query_text=TEXT,
    ),
    key=(CLUSTER, "snapshot_ts", "pid", "starttime"),
    padded=("user_name", "status"),
)

QUEUE_STATE = Relation(
    "queue_state",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        query_id=LONG,
        service_class=INT,
        state=TEXT,
        wlm_start_time=TIMESTAMP,
        slot_count=INT,
        queue_time=LONG,
        exec_time=LONG,
    ),
    padded=("state",),
)

QUERY_STEPS = Relation(
    "query_steps",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        query_id=LONG,
        segment=INT,
        step=INT,
        userid=LONG,
        step_label=TEXT,
        workmem=LONG,
        is_diskbased=TEXT,
    ),
    key=(CLUSTER, "snapshot_ts", "query_id", "segment", "step"),
)

SCANS = Relation(
    "scans",
    schema_of(
        cluster_name=TEXT,
        query_id=LONG,
        slice=INT,
        segment=INT,
        step=INT,
        userid=LONG,
        perm_table_name=TEXT,
        row_count=LONG,
        starttime=TIMESTAMP,
        endtime=TIMESTAMP,
        is_rrscan=TEXT,
    ),
    key=(CLUSTER, "query_id", "slice", "segment", "step"),
    time_column="starttime",
    padded=("perm_table_name",),
)

BROADCASTS = Relation(
    "broadcasts",
    schema_of(
        cluster_name=TEXT,
        query_id=LONG,
        slice=INT,
        segment=INT,
        step=INT,
        row_count=LONG,
        logged_at=TIMESTAMP,
    ),
    key=(CLUSTER, "query_id", "slice", "segment", "step"),
    time_column="logged_at",
)

PLAN_NODES = Relation(
    "plan_nodes",
    schema_of(
        cluster_name=TEXT,
        query_id=LONG,
        nodeid=LONG,
        parentid=LONG,
        plannode=TEXT,
        info=TEXT,
        logged_at=TIMESTAMP,
    ),
    key=(CLUSTER, "query_id", "nodeid"),
    time_column="logged_at",
)

CATALOG_OBJECTS = Relation(
    "catalog_objects",
    schema_of(
        cluster_name=TEXT, kind=TEXT, oid=LONG, object_name=TEXT, relnamespace=LONG
    ),
    key=(CLUSTER, "kind", "oid"),
    time_column=None,
    padded=("object_name",),
)

TABLE_SLICES = Relation(
    "table_slices",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        id=LONG,
        slice=INT,
        db_id=LONG,
        table_name=TEXT,
        row_count=LONG,
    ),
    key=(CLUSTER, "snapshot_ts", "id", "slice"),
    padded=("table_name",),
)

BLOCKS = Relation(
    "blocks",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        tbl=LONG,
        slice=INT,
        col=INT,
        blocknum=INT,
    ),
)

TABLE_INFO = Relation(
    "table_info",
    schema_of(
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        table_id=LONG,
        schema_name=TEXT,
        table_name=TEXT,
        pct_used=DOUBLE,
        unsorted=DOUBLE,
        stats_off=DOUBLE,
        encoded=TEXT,
        diststyle=TEXT,
        sortkey1=TEXT,
        skew_sortkey1=DOUBLE,
        skew_rows=DOUBLE,
    ),
    key=(CLUSTER, "snapshot_ts", "table_id"),
    padded=("schema_name", "table_name"),
)

NODE_SAMPLES = Relation(
    "node_samples",
    schema_of(
        cluster_name=TEXT,
        node=TEXT,
        metric=TEXT,
        unit=TEXT,
        sample_ts=TIMESTAMP,
        value=DOUBLE,
        received_at=TIMESTAMP,
    ),
    time_column="sample_ts",
)

RELATIONS_BY_NAME = {
    relation.name: relation
    for relation in (
        POLLS,
        RECENT_QUERIES,
        QUEUE_STATE,
        QUERY_STEPS,
        SCANS,
        BROADCASTS,
        PLAN_NODES,
        CATALOG_OBJECTS,
        TABLE_SLICES,
        BLOCKS,
        TABLE_INFO,
        NODE_SAMPLES,
    )
}
