"""Read and export telemetry files using the declared schemas."""

import operator
import re
import threading
import uuid
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby
from typing import Literal, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetgauge.filesystem import FileSystem, input_files
from fleetgauge.primitives.joins import union_by_name
from fleetgauge.schemas import (
    BOOLEAN,
    CLUSTER,
    RELATIONS_BY_NAME,
    TEXT,
    Relation,
    SchemaError,
    require_columns,
    schema_of,
)
from fleetgauge.session import checkpoint
from fleetgauge.store import Store

FileFormat = Literal["parquet", "orc", "csv", "json"]

RAW_RECORD = "raw_record"

# Holds each streamed row's source file when a missing column cannot be detected from the row alone.
ORIGIN = "_origin"

# Multiline CSV files are not splittable, so exports are capped at this many records per file.
RECORDS_PER_EXPORT_FILE = 500_000

# Up to this many files, reading footers sequentially is faster than scanning the files on the executors.
FEW_FILES_THRESHOLD = 4

# An out-of-range sentinel per data type, indicating a column missing from a file. Booleans use null.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "int": "-2147483573",
    "bigint": "-9223372036854775573L",
    "double": "-1.7654321E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
    "boolean": "CAST(NULL AS BOOLEAN)",
}

_PARSE_ERROR_PATTERN = re.compile(
    r"(Malformed records are detected|CSV header|Number of column in CSV header).{0,300}"
)

# RFC 4180 quoting, preserving all whitespace and line breaks.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _read_options(file_format: FileFormat) -> dict[str, str]:
    if file_format in ("parquet", "orc"):
        return {}
    options = {
        "timestampNTZFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    }
    if file_format == "csv":
        # Spark reads a field as null if it equals nullValue, which by default includes a quoted empty string.
        # With a value that appears in no file, only unquoted empty fields are null.
        options |= {
            **_CSV_DIALECT,
            "multiLine": "true",
            "enforceSchema": "false",
            "nullValue": uuid.uuid4().hex,
        }
    return options


def _write_options(file_format: FileFormat) -> dict[str, str]:
    options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": str(RECORDS_PER_EXPORT_FILE),
    }
    # Write explicit nulls so JSON readers can distinguish an all-null column from a missing one.
    return options | {"csv": _CSV_DIALECT, "json": {"ignoreNullFields": "false"}}.get(
        file_format, {}
    )


def read_telemetry(
    spark: SparkSession,
    path: str,
    relation: Relation,
    file_format: FileFormat = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table using its declared schema. A malformed CSV or JSON record fails the job; see `load_export`."""
    reader = spark.read.schema(relation.schema).options(
        **{**_read_options(file_format), **(options or {})}
    )
    return reader.format(file_format).load(path).select(*relation.columns)


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Add defaults to a schema so Parquet and ORC read a missing column as a sentinel instead of null."""
    defaults = {
        col.name: {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[col.dataType.simpleString()]
        }
        for col in schema
    }
    return StructType(
        [
            StructField(col.name, col.dataType, True, defaults[col.name])
            for col in schema
        ]
    )


def _get_sentinel(column: StructField) -> Column:
    return F.expr(_MISSING_COLUMN_SENTINELS[column.dataType.simpleString()])


def _origin(relation: Relation, file_format: FileFormat) -> list[Column]:
    """Build the `ORIGIN` column if this format would read any of the table's columns as null when missing."""
    ambiguous = [
        column.name
        for column in relation.schema
        if file_format == "json" or column.dataType == BOOLEAN
    ]
    if file_format == "csv" or not ambiguous:
        return []
    fields = (
        F.lit(relation.name).alias("table"),
        F.lit(file_format).alias("file_format"),
        F.col("_metadata.file_path"),
    )
    return [
        F.struct(
            *fields, reduce(operator.or_, map(F.isnull, ambiguous)).alias("has_null")
        ).alias(ORIGIN)
    ]


def stream_telemetry(
    spark: SparkSession,
    path: str,
    relation: Relation,
    file_format: FileFormat = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream files from a directory using the table's declared schema.

    A file missing a column that the query uses fails the stream before its batch is written. Fix the file in place and
    restart the stream to replay that batch. A missing boolean column or JSON key can only be detected per file, so
    those streams carry an extra `ORIGIN` column, which `validate_batch` checks and drops.
    """
    reader = spark.readStream.format(file_format).options(
        **{**_read_options(file_format), **(options or {})}
    )
    if file_format in ("csv", "json"):
        return (
            reader.schema(relation.schema)
            .load(path)
            .select(*relation.columns, *_origin(relation, file_format))
        )

    def raise_if_missing(column: StructField) -> Column:
        message = F.format_string(
            f"Table {relation.name} at %s: {column.name} is missing",
            "_metadata.file_path",
        )
        value = F.col(column.name)
        return (
            F.when(value == _get_sentinel(column), F.raise_error(message))
            .otherwise(value)
            .alias(column.name)
        )

    stream_df = reader.schema(_with_sentinel_defaults(relation.schema)).load(path)
    return stream_df.select(
        *map(raise_if_missing, relation.schema), *_origin(relation, file_format)
    )


def _to_escaped_path(uri: str) -> str:
    """Convert a file URI to a path with glob characters escaped for Spark's readers."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _find_files_with_sentinels(
    spark: SparkSession,
    path: str | list[str],
    relation: Relation,
    file_format: FileFormat,
) -> Iterator[str]:
    """Find files that yield a sentinel when read with sentinel defaults. Statistics let Spark skip complete files."""
    has_sentinel = reduce(
        operator.or_,
        (
            F.col(column.name).eqNullSafe(_get_sentinel(column))
            for column in relation.schema
        ),
    )
    df = spark.read.schema(_with_sentinel_defaults(relation.schema)).load(
        path, file_format
    )
    return (
        file
        for (file,) in df.where(has_sentinel)
        .select("_metadata.file_path")
        .distinct()
        .toLocalIterator()
    )


def _check_json_keys(
    spark: SparkSession, path: str | list[str], relation: Relation
) -> None:
    """Reject a JSON Lines file in which a declared key never appears. Individual records may omit null fields."""
    keys_df = (
        spark.read.text(path)
        .select("_metadata.file_path", F.json_object_keys("value").alias("keys"))
        .dropna()
    )
    errors = (
        F.when(~F.bool_or(F.array_contains("keys", name)), f"{name} is missing")
        for name in relation.columns
    )
    files_df = keys_df.groupBy("file_path").agg(
        F.concat_ws("; ", *errors).alias("problems")
    )
    if (
        invalid_file := files_df.where(F.col("problems") != "")
        .orderBy("file_path")
        .first()
    ):
        raise SchemaError(
            f"Table {relation.name} at {invalid_file.file_path}: {invalid_file.problems}"
        )


def _check_text_values(
    spark: SparkSession, path: str, relation: Relation, file_format: FileFormat
) -> None:
    """Parse every field, since text formats have no type metadata. Also validates CSV headers against the schema."""
    try:
        read_telemetry(spark, path, relation, file_format).write.format("noop").mode(
            "append"
        ).save()
    except (Py4JJavaError, PySparkException) as error:
        if not (error_match := _PARSE_ERROR_PATTERN.search(str(error))):
            raise
        raise SchemaError(
            f"Table {relation.name} at {path}: {error_match[0]}"
        ) from error


def check_columns(
    spark: SparkSession,
    path: str,
    relation: Relation,
    file_format: FileFormat = "parquet",
) -> None:
    """Reject files with a missing or mistyped column, which the declared schema could otherwise read as nulls.

    Every file is checked on the executors, but only one invalid file is reported.
    """
    if file_format == "json":
        _check_json_keys(spark, path, relation)
    if file_format in ("csv", "json"):
        _check_text_values(spark, path, relation, file_format)
        return
    try:
        merged_schema = spark.read.load(path, file_format, mergeSchema=True).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"Table {relation.name} at {path}: its files give a column different types"
        ) from error
    require_columns(merged_schema, relation.schema, f"Table {relation.name} at {path}")
    for file in _find_files_with_sentinels(spark, path, relation, file_format):
        file_schema = spark.read.load(_to_escaped_path(file), file_format).schema
        require_columns(
            file_schema, relation.schema, f"Table {relation.name} at {file}"
        )


class RawTable:
    """A table's raw files, each checked for missing columns the first time it is read.

    Outputs process each poll only once, so nulls caused by a missing column would be permanent. Type and CSV header
    mismatches need no check here, since they fail the scan itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        relation: Relation,
        file_format: FileFormat = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.relation = relation
        self.file_format = file_format
        self._checked: set[str] = set()
        self._checking = threading.Lock()

    def read(self) -> DataFrame:
        """Read the table's current files, raising a `SchemaError` that names a file missing a declared column."""
        df = read_telemetry(self.spark, self.path, self.relation, self.file_format)
        if self.file_format != "csv":
            current_files = set(input_files(df))
            with self._checking:
                if new_files := current_files - self._checked:
                    self._check(sorted(new_files))
                self._checked = current_files
        return df

    def _check(self, files: list[str]) -> None:
        self.check(files, are_all=not self._checked)

    def check(self, files: list[str], are_all: bool = False) -> None:
        """Raise a `SchemaError` naming the first of `files` that is missing a declared column."""
        paths = self.path if are_all else list(map(_to_escaped_path, files))
        if self.file_format == "json":
            _check_json_keys(self.spark, paths, self.relation)
            return
        suspect_files = iter(files)
        if len(files) > FEW_FILES_THRESHOLD:
            suspect_files = _find_files_with_sentinels(
                self.spark, paths, self.relation, self.file_format
            )
        for file in suspect_files:
            if errors := [f"{name} is missing" for name in self._missing_from(file)]:
                raise SchemaError(
                    f"Table {self.relation.name} at {file}: {'; '.join(errors)}"
                )

    def _missing_from(self, file: str) -> list[str]:
        """List declared columns in neither the file's footer nor its partition path. Spark skips zero-byte files."""
        fs = FileSystem(self.spark, self.path)
        path = unquote(file)
        if not fs.size_of(path):
            return []
        if self.file_format == "parquet":
            footer_columns = fs.parquet_columns(path)
        else:
            footer_columns = self.spark.read.load(
                _to_escaped_path(file), self.file_format
            ).columns
        present_columns = {
            name.lower() for name in (*footer_columns, *re.findall(r"/(\w+)=", path))
        }
        return [name for name in self.relation.columns if name not in present_columns]


def validate_batch(df: DataFrame) -> DataFrame:
    """Return a micro-batch without `ORIGIN`, raising a `SchemaError` if any source file is missing a column.

    A single row without nulls proves that its file is complete. Only the remaining files are reopened.
    """
    if ORIGIN not in df.columns:
        return df
    by_file = df.select(f"{ORIGIN}.*").groupBy("table", "file_format", "file_path")
    suspect_files = sorted(
        by_file.agg(F.every("has_null").alias("is_suspect"))
        .where("is_suspect")
        .collect()
    )
    for (table, file_format), table_files in groupby(
        suspect_files, lambda file: file[:2]
    ):
        paths = [file.file_path for file in table_files]
        RawTable(
            df.sparkSession, unquote(paths[0]), RELATIONS_BY_NAME[table], file_format
        ).check(paths)
    return df.drop(ORIGIN)


def write_export(df: DataFrame, path: str, file_format: FileFormat) -> None:
    """Write a DataFrame to a new directory so that it round-trips losslessly through `read_telemetry`."""
    df.write.options(**_write_options(file_format)).format(file_format).save(path)


class LoadedExport(NamedTuple):
    """An export's valid records, and its malformed ones with their `raw_record` and any fields that parsed."""

    loaded: DataFrame
    quarantined: DataFrame


def load_export(
    store: Store,
    path: str,
    relation: Relation,
    file_format: FileFormat,
    options: Mapping[str, str] | None = None,
) -> LoadedExport:
    """Load a CSV or JSON export into a table in the store, quarantining records with any malformed field.

    If a file is missing a column, the load fails and nothing is written.
    """
    if file_format == "json":
        _check_json_keys(store.spark, path, relation)
    read_options = {
        **_read_options(file_format),
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RAW_RECORD,
    }
    reader = store.spark.read.schema(
        StructType([*relation.schema, *schema_of(**{RAW_RECORD: TEXT})])
    )
    # Spark only validates the fields that a query uses, so checkpoint here to parse all of them once.
    parsed_df = checkpoint(
        reader.options(**{**read_options, **(options or {})})
        .format(file_format)
        .load(path)
    )
    is_malformed = F.col(RAW_RECORD).isNotNull()
    with store.transaction():
        return LoadedExport(
            store.save(relation.name, parsed_df.where(~is_malformed).drop(RAW_RECORD)),
            store.save(f"{relation.name}_quarantine", parsed_df.where(is_malformed)),
        )


def compute_scan_load_counts(export: LoadedExport) -> DataFrame:
    """Compute a loaded scan log's control totals per cluster and day, for reconciliation with the source system."""
    is_loaded = F.col(RAW_RECORD).isNull()
    return (
        union_by_name(export)
        .groupBy(CLUSTER, F.col("starttime").cast("date").alias("day"))
        .agg(
            F.count_if(is_loaded).alias("n_loaded"),
            F.count_if(~is_loaded).alias("n_quarantined"),
            F.sum(F.when(is_loaded, F.col("row_count"))).alias("total_rows"),
            F.max(F.when(is_loaded, F.col("endtime"))).alias("last_endtime"),
        )
    )
