"""JDBC source for relational databases."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import is_local
from fleetgauge.sources.splitting import build_partition_predicates
from fleetgauge.store import Store

Columns = str | Sequence[str] | None


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties. The properties, such as `user` and `password`, are hidden from repr."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def embedded(spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for trial runs. Requires local mode, as only this JVM can access it."""
        if not is_local(spark):
            raise ValueError(
                "Executors cannot reach an embedded database; pass the JDBC URL of a shared one"
            )
        # Prevent Derby from writing its log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return Database(f"jdbc:derby:memory:fleetgauge_{uuid.uuid4().hex};create=true")

    @property
    def dialect(self) -> str:
        """The SQL dialect, derived from the JDBC URL."""
        subprotocol = self.url.split(":")[1]
        return "mysql" if subprotocol == "mariadb" else subprotocol

    def quote(self, column: str) -> str:
        """Quote a column name for this SQL dialect, preserving its case."""
        quote_char = "`" if self.dialect == "mysql" else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements on the database in a single transaction, without fetching any rows."""
        # Use Spark's JDBC connection factory so that drivers supplied with `--jars` are found too.
        sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def read_jdbc(
    spark: SparkSession,
    database: Database,
    query: str,
    split_by: Columns = None,
    max_partitions: int = 8,
    min_partition_rows: int = 1,
) -> DataFrame:
    """Push a query down to the database and return its result, with timestamps as TIMESTAMP_NTZ.

    `split_by` names integer, date or timestamp columns of the result to partition the read on. Up to `max_partitions`
    connections each fetch a similar number of rows, and at least `min_partition_rows`. Later columns split the rows
    that earlier ones cannot. The predicates cover every value, including null, exactly once, so no row is lost or
    duplicated even if the table grows during the read.
    """
    properties = {
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **database.properties,
    }

    def load(sql: str, predicates: list[str] | None = None) -> DataFrame:
        return spark.read.jdbc(
            database.url,
            f"({sql}) fetched",
            predicates=predicates,
            properties=properties,
        )

    def run_query(sql: str) -> list[tuple]:
        return load(sql.replace("{rows}", f"({query}) whole")).collect()

    if not split_by:
        return load(query)
    columns = [
        database.quote(name)
        for name in ([split_by] if isinstance(split_by, str) else split_by)
    ]
    return load(
        query,
        build_partition_predicates(
            run_query, columns, max_partitions, min_partition_rows
        ),
    )


def extract_to_store(
    store: Store,
    name: str,
    database: Database,
    query: str,
    split_by: Columns = None,
    max_partitions: int = 8,
) -> DataFrame:
    """Stage a query's result as a table in the store, so downstream jobs and retries don't hit the database."""
    return store.save(
        name, read_jdbc(store.spark, database, query, split_by, max_partitions)
    )
