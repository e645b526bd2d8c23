"""Utilities for small metadata files on any file system supported by Spark's Hadoop client."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file URIs, avoiding the per-file JVM round trip of `DataFrame.inputFiles`."""
    joined_uris = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return joined_uris.split("\n") if joined_uris else []


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._client = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. Spark's catalog resolves relative paths against its warehouse directory."""
        return self._client.makeQualified(self._path(path)).toString()

    def uri_of(self, path: str) -> str:
        """Return the path as a URI with scheme and authority, as required by non-Hadoop clients."""
        return self._client.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        entries = (
            self._client.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._client.getContentSummary(self._path(directory)).getLength()

    def parquet_columns(self, path: str) -> list[str]:
        """Read the column names directly from a Parquet footer to avoid launching a Spark job."""
        parquet = self._apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path(path), self._client.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            schema = reader.getFileMetaData().getSchema()
            return [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]

    def make_folder(self, directory: str) -> None:
        self._client.mkdirs(self._path(directory))

    def remove_at_exit(self, directory: str) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._client.deleteOnExit(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Write `text` to `path` atomically via a temporary file. Raise `FileExistsError` instead of overwriting."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._client.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._client.exists(target_path) or not self._client.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer has published {path}")
