"""Utilities for marker and manifest files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class ParquetFooter(NamedTuple):
    """Column names and row count from a Parquet file's footer."""

    columns: list[str]
    rows: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def folders_in(self, folder: str) -> list[str]:
        """Like :meth:`names_in`, but return only subfolders."""
        return [
            name
            for name in self.names_in(folder)
            if self._system.isDirectory(self._path(f"{folder}/{name}"))
        ]

    def parquet_footer(self, path: str) -> ParquetFooter:
        """Read a Parquet footer without triggering a Spark job."""
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            self._settings, self._path(path)
        )
        try:
            schema = reader.getFileMetaData().getSchema()
            return ParquetFooter(
                list(map(schema.getFieldName, range(schema.getFieldCount()))),
                reader.getRecordCount(),
            )
        finally:
            reader.close()

    def first_line(self, path: str, max_bytes: int = 1 << 16) -> str:
        stream = self._system.open(self._path(path))
        try:
            return b"".join(
                bytes(stream.readNBytes(max_bytes)).splitlines()[:1]
            ).decode("utf-8-sig", "replace")
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Like :meth:`create`, but write a temporary file and rename it so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.create(temp_path, text)
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths created by the current run."""
        self._system.delete(self._path(path), True)


def read_parquet_footers(
    spark: SparkSession, uris: Iterable[str]
) -> list[ParquetFooter]:
    """Read Parquet footers from percent-encoded URIs, such as those returned by ``DataFrame.inputFiles``."""
    return [
        HadoopFileSystem(spark, path).parquet_footer(path)
        for path in map(unquote, uris)
    ]
