"""File listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A path on local disk, HDFS or an object store. ``path`` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._jvm = spark, spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob, has any matches."""
        return len(self._matches(self.path)) > 0

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder or a glob."""
        return self._file_system.isFile(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder rather than a single file or a glob."""
        return self._file_system.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def uri(self) -> str:
        """Return the URI-encoded path, as Spark reports it in ``_metadata.file_path``."""
        return self._path_class(self.path).toUri().toString()

    def find(self, pattern: str) -> list[str]:
        """Return the paths in this folder that match a glob pattern."""
        if not len(statuses := self._matches(f"{self.as_glob()}/{pattern}")):
            return []
        # Fetch the paths from the JVM as one delimited string to avoid several Py4J calls per match.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def as_glob(self) -> str:
        """Return the path with glob metacharacters escaped so that it matches literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def touch(self) -> None:
        """Create an empty file."""
        self._file_system.createNewFile(self._path)

    def rename(self, target_path: str) -> None:
        """Rename a folder that the caller has just written to its final path."""
        if not self._file_system.rename(self._path, self._path_class(target_path)):
            raise OSError(f"Could not rename {self.path} to {target_path}.")

    def remove(self) -> None:
        """Delete a folder recursively. Use only on uniquely named folders that the caller created in this run."""
        self._file_system.delete(self._path, True)

    def files(self) -> DataFrame:
        """Recursively list each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
        return self._spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).drop("content")

    def signature(self) -> tuple:
        """Return a fingerprint that changes when any data file is added, removed, renamed or modified."""
        if self.is_file():
            status = self._file_system.getFileStatus(self._path)
            return status.getLen(), status.getModificationTime()
        return tuple(self.files().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())

    def first_line(self, suffix: str = "") -> str | None:
        """Read the first line of an arbitrary data file at or under this path, without listing all files."""
        java_io = self._jvm.java.io
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._file_system.getConf()
        )
        for file in self._data_files(self._matches(self.path), suffix):
            codec = codec_factory.getCodec(file)
            stream = self._file_system.open(file)
            try:
                decompressed_stream = (
                    codec.createInputStream(stream) if codec else stream
                )
                line = java_io.BufferedReader(
                    java_io.InputStreamReader(decompressed_stream, "UTF-8")
                ).readLine()
            finally:
                stream.close()
            if line:
                return line.removeprefix("\N{BYTE ORDER MARK}")
        return None

    def _data_files(self, statuses, suffix: str) -> Iterator:
        for status in statuses:
            path = status.getPath()
            if status.isDirectory():
                children = self._file_system.listStatus(path)
                visible_children = (
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                )
                yield from self._data_files(visible_children, suffix)
            elif path.getName().endswith(suffix):
                yield path

    def _matches(self, pattern: str) -> Sequence:
        return self._file_system.globStatus(self._path_class(pattern)) or []
