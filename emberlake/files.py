"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# On local or mounted file systems, Hadoop writes a checksum sidecar for each data file. Parquet has built-in
# checksums, so the sidecars only double the file count. Other file systems ignore these writer options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_PARALLEL_CALLS = 8


class Folder:
    """A directory identified by a Hadoop URI: ``s3a://``, ``hdfs://``, ``file:`` or a plain path."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(self.uri).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        has_checksums = is_instance_of(
            spark.sparkContext._gateway,
            self._fs,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        )
        self._plain_fs = self._fs.getRawFileSystem() if has_checksums else self._fs

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, self / name)

    def qualified(self) -> str:
        """Return the normalized, fully qualified URI, including the scheme and absolute path."""
        return self._fs.makeQualified(self._path(self.uri)).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path(self.uri)).depth()

    def as_pattern(self, name: str = "") -> str:
        """Return the directory or entry path with glob characters escaped so Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(self / name))

    def names(self) -> list[str]:
        """List entry names non-recursively, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(self.uri))
        ]

    def create(self) -> None:
        self._fs.mkdirs(self._path(self.uri))

    def write_text(self, name: str, text: str = "") -> None:
        with closing(self._plain_fs.create(self._path(self / name), True)) as stream:
            stream.write(text.encode())

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON config or progress file, serializing dates as strings."""
        self.write_text(name, json.dumps(content, default=str))

    def read_json(self, name: str) -> dict:
        """Read a :meth:`write_json` file. Return ``{}`` if it is missing or was truncated by an interrupted write."""
        if not self.exists(name):
            return {}
        with closing(self._plain_fs.open(self._path(self / name))) as stream:
            content = bytes(stream.readAllBytes())
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return {}

    def move(self, name: str, target_uri: str) -> None:
        """Move an entry to a URI on the same file system. The target must not already exist."""
        target_path = self._path(target_uri)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(self / name), target_path
        ):
            raise OSError(f"cannot move {self / name} to {target_uri}")

    def merge(self, name: str, target_uri: str) -> None:
        """Move an entry to a URI, merging directories recursively. Conflicting files remain in the source."""
        if not self._fs.exists(self._path(target_uri)):
            self._fs.mkdirs(self._path(target_uri).getParent())
            self.move(name, target_uri)
        elif self._fs.getFileStatus(self._path(self / name)).isDirectory():
            for child_name in self.subfolder(name).names():
                self.merge(f"{name}/{child_name}", f"{target_uri}/{child_name}")


def run_in_parallel(action: Callable[[str], None], names: Iterable[str]) -> None:
    """Run a file system operation for each name in a thread pool, since the calls are I/O-bound."""
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        list(pool.map(action, names))
