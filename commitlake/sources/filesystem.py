"""File and folder operations on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration, for which PySpark has no public API."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_paths_any(
    spark: SparkSession, root: str, patterns: Iterable[str]
) -> list[str]:
    """Return the sorted paths under `root` matching any of the relative glob patterns."""
    alternatives = ",".join(sorted(set(patterns)))
    return glob_paths(spark, f"{root}/{{{alternatives}}}") if alternatives else []


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, keyed by path."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return {
        s.getPath().toString(): s.getLen() for s in fs.globStatus(hadoop_path) or []
    }


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Recursively check a folder for non-hidden files, stopping at the first match."""
    fs, hadoop_path = _resolve_path(spark, folder)

    def has_visible_file(path) -> bool:
        visible = (
            s for s in fs.listStatus(path) if s.getPath().getName()[0] not in "._"
        )
        return any(
            status.isFile() or has_visible_file(status.getPath()) for status in visible
        )

    return fs.exists(hadoop_path) and has_visible_file(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file using `write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a temporary file and rename, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it when the context exits."""
    folder = ManagedFolder(spark, parent, prefix)
    try:
        yield folder.path
    finally:
        folder.remove()
