"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrameWriter, SparkSession


def _get_fs_and_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match the glob `pattern`, sorted and relative to `folder`."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _get_fs_and_path(
        spark.sparkContext, f"{escaped_folder}/{pattern}"
    )
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that every process resolves it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, raising `OSError` if `path` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    if not fs.createNewFile(hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising `OSError` if `target` already exists."""
    (fs, source_path), (_, target_path) = (
        _get_fs_and_path(spark.sparkContext, path) for path in (source, target)
    )
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not rename {source} to {target}")


class OwnedParquetFolder:
    """A Parquet folder written by this run to a new `path`. Only the run that created it may delete it."""

    def __init__(self, spark: SparkSession, writer: DataFrameWriter, path: str):
        writer.mode("errorifexists").parquet(path)
        self._context = spark.sparkContext
        self._path = path

    def remove(self, subfolder: str = "") -> None:
        fs, hadoop_path = _get_fs_and_path(self._context, f"{self._path}/{subfolder}")
        fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A new, uniquely named folder under `parent`, deleted on `close` or when the application exits."""

    def __init__(self, context: SparkContext, parent: str):
        self.path = f"{parent.rstrip('/')}/realyield-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(context, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def close(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
