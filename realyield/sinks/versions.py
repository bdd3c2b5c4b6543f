"""Numbered version folders that become visible only once fully written."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from realyield import filesystem
from realyield.operators.merge import conform_to_schema

logger = logging.getLogger(__name__)

_VERSION_DIGITS = 10
_SUCCESS_MARKER = "_SUCCESS"
_written_folder_cache: dict[
    tuple[str, str], dict[str, filesystem.OwnedParquetFolder]
] = {}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(1).limit(0), schema)


def label_of(version: str) -> str:
    return version.partition("_")[2]


@dataclass(frozen=True)
class VersionStore:
    """Manages the ``v<number>`` and ``v<number>_<label>`` folders under `path`. Concurrent writers are not supported.

    If `unmarked` is a list, new versions are added to it as pending instead of being committed with a success marker.
    """

    spark: SparkSession
    path: str
    unmarked: list[str] | None = None

    def complete(self) -> list[str]:
        """Return the fully written versions, oldest first."""
        marker_paths = filesystem.glob_paths(
            self.spark, self.path, f"v[0-9]*/{_SUCCESS_MARKER}"
        )
        return [
            *(marker_path.split("/")[0] for marker_path in marker_paths),
            *(self.unmarked or ()),
        ]

    def mark(self) -> None:
        """Commit the pending versions in `unmarked`, making them visible to all readers."""
        while self.unmarked:
            filesystem.create_empty_file(
                self.spark, f"{self.path}/{self.unmarked[0]}/{_SUCCESS_MARKER}"
            )
            del self.unmarked[0]

    def started(self) -> list[str]:
        return filesystem.glob_paths(self.spark, self.path, "v[0-9]*")

    def before_latest(self) -> list[str]:
        """Return all versions, complete or not, that are older than the latest complete one."""
        latest = max(self.complete(), default="")
        return [version for version in self.started() if version < latest]

    def add(self, writer: DataFrameWriter, label: str = "") -> str:
        """Write the next version and return its name. Numbers of abandoned versions are not reused."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        next_number = 1 + max(
            (int(name[1:].partition("_")[0]) for name in self.started()), default=0
        )
        name = f"v{next_number:0{_VERSION_DIGITS}d}" + (f"_{label}" if label else "")
        configured_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", self.unmarked is None
        )
        self.own()[name] = filesystem.OwnedParquetFolder(
            self.spark, configured_writer, f"{self.path}/{name}"
        )
        if self.unmarked is not None:
            self.unmarked.append(name)
        logger.info("Wrote %s/%s", self.path, name)
        return name

    def own(self) -> dict[str, filesystem.OwnedParquetFolder]:
        """Return the versions that this Spark application wrote and has not deleted."""
        return _written_folder_cache.setdefault(
            (self.spark.sparkContext.applicationId, self.path), {}
        )

    def retire(self, folders: Iterable[str]) -> None:
        """Delete the given versions or version subfolders, skipping any that this application did not write."""
        owned_versions = self.own()
        for version, _, subfolder in (folder.partition("/") for folder in folders):
            if version in owned_versions:
                (
                    owned_versions[version]
                    if subfolder
                    else owned_versions.pop(version)
                ).remove(subfolder)

    def read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
