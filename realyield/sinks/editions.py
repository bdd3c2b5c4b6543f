"""Versioned output directories, readable by any Parquet reader and replaced by later runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from realyield import filesystem

# Parquet readers skip names that start with an underscore.
STAGING_DIR = "_drafts"
HISTORY_DIR = "_history"


@dataclass(frozen=True)
class SnapshotStore:
    """A directory whose subdirectories each hold one complete snapshot of a dataset.

    A new snapshot is staged and then renamed into place, so a failed write changes nothing. The previous snapshot
    is kept as a numbered version under ``_history``, so no job deletes another run's output.
    """

    spark: SparkSession
    path: str

    def earlier(self, name: str) -> list[str]:
        """Return the paths of the previous snapshots of `name`, oldest first."""
        history_dir = f"{self.path}/{HISTORY_DIR}/{name}"
        return [
            f"{history_dir}/{version}"
            for version in filesystem.glob_paths(self.spark, history_dir, "[0-9]*")
        ]

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging path. On success, each subdirectory written there replaces the snapshot of the same name."""
        with closing(
            filesystem.TemporaryFolder(
                self.spark.sparkContext, f"{self.path}/{STAGING_DIR}"
            )
        ) as temp_dir:
            staging_path = f"{temp_dir.path}/edition"
            yield staging_path
            for name in filesystem.glob_paths(self.spark, staging_path, "[!_.]*"):
                if filesystem.exists(self.spark, f"{self.path}/{name}"):
                    version = 1 + max(
                        (int(path.rpartition("/")[2]) for path in self.earlier(name)),
                        default=0,
                    )
                    filesystem.rename(
                        self.spark,
                        f"{self.path}/{name}",
                        f"{self.path}/{HISTORY_DIR}/{name}/{version:06d}",
                    )
                filesystem.rename(
                    self.spark, f"{staging_path}/{name}", f"{self.path}/{name}"
                )
