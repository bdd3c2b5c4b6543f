"""Session catalog views that expose tables to plain SQL, without a server or this library.

Each view selects the current partitions of an external table that has one partition per directory. Altering the
view is atomic, so readers see the table either before or after a write. The lifetime and visibility of the views
depend on the catalog: by default, they are shared by all sessions of one application.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from realyield import filesystem

_CURRENT_FOLDER_PROPERTY = "realyield.folder"


class Scan(NamedTuple):
    """A scan of the given table `folders`, filtered by the SQL predicate `condition`."""

    folders: list[str]
    condition: str = "true"


def to_sql_literal(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"


def _to_partition_value(folder: str) -> str:
    return re.sub("[/=]", ".", folder)


@dataclass(frozen=True)
class CatalogTable:
    """A catalog view `name` (``database.table``) over the table with `schema` stored under `path`."""

    spark: SparkSession
    name: str
    path: str
    schema: StructType

    def __post_init__(self):
        if not re.fullmatch(r"\w+\.\w+", self.name, re.ASCII):
            raise ValueError(
                f"A database and a table are named by letters, digits and '_' only: {self.name!r}"
            )

    @property
    def _location(self) -> str:
        return filesystem.qualify_path(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the view exists in the catalog and points to this table's location."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _CURRENT_FOLDER_PROPERTY
            )
            == self._location
        )

    def _folder_table(
        self, required_folders: Collection[str], existing_folders: Collection[str]
    ) -> str:
        """Create the external table if needed, add partitions for `required_folders` and return its name.

        Other partitions are retained for in-flight readers as long as they are in `existing_folders`.
        """
        location = self._location
        columns_ddl = self.schema.toDDL()
        # Schema evolution creates a new table, because other sessions may have cached the old one.
        table = f"{self.name}_folders_{zlib.crc32(f'{location} {columns_ddl}'.encode()):08x}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, _folder STRING) USING parquet "
            f"PARTITIONED BY (_folder) LOCATION {to_sql_literal(location)}"
        )
        registered = {
            spec.partition("=")[2]
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        new_partitions = [
            f"PARTITION (_folder = '{_to_partition_value(folder)}') LOCATION {to_sql_literal(f'{location}/{folder}')}"
            for folder in required_folders
            if _to_partition_value(folder) not in registered
        ]
        if new_partitions:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(new_partitions)}")
        if stale_partitions := [
            f"PARTITION (_folder = '{value}')"
            for value in registered.difference(
                map(_to_partition_value, existing_folders)
            )
        ]:
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(stale_partitions)}")
        return table

    def show(self, scans: Sequence[Scan], existing_folders: Collection[str]) -> None:
        """Create or alter the view to return the union of `scans`. Fails if another object already has the name."""
        table = self._folder_table(
            [folder for scan in scans for folder in scan.folders], existing_folders
        )
        columns = ", ".join(f"`{name}`" for name in self.schema.names)

        def build_select(scan: Scan) -> str:
            partition_values = (
                ", ".join(f"'{_to_partition_value(folder)}'" for folder in scan.folders)
                or "''"
            )
            return f"SELECT {columns} FROM {table} WHERE _folder IN ({partition_values}) AND {scan.condition}"

        query = " UNION ALL ".join(map(build_select, scans))
        if self.exists():
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
        else:
            properties_clause = f"TBLPROPERTIES ('{_CURRENT_FOLDER_PROPERTY}' = {to_sql_literal(self._location)})"
            self.spark.sql(f"CREATE VIEW {self.name} {properties_clause} AS {query}")
