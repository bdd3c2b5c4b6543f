"""Default settings shared by the built-in queries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from realyield import filesystem
from realyield.jobs.warehouse import Warehouse
from realyield.session import new_scratch_path
from realyield.sinks.catalog import to_sql_literal
from realyield.sources.tables import ParquetTableProvider

# Last date of the stored history. Quotes dated after it were published in advance.
AS_OF = date(2024, 12, 20)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the tables in `data_dir`."""
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        ParquetTableProvider(spark, data_dir),
    )


@contextmanager
def scratch_catalog_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in the session catalog, yield its name and drop it on exit."""
    name = f"realyield_{uuid.uuid4().hex}"
    location = filesystem.qualify_path(spark, new_scratch_path(spark, "catalog"))
    spark.sql(f"CREATE DATABASE {name} LOCATION {to_sql_literal(location)}")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def create_scratch_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database. Requires local mode, as other processes cannot access it."""
    location = urlparse(new_scratch_path(spark, "database"))
    if spark.sparkContext.master.partition("[")[
        0
    ] != "local" or location.scheme not in ("", "file"):
        raise RuntimeError(
            "Give the JDBC URL of a database that all executors can reach."
        )
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{location.path}.log"
    )
    return f"jdbc:derby:{location.path};create=true"
