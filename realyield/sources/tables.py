"""Read input tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from realyield import filesystem, schemas


class TableProvider(Protocol):
    """Interface for looking up input tables by name."""

    spark: SparkSession

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


class InitialTables(TableProvider, Protocol):
    """A table provider that can bootstrap a warehouse."""

    def with_derived(self, name: str) -> DataFrame:
        """Return a table, including any of its `realyield.schemas.DERIVED_COLUMNS` that are present."""


def read_market_tables(
    tables: TableProvider, wallets: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fund price, FX history and inflation tables, optionally filtering prices to `wallets`.

    Wallets are filtered before the series are aligned, so an excluded wallet cannot shorten a panel.
    """
    prices = tables["fund_nav"]
    if wallets is not None:
        prices = prices.where(F.col("wallet").isin(*wallets))
    return prices, tables["fx_history"], tables["inflation"]


def cast_to_table_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the input columns of table `name` and any derived columns in `df`, cast to their declared types."""
    present_columns = {column.lower() for column in df.columns}
    derived_types = {
        column: dtype
        for column, dtype in schemas.DERIVED_COLUMNS.get(name, {}).items()
        if column in present_columns
    }
    schema = schemas.extend(schemas.INPUT_SCHEMAS[name], **derived_types)
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


@dataclass(frozen=True)
class ParquetTableProvider:
    """Reads tables with their declared schemas from a folder with one ``<table>.parquet`` file or directory each."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, schemas.INPUT_SCHEMAS[name])

    def with_derived(self, name: str) -> DataFrame:
        """Read a table with its derived columns, whose presence and stored types must be inferred from the files."""
        if name not in schemas.DERIVED_COLUMNS or not self[name].inputFiles():
            return self[name]
        file_schema = (
            self.spark.read.option("mergeSchema", "true")
            .parquet(self.path(name))
            .schema
        )
        derived_types = {
            field.name: field.dataType
            for field in file_schema
            if field.name.lower() in schemas.DERIVED_COLUMNS[name]
        }
        return cast_to_table_schema(
            self.read(
                name, schemas.extend(schemas.INPUT_SCHEMAS[name], **derived_types)
            ),
            name,
        )
