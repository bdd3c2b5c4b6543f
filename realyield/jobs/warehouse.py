"""The warehouse directory where the loaders store their tables and quarantined records."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from realyield import schemas
from realyield.session import run_concurrently
from realyield.sinks.layout import TableLayout
from realyield.sinks.ledger import DeliveryLog
from realyield.sinks.table import Table
from realyield.sources.tables import InitialTables

# Partition date column of each table that is partitioned by month and day.
DATE_COLUMNS = {
    "fund_nav": "price_date",
    "fx_history": "quote_date",
    "deposit_rates": "rate_date",
}


@dataclass(frozen=True)
class Warehouse:
    """The managed tables under `path`.

    A table that has not been written yet is seeded from `inputs`, or starts empty if it is not found there.
    `inputs` is read-only and also provides the tables that no loader maintains.
    """

    spark: SparkSession
    path: str
    inputs: InitialTables | None = None
    layout: TableLayout = TableLayout()
    _given: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _inherited(self, name: str) -> DataFrame | None:
        """Return the table's initial data, if any. Memoized so streams do not relist the files every micro-batch."""
        if name not in self._given and self.inputs and name in self.inputs:
            self._given[name] = self.inputs.with_derived(name)
        return self._given.get(name)

    def table(self, name: str) -> Table:
        """Return a read/write handle to a table in `realyield.schemas.STORED`."""
        return Table(
            self.spark,
            f"{self.path}/{name}",
            schemas.STORED[name],
            date_column=DATE_COLUMNS.get(name),
            sort_by=schemas.KEYS[name],
            inherited=self._inherited(name),
            layout=self.layout,
        )

    def register(self, database: str | None = None) -> None:
        """Register the stored tables in the catalog for SQL queries, in `database` or the current database.

        Missing tables and catalog entries are created, and calling this again loses no data. Every subsequent
        write updates the catalog entries; see `realyield.sinks.catalog`.
        """
        database = database or self.spark.catalog.currentDatabase()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        run_concurrently(
            self.spark,
            [
                partial(self.table(name).name_as, f"{database}.{name}")
                for name in schemas.STORED
            ],
        )

    def quarantine(self, feed: str) -> DeliveryLog:
        """Return the quarantine log for `feed`. Each feed has its own so that feeds can load concurrently."""
        return DeliveryLog(
            self.spark,
            f"{self.path}/quarantine/{feed}",
            schemas.QUARANTINE,
            self.layout,
        )

    def loaded_responses(self, feed: str) -> DeliveryLog:
        """Return the log of fully loaded responses for `feed`."""
        return DeliveryLog(
            self.spark, f"{self.path}/loaded/{feed}", schemas.DELIVERIES, self.layout
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, colocated with the tables as neither is usable without the other."""
        return f"{self.path}/checkpoints/{stream_name}"

    def __contains__(self, name: str) -> bool:
        return name in schemas.STORED or (
            self.inputs is not None and name in self.inputs
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in schemas.STORED:
            return self.table(name).read()
        if self.inputs is None:
            raise KeyError(
                f"{name} is not kept in the warehouse, and no input tables were given"
            )
        return self.inputs[name]
