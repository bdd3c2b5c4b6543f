"""An append-only delivery log with idempotent writes: each delivery is recorded once."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from realyield import schemas
from realyield.sinks.footprint import PruningFilter
from realyield.sinks.layout import TableLayout, PartitionSpec
from realyield.sinks.table import Table

_DELIVERY_PARTITION_SPEC = PartitionSpec("fetch_date", "delivery_id")


def _with_fetch_date(df: DataFrame) -> DataFrame:
    return df.withColumn("fetch_date", F.to_date("fetched_at"))


def build_delivery_filter(
    batch_df: DataFrame, id_column: str = "delivery_id"
) -> PruningFilter:
    """Build a pruning filter that locates a batch's deliveries in any delivery log."""
    return PruningFilter(
        _with_fetch_date(
            batch_df.select(F.col(id_column).alias("delivery_id"), "fetched_at")
        ),
        _DELIVERY_PARTITION_SPEC,
    )


@dataclass(frozen=True)
class DeliveryLog:
    """A log of delivery rows, identified by ``delivery_id`` and timestamped by ``fetched_at``.

    Rows are partitioned by day and sorted by ID, so looking up a batch's deliveries scans few unrelated rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: TableLayout = TableLayout()
    unpublished: list[str] | None = None

    @property
    def table(self) -> Table:
        schema = schemas.extend(self.schema, fetch_date=schemas.DATE)
        partition_args = _DELIVERY_PARTITION_SPEC.date_column, [
            _DELIVERY_PARTITION_SPEC.key
        ]
        return Table(
            self.spark,
            self.path,
            schema,
            *partition_args,
            layout=self.layout,
            unpublished=self.unpublished,
        )

    def draft(self) -> DeliveryLog:
        """Return a copy of the log backed by a `Table.draft`."""
        return replace(self, unpublished=[])

    def read(self, since: date | None = None) -> DataFrame:
        """Read all entries, or only those fetched on or after `since`."""
        return self.table.read(since).drop("fetch_date")

    def enter(
        self, df: DataFrame, delivery_filter: PruningFilter, label: str = ""
    ) -> int:
        """Append the rows of deliveries that are not logged yet and return the number of rows inserted.

        `delivery_filter` is the result of `build_delivery_filter` for the batch.
        """
        existing_ids_df = self.table.read_around(delivery_filter).select("delivery_id")
        new_df = df.distinct().join(existing_ids_df, "delivery_id", "left_anti")
        return self.table.append(_with_fetch_date(new_df), label).inserted
