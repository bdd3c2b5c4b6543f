"""Maintenance jobs for the stored tables: backfills and the monthly archive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis.yields import has_valid_price, with_refreshed_yields
from realyield.functions.quotes import quote_measures
from realyield.jobs.prices import PRICE_KEY, append_without_yields, offer_prices
from realyield.jobs.warehouse import Warehouse
from realyield.operators.calendar import date_literal
from realyield.operators.merge import FirstWriteWins, select_new_rows, backfill
from realyield.session import materialize
from realyield.sinks.editions import SnapshotStore
from realyield.sinks.ledger import build_delivery_filter
from realyield.sources.arrivals import (
    ARRIVALS,
    get_invalid_arrivals,
    get_valid_arrivals,
)
from realyield.sources.responses import LOOK_BACK_DAYS


def append_new_prices(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Append all valid incoming prices missing from the table, however late, and return the appended rows."""
    table = warehouse.table("fund_nav")
    warehouse.quarantine(ARRIVALS).enter(
        get_invalid_arrivals(arrivals), build_delivery_filter(arrivals, "arrival_id")
    )
    valid_df = get_valid_arrivals(arrivals)
    new_df = materialize(
        select_new_rows(
            table.read_around(table.footprint(valid_df)), valid_df, PRICE_KEY
        ),
        "added-prices",
    )
    append_without_yields(table, new_df.drop("origin"))
    return new_df.select(
        F.col("origin.delivery_id").alias("arrival_id"),
        *schemas.INPUT_SCHEMAS["fund_nav"].names,
    )


def insert_late_prices(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Insert valid prices that arrived outside the polling look-back window and recompute the affected yields.

    Returns each inserted price and each existing price whose yield changed, with its ``old_annual_pct``. Only
    rows for the affected funds are read.
    """
    table = warehouse.table("fund_nav")
    yield_cols = ["gap_days", "annual_pct"]
    if table.is_as_given():
        refresh_yields(warehouse)
    late_df = get_valid_arrivals(
        arrivals.where(
            F.datediff(F.to_date("fetched_at"), "price_date") >= LOOK_BACK_DAYS
        )
    )
    batch = table.stage(late_df)

    def read_prices() -> DataFrame:
        affected_df = table.read(min(batch.days, default=None), keys_of=batch).join(
            batch.rows, "fund", "left_semi"
        )
        return (
            affected_df.where(has_valid_price())
            .select(*PRICE_KEY, "nav", *yield_cols)
            .distinct()
        )

    before_df = read_prices().select(
        *PRICE_KEY, "nav", F.struct(*yield_cols).alias("old")
    )
    offer_prices(table, batch.rows, FirstWriteWins(PRICE_KEY))
    changed_df = (
        read_prices()
        .join(before_df, [*PRICE_KEY, "nav"], "left")
        .where(~F.col("old").eqNullSafe(F.struct(*yield_cols)))
    )
    return changed_df.withColumns(
        {"is_new": F.isnull("old"), "old_annual_pct": F.col("old.annual_pct")}
    ).drop("old")


def refresh_yields(warehouse: Warehouse) -> DataFrame:
    """Recompute the yields of all stored prices. The first load after `append_new_prices` also does this."""
    table = warehouse.table("fund_nav")
    table.write(with_refreshed_yields(table.read()))
    return table.read().drop("origin")


def backfill_quote_measures(warehouse: Warehouse) -> DataFrame:
    """Backfill mid and spread across the full USD history, keeping stored values where they cannot be computed."""
    table = warehouse.table("fx_history")
    table.write(backfill(table.read(), quote_measures()))
    return table.read().drop("origin")


@dataclass(frozen=True)
class PriceArchive:
    """Plain Parquet archive of fund prices, partitioned by ``month=<first day>`` and sorted by fund and date."""

    spark: SparkSession
    path: str

    def write(self, prices: DataFrame) -> None:
        """Overwrite only the month partitions present in `prices`."""
        with_month = prices.select(
            *schemas.ARCHIVED_PRICES.names,
            F.trunc("price_date", "month").alias("month"),
        )
        sorted_df = with_month.hint("rebalance", "month").sortWithinPartitions(
            "month", *PRICE_KEY
        )
        with SnapshotStore(self.spark, self.path).draft() as staging_path:
            sorted_df.write.partitionBy("month").parquet(staging_path)

    def read(self, month: date | None = None) -> DataFrame:
        """Read all prices, or only the partition for `month`, given as the first day of the month."""
        read_path = f"{self.path}/month={month}" if month else self.path
        return (
            self.spark.read.schema(schemas.ARCHIVED_PRICES)
            .parquet(read_path)
            .drop("month")
        )


def archive_prices(
    prices: DataFrame, path: str, months: Sequence[date] = ()
) -> DataFrame:
    """Archive all `prices`, or overwrite only `months`, each given as the first day of the month.

    Reads the full archive back and returns its `monthly_control_totals` for reconciliation.
    """
    archive = PriceArchive(prices.sparkSession, path)
    if months:
        prices = prices.where(
            F.trunc("price_date", "month").isin(*map(date_literal, months))
        )
    archive.write(prices)
    return monthly_control_totals(archive.read())


def monthly_control_totals(prices: DataFrame) -> DataFrame:
    """Compute monthly control totals for verifying that a copy of the prices is complete."""
    fund_totals = prices.groupBy(
        F.trunc("price_date", "month").alias("month_start"), "fund", "wallet"
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sum("nav").alias("nav_total"),
    )
    return fund_totals.groupBy("month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("fund").alias("n_funds"),
        F.count_distinct("wallet").alias("n_wallets"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("nav_total").cast("decimal(28,6)").alias("nav_total"),
    )
