"""Jobs that load, backfill or archive the stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis import market
from realyield.jobs import inventory, loaders, refresh, upkeep
from realyield.operators.calendar import date_literal
from realyield.queries.defaults import (
    AS_OF,
    scratch_catalog_database,
    create_scratch_database_url,
    create_scratch_warehouse,
)
from realyield.session import materialize, new_scratch_path
from realyield.sources.tables import ParquetTableProvider

JDBC_URL_CONF = "spark.realyield.jdbc.url"
NEW_YEAR = date(AS_OF.year + 1, 1, 1)


def _run_loader(
    spark: SparkSession, data_dir: str, loader: loaders.Loader
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    loader.load(warehouse, warehouse["payloads"])
    return loader.read(warehouse)


def load_fund_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming funds to wallets, insert new prices, recompute yields and return the price table."""
    return _run_loader(spark, data_dir, loaders.FUNDS)


def load_fx_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming quotes for missing dates and return the FX history with mid prices."""
    return _run_loader(spark, data_dir, loaders.FX_HISTORY)


def load_fx_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each source's snapshot with its latest usable response and return the spot quotes."""
    return _run_loader(spark, data_dir, loaders.FX_SPOT)


def load_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming figures for the last year and return the inflation table with audit timestamps."""
    return _run_loader(spark, data_dir, loaders.INFLATION)


def load_deposit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming deposit rates by bank and poll date and return the updated table."""
    return _run_loader(spark, data_dir, loaders.DEPOSITS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five loaders as one job and report what each received, quarantined and wrote."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return refresh.daily_refresh(warehouse, warehouse["payloads"], run_id="refresh")


def load_receipts(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date] = (NEW_YEAR,)
) -> DataFrame:
    """Return insert, update and delete counts per load over successive runs (two by default).

    Runs once on the responses fetched before each of the `cutoff_dates`, then once on all responses.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    metric_rows = []
    payloads_df = warehouse["payloads"]
    cutoff_batches = (
        payloads_df.where(F.to_date("fetched_at") < date_literal(cutoff))
        for cutoff in cutoff_dates
    )
    for run_no, batch_df in enumerate([*cutoff_batches, payloads_df], 1):
        for metrics in refresh.load_all(warehouse, batch_df, f"run-{run_no}"):
            metric_rows.append(
                (run_no, *metrics, warehouse[metrics.table_name].count())
            )
    counts_ddl = ", ".join(
        f"{name} bigint" for name in (*loaders.LoadMetrics._fields[1:], "rows_after")
    )
    metrics_df = spark.createDataFrame(
        metric_rows, f"run_no int, table_name string, {counts_ddl}"
    )
    return metrics_df.drop("n_quarantined", "n_written")


def stored_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's daily totals before and after a refresh, queried by catalog name in plain SQL."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with scratch_catalog_database(spark) as database:

        def snapshot_totals(stage: str) -> DataFrame:
            return materialize(
                inventory.daily_totals(spark, database).select(
                    F.lit(stage).alias("stage"), "*"
                ),
                stage,
            )

        warehouse.register(database)
        before_df = snapshot_totals("before")
        refresh.load_all(warehouse, warehouse["payloads"], run_id="refresh")
        return before_df.union(snapshot_totals("after"))


def refresh_to_real_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw responses and report which wallets and dollar types beat inflation over the last 90 days."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh.refresh_market(warehouse, warehouse["payloads"])
    panel = market.market_panel(
        warehouse["fund_nav"], warehouse["fx_history"], warehouse["inflation"]
    )
    return market.real_returns(panel)


def append_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming prices missing from the price table, regardless of lateness, and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return upkeep.append_new_prices(warehouse, warehouse["nav_arrivals"])


def late_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert prices that arrived after the ten-day lookback window and return them with the yields they correct."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return upkeep.insert_late_prices(warehouse, warehouse["nav_arrivals"])


def backfill_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and backfill the yield columns for every row and return the price table."""
    return upkeep.refresh_yields(create_scratch_warehouse(spark, data_dir))


def backfill_fx_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and backfill the mid and spread columns for every row and return the FX history."""
    return upkeep.backfill_quote_measures(create_scratch_warehouse(spark, data_dir))


def archive_prices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the price history partitioned by month and return monthly control totals read from the archive."""
    prices_df = ParquetTableProvider(spark, data_dir).read(
        "fund_nav", schemas.ARCHIVED_PRICES
    )
    return upkeep.archive_prices(prices_df, new_scratch_path(spark, "archive"))
