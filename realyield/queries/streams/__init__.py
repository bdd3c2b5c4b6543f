"""Streaming jobs, run to completion over a replay of the raw input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield import schemas
from realyield.jobs import loaders
from realyield.queries.defaults import create_scratch_warehouse
from realyield.sources.responses import FX_SPOT
from realyield.streaming import ingest, monitors
from realyield.streaming.landing import replay_table


def _stream_feed(
    spark: SparkSession, data_dir: str, loader: loaders.Loader
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    source = replay_table(
        warehouse.inputs, "payloads", only=F.col("feed") == loader.feed
    )
    ingest.stream_feed(source, warehouse, loader).awaitTermination()
    return loader.read(warehouse)


def stream_fund_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fund prices and update yields in micro-batches, then return the price table."""
    return _stream_feed(spark, data_dir, loaders.FUNDS)


def stream_fx_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new quotes in micro-batches, then return the FX history."""
    return _stream_feed(spark, data_dir, loaders.FX_HISTORY)


def stream_fx_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each source's snapshot in micro-batches, then return the spot quotes."""
    return _stream_feed(spark, data_dir, loaders.FX_SPOT)


def stream_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert inflation figures in micro-batches, then return the table with audit timestamps."""
    return _stream_feed(spark, data_dir, loaders.INFLATION)


def stream_deposit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deposit rates in micro-batches, keeping the latest correction, then return the table."""
    return _stream_feed(spark, data_dir, loaders.DEPOSITS)


def stream_late_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices that arrive within the ten-day lookback window, keeping the first delivery of each."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest.stream_first_deliveries(
        replay_table(warehouse.inputs, "nav_arrivals"), warehouse
    ).awaitTermination()
    deduped_df = ingest.first_deliveries(warehouse).read()
    return deduped_df.selectExpr(
        "origin.delivery_id AS arrival_id",
        "origin.fetched_at",
        *schemas.INPUT_SCHEMAS["fund_nav"].names,
    )


def stream_yield_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh yields as prices arrive and return the price table. A late price also corrects the next price's yield."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest.stream_prices(
        replay_table(warehouse.inputs, "nav_arrivals"), warehouse
    ).awaitTermination()
    is_new = F.isnotnull("origin").alias("is_new")
    return warehouse["fund_nav"].select(
        "fund", "price_date", "nav", is_new, "gap_days", "annual_pct"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, empty and failed responses per feed and hour."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    monitors.FEED_HEALTH.start(
        replay_table(warehouse.inputs, "payloads"), warehouse
    ).awaitTermination()
    return monitors.FEED_HEALTH.table(warehouse).read().drop("fetch_date")


def stream_spot_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, high, low and close (OHLC) ask for each dollar type across all sources."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    source = replay_table(warehouse.inputs, "payloads", only=F.col("feed") == FX_SPOT)
    monitors.SPOT_DAILY_RANGE.start(source, warehouse).awaitTermination()
    return monitors.SPOT_DAILY_RANGE.table(warehouse).read()
