"""Queries for fund prices, yields and yield models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis import flows, inflation, quality, yields
from realyield.models import clusters, forecast
from realyield.operators.ranking import head_and_tail
from realyield.operators.series import spans
from realyield.sources.tables import ParquetTableProvider


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTableProvider(spark, data_dir)["fund_nav"]


def annualized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from each fund's previous price, annualized over the actual days elapsed."""
    return yields.with_yields(_read_prices(spark, data_dir)).select(
        "wallet", "fund", "price_date", "gap_days", "annual_pct"
    )


def wallet_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and total assets per wallet and day."""
    return yields.wallet_daily_mean(_read_prices(spark, data_dir))


def rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each wallet's daily yields into a base-100 index."""
    return yields.rate_index(_read_prices(spark, data_dir))


def inflation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily inflation index over each wallet's date range, applying each figure to its own month."""
    tables = ParquetTableProvider(spark, data_dir)
    date_ranges_df = spans(
        tables["fund_nav"].where(F.isnotnull("wallet")), "wallet", "price_date"
    )
    return inflation.same_month_index(date_ranges_df, "wallet", tables["inflation"])


def series_head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each wallet's earliest and latest `count` price rows."""
    prices_df = _read_prices(spark, data_dir).where(F.isnotnull("wallet"))
    head_tail_df = head_and_tail(
        prices_df, ["wallet"], ["price_date", "fund", "nav"], count
    )
    return head_tail_df.select("wallet", "side", "place", "fund", "price_date", "nav")


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's runs of trading days with no price, which gap filling would hide."""
    return quality.price_gaps(_read_prices(spark, data_dir))


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily yield quartiles across all funds."""
    return yields.daily_yield_quartiles(_read_prices(spark, data_dir))


def fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fund's monthly change in assets into investment returns and net flows."""
    return flows.fund_flows(
        ParquetTableProvider(spark, data_dir).read("fund_nav", schemas.ARCHIVED_PRICES)
    )


def fund_yield_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into four groups by yield level and volatility."""
    return clusters.yield_clusters(_read_prices(spark, data_dir))


def fund_yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fund's yield over a holdout of the last 30 days, alongside baseline and actual values."""
    return forecast.yield_forecast(_read_prices(spark, data_dir))
