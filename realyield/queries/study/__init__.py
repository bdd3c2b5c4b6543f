"""Daily return analysis for all wallets, the blue dollar and inflation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from realyield.analysis import diversification, returns
from realyield.jobs import publish
from realyield.models import peers
from realyield.operators.panel import Panel
from realyield.queries.defaults import AS_OF, create_scratch_database_url
from realyield.session import new_scratch_path
from realyield.sources.tables import ParquetTableProvider


def _load_calendar_panel(spark: SparkSession, data_dir: str, as_of: date) -> Panel:
    tables = ParquetTableProvider(spark, data_dir)
    return returns.calendar_panel(
        tables["fund_nav"], tables["fx_history"], tables["inflation"], as_of
    )


def _load_return_samples(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return returns.collect_return_samples(daily_returns(spark, data_dir, as_of))


def calendar_panel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Align wallet prices, the blue dollar mid price and inflation on a continuous daily calendar."""
    return _load_calendar_panel(spark, data_dir, as_of).levels()


def calendar_base100(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebase all series to 100 over their full common date range."""
    return _load_calendar_panel(spark, data_dir, as_of).rebased().levels("base100")


def daily_returns(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the day-over-day percent change of each series."""
    return returns.daily_returns(_load_calendar_panel(spark, data_dir, as_of))


def describe_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each series' daily returns."""
    return returns.describe_returns(_load_return_samples(spark, data_dir, as_of))


def return_histogram(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a histogram of each asset's daily returns, using equal-width bins sized automatically."""
    return returns.return_histogram(_load_return_samples(spark, data_dir, as_of))


def return_density(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate a smoothed density curve of each asset's daily returns."""
    return returns.return_density(_load_return_samples(spark, data_dir, as_of))


def box_stats(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute box plot statistics for each asset: quartiles, whiskers and outlier count."""
    return returns.box_stats(_load_return_samples(spark, data_dir, as_of))


def return_outliers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the high and low outliers in each asset's daily returns."""
    return returns.return_outliers(daily_returns(spark, data_dir, as_of))


def purchasing_power(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compound each asset's inflation-adjusted daily returns into a purchasing power curve."""
    return returns.purchasing_power(daily_returns(spark, data_dir, as_of))


def loss_risk(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Measure the frequency, depth and duration of each asset's losses."""
    return returns.loss_risk(_load_calendar_panel(spark, data_dir, as_of))


def benchmark_correlation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the correlation of each series' daily returns with the blue dollar and inflation."""
    return returns.benchmark_correlation(daily_returns(spark, data_dir, as_of))


def correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the correlation matrix of each user's wallets, the blue dollar and inflation."""
    return returns.correlation_matrix(
        daily_returns(spark, data_dir, as_of),
        ParquetTableProvider(spark, data_dir)["watchlists"],
    )


def watchlist_diversification(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Evaluate whether an equal-weight portfolio of each user's wallets would have cut risk and beaten inflation."""
    return diversification.equal_weight_performance(
        ParquetTableProvider(spark, data_dir)["watchlists"],
        _load_calendar_panel(spark, data_dir, as_of),
    )


def approx_closest_wallet(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each wallet's most correlated peer across the market by approximate nearest neighbor search."""
    return peers.find_most_correlated_wallets(daily_returns(spark, data_dir, as_of))


def publish_returns_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the ten report tables in a single run and return one summary row per asset."""
    return publish.publish_returns_report(
        ParquetTableProvider(spark, data_dir), new_scratch_path(spark, "report"), as_of
    )
