"""Queries comparing wallet and dollar returns with inflation, for the whole market and per user."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from realyield.analysis import market, trailing, watchlists
from realyield.analysis.instruments import (
    DOLLAR_PREFIX,
    FUND,
    FX,
    INFLATION,
    INFLATION_NAME,
)
from realyield.analysis.trailing import DEFAULT_POLICY, RatePolicy
from realyield.functions.quotes import BLUE, STANDARD_TYPES
from realyield.jobs import publish
from realyield.operators.panel import Panel
from realyield.session import run_concurrently, new_scratch_path
from realyield.sources.tables import ParquetTableProvider, read_market_tables

DAYS = market.DEFAULT_WINDOW_DAYS

# The wallets to include, or None for all. Excluded wallets do not limit the panel's date range.
Wallets = Sequence[str] | None


def _load_market_panel(
    spark: SparkSession, data_dir: str, wallets: Wallets, metric: str = market.BY_PRICE
) -> Panel:
    return market.market_panel(
        *read_market_tables(ParquetTableProvider(spark, data_dir), wallets), metric
    )


def _load_asset_panel(spark: SparkSession, data_dir: str, wallets: Wallets) -> Panel:
    return market.asset_panel(
        *read_market_tables(ParquetTableProvider(spark, data_dir), wallets)[:2]
    )


def _load_panels_by_metric(spark: SparkSession, data_dir: str) -> dict[str, Panel]:
    panels = run_concurrently(
        spark,
        [
            partial(_load_market_panel, spark, data_dir, None, metric)
            for metric in market.METRICS
        ],
    )
    return dict(zip(market.METRICS, panels))


def market_panel(
    spark: SparkSession, data_dir: str, wallets: Wallets = None
) -> DataFrame:
    """Return wallet prices, dollar ask prices and an inflation index, aligned on the observed dates."""
    return _load_market_panel(spark, data_dir, wallets).levels()


def market_panel_by_rate(
    spark: SparkSession, data_dir: str, wallets: Wallets = None
) -> DataFrame:
    """Return the market panel with wallets measured by compounded yield instead of price."""
    return _load_market_panel(spark, data_dir, wallets, market.BY_RATE).levels()


def panel_wide_export(
    spark: SparkSession,
    data_dir: str,
    wallets: Wallets = None,
    fx_types: Sequence[str] = tuple(STANDARD_TYPES.values()),
) -> DataFrame:
    """Pivot the market panel to one row per date and one column per instrument.

    The columns are `wallets` (default: the three largest), then the dollar types in `fx_types`, then inflation.
    """
    if wallets is None:
        wallets = market.largest_wallets(
            ParquetTableProvider(spark, data_dir)["fund_nav"], 3
        )
    series_keys = [
        *((FUND, name) for name in wallets),
        *((FX, DOLLAR_PREFIX + name) for name in fx_types),
    ]
    return _load_market_panel(spark, data_dir, None).wide(
        [*series_keys, (INFLATION, INFLATION_NAME)]
    )


def series_catalog(
    spark: SparkSession, data_dir: str, wallets: Wallets = None
) -> DataFrame:
    """Summarize each wallet and dollar series: date range, endpoints, value range and whether it truncates the panel."""
    return market.series_catalog(
        *read_market_tables(ParquetTableProvider(spark, data_dir), wallets)[:2]
    )


def base100_race(
    spark: SparkSession, data_dir: str, wallets: Wallets = None, days: int = DAYS
) -> DataFrame:
    """Return wallet, dollar and inflation series rebased to 100 over the last `days` days (default 90)."""
    return market.base100_race(_load_market_panel(spark, data_dir, wallets), days)


def real_gap(
    spark: SparkSession, data_dir: str, wallets: Wallets = None, days: int = DAYS
) -> DataFrame:
    """Return each wallet's and dollar's daily gap to inflation, in points, over the last `days` days (default 90)."""
    return market.real_gap(base100_race(spark, data_dir, wallets, days))


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    wallets: Wallets = None,
    days: int = DAYS,
    fx_type: str = BLUE,
) -> DataFrame:
    """Return KPIs for the last `days` days (default 90): the best instrument and whether it beat inflation."""
    return market.period_kpis(
        _load_market_panel(spark, data_dir, wallets), days, fx_type
    )


def base100_race_by_rate(
    spark: SparkSession, data_dir: str, wallets: Wallets = None, days: int = DAYS
) -> DataFrame:
    """Return base-100 series for the last `days` days (default 90), with wallets measured by compounded yield."""
    return market.base100_race(
        _load_market_panel(spark, data_dir, wallets, market.BY_RATE), days
    )


def period_kpis_by_rate(
    spark: SparkSession,
    data_dir: str,
    wallets: Wallets = None,
    days: int = DAYS,
    fx_type: str = BLUE,
) -> DataFrame:
    """Return KPIs for the last `days` days (default 90), with wallets measured by compounded yield."""
    return market.period_kpis(
        _load_market_panel(spark, data_dir, wallets, market.BY_RATE), days, fx_type
    )


def monthly_real_returns(
    spark: SparkSession, data_dir: str, wallets: Wallets = None, fx_type: str = BLUE
) -> DataFrame:
    """Report by month whether each wallet and dollar beat inflation and the `fx_type` dollar (default: blue)."""
    return market.monthly_real_returns(
        _load_market_panel(spark, data_dir, wallets), fx_type
    )


def trailing_rate(
    spark: SparkSession,
    data_dir: str,
    wallets: Wallets = None,
    policy: RatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the annual rate the calculators assume for each wallet, based on its last 30 days by default."""
    return trailing.trailing_rate(_load_asset_panel(spark, data_dir, wallets), policy)


def trailing_rate_backtest(
    spark: SparkSession,
    data_dir: str,
    wallets: Wallets = None,
    policy: RatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare the calculators' projected one-month gain with the realized gain for each historical date."""
    return trailing.backtest(_load_asset_panel(spark, data_dir, wallets), policy)


def watchlist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's KPIs for their selected wallets, dollar type, metric and period."""
    return watchlists.watchlist_kpis(
        ParquetTableProvider(spark, data_dir)["watchlists"],
        _load_panels_by_metric(spark, data_dir),
    )


def watchlist_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's KPIs as display cards."""
    return watchlists.format_kpi_cards(watchlist_kpis(spark, data_dir))


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base-100 curves and gaps to inflation for the instruments each user follows."""
    return watchlists.watchlist_history(
        ParquetTableProvider(spark, data_dir)["watchlists"],
        _load_panels_by_metric(spark, data_dir),
    )


def watchlist_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each user's wallets and dollar type with inflation, over a date range that other series do not limit."""
    tables = ParquetTableProvider(spark, data_dir)
    return watchlists.watchlist_panel(tables["watchlists"], *read_market_tables(tables))


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each user's best instrument started or stopped beating inflation."""
    return watchlists.watchlist_alerts(
        ParquetTableProvider(spark, data_dir)["watchlists"],
        _load_panels_by_metric(spark, data_dir),
    )


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sixteen dashboard datasets in one run and return a row count and control total for each."""
    return publish.publish_dashboard(
        ParquetTableProvider(spark, data_dir), new_scratch_path(spark, "dashboard")
    )
