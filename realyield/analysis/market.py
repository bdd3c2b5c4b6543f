"""The market panel (wallets, dollars and inflation aligned on observed dates) and the metrics derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.inflation import same_month_index
from realyield.analysis.instruments import (
    ASSET_KINDS,
    FUND,
    INFLATION,
    dollar_series,
    inflation_series,
    is_dollar,
    is_inflation,
    wallet_series,
    with_benchmarks,
)
from realyield.analysis.yields import rate_index, wallet_prices
from realyield.functions.quotes import BLUE
from realyield.functions.rates import change_pct
from realyield.operators.calendar import Calendar, date_literal
from realyield.operators.joins import join_by_date
from realyield.operators.packing import (
    pack_daily_means,
    pack_singly,
    unpack_daily_means,
)
from realyield.operators.panel import SERIES, LazyHistory, Panel
from realyield.operators.series import (
    rows_as_of_endpoints,
    exact_mean,
    rows_since_as_of_date,
    series_window,
    pct_change,
)
from realyield.schemas import NAV
from realyield.session import materialize

# A wallet's level is based on either its funds' NAV or their compounded yield.
BY_PRICE = "nav"
BY_RATE = "rate"
METRICS = (BY_PRICE, BY_RATE)

DEFAULT_WINDOW_DAYS = 90


def _ask_series(fx_history: DataFrame) -> DataFrame:
    return dollar_series(fx_history.where(F.col("ask") > 0), "ask")


def asset_prices(fund_nav: DataFrame, fx_history: DataFrame) -> DataFrame:
    """Union all valid fund prices and dollar asks, keyed by series."""
    return wallet_series(wallet_prices(fund_nav), "nav").unionByName(
        _ask_series(fx_history)
    )


def _rate_levels(
    fund_nav: DataFrame, metric: str, restart_date: date | None = None
) -> DataFrame | None:
    """Return wallet levels from the rate index if `metric` is `BY_RATE`, otherwise None."""
    return (
        wallet_series(rate_index(fund_nav, restart_date), "level")
        if metric == BY_RATE
        else None
    )


def _packed_levels(
    fund_nav: DataFrame,
    fx_history: DataFrame,
    rate_levels: DataFrame | None,
    since: date | None,
) -> DataFrame:
    """Return packed levels for all wallets and dollar types, pruned to the rows needed from `since` onward if given.

    Pruning retains each fund's latest earlier row, so a wallet's latest date among those rows has complete data.
    """
    prices = wallet_prices(fund_nav)
    quotes = fx_history.where(F.col("ask") > 0)
    if since:
        prices = rows_since_as_of_date(prices, ["fund", "wallet"], "price_date", since)
        quotes = rows_since_as_of_date(quotes, ["fx_type"], "quote_date", since)
    if rate_levels is None:
        return pack_daily_means(asset_prices(prices, quotes))
    return pack_singly(rate_levels).unionByName(pack_daily_means(_ask_series(quotes)))


def asset_levels(
    fund_nav: DataFrame, fx_history: DataFrame, metric: str = BY_PRICE
) -> DataFrame:
    """Return the level of each wallet and dollar type on its own observed dates, without calendar alignment."""
    return unpack_daily_means(
        _packed_levels(fund_nav, fx_history, _rate_levels(fund_nav, metric), None)
    )


def _build_calendar(
    fund_nav: DataFrame, fx_history: DataFrame, metric: str
) -> Calendar:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    eligible_navs = (
        wallet_prices(fund_nav)
        if metric == BY_PRICE
        else fund_nav.where(F.isnotnull("wallet"))
    )
    return Calendar.shared(
        wallet_series(eligible_navs, "nav").unionByName(_ask_series(fx_history)),
        SERIES,
        "panel_date",
    )


def _endpoint_levels(
    fund_nav: DataFrame,
    fx_history: DataFrame,
    rate_levels: DataFrame | None,
    first: date | None,
    last: date | None,
) -> DataFrame:
    """Return the levels needed to value all assets on `first` and `last`, using each fund's as-of price for both."""
    prices = _ask_series(
        rows_as_of_endpoints(
            fx_history.where(F.col("ask") > 0), ["fx_type"], "quote_date", first, last
        )
    )
    if rate_levels is None:
        navs = rows_as_of_endpoints(
            wallet_prices(fund_nav), ["fund", "wallet"], "price_date", first, last
        )
        prices = wallet_series(navs, "nav").unionByName(prices)
    daily_means = prices.groupBy(*SERIES, "panel_date").agg(
        exact_mean(F.col("level").cast(NAV)).alias("level")
    )
    return daily_means if rate_levels is None else daily_means.unionByName(rate_levels)


def _build_panel(
    fund_nav: DataFrame,
    fx_history: DataFrame,
    metric: str,
    calendar: Calendar,
    *extra_series: DataFrame,
) -> Panel:
    def load_since(restart_date: date | None, since: date | None) -> DataFrame:
        packed_levels = _packed_levels(
            fund_nav, fx_history, _rate_levels(fund_nav, metric, restart_date), since
        )
        return unpack_daily_means(packed_levels, *map(pack_singly, extra_series))

    def load_endpoints(
        restart_date: date | None, first: date | None, last: date | None
    ) -> DataFrame:
        assets = _endpoint_levels(
            fund_nav,
            fx_history,
            _rate_levels(fund_nav, metric, restart_date),
            first,
            last,
        )
        return reduce(DataFrame.unionByName, extra_series, assets).where(
            F.isnotnull("level")
        )

    def build_history(restart_date: date | None) -> LazyHistory:
        return LazyHistory(
            partial(load_since, restart_date),
            partial(load_endpoints, restart_date),
            build_history if metric == BY_RATE else None,
        )

    return Panel(build_history(None), calendar)


def asset_panel(
    fund_nav: DataFrame, fx_history: DataFrame, metric: str = BY_PRICE
) -> Panel:
    """Build a panel of all wallets and dollar types on the union of their dates, from the latest series start onward.

    A single late-starting series truncates the whole panel, so filter the inputs first to analyze fewer instruments.
    """
    return _build_panel(
        fund_nav, fx_history, metric, _build_calendar(fund_nav, fx_history, metric)
    )


def market_panel(
    fund_nav: DataFrame,
    fx_history: DataFrame,
    inflation: DataFrame,
    metric: str = BY_PRICE,
) -> Panel:
    """Build the `asset_panel` with an added inflation index over the same dates."""
    calendar = _build_calendar(fund_nav, fx_history, metric)
    inflation_index = same_month_index(
        calendar.span(inflation.sparkSession), "id", inflation
    )
    return _build_panel(
        fund_nav, fx_history, metric, calendar, inflation_series(inflation_index)
    )


def base100_race(panel: Panel, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Return each series' levels over the last `days`, rebased to 100 at the start of the window."""
    return panel.trailing(days).rebased().levels("base100")


def real_gap(race: DataFrame) -> DataFrame:
    """Subtract the inflation level from each asset's `base100_race` level. The gap is in index points, not a ratio."""
    benchmark = race.where(is_inflation()).select(
        "panel_date", F.col("base100").alias("inflation")
    )
    return join_by_date(race.where(~is_inflation()), benchmark, "panel_date").select(
        *SERIES, "panel_date", (F.col("base100") - F.col("inflation")).alias("gap")
    )


def _period_columns(period_panel: Panel) -> list[Column]:
    calendar = period_panel.calendar
    return [
        date_literal(calendar.first).alias("start_date"),
        date_literal(calendar.last).alias("end_date"),
    ]


def _period_returns(period_panel: Panel) -> DataFrame:
    return (
        period_panel.relative()
        .endpoints()
        .select(*SERIES, change_pct("last_level", "first_level").alias("return_pct"))
    )


def real_returns(panel: Panel, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Compute each asset's return over the last `days` and whether it beat inflation."""
    period_panel = panel.trailing(days)
    returns = _period_returns(period_panel)
    inflation_pct = returns.where(is_inflation()).select("return_pct").scalar()
    return (
        returns.where(~is_inflation())
        .select(
            *SERIES,
            *_period_columns(period_panel),
            "return_pct",
            inflation_pct.alias("inflation_pct"),
        )
        .withColumn("excess_pct", F.col("return_pct") - F.col("inflation_pct"))
        .withColumn("winning", F.col("excess_pct") > 0)
    )


def best_return(is_candidate: Column) -> Column:
    """Return an aggregate of the ``kind``, ``instrument`` and ``return_pct`` of the highest-returning candidate.

    Ties are broken in favor of wallets, then by instrument name.
    """
    sort_key = F.struct(
        -F.col("return_pct"), F.col("kind") != FUND, "instrument", "kind", "return_pct"
    )
    return F.min(F.when(is_candidate & F.isnotnull("return_pct"), sort_key))


def period_kpis(
    panel: Panel,
    days: int = DEFAULT_WINDOW_DAYS,
    fx_type: str = BLUE,
    kinds: Sequence[str] = ASSET_KINDS,
) -> DataFrame:
    """Return one KPI row for the last `days`: inflation, the `fx_type` return and the best series among `kinds`."""
    period_panel = panel.trailing(days)
    return_pct = F.col("return_pct")
    inflation_pct = F.col("inflation_pct")
    kpis = _period_returns(period_panel).agg(
        F.max(F.when(is_inflation(), return_pct)).alias("inflation_pct"),
        F.coalesce(F.max(F.when(is_dollar(fx_type), return_pct)), F.lit(0.0)).alias(
            "fx_pct"
        ),
        best_return(F.col("kind").isin(*kinds)).alias("best"),
    )
    best_excess = F.col("best.return_pct") - inflation_pct
    return kpis.where(inflation_pct.isNotNull()).select(
        *_period_columns(period_panel),
        inflation_pct,
        "fx_pct",
        (F.col("fx_pct") - inflation_pct).alias("fx_excess_pct"),
        F.col("best.kind").alias("best_kind"),
        F.col("best.instrument").alias("best_instrument"),
        F.col("best.return_pct").alias("best_pct"),
        best_excess.alias("best_excess_pct"),
        (best_excess > 0).alias("winning"),
    )


def monthly_real_returns(panel: Panel, fx_type: str = BLUE) -> DataFrame:
    """Compare each asset's monthly close-to-close return with inflation and the return of `fx_type`."""
    close_calendar = panel.calendar.month_closes()
    returns = (
        panel.on(close_calendar)
        .levels()
        .withColumn(
            "return_pct", pct_change("level", series_window(SERIES, "panel_date"))
        )
        .where(F.col("panel_date") > date_literal(close_calendar.first))
    )
    return_pct, inflation_pct, blue_pct = map(
        F.col, ("return_pct", "inflation_pct", "blue_pct")
    )
    return (
        with_benchmarks(returns, fx_type)
        .where(F.col("kind") != INFLATION)
        .select(
            *SERIES,
            F.trunc("panel_date", "month").alias("month_start"),
            return_pct,
            inflation_pct,
            blue_pct,
            (return_pct - inflation_pct).alias("excess_pct"),
            (return_pct > inflation_pct).alias("beats_inflation"),
            (return_pct > blue_pct).alias("beats_blue"),
        )
    )


def series_catalog(fund_nav: DataFrame, fx_history: DataFrame) -> DataFrame:
    """Summarize each series: date range, first/last/min/max level, staleness and whether it has the latest start."""
    summaries = (
        asset_levels(fund_nav, fx_history)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("n_dates"),
            F.min("panel_date").alias("first_date"),
            F.max("panel_date").alias("last_date"),
            F.min_by("level", "panel_date").alias("first_level"),
            F.max_by("level", "panel_date").alias("last_level"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
        )
    )
    summaries = materialize(summaries, "series")
    latest_start, latest_end = map(
        date_literal, summaries.agg(F.max("first_date"), F.max("last_date")).first()
    )
    return summaries.withColumns(
        {
            "days_stale": F.datediff(latest_end, "last_date"),
            "starts_last": F.col("first_date") == latest_start,
        }
    )


def largest_wallets(fund_nav: DataFrame, top_n: int) -> list[str]:
    """Return the names of the `top_n` wallets by AUM summed over all days."""
    aum_by_wallet = (
        wallet_prices(fund_nav).groupBy("wallet").agg(F.sum("aum").alias("assets"))
    )
    return [
        row.wallet
        for row in aum_by_wallet.orderBy(F.desc("assets"), "wallet").take(top_n)
    ]
