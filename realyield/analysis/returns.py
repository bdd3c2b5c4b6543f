"""Daily return analysis for wallets, one FX type and inflation on a continuous daily calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.inflation import asof_index, filter_compoundable_rates
from realyield.analysis.instruments import (
    FUND,
    dollar_series,
    inflation_series,
    is_dollar,
    is_inflation,
    wallet_series,
    with_benchmarks,
)
from realyield.analysis.watchlists import followed_wallets
from realyield.analysis.yields import wallet_prices
from realyield.functions.quotes import BLUE, mid_price
from realyield.operators import distributions
from realyield.operators.calendar import Calendar, date_literal
from realyield.operators.correlation import (
    pairwise_correlations,
    correlation_matrices,
    pearson,
    unit_vectors,
)
from realyield.operators.joins import join_by_date, join_lookup
from realyield.operators.packing import (
    pack_daily_means,
    pack_singly,
    unpack_daily_means,
)
from realyield.operators.panel import SERIES, Panel
from realyield.operators.series import (
    cumulative_product,
    forward_fill,
    series_window,
    pct_change,
    cumulative_window,
)
from realyield.session import materialize

SUMMARY_DECIMALS = 3


def two_sided_quotes(fx_history: DataFrame, as_of: date) -> DataFrame:
    """Return the quotes with a positive bid and ask, dated on or before `as_of`."""
    return fx_history.where(
        (F.col("quote_date") <= date_literal(as_of))
        & (F.col("bid") > 0)
        & (F.col("ask") > 0)
    )


def calendar_panel(
    fund_nav: DataFrame,
    fx_history: DataFrame,
    inflation: DataFrame,
    as_of: date,
    fx_type: str = BLUE,
) -> Panel:
    """Build a daily panel of wallet prices, the `fx_type` mid price and as-of inflation over the quotes' date range.

    Values outside that range are ignored, and the panel begins once every series has started.
    Inflation observations also include their exact ``daily_pct``.
    """
    quotes = two_sided_quotes(fx_history, as_of).where(F.col("fx_type") == fx_type)
    fx_calendar = Calendar.daily(
        *quotes.agg(F.min("quote_date"), F.max("quote_date")).first()
    )
    in_date_range = F.col("panel_date").between(
        date_literal(fx_calendar.first), date_literal(fx_calendar.last)
    )
    mid_prices = dollar_series(quotes, mid_price(F.col("bid"), F.col("ask")))
    prices = (
        wallet_series(wallet_prices(fund_nav), "nav")
        .unionByName(mid_prices)
        .where(in_date_range)
    )

    monthly_inflation = inflation_series(
        filter_compoundable_rates(inflation).withColumnRenamed(
            "figure_date", "index_date"
        ),
        "monthly_pct",
    )
    start_dates = (
        prices.unionByName(monthly_inflation.where(in_date_range))
        .groupBy(*SERIES)
        .agg(F.min("panel_date").alias("start"))
    )
    calendar = Calendar.daily(
        start_dates.agg(F.max("start")).first()[0], fx_calendar.last
    )

    inflation_index = asof_index(
        fx_calendar.span(inflation.sparkSession), "id", inflation
    ).where(F.isnotnull("level"))
    daily_inflation = inflation_series(
        inflation_index, F.struct("level", "daily_pct")
    ).select(*SERIES, "panel_date", "level.*")
    return Panel(
        unpack_daily_means(pack_daily_means(prices), pack_singly(daily_inflation)),
        calendar,
    )


def daily_returns(panel: Panel) -> DataFrame:
    """Compute the day-over-day percent change of each series in a `calendar_panel`.

    A day without a price has a return of exactly 0, and its growth is attributed to the next day with a price.
    Inflation uses its own daily rate, because dividing its levels would add floating-point noise to a constant.
    """
    change = F.coalesce(
        "daily_pct", pct_change("level", series_window(SERIES, "panel_date"))
    )
    changes = panel.observations.select(
        *SERIES,
        "panel_date",
        F.col("panel_date").alias("observed_on"),
        change.alias("change"),
    )
    return_pct = F.when(
        F.col("panel_date") == F.col("observed_on"), F.col("change")
    ).otherwise(0.0)
    return forward_fill(
        changes, SERIES, "panel_date", panel.calendar.without_first()
    ).select(*SERIES, "panel_date", return_pct.alias("return_pct"))


def _exclude_inflation(series: DataFrame) -> DataFrame:
    return series.where(~is_inflation())


def collect_return_samples(returns: DataFrame) -> DataFrame:
    """Aggregate each series' returns into one row, as input for the summaries and charts below."""
    return distributions.samples(returns, SERIES, "return_pct")


def describe_returns(samples: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of each series' returns, rounded for display."""
    statistics = (
        F.bround(name, SUMMARY_DECIMALS).alias(f"{name}_pct")
        for name in distributions.STATISTICS
    )
    return samples.select(*SERIES, F.col("n").alias("n_returns"), *statistics)


def return_histogram(samples: DataFrame, bins: int | None = None) -> DataFrame:
    """Count each asset's returns in equal-width bins. The number of bins is chosen per asset unless `bins` is given."""
    return distributions.histogram(
        _exclude_inflation(samples), SERIES, bins
    ).withColumnRenamed("count", "n_returns")


def return_density(
    samples: DataFrame, points: int = distributions.DENSITY_POINTS
) -> DataFrame:
    """Compute a kernel density estimate of each asset's returns at evenly spaced `points`."""
    return distributions.kernel_density(
        _exclude_inflation(samples), SERIES, "return_pct", points
    )


def box_stats(samples: DataFrame) -> DataFrame:
    """Compute each asset's box plot statistics: quartiles, whiskers and outlier count."""
    return distributions.box_plot(_exclude_inflation(samples), SERIES)


def return_outliers(returns: DataFrame) -> DataFrame:
    """Return the outliers that `box_stats` counts, computed directly from the output of `daily_returns`."""
    return distributions.outliers(
        _exclude_inflation(returns), SERIES, "panel_date", "return_pct"
    )


def purchasing_power(returns: DataFrame) -> DataFrame:
    """Compound each asset's daily return minus that day's inflation into a base-100 index."""
    inflation = returns.where(is_inflation()).select(
        "panel_date", F.col("return_pct").alias("inflation_pct")
    )
    factor = 1 + F.col("real_pct") / 100
    return (
        join_by_date(_exclude_inflation(returns), inflation, "panel_date")
        .select(
            *SERIES,
            "panel_date",
            (F.col("return_pct") - F.col("inflation_pct")).alias("real_pct"),
        )
        .withColumn(
            "power_index",
            100 * cumulative_product(factor, series_window(SERIES, "panel_date")),
        )
    )


def benchmark_correlation(returns: DataFrame, fx_type: str = BLUE) -> DataFrame:
    """Compute the Pearson correlation of each series' returns with the FX and inflation benchmarks."""

    def correlate_with(benchmark_column: str, is_benchmark: Column) -> Column:
        correlation = pearson("return_pct", benchmark_column)
        return F.when(is_benchmark & correlation.isNotNull(), 1.0).otherwise(
            correlation
        )

    return (
        with_benchmarks(returns, fx_type)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("n_days"),
            correlate_with("blue_pct", is_dollar(fx_type)).alias("blue_correlation"),
            correlate_with("inflation_pct", is_inflation()).alias(
                "inflation_correlation"
            ),
        )
    )


def correlation_matrix(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's correlation matrix over its wallets, the panel's FX series and inflation.

    All watchlists share the same two benchmarks. Their vectors are bounded by the calendar length, so they are
    collected to the driver once.
    """
    vectors = unit_vectors(returns, SERIES, "panel_date", "return_pct").withColumn(
        "series", F.struct(*SERIES)
    )
    vectors, is_wallet = materialize(vectors, "vectors"), F.col("kind") == FUND
    benchmarks = [
        (F.struct(*(F.lit(row[name]).alias(name) for name in SERIES)), row.vector)
        for row in vectors.where(~is_wallet).collect()
    ]
    watchlist_wallets = watchlists.select(
        "watchlist_id", followed_wallets().alias("wallets")
    ).select(
        "watchlist_id",
        F.size("wallets").alias("n_slots"),
        F.posexplode("wallets").alias("slot", "instrument"),
    )
    wallet_vectors = join_lookup(
        watchlist_wallets, vectors.where(is_wallet), ["instrument"]
    )
    correlations = correlation_matrices(wallet_vectors, "watchlist_id", benchmarks)
    if benchmarks:
        correlations = correlations.union(
            watchlists.select(
                "watchlist_id", F.inline(pairwise_correlations(benchmarks))
            )
        )
    return correlations.select(
        "watchlist_id",
        *(
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for side in "ab"
            for name in SERIES
        ),
        "correlation",
    )


def loss_risk(panel: Panel) -> DataFrame:
    """Compute loss days, worst return, maximum drawdown and longest drawdown for each asset in a `calendar_panel`."""
    window = series_window(SERIES, "panel_date")
    level = F.col("level")
    peak = F.col("peak")
    return_pct = F.col("return_pct")
    last_peak_date = F.max(F.when(level >= peak, F.col("panel_date"))).over(
        cumulative_window(window)
    )
    return (
        panel.where(~is_inflation())
        .levels()
        .withColumns(
            {
                "return_pct": pct_change("level", window),
                "peak": F.max(level).over(cumulative_window(window)),
            }
        )
        .withColumn("days_under", F.datediff("panel_date", last_peak_date))
        .where(return_pct.isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.count_if(return_pct < 0).alias("n_loss_days"),
            F.min(return_pct).alias("worst_day_pct"),
            F.max((1 - level / peak) * 100).alias("max_drawdown_pct"),
            F.max("days_under").cast("bigint").alias("underwater_days"),
        )
    )
