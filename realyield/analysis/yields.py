"""Compute yields from fund prices and aggregate funds by wallet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.instruments import wallet_series
from realyield.functions.numbers import round_double
from realyield.functions.rates import annual_to_daily_factor, effective_annual_pct
from realyield.operators.calendar import date_literal
from realyield.operators.packing import pack_daily_means, unpack_daily_means
from realyield.operators.ranking import ROWS_PER_TASK
from realyield.operators.series import (
    exact_mean,
    series_window,
    cumulative_window,
    with_previous,
)

# Yields are stored with six decimal places and twelve integer digits.
YIELD_DECIMALS = 6
YIELD_LIMIT = 1e12


def has_valid_price() -> Column:
    """Return a predicate that excludes null, zero and negative prices."""
    return F.col("nav") > 0


def wallet_prices(fund_nav: DataFrame) -> DataFrame:
    """Return the rows that have a wallet and a valid price."""
    return fund_nav.where(F.isnotnull("wallet") & has_valid_price())


def with_yields(fund_nav: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Set ``gap_days`` and ``annual_pct`` from each price and the same fund's previous valid price.

    The yield compounds over elapsed calendar days, so a Monday's gain is spread over the weekend.
    It is null without two valid prices, or if it would overflow the stored type. A fund with more
    than `rows_per_task` rows is split across multiple tasks, with the same result.
    """
    price = F.when(has_valid_price(), F.col("nav").cast("double"))
    unrounded_pct = effective_annual_pct(
        price / F.col("_previous.value"), F.col("gap_days")
    )
    annual_pct = F.col("annual_pct")
    return (
        with_previous(fund_nav, "fund", "price_date", price, rows_per_task)
        .withColumn(
            "gap_days",
            F.when(
                has_valid_price(), F.unix_date("price_date") - F.col("_previous.day")
            ),
        )
        .withColumn("annual_pct", round_double(unrounded_pct, YIELD_DECIMALS))
        .withColumn("annual_pct", F.when(annual_pct < YIELD_LIMIT, annual_pct))
        .drop("_previous")
    )


def with_refreshed_yields(fund_nav: DataFrame) -> DataFrame:
    """Recompute ``annual_pct`` using `with_yields`, falling back to the stored yield where the result is null."""
    prices = with_yields(fund_nav.withColumn("_stored_pct", F.col("annual_pct")))
    return prices.withColumn(
        "annual_pct", F.coalesce("annual_pct", "_stored_pct")
    ).drop("_stored_pct")


def non_null_yields(fund_nav: DataFrame) -> DataFrame:
    """Return ``fund``, ``price_date`` and ``annual_pct`` for rows with a non-null yield."""
    return (
        with_yields(fund_nav)
        .where(F.isnotnull("annual_pct"))
        .select("fund", "price_date", "annual_pct")
    )


def wallet_daily_mean(fund_nav: DataFrame) -> DataFrame:
    """Compute the unweighted mean price, fund count and total AUM per wallet and day."""
    return (
        wallet_prices(fund_nav)
        .groupBy("wallet", "price_date")
        .agg(
            F.count("nav").alias("n_funds"),
            exact_mean("nav").alias("mean_nav"),
            F.sum("aum").alias("total_aum"),
        )
    )


def _compact_history(fund_nav: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep rows after `cutoff_date` and reduce the rest, before the shuffle, to two seed rows per fund and wallet.

    One holds the last valid price, needed for the next yield. The other starts the wallet's index on `cutoff_date`.
    """
    prices = fund_nav.select("fund", "wallet", "price_date", "nav")
    is_after_cutoff = F.col("price_date") > date_literal(cutoff_date)

    def build_seed(wallet: Column, price_date: Column, nav: Column) -> Column:
        return F.struct(
            wallet.alias("wallet"), price_date.alias("price_date"), nav.alias("nav")
        )

    last_price = F.max(F.when(has_valid_price(), F.struct("price_date", "nav")))
    null_value = F.lit(None)
    seeds = F.array(
        build_seed(null_value, last_price["price_date"], last_price["nav"]),
        build_seed(F.col("wallet"), date_literal(cutoff_date), null_value),
    )
    compacted = (
        prices.where(~is_after_cutoff)
        .groupBy("fund", "wallet")
        .agg(seeds.alias("seeds"))
    )
    return prices.where(is_after_cutoff).union(
        compacted.select("fund", F.inline("seeds"))
    )


def rate_index(fund_nav: DataFrame, rebase_date: date | None = None) -> DataFrame:
    """Compound each wallet's mean daily yield into a base-100 index.

    The yield is treated as a nominal rate and accrues only on days with a row, so this index is an alternative
    measure of a wallet's performance and does not track its price.

    If `rebase_date` is given, the index begins on that day. The product of a wallet's earlier factors cancels in any
    ratio of its later levels, so returns are unchanged and the earlier rows need not be shuffled.
    """
    wallet_yields = with_yields(
        _compact_history(fund_nav, rebase_date) if rebase_date else fund_nav
    ).where(F.isnotnull("wallet"))
    mean_yields = unpack_daily_means(
        pack_daily_means(
            wallet_series(wallet_yields, F.coalesce("annual_pct", F.lit(0.0)))
        )
    )
    window = series_window(["instrument"], "panel_date")
    factor = F.when(F.row_number().over(window) == 1, 100.0).otherwise(
        annual_to_daily_factor(F.col("level"))
    )
    return (
        mean_yields.withColumn("factor", factor)
        .select(
            "instrument",
            "panel_date",
            F.product("factor").over(cumulative_window(window)),
        )
        .toDF("wallet", "price_date", "level")
    )


def daily_yield_quartiles(fund_nav: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute approximate daily yield quartiles across all funds, using mergeable sketches.

    Each estimate's rank is within `rank_error` of the true quartile's, as a fraction of that day's yield count.
    """
    quartiles = F.percentile_approx(
        "annual_pct", [0.25, 0.5, 0.75], round(1 / rank_error)
    )
    return (
        non_null_yields(fund_nav)
        .groupBy("price_date")
        .agg(
            F.count("*").alias("n_yields"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1_pct", "median_pct", "q3_pct"))
            ),
        )
    )
