"""Series identifiers and panel schema mappings for wallets, dollar types and inflation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.operators.joins import join_by_date
from realyield.operators.panel import SERIES

FUND = "fund"
FX = "fx"
INFLATION = "inflation"
ASSET_KINDS = (FUND, FX)

DOLLAR_PREFIX = "Dólar "
INFLATION_NAME = "Inflación"


def dollar_name(fx_type: Column | str) -> Column:
    return F.concat(F.lit(DOLLAR_PREFIX), fx_type)


def is_dollar(fx_type: str) -> Column:
    return (F.col("kind") == FX) & (F.col("instrument") == DOLLAR_PREFIX + fx_type)


def is_inflation() -> Column:
    return F.col("kind") == INFLATION


def _to_panel_schema(
    df: DataFrame,
    kind: str,
    instrument: Column | str,
    date_column: str,
    level: Column | str,
) -> DataFrame:
    return df.select(F.lit(kind), instrument, date_column, level).toDF(
        *SERIES, "panel_date", "level"
    )


def wallet_series(prices: DataFrame, level: Column | str) -> DataFrame:
    """Convert rows with ``wallet`` and ``price_date`` to the panel schema."""
    return _to_panel_schema(prices, FUND, "wallet", "price_date", level)


def dollar_series(quotes: DataFrame, level: Column | str) -> DataFrame:
    """Convert rows with ``fx_type`` and ``quote_date`` to the panel schema."""
    return _to_panel_schema(quotes, FX, dollar_name("fx_type"), "quote_date", level)


def inflation_series(index: DataFrame, level: Column | str = "level") -> DataFrame:
    """Convert rows with ``index_date`` to the panel schema."""
    return _to_panel_schema(
        index, INFLATION, F.lit(INFLATION_NAME), "index_date", level
    )


def with_benchmarks(returns: DataFrame, fx_type: str) -> DataFrame:
    """Add the benchmark returns ``inflation_pct`` and ``blue_pct`` (the return of `fx_type`), joined by date."""
    return_pct = F.col("return_pct")
    is_inflation_row = is_inflation()
    is_dollar_row = is_dollar(fx_type)
    benchmarks = (
        returns.where(is_inflation_row | is_dollar_row)
        .groupBy("panel_date")
        .agg(
            F.max(F.when(is_inflation_row, return_pct)).alias("inflation_pct"),
            F.max(F.when(is_dollar_row, return_pct)).alias("blue_pct"),
        )
    )
    return join_by_date(returns, benchmarks, "panel_date", "left")
