"""Queries on current and historical dollar quotes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from realyield.analysis import dollar, inflation
from realyield.analysis.returns import two_sided_quotes
from realyield.operators.series import spans
from realyield.queries.defaults import AS_OF
from realyield.sources.tables import ParquetTableProvider


def quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's current quotes in order of relevance, with mid price and spread."""
    return dollar.quote_board(ParquetTableProvider(spark, data_dir)["fx_spot"])


def quote_board_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each source's full quote board for display."""
    return dollar.format_quote_board(quote_board(spark, data_dir))


def main_quote_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each source's main quotes as display cards."""
    return dollar.format_quote_cards(ParquetTableProvider(spark, data_dir)["fx_spot"])


def fx_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ask prices of the seven standard dollar types into columns, with one row per day."""
    return dollar.pivot_asks_by_type(
        ParquetTableProvider(spark, data_dir)["fx_history"]
    )


def fx_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a series for each dollar type in the watchlists, falling back to a flagged constant if quotes are missing."""
    tables = ParquetTableProvider(spark, data_dir)
    return dollar.asks_with_fallback(
        tables["watchlists"], tables["fx_history"], tables["fund_nav"]
    )


def fx_premium_over_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dollar quote's premium over the official rate."""
    return dollar.premium_over_official(
        ParquetTableProvider(spark, data_dir)["fx_history"]
    )


def inflation_index_asof(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a daily inflation index over each dollar type's history, applying each figure from its own date onward."""
    tables = ParquetTableProvider(spark, data_dir)
    date_ranges = spans(
        two_sided_quotes(tables["fx_history"], as_of), "fx_type", "quote_date"
    )
    return inflation.asof_index(date_ranges, "fx_type", tables["inflation"])
