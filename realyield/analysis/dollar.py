"""Views of dollar quotes: the current quote board and historical comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realyield.functions.quotes import OFFICIAL, quote_measures
from realyield.functions.rates import change_pct
from realyield.functions.text import (
    label_lookup,
    format_datetime,
    format_money,
    format_percent,
)
from realyield.operators.calendar import Calendar
from realyield.operators.joins import join_by_date, join_lookup
from realyield.operators.ranking import number_rows
from realyield.operators.series import exact_mean, forward_fill
from realyield.schemas import QUOTE
from realyield.session import spread

# Quote types displayed first, in priority order.
MAIN_TYPES = ("Oficial", "Blue", "MEP", "CCL", "Cripto")

# Display symbol for each quote type. Unlisted types use OTHER_SYMBOL.
SYMBOLS = {
    "Oficial": "🏦",
    "Blue": "💵",
    "MEP": "📊",
    "CCL": "💼",
    "Cripto": "₿",
    "Bolsa": "📈",
    "Mayorista": "🏭",
    "Tarjeta": "💳",
}
OTHER_SYMBOL = "💱"

# Maps each column of the pivoted table to its standard quote type.
WIDE_COLUMNS = {
    "oficial": "Oficial",
    "blue": "Blue",
    "bolsa": "Bolsa",
    "ccl": "Contado con liquidación",
    "mayorista": "Mayorista",
    "cripto": "Cripto",
    "tarjeta": "Tarjeta",
}

# Default ask for a dollar type with no quotes.
FALLBACK_ASK = 1200


def _fx_type_priority(main_types: Sequence[str]) -> Column:
    return label_lookup(
        F.col("fx_type"),
        {name: rank for rank, name in enumerate(main_types)},
        len(main_types),
    )


def quote_board(
    fx_spot: DataFrame, main_types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Return each source's current quotes with mid and spread, ranking the main types first and the rest by name."""
    ranked_quotes = number_rows(
        fx_spot.withColumn("priority", _fx_type_priority(main_types)),
        ["source_id"],
        ["priority", "fx_type", "loaded_at", "bid", "ask"],
    )
    return ranked_quotes.select(
        "source_id", "place", "fx_type", "loaded_at", "bid", "ask"
    ).withColumns(quote_measures())


def format_quote_cards(
    fx_spot: DataFrame, main_types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Format each source's main quotes as display strings."""
    source_window = Window.partitionBy("source_id").orderBy(
        _fx_type_priority(main_types), "loaded_at", "bid", "ask"
    )
    symbol = label_lookup(F.col("fx_type"), SYMBOLS, OTHER_SYMBOL)
    return fx_spot.where(F.col("fx_type").isin(*main_types)).select(
        "source_id",
        F.row_number().over(source_window).alias("place"),
        "fx_type",
        F.concat_ws(" ", symbol, "fx_type").alias("title"),
        format_money("bid").alias("bid_text"),
        format_money("ask").alias("ask_text"),
        format_money(F.col("ask") - F.col("bid")).alias("spread_text"),
        format_datetime("loaded_at").alias("updated_text"),
    )


def format_quote_board(board: DataFrame) -> DataFrame:
    """Format the output of `quote_board` as display strings."""
    return board.select(
        "source_id",
        "place",
        "fx_type",
        *(
            format_money(name).alias(f"{name}_text")
            for name in ("bid", "ask", "mid", "spread")
        ),
        format_percent("spread_pct").alias("spread_pct_text"),
        format_datetime("loaded_at").alias("updated_text"),
    )


def _valid_asks(fx_history: DataFrame) -> DataFrame:
    return fx_history.where(F.col("ask") > 0).select("quote_date", "fx_type", "ask")


def pivot_asks_by_type(
    fx_history: DataFrame, columns: Mapping[str, str] = WIDE_COLUMNS
) -> DataFrame:
    """Pivot to one row per day with the ask of each type in `columns`, plus the count and mean of all other asks."""
    fx_type, ask = F.col("fx_type"), F.col("ask")
    other_ask = F.when(~fx_type.isin(*columns.values()), ask)
    return (
        _valid_asks(fx_history)
        .groupBy("quote_date")
        .agg(
            *(
                F.max(F.when(fx_type == name, ask)).alias(column)
                for column, name in columns.items()
            ),
            F.count(other_ask).alias("n_others"),
            exact_mean(other_ask).alias("others_mean"),
        )
    )


def asks_with_fallback(
    requested_types: DataFrame,
    fx_history: DataFrame,
    fund_nav: DataFrame,
    fallback_ask: float = FALLBACK_ASK,
) -> DataFrame:
    """Return the asks for every ``fx_type`` in `requested_types`.

    A type with no quotes gets `fallback_ask` on each fund price date so that it can still be charted.
    These rows are flagged ``synthetic`` to distinguish them from market prices.
    """
    fx_types = (
        requested_types.select("fx_type").where(F.isnotnull("fx_type")).distinct()
    )
    asks = _valid_asks(fx_history)
    market_asks = join_lookup(asks, fx_types, ["fx_type"], "left_semi").withColumn(
        "synthetic", F.lit(False)
    )
    missing_types = fx_types.join(
        asks.select("fx_type").distinct(), "fx_type", "left_anti"
    )
    synthetic_asks = spread(missing_types, "fx_type").select(
        "fx_type",
        F.explode(Calendar.observed(fund_nav, "price_date").as_array()).alias(
            "quote_date"
        ),
        F.lit(fallback_ask).cast(QUOTE).alias("ask"),
        F.lit(True).alias("synthetic"),
    )
    return synthetic_asks.unionByName(market_asks)


def premium_over_official(
    fx_history: DataFrame, official_type: str = OFFICIAL
) -> DataFrame:
    """Compute each non-official ask's percentage premium over the latest official ask as of its quote date."""
    asks = _valid_asks(fx_history)
    is_official = F.col("fx_type") == official_type
    official_asks = (
        asks.where(is_official)
        .groupBy("fx_type", "quote_date")
        .agg(
            F.max("quote_date").alias("official_date"),
            F.max("ask").alias("official_ask"),
        )
    )
    daily_official = forward_fill(
        official_asks, ["fx_type"], "quote_date", Calendar.observed(asks, "quote_date")
    ).drop("fx_type")
    premium_pct = change_pct(
        F.col("ask").cast("double"), F.col("official_ask").cast("double")
    )
    return join_by_date(
        asks.where(~is_official), daily_official, "quote_date", "left"
    ).withColumn("premium_pct", premium_pct)
