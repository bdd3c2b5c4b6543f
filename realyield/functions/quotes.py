"""Price measures and labels for US dollar FX quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from realyield.schemas import QUOTE

OFFICIAL = "Oficial"
BLUE = "Blue"

# Standard quote types: request slug -> stored label.
STANDARD_TYPES = {
    "oficial": OFFICIAL,
    "blue": BLUE,
    "bolsa": "Bolsa",
    "contadoconliqui": "Contado con liquidación",
    "mayorista": "Mayorista",
    "cripto": "Cripto",
    "tarjeta": "Tarjeta",
}


def fx_label(slug: Column) -> Column:
    """Map a quote type's slug to its stored label, defaulting to the capitalized slug."""
    label = F.concat(
        F.upper(F.substring(slug, 1, 1)), F.lower(F.substr(slug, F.lit(2)))
    )
    for standard_slug, name in STANDARD_TYPES.items():
        if name != standard_slug.capitalize():
            label = F.when(slug == standard_slug, name).otherwise(label)
    return label


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the midpoint of bid and ask, rounded to cents.

    Stored mids were computed in binary floating point, where half a cent can round either way:
    1492.81 and 1512.30 give 1502.55. Decimal arithmetic would not reproduce them.
    """
    return ((bid.cast("double") + ask.cast("double")) / 2).try_cast(QUOTE)


def spread_pct(bid: Column, ask: Column) -> Column:
    """Return the spread as a percentage of the bid, computed exactly and rounded half to even; null for a zero bid."""
    return F.bround(F.try_divide((ask - bid) * 100, bid), 2).cast("double")


def quote_measures() -> dict[str, Column]:
    """Return the columns derived from ``bid`` and ``ask``, keyed by name."""
    bid, ask = F.col("bid"), F.col("ask")
    return {
        "mid": mid_price(bid, ask),
        "spread": ask - bid,
        "spread_pct": spread_pct(bid, ask),
    }
