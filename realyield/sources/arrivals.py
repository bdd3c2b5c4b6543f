"""Validate fund prices that arrive as structured rows against the price table's constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield import schemas
from realyield.functions.numbers import to_shortest_decimal
from realyield.operators.constraints import (
    has_no_violations,
    exceeds_max_length,
    list_violations,
)
from realyield.sources.offers import origin
from realyield.sources.responses import is_within_look_back

ARRIVALS = "nav_arrivals"


def build_rejection_rules(look_back_days: int | None = None) -> dict[str, Column]:
    """Return rejection conditions by rule name. With `look_back_days`, also reject price dates outside that window."""
    nav, aum = F.col("nav"), F.col("aum")
    rules = {
        "fund_null": F.isnull("fund"),
        "date_null": F.isnull("price_date"),
        "wallet_too_long": exceeds_max_length("wallet"),
        "fund_too_long": exceeds_max_length("fund"),
        "horizon_too_long": exceeds_max_length("horizon"),
        "nav_invalid": nav.isNull() | F.isnan(nav) | (nav < 1e-6) | (nav >= 1e12),
        "aum_overflow": ~F.isnan(aum) & (F.abs(aum) >= 1e18),
    }
    if look_back_days is not None:
        rules["outside_look_back"] = ~is_within_look_back(look_back_days)
    return rules


def get_valid_arrivals(
    arrivals_df: DataFrame, look_back_days: int | None = None
) -> DataFrame:
    """Return valid arrivals in the price table schema. An AUM of 0 or NaN means unknown and becomes null."""
    aum = F.col("aum")
    return arrivals_df.where(
        has_no_violations(build_rejection_rules(look_back_days))
    ).select(
        "wallet",
        "fund",
        "price_date",
        F.col("nav").try_cast(schemas.NAV).alias("nav"),
        F.when((aum != 0) & ~F.isnan(aum), to_shortest_decimal(aum, schemas.AUM)).alias(
            "aum"
        ),
        "horizon",
        origin("arrival_id", record_index="0"),
    )


def get_invalid_arrivals(
    arrivals_df: DataFrame, look_back_days: int | None = None
) -> DataFrame:
    """Return rejected arrivals in the quarantine schema, listing every rule each one violates."""
    rules = build_rejection_rules(look_back_days)
    return arrivals_df.where(~has_no_violations(rules)).select(
        F.lit(ARRIVALS).alias("feed"),
        F.col("arrival_id").alias("delivery_id"),
        "fetched_at",
        F.lit(None).cast("int").alias("record_index"),
        F.array_join(list_violations(rules), ",").alias("reason"),
        F.to_json(F.struct(*schemas.INPUT_SCHEMAS["fund_nav"].names)).alias("content"),
    )
