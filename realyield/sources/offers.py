"""Extract each feed's candidate rows for its target table, before deduplication by key.

Every extractor takes the output of `realyield.sources.records.parse_records`. Dates and cut-offs are derived from
the response's ``fetched_at``, never from the system clock, so reprocessing a response produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from realyield import schemas
from realyield.functions.json_values import parse_date
from realyield.functions.quotes import fx_label, mid_price
from realyield.operators.joins import join_lookup
from realyield.operators.merge import keep_first
from realyield.session import materialize
from realyield.sources.records import get_valid_records
from realyield.sources.responses import (
    DEPOSITS,
    FUNDS,
    FX_HISTORY,
    FX_SPOT,
    INFLATION,
    is_within_look_back,
)
from realyield.sources.wallet_rules import match_funds

INFLATION_LOOK_BACK_DAYS = 365


def origin(
    delivery_id: str = "payload_id",
    record_index: str = "record_index",
    rule_order: str = "0L",
) -> Column:
    """Build the ``origin`` struct (see `realyield.schemas.LINEAGE`) from ``fetched_at`` and three SQL expressions."""
    return F.expr(
        f"struct(fetched_at, {delivery_id} AS delivery_id, {record_index} AS record_index, {rule_order} AS rule_order)"
    ).alias("origin")


def _cast_to_decimal(column: str, decimal_type: DecimalType) -> Column:
    return F.col(column).try_cast(decimal_type)


def _price_columns() -> list[Column]:
    """Return bid and ask rounded to cents, and the mid price computed from the unrounded values."""
    mid = mid_price(F.col("bid"), F.col("ask"))
    return [
        *(_cast_to_decimal(side, schemas.QUOTE).alias(side) for side in ("bid", "ask")),
        mid.alias("mid"),
    ]


def extract_fund_prices(records_df: DataFrame, wallet_rules_df: DataFrame) -> DataFrame:
    """Return the first fund matching each wallet in each daily listing. The price date is the requested date."""
    listings_df = (
        get_valid_records(records_df, FUNDS)
        .withColumn("price_date", parse_date(F.col("request_key"), "/"))
        .where(is_within_look_back())
    )
    matches_df = materialize(
        match_funds(listings_df, wallet_rules_df).select(
            "fund", "wallet", "rule_order"
        ),
        "matches",
    )
    candidates_df = join_lookup(listings_df, matches_df, ["fund"]).select(
        "payload_id",
        "wallet",
        "fund",
        "price_date",
        _cast_to_decimal("nav", schemas.NAV).alias("nav"),
        F.when(
            F.col("aum").cast("double") != 0, _cast_to_decimal("aum", schemas.AUM)
        ).alias("aum"),
        "horizon",
        origin(rule_order="rule_order"),
    )
    return keep_first(candidates_df, ["payload_id", "wallet"]).drop("payload_id")


def fx_history(records_df: DataFrame) -> DataFrame:
    """Return the quotes dated in the year of the fetch, labelled with the requested FX type."""
    return (
        get_valid_records(records_df, FX_HISTORY)
        .where(F.year("day") == F.year("fetched_at"))
        .select(
            F.col("day").alias("quote_date"),
            fx_label(F.col("request_key")).alias("fx_type"),
            *_price_columns(),
            origin(),
        )
    )


def fx_spot(records_df: DataFrame) -> DataFrame:
    """Return spot quotes, timestamped with the fetch time rather than the publisher's time."""
    loaded_at = F.col("fetched_at").alias("loaded_at")
    return get_valid_records(records_df, FX_SPOT).select(
        "source_id", "fx_type", loaded_at, *_price_columns(), origin()
    )


def inflation(
    records_df: DataFrame, look_back_days: int = INFLATION_LOOK_BACK_DAYS
) -> DataFrame:
    """Return the inflation figures whose date starts at most `look_back_days` before the fetch time."""
    cutoff = F.col("fetched_at") - F.make_dt_interval(F.lit(look_back_days))
    return (
        get_valid_records(records_df, INFLATION)
        .where(F.col("day").cast(schemas.TIME) >= cutoff)
        .select(
            F.col("day").alias("figure_date"),
            _cast_to_decimal("monthly_pct", schemas.MONTHLY_PCT).alias("monthly_pct"),
            origin(),
        )
    )


def deposit_rates(records_df: DataFrame) -> DataFrame:
    """Return each bank's deposit rates as of the fetch date. Missing rates default to 0."""
    default_rate = F.lit(0).cast(schemas.DEPOSIT_RATE)
    rates = (
        F.coalesce(_cast_to_decimal(name, schemas.DEPOSIT_RATE), default_rate).alias(
            name
        )
        for name in ("client_rate", "non_client_rate")
    )
    return get_valid_records(records_df, DEPOSITS).select(
        "bank", F.to_date("fetched_at").alias("rate_date"), *rates, origin()
    )
