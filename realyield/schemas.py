"""Schemas for the input tables and the tables maintained by the loaders.

Monetary values are stored as decimals and computed as doubles. Columns ending in ``_pct`` are percentages;
deposit rates are fractions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
DOUBLE = DoubleType()
NAV = DecimalType(18, 6)
AUM = DecimalType(20, 2)
QUOTE = DecimalType(10, 2)
SPREAD = DecimalType(11, 2)
MONTHLY_PCT = DecimalType(10, 2)
DEPOSIT_RATE = DecimalType(10, 4)

# Maximum length, in characters, of each stored string column.
MAX_LENGTH = {"wallet": 50, "fund": 200, "horizon": 20, "fx_type": 50, "bank": 150}


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    return StructType(schema.fields + struct(**columns).fields)


# Stored tables use natural keys, so the surrogate keys in their files are not read.
INPUT_SCHEMAS = {
    "payloads": struct(
        payload_id=LONG,
        source_id=LONG,
        feed=TEXT,
        request_key=TEXT,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "nav_arrivals": struct(
        arrival_id=LONG,
        fetched_at=TIME,
        wallet=TEXT,
        fund=TEXT,
        price_date=DATE,
        nav=DOUBLE,
        aum=DOUBLE,
        horizon=TEXT,
    ),
    "wallet_rules": struct(wallet=TEXT, rule_order=LONG, patterns=ArrayType(TEXT)),
    "fund_nav": struct(
        wallet=TEXT, fund=TEXT, price_date=DATE, nav=NAV, aum=AUM, horizon=TEXT
    ),
    "fx_history": struct(quote_date=DATE, fx_type=TEXT, bid=QUOTE, ask=QUOTE),
    "fx_spot": struct(
        source_id=LONG, fx_type=TEXT, loaded_at=TIME, bid=QUOTE, ask=QUOTE
    ),
    "inflation": struct(
        figure_date=DATE, monthly_pct=MONTHLY_PCT, created_at=TIME, updated_at=TIME
    ),
    "deposit_rates": struct(
        bank=TEXT,
        rate_date=DATE,
        client_rate=DEPOSIT_RATE,
        non_client_rate=DEPOSIT_RATE,
    ),
    "watchlists": struct(
        watchlist_id=LONG,
        metric=TEXT,
        window_days=INT,
        fx_type=TEXT,
        wallets=ArrayType(TEXT),
    ),
    "savings_plans": struct(
        plan_id=LONG,
        watchlist_id=LONG,
        wallet=TEXT,
        capital=DOUBLE,
        contribution=DOUBLE,
        term_months=INT,
        goal=DOUBLE,
    ),
}

# Unique key of each stored table. A row with a null key column never conflicts with another row.
KEYS = {
    "fund_nav": ("fund", "price_date"),
    "fx_history": ("fx_type", "quote_date"),
    "fx_spot": ("source_id", "fx_type"),
    "inflation": ("figure_date",),
    "deposit_rates": ("bank", "rate_date"),
}

# NOT NULL columns of each stored table.
REQUIRED = {
    "fund_nav": ("fund", "price_date"),
    "fx_history": ("fx_type", "quote_date"),
    "fx_spot": ("source_id", "fx_type", "loaded_at", "bid", "ask"),
    "inflation": ("figure_date", "monthly_pct"),
    "deposit_rates": ("rate_date",),
}

# Row-level lineage, stored in the `origin` column. It sorts in fetch order, so a merge resolves key
# conflicts deterministically regardless of read order. It is null for pre-existing rows.
LINEAGE = struct(fetched_at=TIME, delivery_id=LONG, record_index=INT, rule_order=LONG)

# Columns computed by the jobs. If an input table already has them, its existing values are imported.
DERIVED_COLUMNS = {
    "fund_nav": {"gap_days": INT, "annual_pct": DOUBLE},
    "fx_history": {"mid": QUOTE, "spread": SPREAD, "spread_pct": DOUBLE},
    "fx_spot": {"mid": QUOTE},
}

STORED = {
    **{
        name: extend(INPUT_SCHEMAS[name], **columns, origin=LINEAGE)
        for name, columns in DERIVED_COLUMNS.items()
    },
    "inflation": extend(
        INPUT_SCHEMAS["inflation"], created_by_feed=BooleanType(), origin=LINEAGE
    ),
    "deposit_rates": extend(INPUT_SCHEMAS["deposit_rates"], origin=LINEAGE),
}

# The archive is an exact copy, so it keeps the surrogate key.
ARCHIVED_PRICES = StructType(
    struct(price_id=LONG).fields + INPUT_SCHEMAS["fund_nav"].fields
)

DELIVERIES = struct(delivery_id=LONG, fetched_at=TIME)

# `record_index` is null when an entire delivery was quarantined.
QUARANTINE = struct(
    feed=TEXT,
    delivery_id=LONG,
    fetched_at=TIME,
    record_index=INT,
    reason=TEXT,
    content=TEXT,
)
