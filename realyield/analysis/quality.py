"""Data quality checks: load metrics, constraint violations, price revisions, gaps and feed coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis.yields import has_valid_price
from realyield.operators.calendar import Calendar
from realyield.operators.constraints import (
    all_not_null,
    count_violations,
    list_violations,
)
from realyield.operators.joins import join_lookup
from realyield.session import materialize, get_target_parallelism
from realyield.sources import offers
from realyield.sources.arrivals import build_rejection_rules, get_valid_arrivals
from realyield.sources.records import parse_records
from realyield.sources.responses import DEPOSITS, FUNDS, FX_HISTORY, FX_SPOT, INFLATION
from realyield.sources.tables import TableProvider

PRICE_KEY = list(schemas.KEYS["fund_nav"])

# Enough salt buckets to distribute a hot key roughly evenly across tasks.
SALTS_PER_TASK = 8

# Sketches are exact up to 2**14 distinct values, and beyond that have a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14


def wallet_record_matches(fund_offers: DataFrame) -> DataFrame:
    """Return the record each wallet matched in each payload, flagged ``shadowed`` if an earlier rule matched it too."""
    record_key = ["payload_id", "record_index"]
    matches = fund_offers.selectExpr(
        "origin.delivery_id AS payload_id",
        "origin.record_index",
        "origin.rule_order",
        "*",
    )
    matches = materialize(matches.drop("origin"), "claims")
    first_rules = matches.groupBy(*record_key).agg(
        F.min("rule_order").alias("first_rule")
    )
    return join_lookup(matches, first_rules, record_key).select(
        *record_key,
        *schemas.INPUT_SCHEMAS["fund_nav"].names,
        (F.col("rule_order") > F.col("first_rule")).alias("shadowed"),
    )


def _filter_stored_since_incoming(
    stored: DataFrame, incoming: DataFrame, date_column: str
) -> DataFrame:
    """Keep stored rows from the earliest incoming date onward. Incoming rows are recent, so this prunes most history."""
    return stored.where(F.col(date_column) >= incoming.agg(F.min(date_column)).scalar())


def _normalize_keys(
    df: DataFrame, feed: str, name_expr: str, day_expr: str, *extra_exprs: str
) -> DataFrame:
    """Project a feed's keys onto a common schema: ``feed``, ``name`` and ``day``."""
    return df.selectExpr(
        f"'{feed}' AS feed", f"{name_expr} AS name", f"{day_expr} AS day", *extra_exprs
    )


def _count_incoming_keys(payloads: DataFrame, wallet_rules: DataFrame) -> DataFrame:
    """Count incoming rows per key and ``fetch_date``. Rows that cannot conflict have a null ``name``."""
    records = materialize(parse_records(payloads).drop("content"), "records")
    origin_exprs = (
        "date(origin.fetched_at) AS fetch_date",
        "origin.delivery_id",
        "origin.record_index",
        "origin.rule_order",
    )
    spot_quotes = (
        offers.fx_spot(records)
        .groupBy("origin.delivery_id", "fx_type")
        .agg(F.min("origin").alias("origin"))
    )
    incoming_keys = [
        _normalize_keys(
            offers.extract_fund_prices(records, wallet_rules),
            FUNDS,
            "fund",
            "price_date",
            *origin_exprs,
        ),
        _normalize_keys(
            offers.fx_history(records),
            FX_HISTORY,
            "fx_type",
            "quote_date",
            *origin_exprs,
        ),
        _normalize_keys(
            offers.inflation(records), INFLATION, "''", "figure_date", *origin_exprs
        ),
        _normalize_keys(
            offers.deposit_rates(records), DEPOSITS, "bank", "rate_date", *origin_exprs
        ),
        _normalize_keys(spot_quotes, FX_SPOT, "NULL", "NULL", *origin_exprs),
    ]
    # Deduplicate responses only after projecting the keys, to avoid shuffling response bodies.
    return (
        reduce(DataFrame.union, incoming_keys)
        .distinct()
        .groupBy("feed", "name", "day", "fetch_date")
        .count()
    )


def load_metrics(tables: TableProvider) -> DataFrame:
    """Count the incoming rows that would be inserted, updated or skipped, per feed and fetch date."""
    incoming_counts = materialize(
        _count_incoming_keys(tables["payloads"], tables["wallet_rules"]), "offered-keys"
    )

    def get_stored_keys(
        table: str, feed: str, name_expr: str, day_expr: str
    ) -> DataFrame:
        keys = _normalize_keys(tables[table], feed, name_expr, day_expr).where(
            F.isnotnull("name")
        )
        return _filter_stored_since_incoming(
            keys, incoming_counts.where(F.col("feed") == feed), "day"
        )

    stored_keys = [
        get_stored_keys("fund_nav", FUNDS, "fund", "price_date"),
        get_stored_keys("fx_history", FX_HISTORY, "fx_type", "quote_date"),
        get_stored_keys("inflation", INFLATION, "''", "figure_date"),
        get_stored_keys("deposit_rates", DEPOSITS, "bank", "rate_date"),
    ]
    join_keys = ["name", "feed", "day"]
    new_keys = (
        incoming_counts.where(F.isnotnull("name"))
        .groupBy(*join_keys)
        .agg(F.min("fetch_date").alias("fetch_date"))
        .join(reduce(DataFrame.union, stored_keys), join_keys, "left_anti")
    )
    is_upsert_feed = F.col("feed").isin(INFLATION, DEPOSITS)
    n_conflicts = F.col("n_offered") - F.col("n_inserted")
    return (
        incoming_counts.selectExpr(
            "feed",
            "fetch_date",
            "count AS offered",
            "IF(name IS NULL, count, 0) AS inserted",
        )
        .union(new_keys.selectExpr("feed", "fetch_date", "0", "1"))
        .groupBy("feed", "fetch_date")
        .agg(F.sum("offered").alias("n_offered"), F.sum("inserted").alias("n_inserted"))
        .withColumn("n_updated", F.when(is_upsert_feed, n_conflicts).otherwise(0))
        .withColumn("n_skipped", n_conflicts - F.col("n_updated"))
    )


def _stored_prices(fund_nav: DataFrame, arrivals: DataFrame) -> DataFrame:
    recent = _filter_stored_since_incoming(fund_nav, arrivals, "price_date")
    return recent.groupBy(*PRICE_KEY).agg(
        F.max("nav").alias("stored_nav"), F.lit(True).alias("stored")
    )


def constraint_violations(arrivals: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Return one row per arrival and price table constraint that it violates, including uniqueness.

    The uniqueness check joins every arrival to its key's aggregate, and the keys can be heavily skewed. Arrivals are
    therefore salted, and only the earliest in each salt bucket is compared across buckets.
    """
    rule_violations = arrivals.select(
        "arrival_id",
        F.explode(list_violations(build_rejection_rules())).alias("violation"),
    ).distinct()

    salted_key = [*PRICE_KEY, "salt"]
    arrival_order = F.struct("fetched_at", "delivery_id")
    salt = F.pmod(
        F.xxhash64("delivery_id"),
        F.lit(SALTS_PER_TASK * get_target_parallelism(arrivals.sparkSession)),
    )
    valid = get_valid_arrivals(arrivals).select(
        *PRICE_KEY, "origin.fetched_at", "origin.delivery_id"
    )
    salted = valid.withColumn("salt", salt)
    first_arrivals = (
        salted.groupBy(*salted_key)
        .agg(F.min(arrival_order).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy(*PRICE_KEY)))
        .join(_stored_prices(fund_nav, arrivals), PRICE_KEY, "left")
    )
    conflict_type = F.when(F.col("stored"), "key_stored").when(
        arrival_order != F.col("first"), "key_repeated"
    )
    conflicts = (
        salted.distinct()
        .join(first_arrivals, salted_key)
        .select("delivery_id", conflict_type.alias("violation"))
    )
    return rule_violations.union(conflicts.where(F.isnotnull("violation")))


def audit_tables(tables: TableProvider) -> DataFrame:
    """Count violations of each stored table's constraints, which Parquet does not enforce."""
    audits = (
        count_violations(tables[name], keys, schemas.REQUIRED[name]).withColumn(
            "table_name", F.lit(name)
        )
        for name, keys in schemas.KEYS.items()
    )
    return reduce(DataFrame.union, audits).select(
        "table_name", "rule", "n_rows", "n_violations"
    )


def price_revisions(arrivals: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Return the prices whose latest delivered value differs from the one retained under first-write-wins."""
    nav_with_origin = F.struct("origin", "nav")
    versions = (
        get_valid_arrivals(arrivals)
        .select(*PRICE_KEY, "nav", "origin")
        .distinct()
        .groupBy(*PRICE_KEY)
        .agg(
            F.min(nav_with_origin)["nav"].alias("first_nav"),
            F.max(nav_with_origin)["nav"].alias("latest_nav"),
            F.count("*").alias("n_arrivals"),
            F.count_distinct("nav").alias("n_versions"),
        )
    )
    is_stored = F.isnotnull("stored")
    kept_nav = F.when(is_stored, F.col("stored_nav")).otherwise(F.col("first_nav"))
    return (
        versions.join(_stored_prices(fund_nav, arrivals), PRICE_KEY, "left")
        .withColumns({"is_stored": is_stored, "kept_nav": kept_nav})
        .where("kept_nav IS DISTINCT FROM latest_nav")
        .select(
            *PRICE_KEY,
            "is_stored",
            "kept_nav",
            "latest_nav",
            "n_arrivals",
            "n_versions",
        )
    )


def _find_run_boundaries(positions: DataFrame) -> DataFrame:
    """Return the calendar ``position`` values that start or end (``ends_run``) a consecutive run for each ``fund``.

    Positions are packed into 64-bit bitmaps before the shuffle, so runs are split at word boundaries.
    """
    bitmaps = positions.groupBy("fund", F.expr("position div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, position % 64)) AS bits")
    )
    boundaries = bitmaps.selectExpr(
        "*",
        "bits & ~shiftleft(bits, 1) AS firsts",
        "bits & ~shiftrightunsigned(bits, 1) AS lasts",
        "explode(sequence(0, 63)) AS bit",
    ).where("getbit(firsts | lasts, bit) = 1")
    return boundaries.selectExpr(
        "fund", "int(word * 64 + bit) AS position", "getbit(lasts, bit) = 1 AS ends_run"
    )


def price_gaps(fund_nav: DataFrame) -> DataFrame:
    """Find the ranges of trading days on which a fund has no price. A trading day is any day with a valid price."""
    valid_prices = fund_nav.where(has_valid_price())
    calendar = Calendar.observed(valid_prices, "price_date")
    position = F.col("position")
    next_position = F.col("resumes")
    return (
        _find_run_boundaries(
            valid_prices.select(
                "fund", calendar.position("price_date").alias("position")
            )
        )
        .withColumn(
            "resumes",
            F.lead(position, 1, len(calendar)).over(
                Window.partitionBy("fund").orderBy(position)
            ),
        )
        .where(F.col("ends_run") & (next_position > position + 1))
        .select(
            "fund",
            calendar.date_at(position + 1).alias("gap_start"),
            calendar.date_at(next_position - 1).alias("gap_end"),
            (next_position - position - 1).cast("bigint").alias("n_days"),
            (next_position == len(calendar)).alias("ongoing"),
        )
    )


def feed_coverage(
    arrivals: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Estimate daily distinct counts of delivered wallets, funds and prices, and the cumulative count of prices.

    Theta sketches have a fixed size and merge to the same result in any order. The running total merges
    one sketch per day instead of rescanning rows.
    """

    def build_sketch(name: str, *columns: str) -> Column:
        return F.theta_sketch_agg(
            F.when(all_not_null(columns), F.xxhash64(*columns)), lg_nom_entries
        ).alias(name)

    daily_sketches = arrivals.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("n_rows"),
        build_sketch("wallets", "wallet"),
        build_sketch("funds", "fund"),
        build_sketch("prices", *PRICE_KEY),
    )
    cumulative_sketch = F.theta_union_agg("prices", lg_nom_entries).over(
        Window.orderBy("fetch_date")
    )
    return daily_sketches.withColumn("prices_so_far", cumulative_sketch).select(
        "fetch_date",
        "n_rows",
        *(
            F.theta_sketch_estimate(name).alias(f"n_{name}")
            for name in ("wallets", "funds", "prices", "prices_so_far")
        ),
    )
