"""Queries for feed ingestion results and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realyield import schemas
from realyield.analysis import overlap, quality
from realyield.jobs.screening import validate_responses
from realyield.session import materialize, new_scratch_path
from realyield.sinks.ledger import DeliveryLog
from realyield.sources import offers, responses, wallet_rules
from realyield.sources.records import parse_records, get_valid_records
from realyield.sources.tables import ParquetTableProvider


def _parse_fund_records(tables: ParquetTableProvider) -> DataFrame:
    return get_valid_records(
        parse_records(tables["payloads"], [responses.FUNDS]), responses.FUNDS
    )


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw response as usable, empty, no data, HTTP error or malformed."""
    return responses.route(ParquetTableProvider(spark, data_dir)["payloads"]).drop(
        "request_key", "fetched_at"
    )


def rejected_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the quarantined records of all feeds with their first invalid field, or raise on them if `strict`."""
    quarantine = DeliveryLog(
        spark, new_scratch_path(spark, "quarantine"), schemas.QUARANTINE
    )
    validate_responses(
        ParquetTableProvider(spark, data_dir)["payloads"], quarantine, strict
    )
    rejected_df = quarantine.read().where("record_index IS NOT NULL")
    return rejected_df.selectExpr(
        "delivery_id AS payload_id", "feed", "record_index", "reason AS bad_field"
    )


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected requests for each daily poll and flag those that need a retry."""
    return responses.build_request_manifest(
        ParquetTableProvider(spark, data_dir)["payloads"]
    )


def match_funds_to_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fund name in the feed to every wallet with a matching pattern."""
    tables = ParquetTableProvider(spark, data_dir)
    return wallet_rules.match_funds(_parse_fund_records(tables), tables["wallet_rules"])


def first_fund_per_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's selected fund per daily listing, flagging funds also selected by an earlier rule."""
    tables = ParquetTableProvider(spark, data_dir)
    records_df = materialize(_parse_fund_records(tables), "records")
    return quality.wallet_record_matches(
        offers.extract_fund_prices(records_df, tables["wallet_rules"])
    )


def wallet_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets whose rules match the same funds, directly or transitively."""
    tables = ParquetTableProvider(spark, data_dir)
    return overlap.find_overlap_groups(
        _parse_fund_records(tables), tables["wallet_rules"]
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that the loaders insert, update or skip, by feed and day."""
    return quality.load_metrics(ParquetTableProvider(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming prices against the price table's not-null, length, range and uniqueness constraints."""
    tables = ParquetTableProvider(spark, data_dir)
    return quality.constraint_violations(tables["nav_arrivals"], tables["fund_nav"])


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table that violate its not-null, length and uniqueness constraints."""
    return quality.audit_tables(ParquetTableProvider(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price corrections discarded by the price table's first-write-wins policy."""
    tables = ParquetTableProvider(spark, data_dir)
    return quality.price_revisions(tables["nav_arrivals"], tables["fund_nav"])


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily distinct counts of wallets, funds and prices, plus a cumulative price count."""
    return quality.feed_coverage(ParquetTableProvider(spark, data_dir)["nav_arrivals"])
