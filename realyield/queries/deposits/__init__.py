"""Queries on term deposits as an alternative to wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realyield.analysis import deposits
from realyield.sources.tables import ParquetTableProvider


def best_deposit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three term-deposit offers for clients and non-clients, along with the median offer."""
    return deposits.best_offers(ParquetTableProvider(spark, data_dir)["deposit_rates"])


def deposit_real_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by month whether each bank's term deposit beat inflation."""
    tables = ParquetTableProvider(spark, data_dir)
    return deposits.real_return(tables["deposit_rates"], tables["inflation"])


def deposit_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate rolling over a 30-day deposit of 100 at each bank and compare its growth with inflation."""
    tables = ParquetTableProvider(spark, data_dir)
    return deposits.simulate_rollover(tables["deposit_rates"], tables["inflation"])


def fund_vs_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fund's daily yield against all banks' term-deposit rates on the same day."""
    tables = ParquetTableProvider(spark, data_dir)
    return deposits.rank_funds_against_banks(
        tables["fund_nav"], tables["deposit_rates"]
    )
