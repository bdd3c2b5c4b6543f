"""Match funds to wallets. Each rule lists literal substrings to search for in the lowercased fund name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.operators.substrings import join_containing
from realyield.session import spread


def explode_rule_patterns(wallet_rules: DataFrame) -> DataFrame:
    """Return one row per wallet and ``pattern``, with the pattern's ``position`` in its rule."""
    return wallet_rules.select(
        "wallet", "rule_order", F.posexplode("patterns").alias("position", "pattern")
    )


def pattern_hits(funds: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each distinct ``fund`` to the `patterns` found in its name, producing one row per occurrence."""
    fund_names = spread(funds.select("fund").distinct(), "fund").withColumn(
        "lower_name", F.lower("fund")
    )
    return join_containing(fund_names, "lower_name", patterns).drop("lower_name")


def match_funds(funds: DataFrame, wallet_rules: DataFrame) -> DataFrame:
    """Return each distinct matching pair of ``fund`` and wallet, with the rule's first matching pattern."""
    return (
        pattern_hits(funds, explode_rule_patterns(wallet_rules))
        .groupBy("fund", "wallet", "rule_order")
        .agg(F.min_by("pattern", "position").alias("matched_pattern"))
    )
