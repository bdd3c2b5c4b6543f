"""Detection of wallets whose rules match the same funds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.operators.components import connected_components
from realyield.operators.joins import join_lookup
from realyield.session import materialize
from realyield.sources.wallet_rules import pattern_hits, explode_rule_patterns


def find_overlap_groups(funds: DataFrame, wallet_rules: DataFrame) -> DataFrame:
    """Group wallets into connected components that share a ``fund``, directly or transitively.

    To avoid a pairwise self-join, wallets sharing a pattern are linked to one representative (``owner``), and the
    representatives of a fund's patterns to one of them. This yields the same components with a linear number of edges.
    """
    patterns = explode_rule_patterns(wallet_rules)
    pattern_owners = patterns.groupBy("pattern").agg(F.min("wallet").alias("owner"))
    matches = materialize(pattern_hits(funds, pattern_owners), "pattern-hits")
    fund_owners = matches.groupBy("fund").agg(F.min("owner").alias("wallet"))
    fund_edges = join_lookup(matches, fund_owners, ["fund"])
    pattern_edges = join_lookup(
        patterns, matches.select("pattern", "owner").distinct(), ["pattern"]
    )
    edges = (
        fund_edges.select("wallet", "owner")
        .union(pattern_edges.select("wallet", "owner"))
        .toDF("a", "b")
    )

    wallets = (
        wallet_rules.select("wallet", "rule_order")
        .join(connected_components(edges).toDF("wallet", "group"), "wallet", "left")
        .join(fund_owners.groupBy("wallet").count(), "wallet", "left")
        .withColumn("group", F.coalesce("group", "wallet"))
    )
    wallets = materialize(wallets, "wallet-groups")
    group_stats = wallets.groupBy("group").agg(
        F.min(F.struct("rule_order", "wallet"))["wallet"].alias("lead_wallet"),
        F.count("*").alias("n_wallets"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_funds"),
    )
    return join_lookup(wallets, group_stats, ["group"]).select(
        "wallet", "lead_wallet", "n_wallets", "n_funds"
    )
