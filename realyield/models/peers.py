"""Nearest-neighbour search for each wallet's most correlated peer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.analysis.instruments import FUND
from realyield.functions.numbers import clamp
from realyield.operators.correlation import unit_vectors
from realyield.operators.neighbours import nearest_neighbours
from realyield.operators.panel import SERIES


def find_most_correlated_wallets(
    returns: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Return the most correlated ``peer`` for each wallet with non-constant daily returns.

    The reported ``correlation`` is exact. For nearly all wallets it is within `tolerance` of the true maximum.
    """
    vectors = unit_vectors(
        returns.where(F.col("kind") == FUND), SERIES, "panel_date", "return_pct"
    )
    valid_vectors = vectors.where(F.isnotnull("vector")).select(
        F.col("instrument").alias("id"), "vector"
    )
    return nearest_neighbours(valid_vectors, tolerance).select(
        F.col("id").alias("wallet"),
        "peer",
        clamp(F.col("similarity"), -1.0, 1.0).alias("correlation"),
    )
