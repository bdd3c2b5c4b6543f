"""Joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.session import materialize, spread

ROWS_PER_GROUP = 256


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that grows with the data, on a join key that may be heavily skewed.

    Adaptive query execution broadcasts the lookup if its runtime size allows, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which a lookup that was just
    aggregated by the join key would not. Adding the key's hash to the join keys forces that shuffle.
    """
    left_df, right_df = (
        side_df.withColumn("_hash", F.xxhash64(*keys)) for side_df in (df, lookup_df)
    )
    return left_df.join(right_df, ["_hash", *keys], how).drop("_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Join narrow rows to a lookup of wide rows, so that the result is evenly partitioned without another shuffle.

    The rows of a hot key are salted into groups of about `rows_per_group` by hashing `salt_column`.
    Each lookup row is shuffled once per group rather than once per matching row.
    """
    n_groups = F.coalesce("_groups", F.lit(1))
    salted_keys = [*keys, "_group"]
    group_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_group).alias("_groups")
    )
    hot_keys_df = materialize(group_counts_df.where(F.col("_groups") > 1), "hot-keys")

    def salt_and_repartition(side_df: DataFrame, salt: Column) -> DataFrame:
        return spread(
            join_lookup(side_df, hot_keys_df, keys, "left")
            .withColumn("_group", salt)
            .drop("_groups"),
            *salted_keys,
        )

    replicated_df = salt_and_repartition(
        lookup_df, F.explode(F.sequence(F.lit(0), n_groups - 1))
    )
    return (
        salt_and_repartition(df, F.pmod(F.xxhash64(salt_column), n_groups))
        .join(replicated_df.hint("merge"), salted_keys)
        .drop("_group")
    )


def join_by_date(
    df: DataFrame, per_date_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table with one row per day or month, such as a benchmark series.

    The size of `per_date_df` is bounded by the calendar, so it is broadcast to avoid shuffling `df` by date.
    """
    return df.join(
        F.broadcast(per_date_df), keys if isinstance(keys, str) else list(keys), how
    )
