"""Data quality constraints checked on whole tables, reporting all violations instead of failing on the first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.schemas import MAX_LENGTH


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, map(F.isnotnull, columns))


def exceeds_max_length(column: str) -> Column:
    return F.length(column) > MAX_LENGTH[column]


def list_violations(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the `rules` whose violation condition is true."""
    return F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )


def has_no_violations(rules: Mapping[str, Column]) -> Column:
    """Return true where `list_violations` would be empty, without building the array."""
    return F.isnull(
        F.coalesce(*(F.when(is_violated, True) for is_violated in rules.values()))
    )


def count_violations(
    df: DataFrame, keys: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Return ``n_violations`` and the total ``n_rows`` for each not-null, max-length and unique-key ``rule``."""
    rules = {f"{name}_null": F.isnull(name) for name in required_columns}
    rules |= {
        f"{name}_too_long": exceeds_max_length(name)
        for name in df.columns
        if name in MAX_LENGTH
    }
    violation_counts = (
        F.count_if(is_violated).alias(name) for name, is_violated in rules.items()
    )
    rule_names = [*rules, "key_repeated"]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *violation_counts)
        .withColumn("key_repeated", F.when(all_not_null(keys), F.col("n_rows") - 1))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_rows", *rule_names)
            )
        )
        .unpivot("n_rows", rule_names, "rule", "n_violations")
    )
