"""A substring join that scales to many texts and many patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern is keyed by the longest of these prefix lengths that does not exceed its own length.
PREFIX_LENGTHS = (8, 3, 1)


def join_containing(
    texts: DataFrame, text_column: str, patterns: DataFrame
) -> DataFrame:
    """Join each row of `texts` to the rows of `patterns` whose ``pattern`` is a substring of `text_column`.

    Returns one row per occurrence. Patterns are matched literally; null and empty patterns match nothing.

    Neither side has to be small, and no cross join is needed. Each text position is first joined to the
    pattern prefixes to find the candidate lengths at that position. Substrings of those lengths are then
    joined to the full patterns. A position yields at most one candidate per length, regardless of how
    many patterns share a prefix.
    """
    patterns = patterns.where(F.length("pattern") > 0)
    pattern_length = F.length("pattern")
    prefix_length = F.coalesce(
        *(F.when(pattern_length >= size, size) for size in PREFIX_LENGTHS)
    )
    prefixes = patterns.select(
        F.left("pattern", prefix_length).alias("_prefix"),
        pattern_length.alias("_length"),
    ).distinct()

    def is_in_bounds(length_column: str) -> Column:
        return F.col("_at") + F.col(length_column) <= F.length(text_column) + 1

    candidates = (
        texts.withColumn(
            "_at",
            F.explode(
                F.sequence(F.lit(1), F.greatest(F.length(text_column), F.lit(1)))
            ),
        )
        .withColumn("_size", F.explode(F.lit(list(PREFIX_LENGTHS))))
        .where(is_in_bounds("_size"))
        .withColumn("_prefix", F.substr(text_column, "_at", "_size"))
        .join(prefixes, "_prefix")
        .where(is_in_bounds("_length"))
        .select(
            *texts.columns, F.substr(text_column, "_at", "_length").alias("pattern")
        )
    )
    return candidates.join(patterns, "pattern")
