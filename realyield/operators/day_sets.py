"""Sets of days encoded as bitmaps, which are far more compact than lists of dates.

A set is an array of structs, each with the index of a 64-day ``block`` and a ``bits`` mask of the days in the set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_BLOCK = 64


def encode_day(date_column: str) -> list[Column]:
    """Return the ``block`` and ``bits`` columns that encode a single day."""
    epoch_day = f"unix_date(`{date_column}`)"
    return [
        F.expr(f"int(floor({epoch_day} / {_DAYS_PER_BLOCK})) AS block"),
        F.expr(f"shiftleft(1L, pmod({epoch_day}, {_DAYS_PER_BLOCK})) AS bits"),
    ]


def union_day_sets(
    blocks_df: DataFrame, keys: Sequence[str], *max_columns: str
) -> DataFrame:
    """Union each key's ``block`` and ``bits`` into a ``days`` set, and take the maximum of each of `max_columns`."""
    max_exprs = [F.max(name).alias(name) for name in max_columns]
    merged_df = blocks_df.groupBy(*keys, "block").agg(
        F.bit_or("bits").alias("bits"), *max_exprs
    )
    return merged_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("days"),
        *max_exprs,
    )


def explode_day_sets(df: DataFrame, date_column: str) -> DataFrame:
    """Explode each row into one row per day in its ``days`` set."""
    day = F.date_from_unix_date(F.col("block") * _DAYS_PER_BLOCK + F.col("bit"))
    return (
        df.select("*", F.inline("days"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_BLOCK - 1))))
        .where(F.getbit("bits", "bit") == 1)
        .select(*df.drop("days").columns, day.alias(date_column))
    )
