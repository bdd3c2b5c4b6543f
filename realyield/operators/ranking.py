"""Ranking and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realyield.operators.joins import join_lookup
from realyield.session import materialize, get_target_parallelism

ROWS_PER_TASK = 1_000_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in ``place``.

    Spark also applies a row-number limit before the shuffle, so each task shuffles at most `n`
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def head_and_tail(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first and last `n` rows of each group, labelled by ``side`` and with ``place`` counted from that end."""
    head_df = top_n_per_group(df, keys, order, n).withColumn("side", F.lit("head"))
    tail_df = top_n_per_group(df, keys, [F.desc(name) for name in order], n).withColumn(
        "side", F.lit("tail")
    )
    return head_df.unionByName(tail_df)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``place``, a 1-based row number within each group. Keys must not be null.

    If any group has more than `rows_per_task` rows, the data is range-partitioned. Each partition is
    numbered separately and then offset by the group's row count in earlier partitions.
    """
    if df.groupBy(*keys).count().where(F.col("count") > rows_per_task).isEmpty():
        return df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )

    # Range boundaries are sampled, so materialize the result to give both downstream steps the same partitioning.
    partitioned_df = df.repartitionByRange(
        get_target_parallelism(df.sparkSession), *keys, *order
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    range_keys = [*keys, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "count"
    )
    offsets_df = (
        materialized_df.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.alias("_before"))
    )
    numbered_df = materialized_df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order))
    )
    row_number = (F.col("_before") + F.col("place")).cast("int")
    return join_lookup(numbered_df, offsets_df, range_keys).select(
        *df.columns, row_number.alias("place")
    )
