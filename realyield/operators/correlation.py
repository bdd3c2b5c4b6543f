"""Pearson correlation between date-aligned series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.numbers import clamp
from realyield.operators.series import group_by_series, collect_values_by_date
from realyield.session import spread

BLOCK_SIZE = 64

# A small set of series, each given as a literal name column and its unit vector.
SharedVectors = Sequence[tuple[Column, list[float] | None]]


def _is_non_constant(value_column: str) -> Column:
    """Compare min and max, since a constant's stddev can be slightly above 0 after merging partial aggregates."""
    return F.min(value_column) < F.max(value_column)


def pearson(x: str, y: str) -> Column:
    """Aggregate the correlation of two columns. Returns null if either is constant, where ``corr`` would raise."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        _is_non_constant(x) & _is_non_constant(y), clamp(correlation, -1.0, 1.0)
    )


def unit_vectors(
    df: DataFrame, keys: Sequence[str], date_column: str, value_column: str
) -> DataFrame:
    """Convert each series to a mean-centred unit ``vector``, so that dot products equal correlations.

    The vector of a constant series is null.
    """
    series_df = group_by_series(df, keys).agg(
        collect_values_by_date(value_column, date_column).alias("values"),
        F.avg(value_column).alias("mean"),
        F.when(
            _is_non_constant(value_column),
            F.stddev_pop(value_column) * F.sqrt(F.count(value_column)),
        ).alias("norm"),
    )
    mean, norm = F.col("mean"), F.col("norm")
    vector = F.when(norm > 0, F.transform("values", lambda x: (x - mean) / norm))
    return series_df.select(*keys, vector.alias("vector"))


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise dot products. Unlike matmul, einsum sums in a fixed order, so results match across tiles."""
    return np.einsum("id,jd->ij", vectors, vectors)


def _stack_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as the rows of a matrix, filling null vectors with NaN."""
    values, is_valid = (
        array.to_numpy(zero_copy_only=False)
        for array in (vectors.flatten(), vectors.is_valid())
    )
    stacked = np.full(
        (len(vectors), max(1, len(values) // max(1, is_valid.sum()))), np.nan
    )
    stacked[is_valid] = values.reshape(-1, stacked.shape[1])
    return stacked


def _dot_products(vectors: Column, common: list[list[float] | None]) -> Column:
    """Return the Gram matrix of an array of vectors plus the `common` vectors, flattened in row-major order."""

    @F.arrow_udf("array<double>")
    def compute_gram_matrices(tiles: pa.Array) -> pa.Array:
        members = tiles.flatten()
        sizes = tiles.value_lengths().to_numpy()
        stacked = _stack_vectors(
            pa.concat_arrays([members, pa.array(common, members.type)])
        )
        *tile_matrices, common_matrix = np.split(stacked, np.cumsum(sizes))
        products = np.concatenate(
            [
                _gram_matrix(np.vstack([tile, common_matrix])).ravel()
                for tile in tile_matrices
            ]
        )
        offsets = pa.array(np.r_[0, np.cumsum((sizes + len(common)) ** 2)], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(products, from_pandas=True))

    return compute_gram_matrices(vectors)


def _correlation(dot_product: Column, is_same_series: Column) -> Column:
    return F.when(is_same_series & dot_product.isNotNull(), 1.0).otherwise(
        clamp(dot_product, -1.0, 1.0)
    )


def pairwise_correlations(common: SharedVectors) -> Column:
    """Return a literal array of (``a``, ``b``, ``correlation``) structs for all pairs of one or more series."""
    products = _gram_matrix(
        _stack_vectors(
            pa.array([vector for _, vector in common], pa.list_(pa.float64()))
        )
    )

    def build_entry(row: int, column: int) -> Column:
        dot_product = F.nanvl(F.lit(products[row, column].item()), F.lit(None))
        correlation = _correlation(dot_product, F.lit(row == column)).alias(
            "correlation"
        )
        return F.struct(
            common[row][0].alias("a"), common[column][0].alias("b"), correlation
        )

    return F.array(*(build_entry(*index) for index in np.ndindex(products.shape)))


def correlation_matrices(
    members: DataFrame,
    group: str,
    common: SharedVectors = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each group's correlation matrix, as rows of `group`, ``a``, ``b`` and ``correlation``.

    `members` has one row per group and ``series``, with its unit ``vector`` and a ``slot`` index below the
    group's ``n_slots``. Each matrix is split into tiles of two blocks of slots, so no task holds more than
    twice `block_size` vectors of a group, and a group that fits in one block shuffles each vector once.
    Each member is also paired with the `common` series, whose vectors are embedded in the plan and never shuffled.
    """
    block = F.col("block")
    other_block = F.col("other")
    last_block = F.floor((F.col("n_slots") - 1) / block_size)
    tile_members_df = (
        members.withColumn("block", F.floor(F.col("slot") / block_size))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last_block)))
        .select(
            group,
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
            F.struct(F.struct("series", block).alias("label"), "vector").alias(
                "member"
            ),
        )
    )
    common_labels = [
        F.array(F.struct(name.alias("series"), F.lit(None).cast("long").alias("block")))
        for name, _ in common
    ]
    tiles_df = (
        spread(tile_members_df, group, "low", "high")
        .groupBy(group, "low", "high")
        .agg(F.collect_list("member").alias("tile"))
        .select(
            group,
            (F.col("low") == F.col("high")).alias("on_diagonal"),
            F.concat("tile.label", *common_labels).alias("labels"),
            _dot_products(F.col("tile.vector"), [vector for _, vector in common]).alias(
                "products"
            ),
        )
    )
    row, column = F.col("row"), F.col("column")
    correlation = _correlation(
        F.get("products", row * F.size("labels") + column), row == column
    )
    has_member = F.isnotnull("a.block") | F.isnotnull("b.block")
    return (
        tiles_df.select("*", F.posexplode("labels").alias("row", "a"))
        .select("*", F.posexplode("labels").alias("column", "b"))
        .where(
            (F.col("on_diagonal") & has_member) | (F.col("a.block") != F.col("b.block"))
        )
        .select(
            group,
            F.col("a.series").alias("a"),
            F.col("b.series").alias("b"),
            correlation.alias("correlation"),
        )
    )
