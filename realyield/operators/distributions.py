"""Per-series value distributions: summary statistics, box plots, histograms and density estimates.

`samples` collects each series into one sorted array, whose size is bounded by the calendar, and computes exact
quartiles from it. The other functions work on that single row per series, without a second pass or a join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.numbers import zero_if_tiny
from realyield.operators.series import group_by_series

STATISTICS = ("mean", "std", "min", "q1", "median", "q3", "max")

FENCE_IQRS = 1.5
DENSITY_POINTS = 200
MIN_DENSITY = 1e-12


def quantile(sorted_values: Column, q: float) -> Column:
    """Return the quantile `q` of a sorted array, using linear interpolation."""
    position = (F.size(sorted_values) - 1) * q
    lower_index = F.floor(position).cast("int")
    low = F.get(sorted_values, lower_index)
    high = F.get(sorted_values, F.ceil(position).cast("int"))
    return low + (high - low) * (position - lower_index)


def samples(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per series with its sorted ``sample``, count ``n``, `STATISTICS` and any extra `aggregates`."""
    sample = F.col("sample")
    agg_functions = {
        "mean": F.avg,
        "std": F.stddev_samp,
        "min": F.min,
        "max": F.max,
        "n": F.count,
    }
    summary_exprs = (
        agg_function(value_column).alias(name)
        for name, agg_function in agg_functions.items()
    )
    return (
        group_by_series(df, keys)
        .agg(
            F.sort_array(F.collect_list(value_column)).alias("sample"),
            *summary_exprs,
            *aggregates,
        )
        .withColumns(
            {
                "q1": quantile(sample, 0.25),
                "median": quantile(sample, 0.5),
                "q3": quantile(sample, 0.75),
            }
        )
    )


def _tukey_fences(iqr_multiplier: float) -> dict[str, Column]:
    q1, q3 = F.col("q1"), F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return {"low_fence": q1 - margin, "high_fence": q3 + margin}


def box_plot(
    samples_df: DataFrame, keys: Sequence[str], iqr_multiplier: float = FENCE_IQRS
) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and the outlier count (Tukey 1977)."""
    inliers = F.filter(
        "sample", lambda x: x.between(F.col("low_fence"), F.col("high_fence"))
    )
    return (
        samples_df.withColumns(_tukey_fences(iqr_multiplier))
        .withColumn("inside", inliers)
        .select(
            *keys,
            "q1",
            "median",
            "q3",
            F.least(F.array_min("inside"), "q1").alias("whisker_low"),
            F.greatest(F.array_max("inside"), "q3").alias("whisker_high"),
            (F.col("n") - F.size("inside")).alias("n_outliers"),
        )
    )


def outliers(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value_column: str,
    iqr_multiplier: float = FENCE_IQRS,
) -> DataFrame:
    """Return the daily rows strictly outside their series' Tukey fences, with the ``side`` they fall on."""
    side = F.when(F.col(value_column) < F.col("low_fence"), "low").when(
        F.col(value_column) > F.col("high_fence"), "high"
    )
    return (
        samples(
            df,
            keys,
            value_column,
            F.collect_list(F.struct(date_column, value_column)).alias("days"),
        )
        .withColumns(_tukey_fences(iqr_multiplier))
        .select(*keys, "low_fence", "high_fence", F.inline("days"))
        .select(*keys, date_column, value_column, side.alias("side"))
        .where(F.isnotnull("side"))
    )


def _automatic_bin_count() -> Column:
    """Return the larger of the Sturges (1926) and Freedman-Diaconis (1981) bin counts."""
    sturges = F.ceil(F.log2("n") + 1)
    bin_width = 2 * (F.col("q3") - F.col("q1")) / F.cbrt("n")
    return F.greatest(
        sturges, F.ceil(F.try_divide(F.col("max") - F.col("min"), bin_width))
    )


def histogram(
    samples_df: DataFrame, keys: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Return the ``count`` of each non-empty, equal-width bin. Only the last bin includes its upper edge.

    The number of bins is chosen per series unless `bins` is given. A constant series has a single bin.
    """
    low, high, n_bins, value, estimated_bin = map(
        F.col, ("min", "max", "n_bins", "value", "guess")
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index >= n_bins, high).otherwise(
            low + (high - low) * index / n_bins
        )

    requested_bins = _automatic_bin_count() if bins is None else F.lit(bins)
    estimated_bin_expr = F.least(
        F.floor(F.try_divide(value - low, high - low) * n_bins), n_bins - 1
    )
    # Floating-point rounding can leave the estimate off by one bin relative to the reported edges.
    bin_no = (
        F.when(value < bin_edge(estimated_bin), estimated_bin - 1)
        .when(
            (estimated_bin + 1 < n_bins) & (value >= bin_edge(estimated_bin + 1)),
            estimated_bin + 1,
        )
        .otherwise(estimated_bin)
    )
    return (
        samples_df.withColumn(
            "n_bins", F.when(high > low, requested_bins).otherwise(1).cast("bigint")
        )
        .select(*keys, low, high, n_bins, F.explode("sample").alias("value"))
        .withColumn("guess", estimated_bin_expr)
        .groupBy(*keys, low, high, n_bins, bin_no.alias("bin_no"))
        .count()
        .select(
            *keys,
            "bin_no",
            n_bins,
            bin_edge(F.col("bin_no")).alias("bin_low"),
            bin_edge(F.col("bin_no") + 1).alias("bin_high"),
            "count",
        )
    )


def kernel_density(
    samples_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    n_points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid, with the bandwidth of Scott (1992).

    Grid points are returned in `value_column`, and constant series are excluded. The kernel is evaluated
    `n_points` times for every value, so that step is vectorised per series instead of being exploded into rows.
    """

    @F.pandas_udf("array<double>")
    def estimate_densities(
        sorted_samples: pd.Series, bandwidths: pd.Series
    ) -> pd.Series:
        def evaluate_kde(sample: np.ndarray, bandwidth: float) -> np.ndarray:
            distance = (
                np.linspace(sample[0], sample[-1], n_points)[:, None] - sample
            ) / bandwidth
            return np.exp(-0.5 * distance * distance).mean(axis=1) / (
                bandwidth * np.sqrt(2 * np.pi)
            )

        return pd.Series(
            list(map(evaluate_kde, sorted_samples, bandwidths)), dtype=object
        )

    low = F.col("min")
    high = F.col("max")
    point_no = F.col("point_no")
    grid_point = F.when(point_no == n_points - 1, high).otherwise(
        low + (high - low) * point_no / (n_points - 1)
    )
    return (
        samples_df.where(low < high)
        .withColumn("bandwidth", F.col("std") * F.pow("n", -1 / 5))
        .select(
            *keys,
            low,
            high,
            "bandwidth",
            estimate_densities("sample", "bandwidth").alias("curve"),
        )
        .select(
            *keys,
            low,
            high,
            "bandwidth",
            F.posexplode_outer("curve").alias("point_no", "density"),
        )
        .select(
            *keys,
            point_no,
            grid_point.alias(value_column),
            "bandwidth",
            zero_if_tiny(F.col("density"), MIN_DENSITY).alias("density"),
        )
    )
