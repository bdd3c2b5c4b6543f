"""Clustering of funds by yield level and volatility."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.yields import non_null_yields
from realyield.operators.distributions import samples
from realyield.session import materialize, run_concurrently

FEATURES = ("median_pct", "iqr_pct")


def yield_profiles(fund_nav: DataFrame) -> DataFrame:
    """Return each fund's median yield and interquartile range, both of which are robust to price outliers."""
    return samples(non_null_yields(fund_nav), ["fund"], "annual_pct").select(
        "fund",
        F.col("median").alias("median_pct"),
        (F.col("q3") - F.col("q1")).alias("iqr_pct"),
    )


def _mean_and_stddev(feature: str) -> Column:
    """Return a struct of the feature's mean and standard deviation. The latter is null for a constant feature."""
    return F.struct(
        F.avg(feature), F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
    ).alias(feature)


def yield_clusters(fund_nav: DataFrame, k: int = 4, n_init: int = 3) -> DataFrame:
    """Return each fund's profile and its ``cluster_no`` from k-means on the standardised profiles.

    K-means can converge to a poor local optimum, so it is fitted with `n_init` seeds and the lowest-cost model is kept.
    """
    profiles = materialize(yield_profiles(fund_nav), "yield-profiles")
    moments = profiles.agg(*map(_mean_and_stddev, FEATURES)).first()
    if not any(stddev for _, stddev in moments):
        return profiles.withColumn("cluster_no", F.lit(0))
    standardised = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )

    # Use one initialisation step per cluster, so that extreme outliers cannot dominate sampling and leave a cluster empty.
    kmeans = KMeans(k=k, initSteps=k, tol=1e-6, maxIter=100, predictionCol="cluster_no")
    fit_tasks = [
        partial(kmeans.copy().setSeed(seed).fit, features_df) for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(fund_nav.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
