"""Accuracy tests that compare sketches and models with exact results."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from realyield.analysis.quality import feed_coverage
from realyield.models.clusters import yield_clusters
from realyield.models.forecast import yield_forecast
from realyield.queries import dashboard, feeds, prices, study
from realyield.sources.tables import ParquetTableProvider
from tests.support import assert_same_rows, run_reference_sql, rows


def compute_exact_yields(data_dir):
    return (
        run_reference_sql(data_dir, "annualized_yield").df().dropna(subset="annual_pct")
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.1"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, datasets, dataset):
    daily_groups = (
        compute_exact_yields(datasets(dataset)).groupby("price_date").annual_pct
    )
    yields_by_date = {
        price_date.date(): np.sort(values) for price_date, values in daily_groups
    }
    estimates = rows(prices.approx_yield_quantiles(spark, datasets(dataset)))
    assert [(price_date, n) for price_date, n, *_ in estimates] == [
        (price_date, len(values)) for price_date, values in yields_by_date.items()
    ]
    for price_date, n, *quartiles in estimates:
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank, max_rank = np.clip(
                [np.floor((q - 0.01) * n), np.ceil((q + 0.01) * n + 1)], 1, n
            ).astype(int)
            assert (
                yields_by_date[price_date][min_rank - 1]
                <= estimate
                <= yields_by_date[price_date][max_rank - 1]
            )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.1"])
def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(
    spark, datasets, dataset
):
    arrivals = pd.read_parquet(f"{datasets(dataset)}/nav_arrivals.parquet")
    fetch_dates = arrivals.fetched_at.dt.date

    def count_distinct_prices(pdf):
        return len(pdf[["fund", "price_date"]].dropna().drop_duplicates())

    coverage = feeds.approx_feed_coverage(spark, datasets(dataset))
    assert [row[0] for row in rows(coverage)] == sorted(set(fetch_dates))
    for fetch_date, n_rows, *estimates in rows(coverage):
        daily = arrivals[fetch_dates == fetch_date]
        cumulative = arrivals[fetch_dates <= fetch_date]
        exact = [
            daily.wallet.nunique(),
            daily.fund.nunique(),
            count_distinct_prices(daily),
            count_distinct_prices(cumulative),
        ]
        assert n_rows == len(daily) and estimates == pytest.approx(exact, rel=0.03)

    arrivals_df = ParquetTableProvider(spark, datasets(dataset))["nav_arrivals"]
    assert rows(
        feed_coverage(arrivals_df.union(arrivals_df).repartition(7)).drop("n_rows")
    ) == rows(coverage.drop("n_rows"))


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001", "sf0.1"])
def test_clusters_have_low_inertia_and_assign_funds_to_nearest_centroid(
    spark, datasets, dataset
):
    quartiles = (
        compute_exact_yields(datasets(dataset))
        .groupby("fund")
        .annual_pct.quantile([0.25, 0.5, 0.75])
        .unstack()
    )
    funds = prices.fund_yield_clusters(spark, datasets(dataset)).toPandas()
    assert_same_rows(
        list(zip(funds.fund, funds.median_pct, funds.iqr_pct)),
        list(zip(quartiles.index, quartiles[0.5], quartiles[0.75] - quartiles[0.25])),
    )
    features = funds[["median_pct", "iqr_pct"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(funds.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(funds)), funds.cluster_no]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "steps", [[1], [1, 1, 2], [0, 1, 2, 3, 3], [0, 1, 2, 300, 4_000, 50_000]]
)
def test_cluster_count_is_distinct_yield_count_capped_at_four(spark, steps):
    data = [
        (str(n), date(2025, 1, 1 + k), Decimal(10**6 + k * step))
        for n, step in enumerate(steps)
        for k in (0, 1)
    ]
    clusters = yield_clusters(
        spark.createDataFrame(data, "fund string, price_date date, nav decimal(18,6)")
    )
    assignments = set(rows(clusters, "median_pct", "cluster_no"))
    assert len(assignments) == len(set(steps))
    assert len({cluster for _, cluster in assignments}) == min(4, len(set(steps)))


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_clamped_trailing_yield_on_holdout_period(
    spark, datasets, dataset
):
    result = prices.fund_yield_forecast(spark, datasets(dataset)).toPandas()
    mae = (
        result[["predicted_pct", "baseline_pct"]]
        .sub(result.actual_pct, axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae.predicted_pct <= 0.6 * mae.baseline_pct


def test_forecast_reports_exact_medians_without_data_leakage(spark, datasets):
    fund_nav = ParquetTableProvider(spark, datasets("awkward"))["fund_nav"]
    yields = compute_exact_yields(datasets("awkward"))
    age = (pd.Timestamp("2024-12-20") - yields.price_date).dt.days
    trailing, holdout = (
        yields[period].groupby("fund").annual_pct.median()
        for period in (age.between(30, 59), age < 30)
    )
    medians = pd.concat([trailing.clip(20, 60), holdout], axis=1).dropna()
    forecast = yield_forecast(fund_nav)
    assert_same_rows(
        rows(forecast, "fund", "baseline_pct", "actual_pct"),
        list(medians.itertuples(name=None)),
    )

    perturbed_nav = F.expr(
        "IF(price_date > DATE '2024-11-20', nav * (1 + dayofyear(price_date) / 1e5), nav)"
    )
    perturbed_forecast = yield_forecast(
        fund_nav.withColumn("nav", perturbed_nav.cast("decimal(18,6)"))
    )
    assert rows(perturbed_forecast, "fund", "actual_pct") != rows(
        forecast, "fund", "actual_pct"
    )
    assert_same_rows(
        rows(perturbed_forecast, "fund", "predicted_pct"),
        rows(forecast, "fund", "predicted_pct"),
    )


def test_forecast_trains_on_oldest_prices_and_supports_single_fund(spark, datasets):
    fund_nav = spark.read.parquet(f"{datasets('sf0.001')}/fund_nav.parquet")
    is_old = F.col("price_date") < "2023-12-01"
    perturbed_df = fund_nav.withColumn(
        "nav", F.when(is_old, F.lit(1).cast("decimal(18,6)")).otherwise(F.col("nav"))
    )
    before, after = (
        dict(rows(yield_forecast(df), "fund", "predicted_pct"))
        for df in (fund_nav, perturbed_df)
    )
    assert max(abs(before[fund] - after[fund]) for fund in before) > 0.01

    single_fund_df = spark.range(90).selectExpr(
        "'A'", "DATE'2025-01-01' + int(id)", "1e5 + id * id"
    )
    single_fund_df = single_fund_df.toDF("fund", "price_date", "nav")
    ((baseline_pct, predicted_pct),) = rows(
        yield_forecast(single_fund_df), "baseline_pct", "predicted_pct"
    )
    assert 20 < baseline_pct < 60 and predicted_pct == pytest.approx(1.5 * baseline_pct)


def test_wide_export_matches_long_panel_levels(spark, datasets):
    wide_pdf = dashboard.panel_wide_export(spark, datasets("sf0.01")).toPandas()
    assert len(wide_pdf.columns) == 1 + 3 + 7 + 1
    long_rows = run_reference_sql(datasets("sf0.01"), "market_panel").fetchall()
    assert_same_rows(
        list(wide_pdf.melt("panel_date").itertuples(index=False, name=None)),
        [
            (panel_date, instrument, level)
            for _, instrument, panel_date, level in long_rows
            if instrument in wide_pdf.columns
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.approx_yield_quantiles,
        prices.fund_yield_clusters,
        prices.fund_yield_forecast,
        feeds.approx_feed_coverage,
        study.approx_closest_wallet,
        dashboard.panel_wide_export,
    ],
)
def test_empty_input_returns_no_rows(spark, datasets, query):
    assert rows(query(spark, datasets("empty"))) == []
