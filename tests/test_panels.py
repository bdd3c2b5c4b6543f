"""Tests for panels with large values, short histories, stale series and name collisions."""

import random
import uuid
from datetime import timedelta
from decimal import Decimal

import pytest

from realyield.analysis.market import METRICS, market_panel
from realyield.operators.calendar import Calendar
from realyield.operators.series import rows_as_of_endpoints, rows_since_as_of_date
from realyield.queries import dashboard, study
from realyield.queries.defaults import AS_OF
from realyield.sources.tables import ParquetTableProvider, read_market_tables
from tests import sample_data
from tests.support import assert_same_rows, rows, count_shuffled_rows

DAYS = [AS_OF - timedelta(age) for age in range(40)][::-1]
BLUE = [
    (quote_date, "Blue", Decimal(1000 + n * n), Decimal(1010 + n * n))
    for n, quote_date in enumerate(DAYS)
]


def write_market_tables(data_dir, prices):
    fund_nav = [
        (wallet, fund, price_date, Decimal(nav), None, None)
        for wallet, fund, price_date, nav in prices
    ]
    sample_data.write(data_dir, {"fund_nav": fund_nav, "fx_history": BLUE}, n_files=3)
    return str(data_dir)


def test_wallet_with_large_constant_prices_has_zero_returns(spark, tmp_path):
    rng = random.Random(0)
    navs = [Decimal(rng.randrange(10**17, 10**18)).scaleb(-6) for _ in range(12)]
    prices = [
        ("Grande", str(nav), price_date, nav) for nav in navs for price_date in DAYS
    ]
    prices += [
        ("Gemelos", str(n), price_date, navs[0])
        for price_date in DAYS
        for n in range(price_date.day)
    ]
    rng.shuffle(prices)
    returns = study.daily_returns(spark, write_market_tables(tmp_path, prices)).where(
        "kind = 'fund'"
    )
    assert set(rows(returns, "instrument", "return_pct")) == {
        ("Grande", 0.0),
        ("Gemelos", 0.0),
    }


def test_excluding_short_history_wallet_extends_panel_date_range(spark, tmp_path):
    data_dir = write_market_tables(
        tmp_path, [("Vieja", "v", DAYS[0], 1), ("Joven", "j", DAYS[-2], 1)]
    )
    assert (
        dashboard.market_panel(spark, data_dir).select("panel_date").distinct().count()
        == 2
    )
    assert (
        dashboard.market_panel(spark, data_dir, ["Vieja"])
        .select("panel_date")
        .distinct()
        .count()
        == 40
    )
    kpis = dashboard.period_kpis(spark, data_dir, ["Vieja"], days=7, fx_type="Oficial")
    assert rows(kpis, "start_date", "fx_pct") == [(DAYS[-8], 0.0)]


def test_window_start_uses_all_prices_from_latest_prior_date(spark, tmp_path):
    stale_prices = [
        ("W", "a", DAYS[0], 7),
        ("W", "b", DAYS[0], 9),
        ("W", "b", DAYS[2], 10),
        ("W", "c", DAYS[2], 30),
    ]
    rebased_df = dashboard.base100_race(
        spark,
        write_market_tables(tmp_path, [*stale_prices, ("W", "d", DAYS[-1], 25)]),
        days=1,
    )
    assert rows(rebased_df.where("kind = 'fund'"), "base100") == [(100.0,), (125.0,)]


def test_history_before_window_is_not_shuffled(spark):
    def measure_shuffle(n_days):
        history = spark.range(0, 50 * n_days, numPartitions=2).selectExpr(
            "id % 50", f"DATE'{AS_OF}' - int(id / 50)"
        )
        return count_shuffled_rows(
            rows_since_as_of_date(
                history.toDF("fund", "day"), ["fund"], "day", DAYS[-5]
            )
        )

    assert measure_shuffle(100) == measure_shuffle(1000) <= 4 * 50


@pytest.mark.parametrize("n_days, first", [(100, DAYS[-9]), (1000, DAYS[0])])
def test_endpoint_shuffle_size_is_independent_of_history_and_period_length(
    spark, n_days, first
):
    history = spark.range(0, 50 * n_days, numPartitions=2).selectExpr(
        "id % 50", f"DATE'{AS_OF}' - int(id / 50)"
    )
    # Per fund, one task sees both endpoints and the other only the first. A rank limit also emits the first row past it.
    assert (
        count_shuffled_rows(
            rows_as_of_endpoints(
                history.toDF("fund", "day"), ["fund"], "day", first, DAYS[-2]
            )
        )
        == 50 * 3 * 2
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("dataset", ["awkward", "repeated_keys"])
def test_endpoints_match_forward_filled_panel_levels(spark, datasets, dataset, metric):
    panel = market_panel(
        *read_market_tables(ParquetTableProvider(spark, datasets(dataset))), metric
    )
    levels = {row[:3]: row[3] for row in rows(panel.levels())}
    period = Calendar(panel.calendar.dates[1:-1])
    series_keys = {key[:2] for key in levels}
    expected = [
        (
            *series_key,
            levels[*series_key, period.first],
            levels[*series_key, period.last],
        )
        for series_key in series_keys
    ]
    assert_same_rows(rows(panel.on(period).endpoints()), expected)


def test_wide_export_disambiguates_column_names_and_writes_to_parquet(
    spark, datasets, tmp_path
):
    wide_df = dashboard.panel_wide_export(
        spark, datasets("awkward"), ["quieto", "Quieto", "Dólar Blue"], ["Blue"]
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    written_df = spark.read.parquet(str(tmp_path / "wide"))
    long_rows = rows(dashboard.market_panel(spark, datasets("awkward")))
    kinds = {
        "quieto": "fund",
        "Quieto (2)": "fund",
        "Dólar Blue": "fund",
        "Dólar Blue (2)": "fx",
    }
    assert written_df.columns == ["panel_date", *kinds, "Inflación"]
    for column, kind in kinds.items():
        levels = [
            row[2:]
            for row in long_rows
            if row[:2] == (kind, column.removesuffix(" (2)"))
        ]
        assert_same_rows(rows(written_df, "panel_date", column), levels)
