"""Tests for calculation conventions, using worked examples that can be verified by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from realyield import schemas
from realyield.analysis import inflation, market, trailing, yields
from realyield.operators.calendar import Calendar
from realyield.plans import goals, growth
from tests.support import day, rows

START_DATE = day("2025-01-01")


def table(spark, name, data=()):
    return spark.createDataFrame(list(data), schemas.INPUT_SCHEMAS[name])


def prices(spark, navs_by_fund):
    data = [
        (
            fund,
            fund,
            START_DATE + timedelta(offset),
            None if nav is None else Decimal(str(nav)),
            None,
            None,
        )
        for fund, navs in navs_by_fund.items()
        for offset, nav in navs.items()
    ]
    return table(spark, "fund_nav", data)


def blue(spark, asks):
    return table(
        spark,
        "fx_history",
        [
            (START_DATE + timedelta(offset), "Blue", None, Decimal(ask))
            for offset, ask in asks.items()
        ],
    )


def figures(spark, pct_by_date):
    return table(
        spark,
        "inflation",
        [
            (day(date_str), Decimal(pct), None, None)
            for date_str, pct in pct_by_date.items()
        ],
    )


def test_yields_use_actual_elapsed_days(spark):
    navs = {
        "next day": {0: 34648.172, 1: 34671.147},
        "holiday": {0: 34810.523, 2: 34857.061},
        "unusable between": {0: 34717.181, 1: None, 2: 0, 3: 34787.234},
        "long weekend": {0: 7257.306, 4: 7273.991},
        "unchanged": {0: 5, 1: 5},
        "too large to store": {0: 1, 1: 10},
    }
    assert dict(
        rows(yields.non_null_yields(prices(spark, navs)), "fund", "annual_pct")
    ) == {
        "next day": 27.372943,
        "holiday": 27.611502,
        "unusable between": 27.794587,
        "long weekend": 23.312138,
        "unchanged": 0.0,
    }


def test_index_growth_exceeds_monthly_inflation_in_31_day_month(spark):
    january_df = Calendar.daily(START_DATE, day("2025-01-31")).span(spark)
    levels = rows(
        inflation.same_month_index(january_df, "id", figures(spark, {"2025-01-31": 2})),
        "index_date",
        "level",
    )
    assert (levels[0][1], levels[-1][1]) == pytest.approx(
        (1.000660305, 1.020673512), abs=1e-9
    )


def test_inflation_indexes_ignore_rates_before_date_range(spark):
    span_df = Calendar.daily(day("2025-01-31"), day("2025-03-01")).span(spark)
    inflation_df = figures(spark, {"2024-12-31": 50, "2025-02-28": 2})
    same_month_rows = rows(
        inflation.same_month_index(span_df, "id", inflation_df),
        "index_date",
        "monthly_pct",
    )
    asof_df = inflation.asof_index(span_df, "id", inflation_df).where(
        "level IS NOT NULL"
    )
    assert [pct for _, pct in same_month_rows] == [3] + [2] * 29
    assert rows(asof_df, "index_date") == [(day("2025-02-28"),), (day("2025-03-01"),)]


def test_trailing_rate_divides_by_date_count_and_is_clamped(spark):
    navs = {
        "usual": {0: 100, 30: 103},
        "slow": {0: 100, 30: 101},
        "fast": {0: 100, 30: 110},
        "stopped": {-9: 100},
    }
    panel = market.asset_panel(
        prices(spark, navs), blue(spark, dict.fromkeys(range(31), 1000))
    )
    rates = dict(rows(trailing.trailing_rate(panel), "wallet", "annual_pct"))
    assert rates == pytest.approx(
        {"usual": 34.819704, "slow": 20, "fast": 60, "stopped": 20}
    )
    single_date_df = trailing.trailing_rate(panel, trailing.RatePolicy(days=0))
    assert set(rows(single_date_df, "n_rows", "raw_pct", "annual_pct")) == {
        (1, None, 35)
    }


def test_fx_can_be_best_instrument_unless_excluded_by_kinds(spark):
    prices_df = prices(spark, {"b": {0: 100, 9: 110}, "a": {0: 200, 9: 220}})
    panel = market.market_panel(
        prices_df, blue(spark, {0: 1000, 9: 1200}), figures(spark, {})
    )
    assert rows(market.period_kpis(panel), "best_instrument", "winning") == [
        ("Dólar Blue", True)
    ]
    assert rows(
        market.period_kpis(panel, fx_type="Other", kinds=["fund"]),
        "best_instrument",
        "fx_pct",
    ) == [("a", 0)]


def test_wide_panel_has_one_column_per_known_requested_instrument(spark):
    panel = market.asset_panel(
        prices(spark, {"S.A. 1": {0: 1, 2: 3}, "other": {1: 7}}), blue(spark, {0: 1000})
    )
    wide_df = panel.wide(
        [
            ("fx", "Dólar Blue"),
            ("fund", "S.A. 1"),
            ("fund", "unknown"),
            ("fund", "S.A. 1"),
        ]
    )
    assert wide_df.columns == ["panel_date", "Dólar Blue", "S.A. 1"]
    assert rows(wide_df) == [(day("2025-01-02"), 1000, 1), (day("2025-01-03"), 1000, 3)]


def test_asset_panel_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="metric"):
        market.asset_panel(prices(spark, {}), blue(spark, {}), "price")


def make_plan_at_35_percent(spark, months):
    plans_df = table(
        spark,
        "savings_plans",
        [(1, None, "wallet", 100_000.0, 10_000.0, months, 500_000.0)],
    )
    return plans_df, spark.createDataFrame(
        [("wallet", 35.0)], "wallet string, annual_pct double"
    )


def test_lump_sum_and_contribution_balances_after_one_year(spark):
    plans_df, rates_df = make_plan_at_35_percent(spark, 12)
    assert growth.lump_sum_summary(
        plans_df, rates_df
    ).first().final_balance == pytest.approx(141_198.00, abs=0.005)
    summary = growth.contribution_summary(plans_df, rates_df).first()
    assert (summary.final_balance, summary.paid_in) == pytest.approx(
        (282_448.28, 220_000), abs=0.005
    )


@pytest.mark.parametrize(
    "months, status, required, payments",
    [
        (24, "feasible", 8_824.11, [25_401.86, 8_824.11, 3_511.08]),
        (60, "already_funded", 0, [1_005.18, -387.21, -387.21]),
    ],
)
def test_required_contribution_and_term_sensitivity(
    spark, months, status, required, payments
):
    plans_df, rates_df = make_plan_at_35_percent(spark, months)
    result = goals.required_contribution(plans_df, rates_df).first()
    assert (result.status, result.required) == (
        status,
        pytest.approx(required, abs=0.005),
    )
    scenarios = rows(goals.term_sensitivity(plans_df, rates_df), "scenario", "payment")
    assert [payment for _, payment in scenarios] == pytest.approx(payments, abs=0.005)


def test_implied_rate_recovers_rate_used_to_compute_goal(spark):
    cases = [
        (capital, payment, months, rate)
        for capital, payment in [(1e5, 0.0), (0.0, 1e3), (0.01, 1e9), (1e12, 1.0)]
        for months in (2, 13, 60)
        for rate in (1e-7, 1e-4, 0.03, 0.999)
    ]
    plans = []
    for plan_id, (capital, payment, months, rate) in enumerate(cases):
        goal = capital * (1 + rate) ** months + sum(
            payment * (1 + rate) ** month for month in range(months)
        )
        plans.append((plan_id, None, None, capital, payment, months, goal))
    implied_rates = rows(goals.implied_rate(table(spark, "savings_plans", plans)))
    assert [annual_pct for _, _, annual_pct in implied_rates] == pytest.approx(
        [1200 * case[-1] for case in cases], rel=1e-7
    )
