"""Tests for deposit rollover against hand-calculated results. All banks and values are synthetic."""

from decimal import Decimal

from realyield.analysis.deposits import simulate_rollover
from tests.support import assert_same_rows, day, rows

# Over ten days, these annual rates earn 1%, 2% and 3%.
LOW = Decimal("0.365")
MIDDLE = Decimal("0.73")
HIGH = Decimal("1.095")
OFFERS = [
    ("Uno", "2024-01-02", LOW),
    ("Uno", "2024-01-05", HIGH),
    ("Uno", "2024-01-12", LOW),
    ("Uno", "2024-01-12", MIDDLE),
    ("Uno", "2024-01-20", Decimal(0)),
    ("Uno", "2024-02-01", HIGH),
    ("Dos", "2024-02-25", LOW),
    ("Dos", "2024-03-15", HIGH),
    ("Tres", "2024-01-02", None),
    (None, "2024-01-02", HIGH),
]


def test_rollover_uses_latest_rate_and_stops_comparison_at_missing_inflation_month(
    spark,
):
    offers = [(bank, day(date_str), rate) for bank, date_str, rate in OFFERS]
    rates_df = spark.createDataFrame(
        offers, "bank string, rate_date date, client_rate decimal(10, 4)"
    )
    # Monthly inflation of 33.1% is equivalent to 10% every ten days.
    inflation_rows = [
        (day(date_str), Decimal("33.1")) for date_str in ("2024-01-31", "2024-03-31")
    ]
    inflation_df = spark.createDataFrame(
        inflation_rows, "figure_date date, monthly_pct decimal(10, 2)"
    )
    assert_same_rows(
        rows(simulate_rollover(rates_df, inflation_df, term_days=10)),
        [
            ("Uno", 1, day("2024-01-02"), LOW, 101.0, 110.0, -9.0),
            ("Uno", 2, day("2024-01-12"), MIDDLE, 103.02, 121.0, -17.98),
            ("Uno", 3, day("2024-01-22"), MIDDLE, 105.0804, 133.1, -28.0196),
            ("Uno", 4, day("2024-02-01"), HIGH, 108.232812, None, None),
            ("Dos", 1, day("2024-02-25"), LOW, 101.0, None, None),
            ("Dos", 2, day("2024-03-06"), LOW, 102.01, None, None),
        ],
    )
