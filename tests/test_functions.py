"""Tests that compare column expressions with known values and pure Python equivalents."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from realyield import schemas
from realyield.functions import numbers, quotes, rates, text
from realyield.functions.json_values import extract_number_text, parse_date
from tests.support import day


def evaluate(spark, expression, inputs, schema):
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def evaluate_on_quotes(spark, quote_fn, pairs):
    prices = [(Decimal(bid), Decimal(ask)) for bid, ask in pairs]
    return evaluate(
        spark,
        quote_fn(F.col("bid"), F.col("ask")),
        prices,
        "bid decimal(10,2), ask decimal(10,2)",
    )


def make_random_quotes(count):
    rng = random.Random(0)
    return [
        tuple(Decimal(rng.randrange(1, 10 ** rng.randint(2, 10))) / 100 for _ in "ba")
        for _ in range(count)
    ]


def test_mid_price_half_cent_ties_follow_float_arithmetic(spark):
    pairs = [
        ("1415.00", "1465.00"),
        ("1492.81", "1512.30"),
        ("1485.45", "1511.28"),
        ("1193.90", "1170.40"),
    ]
    assert evaluate_on_quotes(spark, quotes.mid_price, pairs) == list(
        map(Decimal, ["1440", "1502.55", "1498.37", "1182.15"])
    )


def test_mid_price_rounds_shortest_float_repr_half_up(spark):
    pairs = make_random_quotes(20_000)
    mids = (Decimal(repr((float(bid) + float(ask)) / 2)) for bid, ask in pairs)
    assert evaluate_on_quotes(spark, quotes.mid_price, pairs) == [
        mid.quantize(Decimal("0.01"), ROUND_HALF_UP) for mid in mids
    ]


def test_spread_pct_is_exact_and_rounds_half_to_even(spark):
    pairs = [("800", "801"), ("800", "803"), ("800", "799"), *make_random_quotes(5_000)]
    exact = (
        (Fraction(ask) - Fraction(bid)) / Fraction(bid) * 100 for bid, ask in pairs
    )
    assert evaluate_on_quotes(spark, quotes.spread_pct, [("0", "5"), *pairs]) == [
        None,
        *(float(round(pct, 2)) for pct in exact),
    ]


def test_to_shortest_decimal_matches_float_repr_across_magnitudes(spark):
    rng = random.Random(0)
    values = [
        float(f"{rng.uniform(-9, 9):.{rng.randint(0, 16)}f}e{rng.randint(-3, 17)}")
        for _ in range(50_000)
    ]
    converted = evaluate(
        spark,
        numbers.to_shortest_decimal(F.col("x"), schemas.AUM),
        [1e18, *values],
        "x double",
    )
    assert converted == [
        None,
        *(
            Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for value in values
        ),
    ]


def test_fx_label_maps_slugs_to_labels(spark):
    slugs = [*quotes.STANDARD_TYPES, "ágora DEL sur", "ContadoConLiqui", ""]
    labels = [*quotes.STANDARD_TYPES.values(), "Ágora del sur", "Contadoconliqui", ""]
    assert (
        evaluate(spark, quotes.fx_label(F.col("slug")), slugs, "slug string") == labels
    )


@pytest.mark.parametrize("decimals", [0, 2])
def test_money_and_percent_formatting_matches_python(spark, decimals):
    values = [0.0, 0.125, 2.675, 2.5, -3.2, 1234.5, 1234567.891]
    money = evaluate(spark, text.format_money("x", decimals), values, "x double")
    percents = evaluate(spark, text.format_percent("x", decimals), values, "x double")
    assert money == [f"${value:,.{decimals}f}" for value in values]
    assert percents == [f"{value:.{decimals}f}%" for value in values]


def test_format_datetime_preserves_time_in_session_dst_gap(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 59, 999999)]
    assert evaluate(
        spark, text.format_datetime("t"), timestamps, "t timestamp_ntz"
    ) == ["10/03/2024 02:30"]


def test_clamp_preserves_null(spark):
    assert evaluate(
        spark, numbers.clamp(F.col("x"), 20, 60), [None, 5.0, 35.0, 99.0], "x double"
    ) == [None, 20, 35, 60]


def test_annuity_factor_handles_zero_and_positive_rates(spark):
    factors = evaluate(
        spark, rates.annuity_factor(F.col("rate"), F.lit(3)), [0.0, 0.1], "rate double"
    )
    assert factors == pytest.approx([3, 1 + 1.1 + 1.21])


def test_extract_number_text_accepts_only_json_number_syntax(spark):
    valid = {
        "12.5": "12.50",
        '"-12.345"': "-12.35",
        '"1.5e2"': "150",
        '"1e-999999999"': "0",
    }
    invalid = [
        '"1,5"',
        '" 7"',
        '"+7"',
        '"007"',
        '"NaN"',
        '"7d"',
        '""',
        "true",
        "null",
        "[1]",
        '"1e999999999"',
    ]
    number = extract_number_text(F.col("json")).try_cast("decimal(10,2)")
    expected = [*map(Decimal, valid.values()), *[None] * len(invalid)]
    assert evaluate(spark, number, [*valid, *invalid], "json string") == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024/02/29",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "0000-01-01",
        "2024",
        None,
    ]
    parsed = evaluate(
        spark, parse_date(F.col("text")), ["2024-02-29", *invalid], "text string"
    )
    assert parsed == [day("2024-02-29"), *[None] * len(invalid)]
