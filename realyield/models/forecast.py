"""A forecast of each fund's yield over the next month, from one model trained across all funds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.trailing import DEFAULT_POLICY
from realyield.analysis.yields import non_null_yields
from realyield.functions.numbers import clamp
from realyield.operators.calendar import date_literal
from realyield.operators.distributions import quantile
from realyield.operators.series import series_window
from realyield.session import materialize

PERIOD_DAYS = 30
RECENT_DAYS = 14

# Changes are relative to a fund's absolute current yield, which is floored at this many percentage points.
MIN_SCALE_PCT = 10.0
# Relative changes are clipped to this magnitude, so that a single bad price cannot dominate the fit.
MAX_RELATIVE_CHANGE = 0.5


def _quantile(values: Column, q: float) -> Column:
    """Compute a quantile per fund and period. Collecting is safe because there is at most one value per day."""
    return quantile(F.sort_array(F.collect_list(values)), q)


def _aggregate_by_period(fund_nav: DataFrame, cutoff: date | None) -> DataFrame:
    """Return each fund's median yield per period, with lag and lead values. Period 0 ends on the cutoff."""
    days_after_cutoff = F.datediff("price_date", date_literal(cutoff))
    period = F.col("period")
    annual_pct = F.col("annual_pct")
    fund_window = series_window(["fund"], "period")
    return (
        non_null_yields(fund_nav)
        .withColumn("period", F.ceil(days_after_cutoff / PERIOD_DAYS))
        .groupBy("fund", "period")
        .agg(
            _quantile(annual_pct, 0.5).alias("current"),
            (_quantile(annual_pct, 0.75) - _quantile(annual_pct, 0.25)).alias("iqr"),
            _quantile(
                F.when(
                    period * PERIOD_DAYS - days_after_cutoff < RECENT_DAYS, annual_pct
                ),
                0.5,
            ).alias("recent"),
        )
        .withColumns(
            {
                "earlier": F.avg("current").over(fund_window.rangeBetween(-2, -1)),
                "next": F.max("current").over(fund_window.rangeBetween(1, 1)),
            }
        )
    )


def _scale() -> Column:
    return F.greatest(F.abs("current"), F.lit(MIN_SCALE_PCT))


def _relative_change(column: str) -> Column:
    change = (F.coalesce(column, "current") - F.col("current")) / _scale()
    return clamp(change, -MAX_RELATIVE_CHANGE, MAX_RELATIVE_CHANGE)


def _fit_change_model(examples: DataFrame) -> Column:
    """Regress the next period's relative change on recent days and earlier periods, and return the prediction column.

    Features are weighted by noise: recent days predict better for stable funds, and longer history for noisy ones.
    """
    if examples.isEmpty():
        return F.lit(0.0)
    noise = clamp(F.col("iqr") / _scale(), 0.0, 1.0)
    features = [
        (1 - noise) * _relative_change("recent"),
        noise * _relative_change("earlier"),
    ]
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        _relative_change("next").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
    return model.intercept + sum(
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    )


def yield_forecast(fund_nav: DataFrame) -> DataFrame:
    """Hold out the last period and return each fund's baseline, actual and predicted median yield for it.

    The model is trained on all history up to the cutoff; with no training examples it predicts no change. The
    baseline is the current yield with the calculators' limits (`DEFAULT_POLICY`) applied.
    """
    last_date = fund_nav.agg(F.max("price_date")).first()[0]
    periods = materialize(
        _aggregate_by_period(
            fund_nav, last_date and last_date - timedelta(PERIOD_DAYS)
        ),
        "yield-periods",
    )
    labelled_df = periods.where(F.isnotnull("next"))
    predicted_change = _fit_change_model(labelled_df.where(F.col("period") < 0))
    return labelled_df.where(F.col("period") == 0).select(
        "fund",
        DEFAULT_POLICY.limit(F.col("current")).alias("baseline_pct"),
        F.col("next").alias("actual_pct"),
        (F.col("current") + _scale() * predicted_change).alias("predicted_pct"),
    )
