"""Transformations of daily time series in long format: key columns, a date and a value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from realyield.functions.rates import change_pct
from realyield.operators.calendar import Calendar, date_literal
from realyield.operators.joins import join_lookup
from realyield.session import (
    estimate_size_bytes,
    repartition_by_keys,
    materialize,
    spread,
)

_STORED_BYTES_PER_ROW = 16


def series_window(keys: Sequence[str], date_column: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by date.

    Pass `keys` from coarsest to finest. They are reversed because sorting is much faster with the finest key first.
    """
    return Window.partitionBy(*reversed(keys)).orderBy(date_column)


def group_by_series(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys`, using the same key order as `series_window`."""
    return df.groupBy(*reversed(keys))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carry_forward(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value up to the current row, with no lookback limit."""
    return F.last(value, ignorenulls=True).over(cumulative_window(window))


def cumulative_product(factor: Column, window: WindowSpec) -> Column:
    """Return the running product. A null factor yields null for its own row and is ignored by later rows."""
    return F.when(factor.isNotNull(), F.product(factor).over(cumulative_window(window)))


def pct_change(value_column: str, window: WindowSpec) -> Column:
    """Return the percent change from the previous row."""
    return change_pct(value_column, F.lag(value_column).over(window))


def _find_skewed_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame | None:
    """Return the keys with more than `rows_per_task` rows, or None if there are none.

    The count is skipped when the input is estimated to fit in a single task.
    """
    size_bytes = estimate_size_bytes(df)
    if size_bytes is not None and size_bytes <= _STORED_BYTES_PER_ROW * rows_per_task:
        return None
    skewed_keys = materialize(
        df.groupBy(key).count().where(F.col("count") > rows_per_task).select(key),
        "crowded",
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def with_previous(
    df: DataFrame, key: str, date_column: str, value: Column, rows_per_task: int
) -> DataFrame:
    """Add a ``_previous`` struct describing the latest earlier day on which the key had a non-null `value`.

    The struct holds that ``day``, in days since the epoch, and the maximum ``value`` on that day.

    A key can only exceed `rows_per_task` rows if it has duplicate dates. Such skewed keys are pre-aggregated to one
    row per day before the window is applied. The result is joined back to their rows, which can span any number of tasks.
    """
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    observation = F.when(
        F.isnotnull("_value"),
        F.struct(F.col("_day").alias("day"), F.col("_value").alias("value")),
    )
    previous = F.max(observation).over(prior_days_window).alias("_previous")
    dated_df = df.withColumns({"_day": F.unix_date(date_column), "_value": value})
    skewed_keys = _find_skewed_keys(df, key, rows_per_task)
    if skewed_keys is None:
        return repartition_by_keys(dated_df, key).select(*df.columns, previous)

    skewed_df, unskewed_df = (
        dated_df.join(skewed_keys, key, how) for how in ("left_semi", "left_anti")
    )
    previous_by_day = (
        skewed_df.groupBy(key, "_day")
        .agg(F.max("_value").alias("_value"))
        .select(key, "_day", previous)
    )
    joined_df = join_lookup(
        skewed_df, materialize(previous_by_day, "boundaries"), [key, "_day"], "left"
    )
    return (
        repartition_by_keys(unskewed_df, key)
        .select(*df.columns, previous)
        .union(joined_df.select(*df.columns, "_previous"))
    )


def exact_mean(decimal_column: Column | str) -> Column:
    """Return the mean of a decimal column as a double.

    The sum is exact, so the mean does not depend on row order and equal prices give equal means.
    Downstream steps rely on this to detect price changes.
    """
    total = F.sum(decimal_column)
    count = F.count(decimal_column)
    return F.when(count > 1, (total / count).cast("double")).otherwise(
        total.cast("double")
    )


def _filter_to_latest_date(
    df: DataFrame, keys: Sequence[Column | str], date_column: str
) -> DataFrame:
    """Keep the rows on each key's latest date.

    Spark also applies the rank limit before the shuffle, which avoids shuffling each key's older history.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(F.desc(date_column))
    return (
        df.withColumn("_rank", F.rank().over(latest_first_window))
        .where("_rank = 1")
        .drop("_rank")
    )


def rows_since_as_of_date(
    df: DataFrame, keys: Sequence[str], date_column: str, as_of: date | None
) -> DataFrame:
    """Return the rows after `as_of`, plus each key's latest rows on or before it, with no lookback limit."""
    is_later = F.col(date_column) > date_literal(as_of)
    return df.where(is_later).union(
        _filter_to_latest_date(df.where(~is_later), keys, date_column)
    )


def rows_as_of_endpoints(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Return each key's latest rows as of `start` and as of `end`, with no lookback limit."""
    row_date = F.col(date_column)
    return _filter_to_latest_date(
        df.where(row_date <= date_literal(end)),
        [*keys, row_date > date_literal(start)],
        date_column,
    )


def collect_values_by_date(value_column: str, date_column: str) -> Column:
    """Collect the values of a series into an array sorted by date."""
    return F.sort_array(F.collect_list(F.struct(date_column, value_column)))[
        value_column
    ]


def spans(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return each key's ``first_date`` and ``last_date``, repartitioned across all tasks for `explode_date_range`."""
    date_ranges = df.groupBy(key).agg(
        F.min(date_column).alias("first_date"), F.max(date_column).alias("last_date")
    )
    return spread(date_ranges, key)


def explode_date_range(
    date_ranges: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return one row per key and day from ``first_date`` to ``last_date``, inclusive."""
    dates = F.when(
        F.col("first_date") <= F.col("last_date"), F.sequence("first_date", "last_date")
    )
    return date_ranges.select(*keys, F.explode(dates).alias(date_column))


def forward_fill(
    observations: DataFrame, keys: Sequence[str], date_column: str, calendar: Calendar
) -> DataFrame:
    """Return the latest observation on or before each calendar date, for every series.

    Each observation is exploded over the calendar dates up to the next observation. This takes one shuffle
    by series and avoids a cross join of series and dates.
    """
    start = F.col("_start")
    stop = F.lead(start, 1, len(calendar)).over(series_window(keys, date_column))
    fill_dates = F.explode(
        F.slice(calendar.as_array(), start + 1, F.col("_stop") - start)
    ).alias(date_column)
    return (
        observations.withColumn("_start", calendar.position(date_column))
        .withColumn("_stop", stop)
        .select(
            *(
                fill_dates if name == date_column else name
                for name in observations.columns
            )
        )
    )
