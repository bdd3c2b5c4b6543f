"""Panel data: multiple time series aligned to one calendar."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.operators.calendar import Calendar, date_literal
from realyield.operators.series import (
    group_by_series,
    carry_forward,
    forward_fill,
    series_window,
)

SERIES = ("kind", "instrument")


@dataclass(frozen=True)
class LazyHistory:
    """Observations computed only for the dates needed, which is cheaper than computing the full history.

    `since` returns observations that are valid from the given date onward, or for all dates if it is None.
    `ends` returns observations that are valid only on the two given dates. Compounding levels can also be
    `restarted` on a date, from which they are correct up to a constant scale factor per series.
    """

    since: Callable[[date | None], DataFrame]
    ends: Callable[[date | None, date | None], DataFrame]
    restarted: Callable[[date], LazyHistory] | None = None

    def where(self, condition: Column) -> LazyHistory:
        return LazyHistory(
            lambda day: self.since(day).where(condition),
            lambda *days: self.ends(*days).where(condition),
            self.restarted and (lambda day: self.restarted(day).where(condition)),
        )


@dataclass(frozen=True)
class Panel:
    """Time series aligned to a calendar, each taking its latest value as of every calendar date.

    `source` holds or lazily produces observations: ``kind``, ``instrument``, ``panel_date`` and ``level``, with one
    row per series and observed day. Every series starts on or before the first calendar date. Forward filling runs
    last and only for the requested dates, so narrowing the calendar saves work without losing the earlier value that
    a series starts from. A `filled` panel, such as one read back from `levels`, has no gaps left.
    """

    source: DataFrame | LazyHistory
    calendar: Calendar
    filled: bool = False
    needed_since: date | None = None

    @cached_property
    def observations(self) -> DataFrame:
        return (
            self.source.since(self.needed_since)
            if isinstance(self.source, LazyHistory)
            else self.source
        )

    def where(self, condition: Column) -> Panel:
        """Filter the series by a condition on ``kind`` and ``instrument``, keeping the same calendar."""
        return replace(self, source=self.source.where(condition))

    def of_kind(self, *kinds: str) -> Panel:
        return self.where(F.col("kind").isin(*kinds))

    def on(self, calendar: Calendar) -> Panel:
        """Restrict the panel to `calendar`, a subset of its dates."""
        narrowed = replace(self, calendar=calendar)
        return (
            narrowed.where(F.col("panel_date") >= date_literal(calendar.first))
            if self.filled
            else narrowed
        )

    def trailing(self, days: int) -> Panel:
        """Restrict the panel to dates at most `days` before the full panel's last date."""
        trailing_panel = self.on(self.calendar.trailing(days))
        return replace(trailing_panel, needed_since=trailing_panel.calendar.first)

    def relative(self) -> Panel:
        """Return a panel for within-series comparisons only. Series may be rescaled to skip computing older history."""
        if (
            self.calendar
            and isinstance(self.source, LazyHistory)
            and self.source.restarted
        ):
            return replace(self, source=self.source.restarted(self.calendar.first))
        return self

    def rebased(self, base: float = 100.0) -> Panel:
        """Rescale every series to equal `base` on the first calendar date."""
        opening_level = F.when(
            F.col("panel_date") <= date_literal(self.calendar.first), F.col("level")
        )
        rebased_level = (
            F.try_divide(
                "level",
                carry_forward(opening_level, series_window(SERIES, "panel_date")),
            )
            * base
        )
        return replace(
            self, source=self.relative().observations.withColumn("level", rebased_level)
        )

    def levels(self, value_column: str = "level") -> DataFrame:
        """Return one forward-filled row per series and calendar date."""
        observations_df = self.observations.select(
            *SERIES, "panel_date", F.col("level").alias(value_column)
        )
        return forward_fill(observations_df, SERIES, "panel_date", self.calendar)

    def curves(self) -> DataFrame:
        """Return one row per series, with its ``levels`` as an array indexed by calendar position."""
        step = F.struct(
            "panel_date", self.calendar.position("panel_date").alias("start"), "level"
        )
        run_length_expr = (
            f"coalesce(get(steps, i + 1).start, {len(self.calendar)}) - step.start"
        )
        levels_expr = f"flatten(transform(steps, (step, i) -> array_repeat(step.level, {run_length_expr}))) AS levels"
        grouped = group_by_series(self.observations, SERIES)
        return grouped.agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        ).selectExpr(*SERIES, levels_expr)

    def endpoints(self) -> DataFrame:
        """Return one row per series, with ``first_level`` and ``last_level`` as of the first and last calendar dates."""

        def level_as_of(day: date | None) -> Column:
            observed_date = F.col("panel_date")
            return F.max_by(
                "level", F.when(observed_date <= date_literal(day), observed_date)
            )

        first_date = self.calendar.first
        last_date = self.calendar.last
        observations_df = (
            self.source.ends(first_date, last_date)
            if isinstance(self.source, LazyHistory)
            else self.source
        )
        grouped = (
            observations_df if self.calendar else observations_df.limit(0)
        ).groupBy(*SERIES)
        return grouped.agg(
            level_as_of(first_date).alias("first_level"),
            level_as_of(last_date).alias("last_level"),
        )

    def wide(self, series: Sequence[tuple[str, str]]) -> DataFrame:
        """Pivot to one row per date and one column per (kind, instrument) pair in `series` that exists in the panel.

        Columns are named after their instrument. Spark cannot store column names that differ only in case, so
        duplicate names get a numeric suffix, as in ``Blue (2)``.
        """
        unique_series = list(dict.fromkeys(series))
        position = (
            F.array_position(
                F.lit([":".join(series_key) for series_key in unique_series]),
                F.concat_ws(":", *SERIES),
            )
            - 1
        )
        selected_panel = self.where(position >= 0)
        existing_positions = sorted(
            selected_panel.observations.agg(F.collect_set(position)).first()[0]
        )
        column_names = {"panel_date": "panel_date"}
        for _, instrument in map(unique_series.__getitem__, existing_positions):
            candidates = (
                instrument if suffix == 1 else f"{instrument} ({suffix})"
                for suffix in count(1)
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in column_names
            )
            column_names[name.lower()] = name
        by_date = (
            selected_panel.levels()
            .withColumn("position", position)
            .groupBy("panel_date")
        )
        return (
            by_date.pivot("position", existing_positions)
            .agg(F.max("level"))
            .toDF(*column_names.values())
        )
