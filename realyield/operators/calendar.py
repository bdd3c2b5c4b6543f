"""Calendars used to align time series."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single string, because ``lit`` makes a JVM call for every element."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast(
        f"array<{element_type}>"
    )


def date_literal(day: date | None) -> Column:
    """Build a date literal from an ISO string to avoid time zone conversion."""
    return F.lit(day and day.isoformat()).cast("date")


@dataclass(frozen=True)
class Calendar:
    """Distinct dates in ascending order.

    Its size depends only on the time span, not on the number of series. It is therefore held on the
    driver and embedded in query plans as a literal, so aligning series requires no join.
    """

    dates: tuple[date, ...] = ()

    @classmethod
    def daily(cls, start_date: date | None, end_date: date | None) -> Calendar:
        """Build a calendar of every day from `start_date` through `end_date`; empty if either is None."""
        if start_date is None or end_date is None:
            return cls()
        return cls(
            tuple(
                map(
                    date.fromordinal,
                    range(start_date.toordinal(), end_date.toordinal() + 1),
                )
            )
        )

    @classmethod
    def observed(cls, df: DataFrame, date_column: str) -> Calendar:
        """Build a calendar of the distinct dates in `df`."""
        dates = (
            df.select(date_column)
            .distinct()
            .agg(F.collect_list(date_column))
            .first()[0]
        )
        return cls(tuple(sorted(dates)))

    @classmethod
    def shared(cls, df: DataFrame, keys: Sequence[str], date_column: str) -> Calendar:
        """Build a calendar of the distinct dates in `df` on or after the latest series start date.

        Grouping sets compute both the distinct dates and each series' start date in a single scan.
        """
        grouped = df.groupingSets([list(keys), [date_column]], *keys, date_column)
        summary = grouped.agg(F.min(date_column).alias("earliest")).agg(
            F.collect_list(date_column).alias("dates"),
            F.max(F.when(F.isnull(date_column), F.col("earliest"))).alias("start"),
        )
        dates, start = summary.first()
        return cls(tuple(sorted(day for day in dates if day >= start)))

    def __len__(self) -> int:
        return len(self.dates)

    @property
    def first(self) -> date | None:
        return self.dates[0] if self.dates else None

    @property
    def last(self) -> date | None:
        return self.dates[-1] if self.dates else None

    def trailing(self, days: int) -> Calendar:
        """Return the dates at most `days` days before the last date."""
        return Calendar(
            tuple(day for day in self.dates if (self.last - day).days <= days)
        )

    def trailing_starts(self, lengths: Iterable[int]) -> Calendar:
        """Return the start dates of the `trailing` periods with the given `lengths`."""
        return Calendar(
            tuple(
                sorted(
                    {day for days in lengths for day in self.trailing(days).dates[:1]}
                )
            )
        )

    def without_first(self) -> Calendar:
        return Calendar(self.dates[1:])

    def month_closes(self) -> Calendar:
        """Return the last available date of each month."""
        return Calendar(
            tuple({(day.year, day.month): day for day in self.dates}.values())
        )

    def span(self, spark: SparkSession) -> DataFrame:
        """Return one row with ``id``, ``first_date`` and ``last_date``, or no rows if the calendar is empty."""
        return spark.range(0, 1 if self.dates else 0, numPartitions=1).select(
            "id",
            date_literal(self.first).alias("first_date"),
            date_literal(self.last).alias("last_date"),
        )

    def as_array(self) -> Column:
        return _array_literal(self.dates, "date")

    def contains(self, date_column: str) -> Column:
        """Return a membership predicate that Spark can push down to the scan."""
        in_list = ", ".join(f"DATE'{day.isoformat()}'" for day in self.dates)
        return F.expr(f"`{date_column}` IN ({in_list})") if in_list else F.lit(False)

    def date_at(self, position: Column) -> Column:
        """Return the date at a zero-based position, or null if it is out of range."""
        return F.get(self.as_array(), position)

    def position(self, day: Column | str) -> Column:
        """Return the position of the first date on or after `day`, which equals the number of earlier dates."""
        offsets = [(calendar_date - self.first).days for calendar_date in self.dates]
        end_offset = offsets[-1] + 1 if offsets else 0
        positions = _array_literal(
            (bisect_left(offsets, offset) for offset in range(end_offset + 1)), "int"
        )
        offset = F.datediff(day, date_literal(self.first))
        return F.get(
            positions, F.least(F.greatest(offset, F.lit(0)), F.lit(end_offset))
        )

    def trailing_position(self, days: Column) -> Column:
        """Return the position of the first date at most `days` days before the last date."""
        return self.position(F.date_sub(date_literal(self.last), days))
