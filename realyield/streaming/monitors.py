"""Streaming aggregations that maintain running metrics for the feeds.

The metrics are mergeable aggregates in Spark's state store, so each micro-batch updates them without rereading
earlier responses. A response must be counted once no matter how late a duplicate arrives, so there is no watermark
and the state also retains every response ID. Bodies are reduced to a few fields before the stateful shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from realyield.jobs.warehouse import Warehouse
from realyield.schemas import DATE, LONG, QUOTE, TEXT, TIME, struct
from realyield.sinks.table import Table
from realyield.sources.records import group_records_by_response
from realyield.sources.responses import FX_SPOT, OUTCOMES, with_outcome
from realyield.streaming.landing import LandingZone


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over responses.

    `facts` extracts one row per response and `summarize` aggregates those rows by `keys`. The last key must be a date.
    """

    name: str
    facts: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]
    schema: StructType
    keys: tuple[str, ...]

    def table(self, warehouse: Warehouse) -> Table:
        path = f"{warehouse.path}/{self.name}"
        return Table(
            warehouse.spark,
            path,
            self.schema,
            self.keys[-1],
            self.keys,
            layout=warehouse.layout,
        )

    def figures(self, payloads: DataFrame) -> DataFrame:
        """Deduplicate a streaming or batch DataFrame of responses and compute its metrics."""
        return self.summarize(self.facts(payloads).dropDuplicates(["payload_id"]))

    def start(self, landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
        """Start the query. Each micro-batch upserts the new totals of its updated keys, so replays are idempotent."""
        upsert_batch = partial(self.table(warehouse).upsert, keys=self.keys)
        return landing.start(
            upsert_batch, warehouse.checkpoint(f"{self.name}_totals"), self.figures
        )


def _extract_outcomes(payloads: DataFrame) -> DataFrame:
    return with_outcome(payloads).selectExpr(
        "payload_id",
        "fetched_at",
        "feed",
        "outcome",
        "coalesce(array_size(elements), 0) AS n_records",
    )


def _aggregate_hourly_counts(outcomes: DataFrame) -> DataFrame:
    hour_start = F.to_date("fetched_at").cast(TIME) + F.make_dt_interval(
        F.lit(0), F.hour("fetched_at")
    )
    return outcomes.groupBy(
        "feed",
        hour_start.alias("hour_start"),
        F.to_date("fetched_at").alias("fetch_date"),
    ).agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ),
        F.sum("n_records").alias("n_records"),
    )


def _extract_spot_quotes(payloads: DataFrame) -> DataFrame:
    """Extract each response's ``quotes``: the last valid record per ``fx_type``, kept only if its ask is positive."""

    def to_quote(record: Column) -> Column:
        ask = record["ask"].try_cast(QUOTE).alias("ask")
        return F.struct(
            record["fx_type"].alias("fx_type"),
            record["record_index"].alias("record_index"),
            ask,
        )

    def is_last_and_positive(quote: Column, index: Column) -> Column:
        return ~quote["fx_type"].eqNullSafe(F.get("by_name", index + 1)["fx_type"]) & (
            quote["ask"] > 0
        )

    responses = group_records_by_response(payloads, FX_SPOT)
    sorted_quotes = responses.withColumn(
        "by_name", F.sort_array(F.transform("records", to_quote))
    )
    return sorted_quotes.select(
        "payload_id",
        "fetched_at",
        F.filter("by_name", is_last_and_positive).alias("quotes"),
    )


def _aggregate_daily_ranges(polls: DataFrame) -> DataFrame:
    asks = polls.select(
        F.struct("fetched_at", "payload_id").alias("poll"), F.inline("quotes")
    )
    return asks.groupBy(
        "fx_type", F.to_date("poll.fetched_at").alias("quote_date")
    ).agg(
        F.min_by("ask", "poll").alias("open_ask"),
        F.max("ask").alias("high_ask"),
        F.min("ask").alias("low_ask"),
        F.max_by("ask", "poll").alias("close_ask"),
        F.count("*").alias("n_quotes"),
    )


# Hourly response counts per feed and outcome.
FEED_HEALTH = Monitor(
    name="feed_health",
    facts=_extract_outcomes,
    summarize=_aggregate_hourly_counts,
    schema=struct(
        feed=TEXT,
        hour_start=TIME,
        **{f"n_{outcome}": LONG for outcome in OUTCOMES},
        n_records=LONG,
        fetch_date=DATE,
    ),
    keys=("feed", "hour_start", "fetch_date"),
)

# Daily open, high, low and close (OHLC) ask per FX type, which snapshots alone would not preserve.
SPOT_DAILY_RANGE = Monitor(
    name="spot_daily_range",
    facts=_extract_spot_quotes,
    summarize=_aggregate_daily_ranges,
    schema=struct(
        fx_type=TEXT,
        quote_date=DATE,
        open_ask=QUOTE,
        high_ask=QUOTE,
        low_ask=QUOTE,
        close_ask=QUOTE,
        n_quotes=LONG,
    ),
    keys=("fx_type", "quote_date"),
)

MONITORS = {monitor.name: monitor for monitor in (FEED_HEALTH, SPOT_DAILY_RANGE)}
