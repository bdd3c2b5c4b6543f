"""Streaming jobs that merge incoming responses and prices into the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from realyield import schemas
from realyield.jobs.loaders import Loader, LoadMetrics
from realyield.jobs.prices import PRICE_KEY, offer_prices
from realyield.jobs.warehouse import Warehouse
from realyield.operators.merge import FirstWriteWins
from realyield.sinks.ledger import build_delivery_filter
from realyield.sinks.table import Table, WriteMetrics
from realyield.sources.arrivals import get_invalid_arrivals, get_valid_arrivals
from realyield.sources.responses import LOOK_BACK_DAYS
from realyield.streaming.landing import LandingZone

_EARLIEST_PRICE_POLICY = FirstWriteWins(PRICE_KEY, provisional=True)


def stream_feed(
    landing: LandingZone,
    warehouse: Warehouse,
    loader: Loader,
    report: Callable[[LoadMetrics], object] | None = None,
) -> StreamingQuery:
    """Stream one feed into its table. Each micro-batch's load metrics are logged and passed to `report`."""

    def process_batch(payloads: DataFrame) -> LoadMetrics:
        metrics = loader.load(warehouse, payloads, provisional=True)
        if report:
            report(metrics)
        return metrics

    checkpoint = warehouse.checkpoint(loader.feed)
    return landing.start(
        process_batch,
        checkpoint,
        lambda payloads: payloads.where(F.col("feed") == loader.feed),
    )


def _stream_arrivals(
    landing: LandingZone,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame], WriteMetrics],
    days: int,
) -> StreamingQuery:
    """Write valid arrivals and quarantine the rest, using one quarantine per stream so streams can run concurrently."""

    def process_batch(arrivals: DataFrame) -> WriteMetrics:
        warehouse.quarantine(stream_name).enter(
            get_invalid_arrivals(arrivals, days),
            build_delivery_filter(arrivals, "arrival_id"),
        )
        return write_batch(get_valid_arrivals(arrivals, days))

    return landing.start(process_batch, warehouse.checkpoint(stream_name))


def first_deliveries(warehouse: Warehouse) -> Table:
    """Return the target table of `stream_first_deliveries`."""
    path = f"{warehouse.path}/first_deliveries"
    schema = schemas.extend(schemas.INPUT_SCHEMAS["fund_nav"], origin=schemas.LINEAGE)
    return Table(
        warehouse.spark, path, schema, "price_date", PRICE_KEY, layout=warehouse.layout
    )


def stream_first_deliveries(
    landing: LandingZone, warehouse: Warehouse, days: int = LOOK_BACK_DAYS
) -> StreamingQuery:
    """Keep the earliest delivery of each price that arrived within `days`, and quarantine invalid and late ones.

    Watermark-based deduplication would keep whichever duplicate is read first, so keys are deduplicated
    against the target table instead.
    """
    table = first_deliveries(warehouse)

    def upsert_batch(incoming: DataFrame) -> WriteMetrics:
        return table.upsert(
            _EARLIEST_PRICE_POLICY.changes(
                table.read_around(table.footprint(incoming)), incoming
            ),
            PRICE_KEY,
        )

    return _stream_arrivals(landing, warehouse, "first_deliveries", upsert_batch, days)


def stream_prices(
    landing: LandingZone, warehouse: Warehouse, days: int = LOOK_BACK_DAYS
) -> StreamingQuery:
    """Merge incoming prices into the price table. Backfilling a gap also recomputes the next price's yield."""
    write_batch = partial(
        offer_prices, warehouse.table("fund_nav"), mode=_EARLIEST_PRICE_POLICY
    )
    return _stream_arrivals(landing, warehouse, "arriving_prices", write_batch, days)
