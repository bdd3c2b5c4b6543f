"""Validation of landed responses without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from realyield.sinks.ledger import DeliveryLog, build_delivery_filter
from realyield.sources.records import (
    parse_records,
    get_quarantine_records,
    require_valid,
)


def validate_responses(
    payloads: DataFrame, quarantine: DeliveryLog, strict: bool = False
) -> None:
    """Write all feeds' failed responses and invalid records to `quarantine` in one pass over the response bodies.

    If `strict` is set, an invalid record raises `InvalidRecordError` instead.
    """
    records = parse_records(payloads)
    if strict:
        require_valid(records)
    quarantine.enter(
        get_quarantine_records(records), build_delivery_filter(payloads, "payload_id")
    )
