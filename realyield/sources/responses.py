"""Classify raw HTTP responses and identify the requests that need a retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.json_values import array_elements, parse_with_checksum
from realyield.functions.quotes import STANDARD_TYPES
from realyield.session import repartition_small_scan

FUNDS = "funds"
FX_HISTORY = "fx_history"
FX_SPOT = "fx_spot"
INFLATION = "inflation"
DEPOSITS = "deposits"

OUTCOMES = ("ok", "empty", "no_data", "http_error", "malformed")
FAILED_OUTCOMES = ("http_error", "malformed")

# Each poll requests fund prices for the poll date and the previous nine days.
LOOK_BACK_DAYS = 10


def is_within_look_back(days: int = LOOK_BACK_DAYS) -> Column:
    """Check whether ``price_date`` is in the `days`-day window ending on the date of ``fetched_at``, inclusive."""
    return F.datediff(F.to_date("fetched_at"), "price_date").between(0, days - 1)


def with_outcome(payloads: DataFrame, record_type: str = "struct<>") -> DataFrame:
    """Add each response's ``outcome`` and, if it is valid, its ``parsed`` body and ``elements`` of `record_type`."""
    # JSON allows duplicate keys, with the last value winning. By default Spark rejects the whole body.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    status = F.col("http_status")
    body = F.col("body")
    elements = F.col("elements")
    outcome = (
        F.when(status == 404, "no_data")
        .when(status.isNull() | (status >= 400), "http_error")
        .when(elements.isNull(), "malformed")
        .when(F.size(elements) == 0, "empty")
        .otherwise("ok")
    )
    return (
        repartition_small_scan(payloads)
        .withColumn("parsed", F.when(status < 400, parse_with_checksum(body)))
        .withColumn("elements", array_elements(F.col("parsed"), body, record_type))
        .withColumn("outcome", outcome)
    )


def route(payloads: DataFrame) -> DataFrame:
    """Return one row per response with its ``outcome`` and ``n_records``, excluding the body.

    Bodies are dropped before deduplication to keep them out of that shuffle.
    """
    columns = (
        "payload_id",
        "source_id",
        "feed",
        "request_key",
        "fetched_at",
        "outcome",
    )
    return (
        with_outcome(payloads)
        .select(*columns, F.array_size("elements").alias("n_records"))
        .distinct()
    )


def build_request_manifest(
    payloads: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return the expected requests of each source's daily poll, with their latest outcome and a retry flag."""
    run_keys = ["source_id", "feed", "run_date"]
    run_date = F.to_date("fetched_at").alias("run_date")
    multi_request_payloads = payloads.where(F.col("feed").isin(FUNDS, FX_HISTORY))

    price_dates = F.sequence(F.date_sub("run_date", days - 1), "run_date")
    expected_keys = F.when(
        F.col("feed") == FUNDS,
        F.transform(price_dates, lambda day: F.translate(day.cast("string"), "-", "/")),
    ).otherwise(F.lit(list(STANDARD_TYPES)))
    runs = multi_request_payloads.select("source_id", "feed", run_date).distinct()
    expected_requests = runs.withColumn("request_key", F.explode(expected_keys))

    latest_outcome = F.max_by("outcome", F.struct("fetched_at", "payload_id"))
    response_summary = (
        route(multi_request_payloads)
        .groupBy("source_id", "feed", run_date, "request_key")
        .agg(F.count("*").alias("n_responses"), latest_outcome.alias("outcome"))
    )
    return (
        expected_requests.join(response_summary, [*run_keys, "request_key"], "left")
        .fillna({"n_responses": 0, "outcome": "missing"})
        .withColumn("needs_retry", F.col("outcome").isin("missing", *FAILED_OUTCOMES))
    )
