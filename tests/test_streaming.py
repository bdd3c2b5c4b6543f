"""Tests that streaming results match batch results after out-of-order deliveries, a crash and a replay."""

import json
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from realyield import schemas
from realyield.jobs import loaders
from realyield.jobs.warehouse import Warehouse
from realyield.sources.tables import ParquetTableProvider
from realyield.streaming import ingest, monitors
from realyield.streaming.landing import LandingZone, replay_table
from tests.support import assert_same_rows, run_reference_sql, day, rows


@dataclass(frozen=True)
class CrashingLandingZone(LandingZone):
    """Landing zone that fails between writing a batch and committing its checkpoint, forcing a replay."""

    def start(self, apply_batch, checkpoint, through=None):
        def apply_and_crash(batch_df):
            apply_batch(batch_df)
            raise ConnectionError("made-up crash")

        return super().start(apply_and_crash, checkpoint, through)


def make_feed_stream_case(loader):
    return (
        "payloads",
        lambda landing, warehouse: ingest.stream_feed(landing, warehouse, loader),
        loader.read,
    )


def make_monitor_stream_case(monitor):
    return "payloads", monitor.start, lambda warehouse: monitor.table(warehouse).read()


def kept_deliveries(warehouse):
    return (
        ingest.first_deliveries(warehouse)
        .read()
        .selectExpr("*", "origin.*", "origin.delivery_id AS arrival_id")
    )


STREAMS = {
    "stream_fund_prices": make_feed_stream_case(loaders.FUNDS),
    "stream_fx_history": make_feed_stream_case(loaders.FX_HISTORY),
    "stream_fx_spot": make_feed_stream_case(loaders.FX_SPOT),
    "stream_inflation": make_feed_stream_case(loaders.INFLATION),
    "stream_deposit_rates": make_feed_stream_case(loaders.DEPOSITS),
    "stream_feed_health": make_monitor_stream_case(monitors.FEED_HEALTH),
    "stream_spot_daily_range": make_monitor_stream_case(monitors.SPOT_DAILY_RANGE),
    "stream_late_dedup": (
        "nav_arrivals",
        ingest.stream_first_deliveries,
        kept_deliveries,
    ),
    "stream_yield_refresh": (
        "nav_arrivals",
        ingest.stream_prices,
        lambda warehouse: warehouse["fund_nav"].selectExpr(
            "*", "origin IS NOT NULL AS is_new"
        ),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_out_of_order_delivery_and_crash(
    spark, tmp_path, datasets, name
):
    source, start_stream, read_output = STREAMS[name]
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        ParquetTableProvider(spark, datasets("awkward")),
    )
    deliveries_df = warehouse[source].coalesce(1)
    landing_path = str(tmp_path / "landing")

    deliveries_df.where("year(fetched_at) = 2025").write.parquet(landing_path)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_stream(
            CrashingLandingZone(spark, landing_path, deliveries_df.schema), warehouse
        ).awaitTermination()
    deliveries_df.write.mode("append").parquet(landing_path)
    resumed_query = start_stream(
        LandingZone(spark, landing_path, deliveries_df.schema), warehouse
    )
    resumed_query.awaitTermination()

    assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]
    expected = run_reference_sql(warehouse.inputs.folder, name)
    assert_same_rows(
        rows(read_output(warehouse), *(column[0] for column in expected.description)),
        expected.fetchall(),
    )


def test_monitor_aggregates_only_new_responses_per_batch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = LandingZone(
        spark, str(tmp_path / "landing"), schemas.INPUT_SCHEMAS["payloads"]
    )
    base_monitor = monitors.SPOT_DAILY_RANGE
    monitor = replace(
        base_monitor,
        summarize=lambda df: base_monitor.summarize(df.observe("facts", F.count("*"))),
    )

    def make_response(delivery_id, minute, *asks):
        body = json.dumps(
            [{"nombre": name, "compra": 1, "venta": ask} for name, ask in asks]
        )
        return (
            delivery_id,
            1,
            "fx_spot",
            None,
            datetime(2025, 1, 6) + timedelta(minutes=minute),
            200,
            body,
        )

    def ingest_batch(responses):
        spark.createDataFrame(responses, landing.schema).coalesce(1).write.mode(
            "append"
        ).parquet(landing.path)
        query = monitor.start(landing, warehouse)
        query.awaitTermination()
        (progress,) = query.recentProgress
        assert all(
            "rocksdbPutCount" in state.customMetrics
            for state in progress.stateOperators
        )
        return (
            progress.observedMetrics["facts"][0],
            progress.stateOperators[0].numRowsUpdated,
        )

    initial_responses = [
        make_response(n, 100 + n, ("Blue", 1000 + n), (f"Casa {n}", 5))
        for n in range(300)
    ]
    assert ingest_batch(initial_responses) == (300, 301)
    # The late response sets the daily open from its last valid quote per FX type. The duplicate response is ignored.
    late_response = make_response(
        900,
        0,
        ("Blue", 7),
        ("Casa 1", 9),
        ("Blue", 990),
        ("Blue", "s/d"),
        ("Casa 1", 0),
    )
    assert ingest_batch([late_response, initial_responses[5]]) == (1, 1)
    assert rows(
        monitor.table(warehouse)
        .read()
        .where("fx_type IN ('Blue', 'Casa 1')")
        .drop("quote_date")
    ) == [
        ("Blue", 990, 1299, 990, 1299, 301),
        ("Casa 1", 5, 5, 5, 5, 1),
    ]


def test_late_price_recomputes_next_yield_across_month_boundary(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = LandingZone(
        spark, str(tmp_path / "landing"), schemas.INPUT_SCHEMAS["nav_arrivals"]
    )

    def ingest_batch(*prices):
        data = [
            (arrival_id, datetime(2025, 2, 4), "w", "f", day(date_str), nav, None, None)
            for arrival_id, date_str, nav in prices
        ]
        spark.createDataFrame(data, landing.schema).coalesce(1).write.mode(
            "append"
        ).parquet(landing.path)
        ingest.stream_prices(landing, warehouse).awaitTermination()
        return [
            row[1:]
            for row in rows(
                warehouse["fund_nav"], "price_date", "gap_days", "annual_pct"
            )
        ]

    assert ingest_batch((1, "2025-01-30", 100.0), (2, "2025-02-03", 100.0)) == [
        (None, None),
        (4, 0),
    ]
    # The halved price makes the next yield overflow, so the stale 0 must be overwritten with null.
    assert ingest_batch((3, "2025-02-02", 50.0)) == [(None, None), (3, -100), (1, None)]


def test_late_and_invalid_prices_are_quarantined_with_reasons(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = LandingZone(
        spark, str(tmp_path / "landing"), schemas.INPUT_SCHEMAS["nav_arrivals"]
    )
    prices = [("2025-01-02", 1.0), ("2025-01-01", 1.0), ("2025-01-12", -1.0)]
    fetched_at = datetime(2025, 1, 11, 23)
    data = [
        (n, fetched_at, "w", "f", day(date_str), nav, None, None)
        for n, (date_str, nav) in enumerate(prices)
    ]
    spark.createDataFrame(data, landing.schema).write.parquet(landing.path)
    ingest.stream_first_deliveries(landing, warehouse).awaitTermination()
    assert rows(kept_deliveries(warehouse), "arrival_id") == [(0,)]
    quarantined_rows = rows(
        warehouse.quarantine("first_deliveries").read(), "delivery_id", "reason"
    )
    assert quarantined_rows == [
        (1, "outside_look_back"),
        (2, "nav_invalid,outside_look_back"),
    ]


def test_table_with_enough_files_is_replayed_in_place(spark, tmp_path, datasets):
    single_file_provider = ParquetTableProvider(spark, datasets("awkward"))
    staged_landing = replay_table(single_file_provider, "nav_arrivals")
    staged_df = spark.read.parquet(staged_landing.path)
    assert len(staged_df.inputFiles()) == 3 * staged_landing.files_per_batch
    assert rows(staged_df, "arrival_id") == rows(
        single_file_provider["nav_arrivals"], "arrival_id"
    )

    multi_file_provider = ParquetTableProvider(spark, str(tmp_path))
    staged_df.repartition(6).write.parquet(multi_file_provider.path("nav_arrivals"))
    in_place_landing = replay_table(multi_file_provider, "nav_arrivals")
    assert (in_place_landing.path, in_place_landing.files_per_batch) == (
        multi_file_provider.path("nav_arrivals"),
        2,
    )
