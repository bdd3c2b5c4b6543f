"""Tests for the loaders and daily refresh: quarantine, idempotency, incremental loads and failure recovery."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from realyield import schemas
from realyield.jobs import loaders, upkeep
from realyield.jobs.refresh import daily_refresh
from realyield.jobs.warehouse import Warehouse
from realyield.sources.records import InvalidRecordError
from realyield.sources.tables import ParquetTableProvider
from tests.support import assert_matches_reference_sql, day, rows

NOON = datetime(2025, 1, 10, 12)


@pytest.fixture
def warehouse(spark, tmp_path, datasets):
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        ParquetTableProvider(spark, datasets("awkward")),
    )


@pytest.fixture
def blank(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_responses(spark, feed, *bodies, key=None, fetched_at=NOON):
    data = [
        (payload_id, 1, feed, key, fetched_at, 200, body)
        for payload_id, body in enumerate(bodies, 1)
    ]
    return spark.createDataFrame(data, schemas.INPUT_SCHEMAS["payloads"])


def test_load_quarantines_invalid_records_and_writes_valid_ones(spark, blank):
    # The response bodies are synthetic and intentionally invalid.
    mixed_body = '[{"entidad":"Uno","tnaClientes":"0,3"}, 7, {"tnaClientes":0.1,"tnaClientes":0.30005}, {"entidad":null}]'
    loaders.DEPOSITS.load(
        blank,
        make_responses(spark, "deposits", mixed_body, '[{"entidad":"Dos"},]', "[]"),
    )
    assert rows(loaders.DEPOSITS.read(blank)) == [
        (None, NOON.date(), 0, 0),
        ("Desconocido", NOON.date(), Decimal("0.3001"), 0),
    ]
    assert rows(
        blank.quarantine("deposits").read(),
        "delivery_id",
        "record_index",
        "reason",
        "content",
    ) == [
        (1, 0, "tnaClientes", '{"entidad":"Uno","tnaClientes":"0,3"}'),
        (1, 1, "record", "7"),
        (2, None, "malformed", '[{"entidad":"Dos"},]'),
    ]


def test_strict_mode_fails_batch_and_writes_nothing(spark, blank):
    valid = {"fecha": "2024-12-31", "valor": 2}
    invalid = {"fecha": "2024-02-30", "valor": 2}
    with pytest.raises(InvalidRecordError, match="fecha"):
        loaders.INFLATION.load(
            blank,
            make_responses(spark, "inflation", json.dumps([valid, invalid])),
            strict=True,
        )
    assert blank.table("inflation").versions() == []
    loaders.INFLATION.load(
        blank, make_responses(spark, "inflation", json.dumps([valid])), strict=True
    )
    assert rows(loaders.INFLATION.read(blank)) == [(day("2024-12-31"), 2, NOON, NOON)]


def test_load_preserves_precision_of_large_decimals(spark, warehouse):
    body = '[{"fondo":"Beta Max","vcp":999999999999.9999994,"patrimonio":123456789012345678.995}]'
    loaders.FUNDS.load(
        warehouse, make_responses(spark, "funds", body, key="2025/01/09")
    )
    assert rows(
        warehouse["fund_nav"].where("fund = 'Beta Max'"), "wallet", "nav", "aum"
    ) == [("Beta", Decimal("999999999999.999999"), Decimal("123456789012345679.00"))]


@pytest.mark.parametrize(
    "loader, name",
    [
        (loaders.FUNDS, "load_fund_prices"),
        (loaders.FX_HISTORY, "load_fx_history"),
        (loaders.FX_SPOT, "load_fx_spot"),
        (loaders.INFLATION, "load_inflation"),
        (loaders.DEPOSITS, "load_deposit_rates"),
    ],
    ids=lambda value: getattr(value, "feed", "result"),
)
def test_overlapping_and_repeated_loads_match_single_load(warehouse, loader, name):
    payloads = warehouse["payloads"]
    loader.load(warehouse, payloads.where("year(fetched_at) = 2024"))
    loader.load(warehouse, payloads)
    quarantined = rows(warehouse.quarantine(loader.feed).read())
    loader.load(warehouse, payloads)
    assert_matches_reference_sql(loader.read(warehouse), warehouse.inputs.folder, name)
    assert rows(warehouse.quarantine(loader.feed).read()) == quarantined
    assert 0 < len(quarantined) == len(set(quarantined))


def test_batch_load_does_not_overwrite_existing_rows(spark, blank):
    def make_fx_response(bid, fetched_at):
        body = json.dumps([{"fecha": "2025-01-02", "compra": bid, "venta": 10}])
        return make_responses(
            spark, "fx_history", body, key="blue", fetched_at=fetched_at
        )

    loaders.FX_HISTORY.load(blank, make_fx_response(2, datetime(2025, 1, 9)))
    files = blank["fx_history"].inputFiles()
    loaders.FX_HISTORY.load(blank, make_fx_response(4, datetime(2025, 1, 3)))
    assert rows(loaders.FX_HISTORY.read(blank)) == [
        (day("2025-01-02"), "Blue", 2, 10, 6)
    ]
    assert blank["fx_history"].inputFiles() == files
    assert len(blank.table("fx_history").versions()) == 1


def test_refresh_resumes_after_partial_failure(warehouse, monkeypatch):
    def raise_connection_error(batch):
        raise ConnectionError

    def get_version_counts():
        return [
            len(warehouse.table(loader.table_name).versions())
            for loader in loaders.LOADERS.values()
        ]

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(
            loaders.LOADERS,
            "fx_history",
            replace(loaders.FX_HISTORY, write=raise_connection_error),
        )
        daily_refresh(warehouse, warehouse["payloads"], "2025-01-03")
    assert get_version_counts() == [1, 1, 0, 0, 0]

    for _ in range(2):
        report = daily_refresh(warehouse, warehouse["payloads"], "2025-01-03")
        assert_matches_reference_sql(report, warehouse.inputs.folder, "daily_refresh")
        assert get_version_counts() == [1] * 5


def test_failed_load_leaves_table_unchanged_and_retry_counts_its_responses(
    spark, blank
):
    def simulate_disk_full(batch):
        return batch.table.write(
            batch.table.read().withColumn(
                "bank", F.raise_error("disk full").cast("string")
            )
        )

    initial_df, combined_df = (
        make_responses(
            spark, "deposits", *['[{"entidad":"Uno"},{"entidad":null}]'] * count
        )
        for count in (1, 2)
    )
    loaders.DEPOSITS.load(blank, initial_df)
    existing_rows = rows(blank["deposit_rates"])
    with pytest.raises(Exception, match="disk full"):
        replace(loaders.DEPOSITS, write=simulate_disk_full).load(blank, combined_df)
    assert rows(blank["deposit_rates"]) == existing_rows
    assert loaders.DEPOSITS.load(blank, combined_df)[1:5] == (1, 1, 1, 0)


def test_append_new_prices_is_idempotent(warehouse):
    columns = schemas.INPUT_SCHEMAS["fund_nav"].names
    existing_rows = rows(warehouse["fund_nav"], *columns)
    new_rows = rows(
        upkeep.append_new_prices(warehouse, warehouse["nav_arrivals"]), *columns
    )
    assert (
        new_rows
        and rows(upkeep.append_new_prices(warehouse, warehouse["nav_arrivals"])) == []
    )
    final_rows = rows(warehouse["fund_nav"], *columns)
    assert len(final_rows) == len(existing_rows + new_rows) and set(final_rows) == set(
        existing_rows + new_rows
    )
    reasons = {
        reason
        for (reason,) in rows(warehouse.quarantine("nav_arrivals").read(), "reason")
    }
    assert {"fund_null", "nav_invalid", "aum_overflow"} <= reasons


def test_backfill_preserves_existing_value_when_result_is_null(spark, blank):
    day1, day2 = day("2025-01-01"), day("2025-01-02")
    quotes = [
        (day1, "Blue", None, Decimal(4), Decimal(7)),
        (day2, "Blue", Decimal(2), Decimal(4), Decimal(7)),
    ]
    quote_schema = schemas.extend(
        schemas.INPUT_SCHEMAS["fx_history"], mid=schemas.QUOTE
    )
    blank.table("fx_history").write(spark.createDataFrame(quotes, quote_schema))
    assert rows(
        upkeep.backfill_quote_measures(blank), "mid", "spread", "spread_pct"
    ) == [(3, 2, 100), (7, None, None)]

    prices = [("Beta", day1, Decimal(1), 9.0), ("Beta", day2, Decimal(1), 9.0)]
    price_schema = "fund string, price_date date, nav decimal(18,6), annual_pct double"
    blank.table("fund_nav").write(spark.createDataFrame(prices, price_schema))
    assert [
        pct for _, pct in rows(upkeep.refresh_yields(blank), "price_date", "annual_pct")
    ] == [9, 0]


def test_archive_round_trips_with_sorted_files_partitioned_by_month(
    spark, tmp_path, datasets
):
    prices = ParquetTableProvider(spark, datasets("sf0.001")).read(
        "fund_nav", schemas.ARCHIVED_PRICES
    )
    archive = upkeep.PriceArchive(spark, str(tmp_path))
    archive.write(prices.repartition(5))
    march_prices = prices.where("trunc(price_date, 'month') = '2024-03-01'")
    archive.write(march_prices)
    assert (
        rows(archive.read())
        == rows(spark.read.parquet(str(tmp_path)).drop("month"))
        == rows(prices)
    )
    assert rows(archive.read(day("2024-03-01"))) == rows(march_prices) != []
    for path in tmp_path.glob("month=*/*.parquet"):
        keys = [
            (row["fund"], row["price_date"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert keys == sorted(keys)
        assert {f"month={price_date:%Y-%m}-01" for _, price_date in keys} == {
            path.parent.name
        }
