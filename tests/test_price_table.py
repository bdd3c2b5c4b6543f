"""Tests that price table yields stay current regardless of job order and that batches are processed incrementally."""

from datetime import datetime
from decimal import Decimal

import pytest

from realyield import schemas
from realyield.analysis.yields import with_yields
from realyield.jobs import loaders, upkeep
from realyield.jobs.prices import PRICE_KEY, write_prices
from realyield.jobs.warehouse import Warehouse
from realyield.operators.merge import FirstWriteWins
from realyield.queries import loading
from realyield.sinks.versions import VersionStore
from realyield.sources.arrivals import get_valid_arrivals
from realyield.sources.tables import ParquetTableProvider
from tests import sample_data
from tests.support import day, rows

YIELD_COLUMNS = (*PRICE_KEY, "nav", "gap_days", "annual_pct")
FINAL = FirstWriteWins(PRICE_KEY)
PROVISIONAL = FirstWriteWins(PRICE_KEY, provisional=True)


@pytest.fixture
def warehouse(spark, tmp_path, datasets):
    return Warehouse(
        spark, str(tmp_path), ParquetTableProvider(spark, datasets("sf0.001"))
    )


def make_arrivals(spark, *prices):
    fetched_at = datetime(2025, 3, 1)
    data = [
        (n, fetched_at, None, fund, day(price_date), nav, None, None)
        for n, (fund, price_date, nav) in enumerate(prices)
    ]
    return spark.createDataFrame(data, schemas.INPUT_SCHEMAS["nav_arrivals"])


def write(table, *prices, mode=FINAL):
    write_prices(table, get_valid_arrivals(make_arrivals(table.spark, *prices)), mode)


def assert_yields_are_current(table):
    assert rows(table.read(), *YIELD_COLUMNS) == rows(
        with_yields(table.read()), *YIELD_COLUMNS
    )


def test_load_after_append_backfills_all_yields(warehouse):
    upkeep.append_new_prices(
        warehouse, warehouse["nav_arrivals"].where("price_date < '2024-12-28'")
    )
    loaders.FUNDS.load(warehouse, warehouse["payloads"])
    assert_yields_are_current(warehouse.table("fund_nav"))


@pytest.mark.parametrize("mode", [FINAL, PROVISIONAL])
def test_empty_batch_backfills_yields_for_earlier_appends(spark, warehouse, mode):
    table = warehouse.table("fund_nav")
    for append_dates in [("2024-02-05", "2024-11-05"), ("2024-06-30", "2024-12-01")]:
        for price_date in append_dates:
            upkeep.append_new_prices(
                warehouse,
                make_arrivals(
                    spark, ("Nuevo", price_date, 1 + int(price_date[5:7]) / 100)
                ),
            )
        write(table, mode=mode)
        assert_yields_are_current(table)


def test_single_price_write_prunes_old_partitions_and_avoids_partition_rewrite(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("fund_nav")
    write(table, ("Nuevo", "2023-11-06", 1.0), ("Nuevo", "2024-12-20", 1.3))
    existing_files = set(table.read().inputFiles())
    read_paths = []
    original_read = VersionStore.read
    with monkeypatch.context() as patch:
        patch.setattr(
            VersionStore,
            "read",
            lambda self, names, schema: read_paths.extend(names)
            or original_read(self, names, schema),
        )
        write(table, ("Nuevo", "2024-12-10", 1.29))

    assert {path.partition("month=")[2] for path in read_paths} == {
        "",
        "2024-11-01",
        "2024-12-01",
    }
    written_df = spark.read.parquet(*set(table.read().inputFiles()) - existing_files)
    assert rows(written_df.where("price_date <> '2024-12-20'"), "fund", "gap_days") == [
        ("Nuevo", 400)
    ]
    assert_yields_are_current(table)


def test_late_arriving_price_replaces_stored_closing_prices(warehouse):
    table = warehouse.table("fund_nav")
    for price_date, nav in [
        ("2024-01-10", 1.0),
        ("2024-09-02", 1.2),
        ("2024-12-18", 1.3),
        ("2025-02-03", 1.4),
    ]:
        write(table, ("Nuevo", price_date, nav))
    assert_yields_are_current(table)


def test_derived_values_in_input_tables_are_preserved_when_result_is_null(
    spark, tmp_path
):
    input_queries = {
        "fund_nav": "SELECT 'A' AS fund, DATE'2025-01-02' AS price_date, 9.000000 AS annual_pct",
        "fx_history": "SELECT 'Blue' AS fx_type, DATE'2025-01-02' AS quote_date, 7D AS mid",
    }
    sample_data.write(tmp_path, {})
    for name, query in input_queries.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{name}.parquet", mode="append")
    assert rows(loading.backfill_fx_mid(spark, str(tmp_path)), "mid", "spread") == [
        (Decimal(7), None)
    ]
    assert rows(loading.backfill_yields(spark, str(tmp_path)), "annual_pct") == [(9.0,)]
    assert rows(loading.load_fund_prices(spark, str(tmp_path)), "annual_pct") == [
        (9.0,)
    ]


def test_first_streaming_batch_joins_only_affected_dates(warehouse, monkeypatch):
    table = warehouse.table("fund_nav")
    joined_dates = []
    original_merged = FirstWriteWins.merged
    existing_rows = rows(table.read(), *PRICE_KEY, "nav")

    def record_joined_dates(mode, target_df, updates_df):
        joined_dates.extend(rows(target_df, "price_date"))
        return original_merged(mode, target_df, updates_df)

    monkeypatch.setattr(FirstWriteWins, "merged", record_joined_dates)
    write(
        table,
        ("Nuevo", "2024-12-19", 1.0),
        ("Nuevo", "2024-12-20", 1.001),
        mode=PROVISIONAL,
    )
    assert min(joined_dates) == (day("2024-12-19"),)
    assert (
        rows(table.read().where("fund != 'Nuevo'"), *PRICE_KEY, "nav") == existing_rows
    )
    assert table.read().count() == len(existing_rows) + 2
    assert_yields_are_current(table)
