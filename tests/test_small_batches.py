"""Tests that small batches scan only matching row groups, rewrite only affected buckets and report metrics.

All banks, sources and values are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from realyield import schemas
from realyield.analysis.yields import with_yields
from realyield.jobs import loaders
from realyield.jobs.loaders import LoadMetrics
from realyield.jobs.prices import PRICE_KEY, offer_prices
from realyield.jobs.warehouse import Warehouse
from realyield.operators.merge import FirstWriteWins, conform_to_schema
from realyield.sinks.footprint import MAX_PUSHDOWN_KEYS
from realyield.sinks.layout import TableLayout
from realyield.sinks.table import Table
from realyield.sources.arrivals import get_valid_arrivals
from realyield.streaming import ingest
from realyield.streaming.landing import LandingZone
from tests.support import day, decoded_rows, rows

N_KEYS, BUCKETS, ROW_GROUP = 800, 4, 200
NOON = datetime(2025, 2, 3, 12)
SCHEMA = schemas.struct(name=schemas.TEXT, day=schemas.DATE, value=schemas.INT)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        layout=TableLayout(min_buckets=BUCKETS, row_group_rows=ROW_GROUP),
    )


def populate_table(warehouse, name, *columns):
    """Write one row per key ``k`` and date ``d``, for `N_KEYS` keys and 20 dates spaced three days apart."""
    grid_sql = f"SELECT id % {N_KEYS} AS k, DATE'2025-01-01' + 3 * int(id / {N_KEYS}) AS d FROM range({20 * N_KEYS})"
    table = warehouse.table(name)
    table.write(
        conform_to_schema(
            warehouse.spark.sql(grid_sql).selectExpr(*columns), table.schema
        ).to(table.schema)
    )
    return table


def poll(spark, feed, *records, key=None, number=1):
    response = (
        number,
        7,
        feed,
        key,
        NOON + timedelta(seconds=number),
        200,
        json.dumps(records),
    )
    return spark.createDataFrame([response], schemas.INPUT_SCHEMAS["payloads"])


@pytest.fixture
def scans(monkeypatch):
    """Capture every table scan planned during a test."""
    captured_scans, original_read = [], Table._read

    def read_spy(*args):
        captured_scans.append(scan := original_read(*args))
        return scan

    monkeypatch.setattr(Table, "_read", read_spy)
    return captured_scans


def get_latest_folders(table):
    return sorted(
        part.folder.partition("/")[2]
        for part in table.parts()
        if part.version == table.versions()[-1]
    )


def test_single_quote_load_prunes_row_groups_of_other_fx_types(spark, warehouse, scans):
    populate_table(
        warehouse,
        "fx_history",
        "concat('Casa', k) AS fx_type",
        "d AS quote_date",
        "1 AS bid",
        "2 AS ask",
    )
    existing_quote, late_quote = (
        {"fecha": date_str, "compra": 3, "venta": 4}
        for date_str in ("2025-01-04", "2025-01-05")
    )
    metrics = loaders.FX_HISTORY.load(
        warehouse,
        poll(spark, "fx_history", existing_quote, late_quote, "junk", key="casa17"),
    )
    assert metrics == LoadMetrics(
        "fx_history",
        1,
        n_inserted=1,
        n_updated=0,
        n_removed=0,
        n_quarantined=1,
        n_written=1,
    )
    assert 0 < sum(map(decoded_rows, scans)) <= 2 * ROW_GROUP


@pytest.mark.parametrize("provisional", [False, True])
def test_late_price_scans_only_its_fund_and_recomputes_next_yield(
    spark, warehouse, scans, provisional
):
    table = populate_table(
        warehouse,
        "fund_nav",
        "concat('Fondo', k) AS fund",
        "d AS price_date",
        "1000 + dayofyear(d) AS nav",
    )
    table.write(with_yields(table.read()))
    scans.clear()
    late_rows = [(1, NOON, None, "Fondo17", day("2025-02-01"), 1031.0, None, None)]
    arrivals_df = get_valid_arrivals(
        spark.createDataFrame(late_rows, schemas.INPUT_SCHEMAS["nav_arrivals"])
    )
    metrics = offer_prices(table, arrivals_df, FirstWriteWins(PRICE_KEY, provisional))

    # Exclude the last scan, which reads the bucket being rewritten.
    assert 0 < max(map(decoded_rows, scans[:-1])) <= 2 * ROW_GROUP
    assert (metrics.inserted, metrics.updated, metrics.recomputed, metrics.removed) == (
        1,
        0,
        1,
        0,
    )
    assert metrics.kept < 1.5 * N_KEYS / BUCKETS and len(get_latest_folders(table)) == 2
    fund_df = table.read().where("fund = 'Fondo17'").drop("origin")
    assert (
        rows(fund_df) == rows(with_yields(fund_df))
        and table.read().count() == 20 * N_KEYS + 1
    )


def test_single_rate_update_rewrites_one_bucket_of_day_partition(spark, warehouse):
    table = populate_table(
        warehouse,
        "deposit_rates",
        "concat('Banco', k) AS bank",
        "d AS rate_date",
        "0.25 AS client_rate",
    )
    metrics = loaders.DEPOSITS.load(
        warehouse, poll(spark, "deposits", {"entidad": "Banco17", "tnaClientes": 0.5})
    )
    (folder,) = get_latest_folders(table)
    assert folder.startswith("rows_of=2025-02-03_") and folder.endswith(f"of{BUCKETS}")
    assert metrics[1:5] == (1, 0, 1, 0)
    assert (
        metrics.n_written
        == spark.read.parquet(f"{table.path}/{table.versions()[-1]}").count()
        < N_KEYS / 3
    )
    assert rows(table.read().groupBy("client_rate").count()) == [
        (0.25, 20 * N_KEYS - 1),
        (0.5, 1),
    ]


def test_poll_rewrites_only_its_source_bucket_and_noop_batch_writes_nothing(
    spark, warehouse
):
    table = populate_table(
        warehouse,
        "fx_spot",
        "k AS source_id",
        "string(d) AS fx_type",
        "1 AS bid",
        "2 AS ask",
    )
    quotes_df = poll(spark, "fx_spot", {"nombre": "Blue", "compra": 3, "venta": 4})
    assert loaders.FX_SPOT.load(warehouse, quotes_df)[1:5] == (1, 1, 0, 20)
    assert (
        len(get_latest_folders(table)) == len(table.obsolete_paths()) == 1
        and len(table.parts()) == BUCKETS
    )
    assert rows(table.read().where("source_id = 7"), "fx_type", "mid") == [
        ("Blue", 3.5)
    ]
    assert table.read().count() == 20 * N_KEYS - 19

    files = set(Path(table.path).rglob("*"))
    for noop_df, n_new in [
        (quotes_df, 0),
        (quotes_df.limit(0), 0),
        (poll(spark, "fx_spot", number=2), 1),
    ]:
        assert loaders.FX_SPOT.load(warehouse, noop_df) == LoadMetrics(
            "fx_spot", n_new, 0, 0, 0, 0, 0
        )
    assert set(Path(table.path).rglob("*")) == files


def test_stream_reports_load_metrics_for_each_micro_batch(spark, tmp_path, warehouse):
    landing = LandingZone(
        spark,
        str(tmp_path / "landing"),
        schemas.INPUT_SCHEMAS["payloads"],
        files_per_batch=1,
    )
    batch_metrics = []
    december, january = (
        {"fecha": date_str, "valor": 2} for date_str in ("2024-12-31", "2025-01-31")
    )
    for number, records in [
        (1, [december]),
        (2, [december, january, january]),
        (2, [december, january, january]),
    ]:
        poll(spark, "inflation", *records, number=number).coalesce(1).write.mode(
            "append"
        ).parquet(landing.path)
    ingest.stream_feed(
        landing, warehouse, loaders.INFLATION, batch_metrics.append
    ).awaitTermination()
    assert [metrics[1:5] for metrics in batch_metrics] == [
        (1, 1, 0, 0),
        (1, 1, 1, 0),
        (0, 0, 0, 0),
    ]
    assert len(warehouse.table("inflation").versions()) == 2


@pytest.mark.parametrize("date_column", ["day", None])
def test_upserts_match_reference_dict_as_bucket_count_grows(
    spark, tmp_path, date_column
):
    rng, expected = random.Random(0), {}
    days = [day("2025-01-30") + timedelta(offset) for offset in range(3)]
    for step, (buckets, batch_size) in enumerate(
        [(1, 40), (1, 2), (2, 1), (2, 9), (8, 2), (1, 30)]
    ):
        table = Table(
            spark,
            str(tmp_path),
            SCHEMA,
            date_column,
            ["name"],
            layout=TableLayout(min_buckets=buckets),
        )
        batch = {
            (f"n{rng.randrange(20)}", rng.choice(days)): step for _ in range(batch_size)
        }
        changes_df = spark.createDataFrame(
            [(*key, value) for key, value in batch.items()], SCHEMA
        ).coalesce(1)
        metrics = table.upsert(changes_df, ["name", "day"])
        assert (metrics.inserted, metrics.updated) == (
            len(batch.keys() - expected),
            len(batch.keys() & expected),
        )
        expected |= batch
        assert rows(table.read()) == sorted(
            (*key, value) for key, value in expected.items()
        )
    assert table.parts()[0].cell.buckets == 8


def test_bucket_count_scales_with_size_for_initially_unpartitioned_table(
    spark, tmp_path
):
    source_df = spark.range(4000).selectExpr(
        "md5(string(id)) AS name", "int(id) AS value"
    )
    source_df.coalesce(1).write.parquet(f"{tmp_path}/v0000000001")
    table = Table(
        spark,
        str(tmp_path),
        SCHEMA,
        sort_by=["name"],
        layout=TableLayout(bucket_bytes=30_000),
    )
    assert [
        table.upsert(source_df.limit(1), ["name"]).in_files // 1000 for _ in range(2)
    ] == [4, 0]
    assert len(table.parts()) == 8 and rows(table.read().drop("day")) == rows(source_df)


def test_key_pushdown_is_exact_bounded_and_uses_bloom_filters(spark, tmp_path):
    edge_case_expr = (
        "explode(array(NULL, '', 'O\\'Neil \\\\', 'é😀', string(X'ff'))) AS name"
    )
    edge_case_df = spark.range(1).selectExpr(edge_case_expr)
    over_limit_df = spark.range(MAX_PUSHDOWN_KEYS + 1).selectExpr(
        "md5(string(id)) AS name"
    )
    table = Table(spark, str(tmp_path), SCHEMA, sort_by=["name"])
    table.write(edge_case_df.union(over_limit_df))
    assert table.read_around(table.footprint(edge_case_df)).count() == 5
    assert table.footprint(over_limit_df).key_filter is None

    probe = f"parquet_bloom_probe('{tmp_path}/*/*/*.parquet', 'name', '5')"
    assert duckdb.execute(f"SELECT bloom_filter_excludes FROM {probe}").fetchall() == [
        (True,)
    ]
    assert (
        decoded_rows(
            table.read_around(table.footprint(spark.sql("SELECT '5' AS name")))
        )
        == 0
    )
