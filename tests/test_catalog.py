"""Tests for registering stored tables in the catalog and querying them by name with SQL."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from realyield import schemas
from realyield.cli import main
from realyield.jobs import loaders
from realyield.jobs.warehouse import Warehouse
from realyield.sinks.layout import TableLayout
from realyield.sinks.table import RETENTION_WRITES, Table
from realyield.sources.tables import ParquetTableProvider
from tests.support import assert_matches_reference_sql, day, rows

SCHEMA = schemas.struct(name=schemas.TEXT, day=schemas.DATE, value=schemas.INT)
KEYS, MONDAY = ["name", "day"], day("2025-01-06")


@pytest.fixture
def database(spark):
    name = f"savings_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def figures(spark, value, n_rows):
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "string(id) AS name", f"DATE'{MONDAY}' AS day", f"{value} AS value"
    )


@pytest.fixture
def named(spark, tmp_path, database):
    table = Table(
        spark,
        str(tmp_path / "o'clock table"),
        SCHEMA,
        "day",
        KEYS,
        figures(spark, 0, 9),
        TableLayout(4),
    )
    table.name_as(f"{database}.figures")
    return table


def test_other_session_sees_each_load_without_refresh(
    spark, tmp_path, datasets, database
):
    def open_warehouse():
        return Warehouse(
            spark,
            str(tmp_path),
            ParquetTableProvider(spark, datasets("awkward")),
            TableLayout(min_buckets=2),
        )

    reader_session = spark.newSession()
    payloads_df = open_warehouse()["payloads"]
    open_warehouse().register(database)
    reader_session.sql(f"USE {database}")
    for name in schemas.STORED:
        assert rows(
            reader_session.sql(f"SELECT * FROM {name}"),
            *schemas.INPUT_SCHEMAS[name].names,
        ) == rows(open_warehouse().inputs[name])

    for batch_df in (payloads_df.where("fetched_at < '2024-12-22'"), payloads_df):
        loaders.FUNDS.load(open_warehouse(), batch_df)
        assert rows(reader_session.sql("SELECT * FROM fund_nav")) == rows(
            open_warehouse()["fund_nav"]
        )
    open_warehouse().register(database)
    prices_df = reader_session.sql("SELECT * EXCEPT (gap_days, origin) FROM fund_nav")
    assert_matches_reference_sql(prices_df, datasets("awkward"), "load_fund_prices")


def test_registered_table_has_atomic_writes_and_snapshot_reads(spark, named, database):
    snapshot_df = spark.table(f"{database}.figures")
    with pytest.raises(Exception, match="disk full"):
        named.write(
            figures(spark, 1, 9).withColumn(
                "value", F.raise_error(F.lit("disk full")).cast("int")
            )
        )
    assert rows(spark.table(f"{database}.figures"), "value") == [(0,)] * 9
    named.upsert(figures(spark, 2, 1), KEYS)
    assert rows(spark.table(f"{database}.figures"), "value") == [(0,)] * 8 + [(2,)]
    assert rows(snapshot_df, "value") == [(0,)] * 9


def test_registered_table_evolves_schema_and_drops_stale_partitions(
    spark, named, database
):
    evolved_table = replace(named, schema=schemas.extend(SCHEMA, note=schemas.TEXT))
    for value in range(RETENTION_WRITES + 4):
        evolved_table.upsert(
            figures(spark, value, 1).withColumn("note", F.lit("new")), KEYS
        )
    assert rows(spark.table(f"{database}.figures"), "note", "value") == [
        (None, 0)
    ] * 8 + [("new", RETENTION_WRITES + 3)]
    backing_tables = [
        table.name
        for table in spark.catalog.listTables(database)
        if table.tableType == "EXTERNAL"
    ]
    assert (
        max(
            spark.sql(f"SHOW PARTITIONS {database}.{name}").count()
            for name in backing_tables
        )
        <= 4 + RETENTION_WRITES + 2
    )


def test_rejects_existing_or_invalid_table_name(spark, named, database):
    spark.sql(f"CREATE VIEW {database}.theirs AS SELECT 1")
    with pytest.raises(AnalysisException, match="already exists"):
        named.name_as(f"{database}.theirs")
    assert rows(spark.table(f"{database}.theirs")) == [(1,)]
    with pytest.raises(ValueError, match="letters"):
        named.name_as(f"{database}.../elsewhere")


def test_sql_command_prints_query_result(spark, tmp_path, datasets, capsys):
    args = [
        "--data",
        datasets("awkward"),
        "--warehouse",
        str(tmp_path),
        "--database",
        "asked_by_command",
    ]
    main(["sql", *args, "SELECT max(monthly_pct) FROM asked_by_command.inflation"])
    assert "|9.00" in capsys.readouterr().out
