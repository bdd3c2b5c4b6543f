"""Tests for tables, delivery logs and the database copy under reruns and failures."""

import uuid
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from realyield import schemas
from realyield.sinks.layout import DAY_PARTITION
from realyield.sinks.ledger import DeliveryLog, build_delivery_filter
from realyield.sinks.table import MAX_FOLDERS_PER_DAY, RETENTION_WRITES, Table
from tests.support import day, rows

SCHEMA = schemas.struct(day=schemas.DATE, value=schemas.INT)
JANUARY, FEBRUARY, MARCH = map(day, ["2024-01-31", "2024-02-10", "2024-03-01"])


@pytest.fixture
def frame(spark):
    return lambda *data: spark.createDataFrame(list(data), SCHEMA)


@pytest.fixture
def monthly(spark, tmp_path, frame):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, date_column="day", sort_by=["value"]
    )
    table.write(frame((JANUARY, 1), (FEBRUARY, 2)))
    return table


def get_input_files(table, **bounds):
    return set(table.read(**bounds).inputFiles())


def test_new_table_is_empty_or_returns_inherited_rows(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert rows(table.read()) == []
    assert rows(replace(table, inherited=frame((MARCH, 3)).drop("value")).read()) == [
        (MARCH, None)
    ]


def test_month_overwrite_preserves_other_months_and_existing_snapshots(monthly, frame):
    snapshot_df = monthly.read()
    january_files = get_input_files(monthly, until=day("2024-02-01"))
    monthly.write(frame((FEBRUARY, 20)))
    assert rows(monthly.read()) == [(JANUARY, 1), (FEBRUARY, 20)]
    assert rows(snapshot_df) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert (
        get_input_files(monthly) - get_input_files(monthly, since=FEBRUARY)
        == january_files
    )


def test_failed_write_is_not_visible_to_readers(monthly, frame):
    failing_df = frame((FEBRUARY, 5), (MARCH, 6)).withColumn(
        "value", F.raise_error(F.lit("disk full")).cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        monthly.write(failing_df)
    assert rows(monthly.read()) == [(JANUARY, 1), (FEBRUARY, 2)]


def test_append_rejects_null_date(monthly, frame):
    with pytest.raises(Exception, match="day must not be null"):
        monthly.append(frame((None, 5)))
    assert rows(monthly.read()) == [(JANUARY, 1), (FEBRUARY, 2)]


def test_uncommitted_write_is_skipped_and_reported_as_obsolete(monthly, frame):
    frame((JANUARY, 99)).write.parquet(f"{monthly.path}/v0000000002/month=2024-01-01")
    monthly.write(frame((FEBRUARY, 20)))
    assert rows(monthly.read()) == [(JANUARY, 1), (FEBRUARY, 20)]
    obsolete = [
        str(Path(path).relative_to(monthly.path)) for path in monthly.obsolete_paths()
    ]
    assert obsolete == ["v0000000001/month=2024-02-01", "v0000000002"]


def test_upsert_rewrites_only_days_with_matched_keys(spark, monthly, frame):
    monthly.write(
        frame(
            (day("2024-01-20"), 5), (day("2024-01-21"), 6), (JANUARY, 1), (JANUARY, 4)
        )
    )
    existing_rows = rows(monthly.read())
    keys = ["day", "value"]
    monthly.upsert(frame(), keys)
    assert len(monthly.versions()) == 2

    existing_files = get_input_files(monthly)
    new_rows = [(day("2024-01-20"), 7), (MARCH, 3)]
    monthly.upsert(frame((JANUARY, 1), *new_rows), keys, label="second")
    assert rows(monthly.read()) == sorted(existing_rows + new_rows)
    assert rows(
        spark.read.parquet(*get_input_files(monthly) - existing_files)
    ) == sorted([(JANUARY, 1), (JANUARY, 4), *new_rows])
    assert rows(monthly.read_days([JANUARY, MARCH])) == [
        (JANUARY, 1),
        (JANUARY, 4),
        (MARCH, 3),
    ]
    assert rows(monthly.before("second").read()) == existing_rows


def test_small_appends_keep_folder_count_bounded_and_preserve_other_runs(
    spark, tmp_path, frame
):
    frame((JANUARY, 0)).write.parquet(
        f"{tmp_path}/v0000000001/{DAY_PARTITION}={JANUARY}"
    )
    (tmp_path / "v0000000001" / "_SUCCESS").touch()
    table = Table(spark, str(tmp_path), SCHEMA, date_column="day")
    for value in range(1, 25):
        snapshot_df = table.read()
        table.append(frame((JANUARY, value)))
        assert snapshot_df.count() == value
        assert (
            len(list(tmp_path.iterdir())) <= 1 + MAX_FOLDERS_PER_DAY + RETENTION_WRITES
        )
    assert rows(table.read()) == [(JANUARY, value) for value in range(25)]
    assert f"{tmp_path}/v0000000001" in table.obsolete_paths()


def test_full_overwrite_retains_recent_versions_and_version_before_label(
    spark, tmp_path, frame
):
    table = Table(spark, str(tmp_path), SCHEMA)
    for value in range(12):
        table.write(frame((JANUARY, value)), "run" if value == 3 else "")
    assert len(table.versions()) == 3 + RETENTION_WRITES and table.has_label("run")
    assert rows(table.before("run").read()) == [(JANUARY, 2)]
    assert rows(table.read()) == [(JANUARY, 11)]


def test_appended_rows_remain_until_month_is_overwritten(monthly, frame):
    existing_files = get_input_files(monthly)
    monthly.append(frame((JANUARY, 10), (MARCH, 30)))
    assert rows(monthly.read()) == [
        (JANUARY, 1),
        (JANUARY, 10),
        (FEBRUARY, 2),
        (MARCH, 30),
    ]
    assert existing_files < get_input_files(monthly) and monthly.obsolete_paths() == []
    monthly.write(frame((JANUARY, 11)))
    assert rows(monthly.read()) == [(JANUARY, 11), (FEBRUARY, 2), (MARCH, 30)]
    assert len(monthly.obsolete_paths()) == 2


def test_added_column_is_null_for_existing_rows(monthly):
    evolved_table = replace(monthly, schema=schemas.extend(SCHEMA, note=schemas.TEXT))
    assert rows(evolved_table.read()) == [(JANUARY, 1, None), (FEBRUARY, 2, None)]


def test_write_rejects_path_traversal_in_label(monthly, frame):
    with pytest.raises(ValueError, match="label"):
        monthly.write(frame(), label="../elsewhere")


def test_delivery_log_deduplicates_deliveries(spark, tmp_path):
    schema = schemas.struct(
        delivery_id=schemas.LONG, fetched_at=schemas.TIME, n=schemas.INT
    )
    delivery_log = DeliveryLog(spark, str(tmp_path), schema)
    first = [(1, datetime(2024, 1, 31), n) for n in (1, 2)]
    second = [(2, datetime(2024, 2, 1), 1)]
    for data, n_new in ((first + first, 2), (first + second, 1), (second, 0), ([], 0)):
        batch_df = spark.createDataFrame(data, schema)
        assert delivery_log.enter(batch_df, build_delivery_filter(batch_df)) == n_new
    assert rows(delivery_log.read()) == first + second
    assert rows(delivery_log.read(since=day("2024-02-01"))) == second
    assert len(delivery_log.table.versions()) == 2


QUOTES = [
    (JANUARY, "BLUE", None, Decimal("0.01")),
    (JANUARY, "Blue", Decimal("99999999.99"), None),
    (JANUARY, "Blue ", Decimal(1), Decimal(2)),
    (MARCH, "Ágora 😀", Decimal(3), Decimal(4)),
]
