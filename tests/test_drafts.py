"""Tests that a load commits all of its writes atomically. All banks and values are synthetic."""

import uuid
from datetime import datetime

import pytest

from realyield import schemas
from realyield.jobs import loaders
from realyield.jobs.loaders import LoadMetrics
from realyield.jobs.warehouse import Warehouse
from realyield.sinks.ledger import DeliveryLog
from realyield.sinks.table import Table
from tests.support import rows


def test_draft_is_visible_only_to_writer_until_published(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        schemas.struct(id=schemas.LONG),
        inherited=spark.range(1, numPartitions=1),
    )
    table_name = f"default.numbers_{uuid.uuid4().hex}"
    table.name_as(table_name)
    table.draft().write(spark.range(3, numPartitions=1))
    draft = table.draft()
    draft.write(spark.range(2, numPartitions=1))
    assert [
        df.count() for df in (draft.read(), table.read(), spark.table(table_name))
    ] == [2, 1, 1]

    Table.publish(draft)
    assert [
        df.count() for df in (draft.read(), table.read(), spark.table(table_name))
    ] == [2, 2, 2]
    assert table.obsolete_paths() == [
        f"{tmp_path}/v0000000001_as-given/whole=all",
        f"{tmp_path}/v0000000002",
    ]


def test_delivery_log_failure_commits_nothing_and_retry_reports_full_metrics(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_enter = DeliveryLog.enter
    response = (
        1,
        1,
        "deposits",
        None,
        datetime(2025, 1, 10),
        200,
        '[{"entidad": "Uno"}, "junk"]',
    )
    payloads_df = spark.createDataFrame([response], schemas.INPUT_SCHEMAS["payloads"])

    def fail_on_loaded_responses(delivery_log, *entries):
        if delivery_log.schema == schemas.DELIVERIES:
            raise ConnectionError
        return original_enter(delivery_log, *entries)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DeliveryLog, "enter", fail_on_loaded_responses)
        loaders.DEPOSITS.load(warehouse, payloads_df)
    assert (
        warehouse["deposit_rates"].isEmpty()
        and warehouse.quarantine("deposits").read().isEmpty()
    )

    assert loaders.DEPOSITS.load(warehouse, payloads_df) == LoadMetrics(
        "deposit_rates", 1, 1, 0, 0, 1, 1
    )
    assert rows(warehouse["deposit_rates"], "bank") == [("Uno",)]
    for delivery_log in (
        warehouse.quarantine("deposits"),
        warehouse.loaded_responses("deposits"),
    ):
        assert rows(delivery_log.read(), "delivery_id") == [(1,)]
