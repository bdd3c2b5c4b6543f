"""Daily refresh that runs all five loaders as a single restartable job."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.functions.text import label_lookup
from realyield.jobs.loaders import (
    FUNDS,
    FX_HISTORY,
    INFLATION,
    LOADERS,
    LoadMetrics,
    parsed_once,
)
from realyield.jobs.warehouse import Warehouse
from realyield.session import run_concurrently

logger = logging.getLogger(__name__)

REPORT_METRICS = ("n_responses", "n_failed", "n_rejected", "rows_before", "rows_after")


def load_all(
    warehouse: Warehouse, payloads: DataFrame, run_id: str, strict: bool = False
) -> list[LoadMetrics]:
    """Load `payloads` into all five tables sequentially and return the metrics of each load.

    `run_id` identifies this batch of responses, e.g. by date. A failed step leaves its table unchanged
    and aborts the run. Rerunning with the same id skips the loads that already ingested responses.
    """
    if not run_id:
        raise ValueError("A refresh needs a run id")
    pending_feeds = [
        feed
        for feed in LOADERS
        if not warehouse.loaded_responses(feed).table.has_label(run_id)
    ]
    if not pending_feeds:
        return []
    logger.info("Run %s: loading %s", run_id, ", ".join(pending_feeds))
    with parsed_once(payloads, pending_feeds) as records:
        return [
            LOADERS[feed].load_records(warehouse, records, strict, label=run_id)
            for feed in pending_feeds
        ]


def daily_refresh(
    warehouse: Warehouse, payloads: DataFrame, run_id: str, strict: bool = False
) -> DataFrame:
    """Run `load_all` and return a report with one row per step. Restarting the run does not change the report."""
    load_all(warehouse, payloads, run_id, strict)
    return _build_load_report(warehouse, payloads, run_id)


def refresh_market(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Load only the market panel's three source tables. They are independent, so they load concurrently."""
    loaders = (FUNDS, FX_HISTORY, INFLATION)
    with parsed_once(payloads, [loader.feed for loader in loaders]) as records:
        run_concurrently(
            warehouse.spark,
            [partial(loader.load_records, warehouse, records) for loader in loaders],
        )


def _build_load_report(
    warehouse: Warehouse, payloads: DataFrame, run_id: str
) -> DataFrame:
    """Compute load metrics from the persisted tables and quarantine, regardless of which attempt wrote them."""
    join_keys = ["feed", "delivery_id"]
    received = (
        payloads.where(F.col("feed").isin(*LOADERS))
        .select("feed", "payload_id")
        .toDF(*join_keys)
        .distinct()
    )
    quarantined = reduce(
        DataFrame.union, (warehouse.quarantine(feed).read() for feed in LOADERS)
    )
    metric_dfs = [
        received.selectExpr("feed", "'n_responses' AS measure"),
        quarantined.join(received, join_keys, "left_semi").selectExpr(
            "feed", "IF(record_index IS NULL, 'n_failed', 'n_rejected') AS measure"
        ),
        # Add a placeholder row per feed so that steps with no rows still appear in the report.
        warehouse.spark.range(1).select(F.explode(F.lit(list(LOADERS))), F.lit("")),
    ]
    for feed, loader in LOADERS.items():
        table = warehouse.table(loader.table_name)
        metric_dfs.append(
            table.before(run_id).read().select(F.lit(feed), F.lit("rows_before"))
        )
        metric_dfs.append(table.read().select(F.lit(feed), F.lit("rows_after")))

    feed = F.col("feed")
    step_no = label_lookup(
        feed, {name: number for number, name in enumerate(LOADERS, 1)}, None
    )
    table_name = label_lookup(
        feed, {name: loader.table_name for name, loader in LOADERS.items()}, None
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("feed")
        .agg(
            *(
                F.count_if(F.col("measure") == name).alias(name)
                for name in REPORT_METRICS
            )
        )
        .select(
            step_no.alias("step_no"), table_name.alias("table_name"), *REPORT_METRICS
        )
        .orderBy("step_no")
    )
