"""Loaders for the five feeds. Each merges one feed's responses into its table using that table's write mode.

==============  =============  =======================================================
Feed            Table          Write mode
==============  =============  =======================================================
``deposits``    deposit_rates  Last write wins
``fx_spot``     fx_spot        A source's latest valid response replaces its snapshot
``fx_history``  fx_history     First write wins
``inflation``   inflation      Last write wins, with creation and update timestamps
``funds``       fund_nav       First write wins; yields are recomputed
==============  =============  =======================================================

A load prunes its reads using the batch's keys, rewrites only the buckets that change, and returns `LoadMetrics`.
Loads are idempotent: replaying the same responses writes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield import schemas
from realyield.functions.quotes import mid_price
from realyield.jobs.prices import PRICE_KEY, offer_prices
from realyield.jobs.warehouse import Warehouse
from realyield.operators import merge
from realyield.operators.merge import FirstWriteWins
from realyield.session import materialize, run_concurrently, scratch_scope
from realyield.sinks.ledger import build_delivery_filter
from realyield.sinks.table import Table, WriteMetrics
from realyield.sources import offers, responses
from realyield.sources.records import (
    get_first_row_per_response,
    parse_records,
    get_quarantine_records,
    require_valid,
)

logger = logging.getLogger(__name__)

QUOTE_KEY = schemas.KEYS["fx_history"]
RATE_KEY = schemas.KEYS["deposit_rates"]


class LoadMetrics(NamedTuple):
    """Counts for one load, collected during its writes so that no extra scan is needed.

    `n_responses` counts new responses, valid or not. `n_updated` counts existing keys that were overwritten, and
    `n_removed` any other rows that were deleted; a new snapshot counts as inserted and the old one as removed.
    `n_written` counts the rows written to new files.
    """

    table_name: str
    n_responses: int
    n_inserted: int
    n_updated: int
    n_removed: int
    n_quarantined: int
    n_written: int


@contextmanager
def parsed_once(payloads: DataFrame, feeds: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the records of `feeds`, materialized in scratch space during the load so each body is parsed only once.

    Each feed is parsed with its own fields into separate files, so a filter on ``feed`` skips the other feeds' files.
    """

    def parse_feed(feed: str) -> DataFrame:
        return materialize(
            parse_records(payloads, [feed]).drop("feed"), "records"
        ).withColumn("feed", F.lit(feed))

    with scratch_scope(payloads.sparkSession):
        feed_records = run_concurrently(
            payloads.sparkSession,
            [partial(parse_feed, feed) for feed in dict.fromkeys(feeds)],
        )
        yield reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), feed_records
        )


@dataclass(frozen=True)
class Batch:
    """A batch of parsed `records` to write to `table`."""

    warehouse: Warehouse
    table: Table
    records: DataFrame
    provisional: bool
    label: str

    def stored_around(self, incoming: DataFrame) -> DataFrame:
        return self.table.read_around(self.table.footprint(incoming))


def _write_quotes(
    batch: Batch, changes: DataFrame, keys: Sequence[str]
) -> WriteMetrics:
    """Upsert quote `changes`. The first load also backfills mid prices for the pre-existing quotes."""
    if not batch.table.is_as_given():
        return batch.table.upsert(changes, keys, batch.label)
    quotes = merge.upsert(batch.table.read(), materialize(changes, "changes"), keys)
    mid = F.coalesce("mid", mid_price(F.col("bid"), F.col("ask")))
    return batch.table.write(quotes.withColumn("mid", mid), batch.label)


def _write_funds(batch: Batch) -> WriteMetrics:
    incoming = offers.extract_fund_prices(
        batch.records, batch.warehouse["wallet_rules"]
    )
    return offer_prices(
        batch.table, incoming, FirstWriteWins(PRICE_KEY, batch.provisional), batch.label
    )


def _write_fx_history(batch: Batch) -> WriteMetrics:
    incoming = offers.fx_history(batch.records)
    changes = FirstWriteWins(QUOTE_KEY, batch.provisional).changes(
        batch.stored_around(incoming), incoming
    )
    if batch.provisional:
        return _write_quotes(batch, changes, QUOTE_KEY)
    return _write_quotes(batch, changes.drop("origin"), ())


def _write_fx_spot(batch: Batch) -> WriteMetrics:
    incoming = offers.fx_spot(batch.records)
    snapshots = merge.select_newer_snapshots(
        batch.stored_around(incoming), incoming, "source_id", ["fx_type"]
    )
    return _write_quotes(batch, snapshots, ["source_id"])


def _write_inflation(batch: Batch) -> WriteMetrics:
    upserts = merge.build_audited_upserts(
        batch.table.read(), offers.inflation(batch.records), ["figure_date"]
    )
    return batch.table.upsert(upserts, ["figure_date"], batch.label)


def _write_deposits(batch: Batch) -> WriteMetrics:
    incoming = offers.deposit_rates(batch.records)
    return batch.table.upsert(
        merge.select_last_write_rows(batch.stored_around(incoming), incoming, RATE_KEY),
        RATE_KEY,
        batch.label,
    )


@dataclass(frozen=True)
class Loader:
    """Loads one feed into its target table, adding `derived_columns` to the table's input schema."""

    feed: str
    table_name: str
    derived_columns: tuple[str, ...]
    write: Callable[[Batch], WriteMetrics]

    def load(
        self,
        warehouse: Warehouse,
        payloads: DataFrame,
        strict: bool = False,
        provisional: bool = False,
    ) -> LoadMetrics:
        """Quarantine this feed's invalid records, merge the rest into the table and mark its `payloads` as loaded.

        With `strict`, an invalid record fails the load before anything is written. `provisional` is for
        streaming; see `FirstWriteWins`. The three writes run concurrently and are committed only after all succeed.
        A failed load raises and returns no metrics.
        """
        with parsed_once(payloads, [self.feed]) as records:
            return self.load_records(warehouse, records, strict, provisional)

    def load_records(
        self,
        warehouse: Warehouse,
        records: DataFrame,
        strict: bool = False,
        provisional: bool = False,
        label: str = "",
    ) -> LoadMetrics:
        """Like `load`, but for records from `parsed_once`. New table versions are tagged with `label`."""
        records = records.where(F.col("feed") == self.feed)
        if strict:
            require_valid(records)
        response_filter = build_delivery_filter(
            get_first_row_per_response(records), "payload_id"
        )
        table = warehouse.table(self.table_name).draft()
        quarantine = warehouse.quarantine(self.feed).draft()
        loaded_responses = warehouse.loaded_responses(self.feed).draft()
        writes = (
            partial(self.write, Batch(warehouse, table, records, provisional, label)),
            partial(quarantine.enter, get_quarantine_records(records), response_filter),
            partial(
                loaded_responses.enter, response_filter.rows, response_filter, label
            ),
        )
        write_metrics, n_quarantined, n_responses = run_concurrently(
            warehouse.spark, writes
        )
        # Commit the loaded responses last, so that a load that fails mid-commit is reprocessed.
        Table.publish(quarantine.table, table, loaded_responses.table)
        change_counts = (
            write_metrics.inserted,
            write_metrics.updated,
            write_metrics.removed,
        )
        load_metrics = LoadMetrics(
            self.table_name,
            n_responses,
            *change_counts,
            n_quarantined,
            write_metrics.in_files,
        )
        logger.info("%s", load_metrics)
        return load_metrics

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the target table without the loader's internal metadata columns."""
        return warehouse[self.table_name].select(
            *schemas.INPUT_SCHEMAS[self.table_name].names, *self.derived_columns
        )


DEPOSITS = Loader(responses.DEPOSITS, "deposit_rates", (), _write_deposits)
FX_SPOT = Loader(responses.FX_SPOT, "fx_spot", ("mid",), _write_fx_spot)
FX_HISTORY = Loader(responses.FX_HISTORY, "fx_history", ("mid",), _write_fx_history)
INFLATION = Loader(responses.INFLATION, "inflation", (), _write_inflation)
FUNDS = Loader(responses.FUNDS, "fund_nav", ("annual_pct",), _write_funds)

# Keyed by feed, in the order the daily refresh runs them.
LOADERS = {
    loader.feed: loader for loader in (DEPOSITS, FX_SPOT, FX_HISTORY, INFLATION, FUNDS)
}
