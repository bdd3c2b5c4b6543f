"""Incremental writes to the price table that keep yields up to date, at a cost proportional to the batch."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis.yields import (
    has_valid_price,
    with_refreshed_yields,
    with_yields,
)
from realyield.operators.calendar import date_literal
from realyield.operators.merge import (
    MERGE_ACTION,
    RECOMPUTED,
    REPLACED,
    FirstWriteWins,
    keep_first,
)
from realyield.session import materialize
from realyield.sinks.footprint import PruningFilter
from realyield.sinks.table import Table, WriteMetrics
from realyield.sinks.versions import VersionStore, label_of
from realyield.sources.responses import LOOK_BACK_DAYS

PRICE_KEY = schemas.KEYS["fund_nav"]

_LAST_PRICES_SCHEMA = schemas.struct(
    fund=schemas.TEXT, price_date=schemas.DATE, nav=schemas.NAV
)
# Version label prefix for a write that deferred computing yields. The suffix is the earliest affected date.
_PENDING_YIELDS_PREFIX = "yields-due-"


def closing_prices(
    table: Table, month: date, funds: PruningFilter | None = None
) -> DataFrame:
    """Return each fund's last valid price before `month`, given as the first day of the month.

    The result for all funds is cached alongside the table, labeled with the latest version of the data it covers.
    Any change to that data invalidates the entry, and the next month's result needs only one more month of prices.
    If `funds` has a key filter, only the matching row groups are read and nothing is cached; the result covers at
    least those funds.
    """
    cache = VersionStore(table.spark, f"{table.path}/closing_prices")
    parts = table.parts()
    fund_filter = funds if funds and funds.key_filter is not None else None

    def build_cache_label(cutoff: date) -> str:
        return f"{cutoff}.{max((part.version for part in parts if part.first_day < cutoff), default='')}"

    cutoff_by_version = {
        version: date.fromisoformat(label_of(version).partition(".")[0])
        for version in cache.complete()
    }
    valid_versions = {
        cutoff: version
        for version, cutoff in cutoff_by_version.items()
        if label_of(version) == build_cache_label(cutoff)
    }
    start = max((cutoff for cutoff in valid_versions if cutoff <= month), default=None)
    cached_prices = cache.read(
        [valid_versions[start]] if start else [], _LAST_PRICES_SCHEMA
    )
    cached_prices = fund_filter.narrow(cached_prices) if fund_filter else cached_prices
    if start == month:
        return cached_prices
    prices = (
        table.read(start, month, fund_filter)
        .where(has_valid_price())
        .select(*_LAST_PRICES_SCHEMA.names)
        .union(cached_prices)
    )
    latest_prices = (
        prices.groupBy("fund")
        .agg(F.max(F.struct("price_date", "nav")).alias("last"))
        .select("fund", "last.*")
    )
    if fund_filter:
        return latest_prices
    writer = latest_prices.sortWithinPartitions("fund").write.options(
        **table.layout.writer_options("fund")
    )
    new_version = cache.add(writer, build_cache_label(month))
    cache.retire(set(cutoff_by_version).difference(valid_versions.values()))
    return cache.read([new_version], _LAST_PRICES_SCHEMA)


def append_without_yields(table: Table, prices: DataFrame) -> WriteMetrics:
    """Append `prices` without modifying existing rows. The next `write_prices` call backfills their yields."""
    first_day = (
        date.min
        if table.is_as_given()
        else min(table.footprint(prices).days, default=date.min)
    )
    return table.append(prices, f"{_PENDING_YIELDS_PREFIX}{first_day}")


def _earliest_pending_yield_date(table: Table) -> date | None:
    if table.is_as_given():
        return date.min
    pending_labels = takewhile(
        lambda label: label.startswith(_PENDING_YIELDS_PREFIX),
        map(label_of, reversed(table.versions())),
    )
    return min(
        (
            date.fromisoformat(label.removeprefix(_PENDING_YIELDS_PREFIX))
            for label in pending_labels
        ),
        default=None,
    )


def _read_prices_since(
    table: Table, month: date, funds: PruningFilter | None = None
) -> DataFrame:
    """Read prices from `month` onward, plus the `closing_prices` needed to compute each fund's first yield."""
    return table.read(month, keys_of=funds).unionByName(
        closing_prices(table, month, funds), allowMissingColumns=True
    )


def _merge_with_yields(
    existing: DataFrame, changes: PruningFilter, mode: FirstWriteWins
) -> DataFrame:
    """Merge `changes` into the `existing` prices and compute yields.

    Provisional yields are always recomputed, because they may be based on a price that has since been replaced.
    Only rows on or after the earliest changed date can be replaced, so older rows skip the join with `changes`.
    """
    if not mode.provisional:
        return with_refreshed_yields(mode.merged(existing, changes.rows))
    price_date = F.col("price_date")
    start_date = date_literal(min(changes.days, default=date.max))
    recent = materialize(
        mode.merged(existing.where(price_date >= start_date), changes.rows), "merged"
    )
    merged = recent.unionByName(
        existing.where((price_date < start_date) | price_date.isNull()),
        allowMissingColumns=True,
    )
    return with_yields(
        merged.withColumn(
            "nav", F.when(~F.col(MERGE_ACTION).eqNullSafe(REPLACED), F.col("nav"))
        )
    )


def _affected_rows(
    table: Table, changes: PruningFilter, mode: FirstWriteWins
) -> DataFrame:
    """Return the `changes` with their yields, plus the existing rows whose yields change as a result."""
    start_date = changes.days[0]
    yield_fields = F.struct("gap_days", "annual_pct")
    merge_action = F.coalesce(MERGE_ACTION, F.lit(RECOMPUTED))
    existing = _read_prices_since(table, start_date.replace(day=1), changes).join(
        changes.rows, "fund", "left_semi"
    )
    prices = _merge_with_yields(
        existing.withColumn("before", yield_fields), changes, mode
    ).withColumn(MERGE_ACTION, merge_action)
    retained = prices.where(
        (F.col("price_date") >= date_literal(start_date))
        & (F.col(MERGE_ACTION) != REPLACED)
    )
    # The upsert replaces all rows that share a key, so if one is affected, all of them are.
    is_affected = F.max(~F.col("before").eqNullSafe(yield_fields)).over(
        Window.partitionBy(*PRICE_KEY)
    )
    return retained.withColumn("affected", is_affected).where("affected")


def write_prices(
    table: Table, changes: DataFrame, mode: FirstWriteWins, label: str = ""
) -> WriteMetrics:
    """Merge `changes` into the price table and bring all yields up to date.

    A price affects only its own yield and that of the fund's next price. So only the funds in the batch are read,
    starting at the month of its earliest price, and only buckets with a new price or a changed yield are rewritten.
    If an earlier write deferred its yields, all months from that point on are recomputed, even for an empty batch.
    """
    pending_since = _earliest_pending_yield_date(table)
    batch = table.stage(changes)
    if pending_since == date.min:
        write_metrics = table.write(
            _merge_with_yields(table.read(), batch, mode), label
        )
        if last_month := max((part.first_day for part in table.parts()), default=None):
            closing_prices(
                table, (last_month - timedelta(LOOK_BACK_DAYS)).replace(day=1)
            )
        return write_metrics
    if pending_since:
        month = min((pending_since, *batch.days)).replace(day=1)
        prices = _merge_with_yields(_read_prices_since(table, month), batch, mode)
        return table.write(
            prices.where(F.col("price_date") >= date_literal(month)), label
        )
    return table.upsert(
        _affected_rows(table, batch, mode) if batch.days else batch.rows,
        PRICE_KEY,
        label,
    )


def offer_prices(
    table: Table, offered: DataFrame, mode: FirstWriteWins, label: str = ""
) -> WriteMetrics:
    """Deduplicate the `offered` prices by key and merge them into the table using first-write-wins semantics."""
    batch = table.stage(keep_first(offered, PRICE_KEY))
    return write_prices(
        table, mode.changes(table.read_around(batch), batch.rows), mode, label
    )
