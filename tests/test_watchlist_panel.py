"""Tests for per-watchlist panels when many watchlists share the same series."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis.watchlists import watchlist_panel
from realyield.sinks.versions import create_empty_df
from tests.support import rows, count_shuffled_bytes


def build_panel(spark, n_watchlists, wallets_expr, prices):
    watchlists_df = spark.range(n_watchlists).selectExpr(
        "id AS watchlist_id",
        "'nav' AS metric",
        "90 AS window_days",
        "string(NULL) AS fx_type",
        f"{wallets_expr} AS wallets",
    )
    prices_df = spark.createDataFrame(
        prices, "wallet string, price_date date, nav decimal(18,6)"
    )
    empty_dfs = (
        create_empty_df(spark, schemas.INPUT_SCHEMAS[name])
        for name in ("fx_history", "inflation")
    )
    return watchlist_panel(
        watchlists_df, prices_df.withColumn("fund", F.col("wallet")), *empty_dfs
    )


def test_hot_series_is_split_across_tasks_without_shuffling_a_copy_per_watchlist(spark):
    prices = [
        ("Alfa", date(2023, 1, 1) + timedelta(offset), Decimal(100 + offset))
        for offset in range(400)
    ]
    levels_df = build_panel(spark, 3000, "array('Alfa')", prices)
    partition_counts_df = levels_df.groupBy(F.spark_partition_id(), "kind").agg(
        F.count("level").alias("n")
    )
    n_levels = 3000 * 400
    assert count_shuffled_bytes(partition_counts_df) < 4 * n_levels
    totals = Counter()
    for _, kind, n in partition_counts_df.collect():
        totals[kind] += n
        assert n < 0.75 * n_levels
    assert totals == {"fund": n_levels, "inflation": n_levels}


def test_panel_dates_match_series_dates_before_and_after_unix_epoch(spark):
    offsets_by_wallet = {
        "Alfa": [-200, -65, -1, 0, 63],
        "Beta": [-129, -64, 0, 64, 127, 700],
    }
    dates = {
        offset: date(1970, 1, 1) + timedelta(offset)
        for offsets in offsets_by_wallet.values()
        for offset in offsets
    }
    prices = [
        (wallet, dates[offset], Decimal(1000 + offset))
        for wallet, offsets in offsets_by_wallet.items()
        for offset in offsets
    ]
    expected = [
        (
            wallet,
            dates[offset],
            1000.0
            + max(price_offset for price_offset in offsets if price_offset <= offset),
        )
        for wallet, offsets in offsets_by_wallet.items()
        for offset in sorted(dates)
        if offset >= -129
    ]
    levels_df = build_panel(spark, 1, "array('Alfa', 'Beta', 'Unknown')", prices).where(
        "kind = 'fund'"
    )
    assert rows(levels_df, "instrument", "panel_date", "level") == expected
