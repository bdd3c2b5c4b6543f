"""Scalability tests for yields under data skew and rate-based windows over long histories."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from realyield import schemas
from realyield.analysis import market, trailing
from realyield.analysis.yields import with_yields
from realyield.operators.panel import Panel
from realyield.queries.defaults import AS_OF
from realyield.sinks.versions import create_empty_df
from realyield.sources.tables import ParquetTableProvider, read_market_tables
from tests.support import assert_same_rows, rows, count_shuffled_rows


@pytest.mark.parametrize("n_days", [1, 50])
def test_skewed_fund_is_split_across_partitions_without_changing_yields(spark, n_days):
    prices = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 'Grande', string(id % 101)) AS fund",
        f"DATE'{AS_OF}' - int(IF(id % 2 = 0 AND id > 20, id div 2 % {n_days}, id % 60)) AS price_date",
        "CAST(IF(id % 100 = 14, 0, nullif(100 + id % 7 / 100, 100)) AS DECIMAL(18, 6)) AS nav",
    )
    partitioned_rows = rows(
        with_yields(prices, rows_per_task=500).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:-1] for row in partitioned_rows] == rows(with_yields(prices))
    assert (
        max(Counter(row[-1] for row in partitioned_rows if row[0] == "Grande").values())
        <= 500
    )


@pytest.mark.parametrize(
    "window", [market.base100_race, market.period_kpis, trailing.trailing_rate]
)
def test_rate_based_window_shuffle_size_is_independent_of_history_length(spark, window):
    def measure_shuffle(n_days):
        prices = spark.range(0, 40 * n_days, numPartitions=2).selectExpr(
            "string(id % 40) AS fund",
            "string(id % 20) AS wallet",
            f"DATE'{AS_OF}' - int(id / 40) AS price_date",
            "CAST(1000 - id / 1000 AS DECIMAL(18, 6)) AS nav",
        )
        empty_quotes = create_empty_df(spark, schemas.INPUT_SCHEMAS["fx_history"])
        return count_shuffled_rows(
            window(market.asset_panel(prices, empty_quotes, market.BY_RATE))
        )

    assert measure_shuffle(200) == measure_shuffle(1000) < 40 * 150


@pytest.mark.parametrize("days", [0, 9, 500])
def test_rate_based_window_matches_full_history_compounding(spark, datasets, days):
    prices, *benchmarks = read_market_tables(
        ParquetTableProvider(spark, datasets("repeated_keys"))
    )
    # One fund changes wallets just inside the window, and one wallet has no valid prices.
    wallet_override = F.when(
        (F.col("fund") == "Beta Ahorro") & (F.col("price_date") > AS_OF - timedelta(8)),
        "Alfa",
    )
    prices = prices.withColumns(
        {
            "wallet": F.coalesce(wallet_override, "wallet"),
            "nav": F.expr("IF(fund = 'Breve', NULL, nav)"),
        }
    )
    panel = market.market_panel(prices, *benchmarks, market.BY_RATE)
    full_panel = Panel(panel.observations, panel.calendar)
    assert_same_rows(
        rows(market.base100_race(panel, days)),
        rows(market.base100_race(full_panel, days)),
    )
    assert_same_rows(
        *(
            rows(market.real_returns(p, days).drop("winning"))
            for p in (panel, full_panel)
        )
    )
