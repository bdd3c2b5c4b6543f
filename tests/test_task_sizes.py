"""Tests that panel sorts scale with input size by adding tasks rather than increasing task size."""

import re

from realyield import schemas, session
from realyield.analysis import market
from realyield.queries.defaults import AS_OF
from realyield.sinks.versions import create_empty_df
from tests.support import get_final_plan, rows


def prices(spark, n_funds):
    prices_df = spark.range(n_funds * 20, numPartitions=1).selectExpr(
        f"md5(string(id % {n_funds})) AS fund",
        f"md5(string(id % {n_funds})) AS wallet",
        f"DATE'{AS_OF}' - int(id div {n_funds}) AS price_date",
        "CAST(1000 + pmod(hash(id), 100000) / 1e6 AS DECIMAL(18, 6)) AS nav",
    )
    return session.materialize(prices_df, "prices")


def test_rate_panel_scales_sort_partitions_without_changing_levels(spark, monkeypatch):
    def compute_levels():
        return market.asset_panel(
            prices_df,
            create_empty_df(spark, schemas.INPUT_SCHEMAS["fx_history"]),
            market.BY_RATE,
        ).levels()

    prices_df = prices(spark, 500)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    expected = rows(compute_levels())
    monkeypatch.setattr(
        session,
        "SOURCE_BYTES_PER_TASK",
        1.1 * session.estimate_size_bytes(prices_df) / n_tasks,
        raising=False,
    )
    pre_sort_shuffles = re.findall(
        r"hashpartitioning\((fund|instrument)#\d+, (\d+)\)",
        get_final_plan(compute_levels()),
    )
    assert set(pre_sort_shuffles) == {
        ("fund", str(n_tasks)),
        ("instrument", str(n_tasks)),
    }
    assert rows(compute_levels()) == expected


def test_join_does_not_inflate_source_size_estimate(spark):
    prices_df = prices(spark, 5)
    assert session.get_source_size_bytes(
        prices_df.join(prices_df, "fund")
    ) == 2 * session.estimate_size_bytes(prices_df)
