"""Tests for physical plan properties that let the jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from realyield.analysis import returns
from realyield.operators.joins import join_lookup
from realyield.plans import comparison, growth
from realyield.queries import catalog
from tests.support import get_final_plan, settings

# Simulate a large table with a few thousand rows: disable auto-broadcast and lower the skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, datasets):
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: get_final_plan(catalog()[name](spark, datasets("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "real_gap",
        "period_kpis",
        "watchlist_history",
        "purchasing_power",
        "fund_podium",
        "plan_hindsight",
        "match_funds_to_wallets",
        "fund_vs_deposits",
        "fx_premium_over_official",
        "fx_with_fallback",
        "price_gaps",
    ],
)
def test_plan_has_no_cross_join_global_window_or_python_udf(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\([^,]*(ASC|DESC|specifiedwindowframe)", plan
    )


def test_panel_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("calendar_panel")
    assert "ReadSchema: struct<wallet:string,price_date:date,nav:decimal(18,6)>" in plan
    assert "EqualTo(fx_type,Blue)" in plan and "GreaterThanOrEqual(price_date," in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [("annualized_yield", 1), ("return_histogram", 2), ("loss_risk", 2)],
)
def test_per_series_transforms_share_one_shuffle(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert (
        len(re.findall(r"WindowGroupLimit .*, Partial", plan_of("series_head_tail")))
        == 2
    )


@pytest.fixture
def crowded_plans(spark):
    """Yield skewed savings plans, half of which share one wallet and watchlist."""
    skewed_key = "IF(id % 2 = 0, 0, id % 997)"
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 20_000, numPartitions=8).selectExpr(
            "id AS plan_id",
            f"{skewed_key} AS watchlist_id",
            f"string({skewed_key}) AS wallet",
            "sqrt(id + 1) AS capital",
            "2 AS term_months",
        )


def test_skew_join_applies_when_lookup_is_aggregated_by_join_key(crowded_plans):
    counts_df = crowded_plans.groupBy("wallet").count()
    assert "skew=true" in get_final_plan(
        join_lookup(crowded_plans, counts_df, ["wallet"])
    )


def test_calculators_use_skew_join_on_wallet_and_watchlist(spark, crowded_plans):
    rates_df = crowded_plans.groupBy("wallet").agg(F.avg("capital").alias("annual_pct"))
    watchlists_df = spark.range(997).selectExpr(
        "id AS watchlist_id", "array(string(id)) AS wallets"
    )
    assert "skew=true" in get_final_plan(
        growth.lump_sum_schedule(crowded_plans, rates_df)
    )
    ranked_df = comparison.compare_followed(crowded_plans, watchlists_df, rates_df)
    assert re.search(r"skew=true.*watchlist_id", get_final_plan(ranked_df))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of intermediate results written during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_load_metrics_does_not_hash_partition_response_bodies(plan_of, written_plans):
    (body_scan_plan,) = [
        plan for plan in (plan_of("load_metrics"), *written_plans) if "body#" in plan
    ]
    assert "hashpartitioning" not in body_scan_plan


def test_series_catalog_scans_each_table_once(plan_of, written_plans):
    plans = "".join([plan_of("series_catalog"), *written_plans])
    assert plans.count("fund_nav.parquet") == plans.count("fx_history.parquet") == 1


def test_correlation_matrix_tiles_only_wallet_vectors(spark, datasets, monkeypatch):
    input_dfs = []
    original_fn = returns.correlation_matrices
    monkeypatch.setattr(
        returns,
        "correlation_matrices",
        lambda *args: input_dfs.append(args[0]) or original_fn(*args),
    )
    catalog()["correlation_matrix"](spark, datasets("sf0.001"))
    assert {row.kind for row in input_dfs[0].select("kind").collect()} == {"fund"}
