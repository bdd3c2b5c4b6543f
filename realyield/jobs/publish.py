"""Jobs that publish datasets for dashboards and reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield.analysis import dollar, market, returns, trailing
from realyield.functions.quotes import BLUE
from realyield.operators.calendar import date_literal
from realyield.operators.panel import SERIES, Panel
from realyield.plans import comparison, goals, growth
from realyield.session import materialize, run_concurrently
from realyield.sinks.editions import SnapshotStore
from realyield.sources.tables import TableProvider, read_market_tables

# Dashboard dataset -> column summed as a control total to validate the written output.
CONTROL_COLUMNS = {
    "market_panel": "level",
    "base100_race": "base100",
    "real_gap": "gap",
    "period_kpis": "best_pct",
    "trailing_rate": "annual_pct",
    "lump_sum_summary": "final_balance",
    "contribution_summary": "final_balance",
    "compare_funds": "final_balance",
    "best_worst_gap": "advantage",
    "required_contribution": "required",
    "goal_breakdown": "amount",
    "term_sensitivity": "payment",
    "lump_sum_schedule": "balance",
    "contribution_schedule": "balance",
    "goal_schedule": "balance",
    "quote_board": "ask",
}


class DatasetPublisher(SnapshotStore):
    """Publishes each dataset to a plain Parquet subfolder, replacing the old one only after the write completes."""

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _publish(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        df = build()
        with self.draft() as staging_path:
            df.write.parquet(f"{staging_path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def publish(
        self, datasets: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent datasets concurrently, and return DataFrames that read the written files."""
        published = run_concurrently(
            self.spark,
            [partial(self._publish, name, build) for name, build in datasets.items()],
        )
        return dict(zip(datasets, published))


def publish_dashboard(
    tables: TableProvider,
    path: str,
    metric: str = market.BY_PRICE,
    days: int = market.DEFAULT_WINDOW_DAYS,
    fx_type: str = BLUE,
    wallets: Sequence[str] | None = None,
) -> DataFrame:
    """Write the savings dashboard datasets and return the row count and control total of each.

    Each input is opened once, so all datasets reflect the same snapshot. Downstream datasets read the written
    output of upstream ones, so the price history is aligned to the calendar only once.
    """
    publisher = DatasetPublisher(tables.spark, path)
    plans = tables["savings_plans"]
    watchlists = tables["watchlists"]
    fx_spot = tables["fx_spot"]
    panel = market.market_panel(*read_market_tables(tables, wallets), metric)
    published = publisher.publish(
        {
            "market_panel": panel.levels,
            "quote_board": partial(dollar.quote_board, fx_spot),
        }
    )

    panel = Panel(published["market_panel"], panel.calendar, filled=True)
    published |= publisher.publish(
        {
            "trailing_rate": partial(trailing.trailing_rate, panel),
            "base100_race": partial(market.base100_race, panel, days),
            "period_kpis": partial(market.period_kpis, panel, days, fx_type),
        }
    )

    rates = published["trailing_rate"]
    published |= publisher.publish(
        {
            "lump_sum_schedule": partial(growth.lump_sum_schedule, plans, rates),
            "contribution_schedule": partial(
                growth.contribution_schedule, plans, rates
            ),
            "goal_schedule": partial(goals.goal_schedule, plans, rates),
            "real_gap": partial(market.real_gap, published["base100_race"]),
            "compare_funds": partial(
                comparison.compare_followed, plans, watchlists, rates
            ),
            "best_worst_gap": partial(
                comparison.best_worst_gap, plans, watchlists, rates
            ),
            "lump_sum_summary": partial(growth.lump_sum_summary, plans, rates),
            "contribution_summary": partial(growth.contribution_summary, plans, rates),
            "required_contribution": partial(goals.required_contribution, plans, rates),
            "goal_breakdown": partial(goals.goal_breakdown, plans, rates),
            "term_sensitivity": partial(goals.term_sensitivity, plans, rates),
        }
    )
    return _control_totals(tables.spark, published)


def _control_totals(
    spark: SparkSession, published: Mapping[str, DataFrame]
) -> DataFrame:
    # Seed a zero row per dataset so that empty datasets still appear in the result.
    dataset_names = spark.range(1).select(
        F.explode(F.lit(list(CONTROL_COLUMNS))).alias("dataset")
    )
    dfs = [dataset_names.selectExpr("dataset", "0 AS n", "0D AS control")]
    for name, column in CONTROL_COLUMNS.items():
        dfs.append(published[name].selectExpr(f"'{name}'", "1", f"double({column})"))
    totals = (F.sum("n").alias("n_rows"), F.sum("control").alias("control_total"))
    return reduce(DataFrame.union, dfs).groupBy("dataset").agg(*totals)


def publish_returns_report(
    tables: TableProvider,
    path: str,
    as_of: date,
    fx_type: str = BLUE,
    wallets: Sequence[str] | None = None,
) -> DataFrame:
    """Write the daily returns report datasets and return one summary row per asset, computed from the output."""
    publisher = DatasetPublisher(tables.spark, path)
    watchlists = tables["watchlists"]
    panel = returns.calendar_panel(*read_market_tables(tables, wallets), as_of, fx_type)
    panel = replace(panel, source=materialize(panel.observations, "observations"))
    published = publisher.publish(
        {
            "daily_returns": partial(returns.daily_returns, panel),
            "calendar_panel": panel.levels,
            "calendar_base100": partial(panel.rebased().levels, "base100"),
        }
    )
    daily_returns = published["daily_returns"]
    samples = materialize(returns.collect_return_samples(daily_returns), "samples")
    published |= publisher.publish(
        {
            "correlation_matrix": partial(
                returns.correlation_matrix, daily_returns, watchlists
            ),
            "return_density": partial(returns.return_density, samples),
            "describe_returns": partial(returns.describe_returns, samples),
            "purchasing_power": partial(returns.purchasing_power, daily_returns),
            "benchmark_correlation": partial(
                returns.benchmark_correlation, daily_returns, fx_type
            ),
            "return_histogram": partial(returns.return_histogram, samples),
            "box_stats": partial(returns.box_stats, samples),
        }
    )

    def select_final_values(dataset: str, column: str, alias: str) -> DataFrame:
        last_rows = published[dataset].where(
            F.col("panel_date") == date_literal(panel.calendar.last)
        )
        return last_rows.select(*SERIES, F.col(column).alias(alias))

    return_stats = daily_returns.groupBy(*SERIES).agg(
        F.count("*").alias("n_returns"),
        F.avg("return_pct").alias("mean_pct"),
        F.std("return_pct").alias("std_pct"),
    )
    join_keys = list(SERIES)
    return (
        return_stats.join(
            select_final_values("calendar_base100", "base100", "final_base100"),
            join_keys,
        )
        .join(
            select_final_values("purchasing_power", "power_index", "final_power"),
            join_keys,
            "left",
        )
        .join(published["box_stats"].select(*join_keys, "n_outliers"), join_keys)
        .join(
            published["benchmark_correlation"].select(*join_keys, "blue_correlation"),
            join_keys,
        )
    )
