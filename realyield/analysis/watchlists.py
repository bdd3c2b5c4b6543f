"""Dashboard metrics for each user's watchlist: their selected wallets, FX type, metric and period.

A watchlist is joined once to each of its series, stored as an array of levels. The array is sliced to the
user's window before it is exploded, so the daily output rows are never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.inflation import same_month_index
from realyield.analysis.instruments import (
    ASSET_KINDS,
    FUND,
    FX,
    INFLATION,
    INFLATION_NAME,
    dollar_name,
    is_inflation,
)
from realyield.analysis.market import (
    BY_PRICE,
    BY_RATE,
    DEFAULT_WINDOW_DAYS,
    METRICS,
    asset_levels,
    best_return,
)
from realyield.functions.rates import change_pct
from realyield.functions.text import label_lookup, format_percent
from realyield.operators import day_sets
from realyield.operators.calendar import Calendar, date_literal
from realyield.operators.joins import salted_join, join_lookup
from realyield.operators.panel import SERIES, Panel
from realyield.operators.series import (
    group_by_series,
    series_window,
    collect_values_by_date,
)
from realyield.session import materialize, spread

# Display labels, keyed by whether the user's best instrument beat inflation.
STATUS_LABELS = {True: "🟢 Ganando", False: "🔴 Perdiendo"}


def followed_wallets() -> Column:
    """Return a watchlist's distinct wallet names as a non-null array."""
    return F.coalesce(F.array_distinct(F.array_compact("wallets")), F.array())


def _calendar_value_by_metric(
    panels: Mapping[str, Panel], value_fn: Callable[[Calendar], Column]
) -> Column:
    metric = F.col("metric")
    return F.coalesce(
        *(
            F.when(metric == name, value_fn(panel.calendar))
            for name, panel in panels.items()
        )
    )


def _with_defaults(watchlists: DataFrame) -> DataFrame:
    window_days = F.when(F.col("window_days") >= 1, F.col("window_days")).otherwise(
        DEFAULT_WINDOW_DAYS
    )
    metric = F.when(F.col("metric") == BY_RATE, BY_RATE).otherwise(BY_PRICE)
    return watchlists.withColumns({"metric": metric, "window_days": window_days})


def _with_window(watchlists: DataFrame, panels: Mapping[str, Panel]) -> DataFrame:
    """Fill in default settings and add ``start``, the calendar position at which the window begins."""
    start = _calendar_value_by_metric(
        panels, lambda calendar: calendar.trailing_position(F.col("window_days"))
    )
    return _with_defaults(watchlists).withColumn("start", start)


def _followed_assets(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist into one row for its FX type, even if null, and one row per wallet."""
    instruments = F.concat(F.array(dollar_name("fx_type")), followed_wallets())
    exploded = watchlists.select(
        "*", F.posexplode(instruments).alias("slot", "instrument")
    ).drop("fx_type", "wallets")
    return exploded.withColumn("kind", F.when(F.col("slot") == 0, FX).otherwise(FUND))


def _union_panel_curves(panels: Mapping[str, Panel], *kinds: str) -> DataFrame:
    metric_curves = (
        panel.of_kind(*kinds).curves().withColumn("metric", F.lit(name))
        for name, panel in panels.items()
    )
    return reduce(DataFrame.unionByName, metric_curves)


def _window_return(levels_column: str) -> Column:
    return change_pct(F.element_at(levels_column, -1), F.get(levels_column, "start"))


def watchlist_kpis(watchlists: DataFrame, panels: Mapping[str, Panel]) -> DataFrame:
    """Compute each watchlist's KPIs: inflation, FX return and best-performing instrument.

    `panels` maps each metric to its market panel.
    """
    followed = _followed_assets(_with_window(watchlists, panels))
    returns = join_lookup(
        followed, _union_panel_curves(panels, *ASSET_KINDS), ["metric", *SERIES], "left"
    ).withColumn("return_pct", _window_return("levels"))
    asset_kpis = returns.groupBy("watchlist_id", "metric", "start").agg(
        F.count("levels").alias("n_instruments"),
        F.max(F.when(F.col("kind") == FX, F.col("return_pct"))).alias("fx_pct"),
        best_return(F.lit(True)).alias("best"),
    )
    # Safe to broadcast: there is only one inflation curve per metric.
    inflation = F.broadcast(_union_panel_curves(panels, INFLATION))
    inflation_pct = _window_return("levels")
    return asset_kpis.join(inflation, "metric").select(
        "watchlist_id",
        "n_instruments",
        inflation_pct.alias("inflation_pct"),
        F.coalesce("fx_pct", F.lit(0.0)).alias("fx_pct"),
        F.col("best.instrument").alias("best_instrument"),
        F.col("best.return_pct").alias("best_pct"),
        (F.col("best.return_pct") > inflation_pct).alias("winning"),
    )


def format_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format the output of `watchlist_kpis` as display strings, including excess returns over inflation."""
    inflation_pct = F.col("inflation_pct")
    return kpis.select(
        "watchlist_id",
        format_percent(inflation_pct).alias("inflation_text"),
        format_percent("fx_pct").alias("fx_text"),
        format_percent(F.col("fx_pct") - inflation_pct).alias("fx_excess_text"),
        "best_instrument",
        format_percent("best_pct").alias("best_text"),
        format_percent(F.col("best_pct") - inflation_pct).alias("best_excess_text"),
        label_lookup(F.col("winning"), STATUS_LABELS, None).alias("status_text"),
    )


def watchlist_history(watchlists: DataFrame, panels: Mapping[str, Panel]) -> DataFrame:
    """Return base-100 curves for inflation and each series in a watchlist, with each series' gap to inflation."""
    windows = _with_window(watchlists, panels)
    # Safe to broadcast: there is only one inflation curve per metric.
    inflation = _union_panel_curves(panels, INFLATION)
    assets = join_lookup(
        _followed_assets(windows),
        _union_panel_curves(panels, *ASSET_KINDS),
        ["metric", *SERIES],
    )
    window_levels = F.slice(
        "levels", F.col("start") + 1, F.size("levels") - F.col("start")
    ).alias("levels")
    columns = ("watchlist_id", "metric", "start", *SERIES, window_levels)
    curves = assets.select(*columns).unionByName(
        windows.join(F.broadcast(inflation), "metric").select(*columns)
    )

    position = F.col("start") + F.col("offset")
    base100 = F.try_divide("level", F.get("levels", 0)) * 100
    inflation_base100 = (
        F.try_divide(F.get("inflation", position), F.get("inflation", "start")) * 100
    )
    return (
        spread(curves, "watchlist_id", "instrument")
        .join(
            F.broadcast(inflation.select("metric", F.col("levels").alias("inflation"))),
            "metric",
        )
        .select("*", F.posexplode("levels").alias("offset", "level"))
        .select(
            "watchlist_id",
            *SERIES,
            _calendar_value_by_metric(
                panels, lambda calendar: calendar.date_at(position)
            ).alias("panel_date"),
            base100.alias("base100"),
            F.when(~is_inflation(), base100 - inflation_base100).alias("gap"),
        )
    )


def watchlist_alerts(watchlists: DataFrame, panels: Mapping[str, Panel]) -> DataFrame:
    """Return an alert for each watchlist's first date with a full window, and whenever ``winning`` changes."""
    followed = _followed_assets(_with_defaults(watchlists))
    assets = join_lookup(
        followed, _union_panel_curves(panels, *ASSET_KINDS), ["metric", *SERIES]
    )
    # Safe to broadcast: there is only one inflation curve per metric.
    inflation = F.broadcast(
        _union_panel_curves(panels, INFLATION).select(
            "metric", F.col("levels").alias("inflation")
        )
    )
    elapsed_days = _calendar_value_by_metric(
        panels, lambda calendar: F.datediff("alert_date", date_literal(calendar.first))
    )
    start = _calendar_value_by_metric(
        panels,
        lambda calendar: calendar.position(F.date_sub("alert_date", "window_days")),
    )
    beats_inflation = F.col("winning")
    return (
        spread(assets, "watchlist_id")
        .select("*", F.posexplode("levels").alias("position", "level"))
        .withColumn(
            "alert_date",
            _calendar_value_by_metric(
                panels, lambda calendar: calendar.date_at(F.col("position"))
            ),
        )
        .where(elapsed_days >= F.col("window_days"))
        .withColumn("start", start)
        .withColumn("return_pct", change_pct("level", F.get("levels", "start")))
        .groupBy("watchlist_id", "alert_date", "metric", "position", "start")
        .agg(best_return(F.lit(True)).alias("best"))
        .join(inflation, "metric")
        .withColumn(
            "inflation_pct",
            change_pct(F.get("inflation", "position"), F.get("inflation", "start")),
        )
        .withColumn("winning", F.col("best.return_pct") > F.col("inflation_pct"))
        .withColumn(
            "was_winning",
            F.lag(beats_inflation).over(series_window(["watchlist_id"], "alert_date")),
        )
        .where(~beats_inflation.eqNullSafe(F.col("was_winning")))
        .select(
            "watchlist_id",
            "alert_date",
            beats_inflation,
            *(F.col("best")[name].alias(f"best_{name}") for name in SERIES),
            F.col("best.return_pct").alias("best_pct"),
            "inflation_pct",
        )
    )


def _build_daily_histories(levels: DataFrame) -> DataFrame:
    """Collect each series' observed ``days`` and its daily ``levels``, forward-filled from the first day to the last."""
    observations = F.sort_array(F.collect_list(F.struct("panel_date", "level"))).alias(
        "steps"
    )
    repeat_count_expr = (
        "coalesce(datediff(get(steps, i + 1).panel_date, step.panel_date), 1)"
    )
    daily_levels_expr = f"flatten(transform(steps, (step, i) -> array_repeat(step.level, {repeat_count_expr}))) AS levels"
    return (
        group_by_series(levels, SERIES)
        .agg(observations)
        .selectExpr(*SERIES, "steps.panel_date AS days", daily_levels_expr)
    )


def watchlist_panel(
    watchlists: DataFrame,
    fund_nav: DataFrame,
    fx_history: DataFrame,
    inflation: DataFrame,
) -> DataFrame:
    """Build a panel per watchlist, using only its own series' dates and indexing inflation from its first date.

    Watchlists with the same start date share an inflation index, so there is at most one index per day. Each
    watchlist's dates are joined to its series as a bitmap, which avoids shuffling the levels once per watchlist.
    """
    metric_histories = (
        _build_daily_histories(asset_levels(fund_nav, fx_history, metric)).withColumn(
            "metric", F.lit(metric)
        )
        for metric in METRICS
    )
    histories = materialize(
        reduce(DataFrame.union, metric_histories).withColumn("since", F.get("days", 0)),
        "histories",
    )
    series_key = ["metric", *SERIES]
    observed_days = histories.select(
        *series_key,
        "since",
        F.element_at("days", -1).alias("until"),
        F.explode("days").alias("day"),
    )
    series_day_sets = day_sets.union_day_sets(
        observed_days.select("*", *day_sets.encode_day("day")),
        series_key,
        "since",
        "until",
    )
    followed = _followed_assets(_with_defaults(watchlists)).select(
        "watchlist_id", *series_key
    )
    bitmap_blocks = spread(
        join_lookup(followed, series_day_sets, series_key), "watchlist_id"
    ).select("*", F.inline("days"))
    calendars = day_sets.union_day_sets(
        bitmap_blocks, ["watchlist_id"], "since", "until"
    ).withColumnRenamed("since", "first_date")
    calendars = materialize(calendars, "calendars")

    def align_to_calendars(
        watchlist_calendars: DataFrame, curves: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        level = F.get(
            "levels", F.least(F.datediff("panel_date", "since"), F.size("levels") - 1)
        )
        return (
            day_sets.explode_day_sets(
                salted_join(watchlist_calendars, curves, join_keys, "watchlist_id"),
                "panel_date",
            )
            .where(F.col("panel_date") >= F.col("first_date"))
            .select("watchlist_id", *SERIES, "panel_date", level.alias("level"))
        )

    date_ranges = calendars.groupBy("first_date").agg(F.max("until").alias("last_date"))
    grouped_index = same_month_index(date_ranges, "first_date", inflation).groupBy(
        "first_date"
    )
    inflation_curves = grouped_index.agg(
        collect_values_by_date("level", "index_date").alias("levels")
    )
    inflation_columns = {
        "kind": F.lit(INFLATION),
        "instrument": F.lit(INFLATION_NAME),
        "since": F.col("first_date"),
    }
    assets = align_to_calendars(
        followed.join(calendars, "watchlist_id"), histories.drop("days"), series_key
    )
    return assets.union(
        align_to_calendars(
            calendars, inflation_curves.withColumns(inflation_columns), ["first_date"]
        )
    )
