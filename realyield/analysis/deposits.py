"""Term deposit rates compared across banks, against inflation and against funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realyield.analysis.inflation import (
    filter_compoundable_rates,
    latest_monthly_inflation,
)
from realyield.analysis.yields import YIELD_LIMIT, non_null_yields
from realyield.functions.numbers import clamp, zero_if_tiny
from realyield.functions.rates import (
    DAYS_PER_YEAR,
    MONTHS_PER_YEAR,
    monthly_to_daily_factor,
    renewed_monthly_pct,
)
from realyield.operators.joins import join_by_date, join_lookup
from realyield.operators.ranking import top_n_per_group
from realyield.operators.series import (
    cumulative_product,
    exact_mean,
    series_window,
    cumulative_window,
)
from realyield.session import materialize

# Yield histogram buckets per unit of log growth. Each bucket covers at most about a thousand distinct rates.
BUCKETS_PER_LOG_UNIT = 64
# Standard deposit term.
TERM_DAYS = 30


def _daily_max_rates(rates: DataFrame, rate_column: str, *keys: str) -> DataFrame:
    """Return each bank's highest ``offered_rate`` per day. A rate of 0 means no offer and is excluded."""
    valid_rates = rates.where(F.isnotnull("bank") & (F.col(rate_column) > 0))
    return valid_rates.groupBy("rate_date", *keys, "bank").agg(
        F.max(rate_column).alias("offered_rate")
    )


def _median_rates(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact median rate per group from the bank count of each rate rather than from per-bank rows."""
    market_window = Window.partitionBy(*keys)
    running_count = F.col("reached")
    midpoint = F.col("n_banks") / 2
    return (
        offers.groupBy(*keys, "offered_rate")
        .count()
        .withColumns(
            {
                "n_banks": F.sum("count").over(market_window),
                "reached": F.sum("count").over(market_window.orderBy("offered_rate")),
            }
        )
        .where(
            (running_count >= midpoint) & (running_count - F.col("count") <= midpoint)
        )
        .groupBy(*keys, "n_banks")
        .agg(exact_mean("offered_rate").alias("median_rate"))
    )


def best_offers(deposit_rates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top daily offers for clients and non-clients, with each market's bank count and median rate."""
    rate_columns = (
        F.col("client_rate").alias("client"),
        F.col("non_client_rate").alias("non_client"),
    )
    by_audience = deposit_rates.unpivot(
        ["rate_date", "bank"], list(rate_columns), "audience", "rate"
    )
    offers = _daily_max_rates(by_audience, "rate", "audience")
    market_keys = ["rate_date", "audience"]
    top_offers = top_n_per_group(
        offers, market_keys, [F.desc("offered_rate"), "bank"], top_n
    )
    return join_by_date(
        top_offers, _median_rates(offers, market_keys), market_keys, "left"
    ).select(*market_keys, "place", "bank", "offered_rate", "n_banks", "median_rate")


def real_return(deposit_rates: DataFrame, inflation: DataFrame) -> DataFrame:
    """Compare each bank's mean client rate per month, as a monthly percentage, with that month's inflation."""
    monthly_rates = (
        _daily_max_rates(deposit_rates, "client_rate")
        .groupBy("bank", F.trunc("rate_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            (exact_mean("offered_rate") * 100 / MONTHS_PER_YEAR).alias("deposit_pct"),
        )
    )
    excess_pct = zero_if_tiny(
        F.col("deposit_pct") - F.col("inflation_pct").cast("double"), 1e-9
    )
    return (
        join_by_date(
            monthly_rates, latest_monthly_inflation(inflation), "month_start", "left"
        )
        .select(
            "bank",
            "month_start",
            "n_days",
            "deposit_pct",
            F.col("monthly_pct").alias("inflation_pct"),
        )
        .withColumn("excess_pct", excess_pct)
        .withColumn("winning", F.col("excess_pct") > 0)
    )


def _expand_renewal_terms(offers: DataFrame, term_days: int) -> DataFrame:
    """Explode each offer into one row per term opening before the bank's next offer, avoiding a daily forward fill."""
    bank_window = series_window(["bank"], "rate_date")
    first_day = F.first("rate_date").over(bank_window)
    day_offset = F.datediff("rate_date", first_day)
    next_offset = F.coalesce(
        F.datediff(F.lead("rate_date").over(bank_window), first_day), day_offset + 1
    )
    first_term = F.ceil(day_offset / term_days).cast("int") + 1
    last_term = F.ceil(next_offset / term_days).cast("int")
    return (
        offers.withColumns(
            {"first_day": first_day, "first_term": first_term, "last_term": last_term}
        )
        .where(F.col("first_term") <= F.col("last_term"))
        .withColumn("term_no", F.explode(F.sequence("first_term", "last_term")))
        .withColumn(
            "opened_on", F.date_add("first_day", (F.col("term_no") - 1) * term_days)
        )
    )


def _term_inflation(inflation: DataFrame, term_days: int) -> DataFrame:
    """Compute the term's ``price_growth`` per ``opened_on`` date; null if any month it spans has no inflation data."""
    daily_factors = latest_monthly_inflation(
        filter_compoundable_rates(inflation)
    ).select(
        F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("day"),
        monthly_to_daily_factor(F.col("monthly_pct")).alias("factor"),
    )
    return (
        daily_factors.withColumn(
            "opened_on", F.explode(F.sequence(F.date_sub("day", term_days - 1), "day"))
        )
        .groupBy("opened_on")
        .agg(
            F.when(F.count("*") == term_days, F.product("factor")).alias("price_growth")
        )
    )


def simulate_rollover(
    deposit_rates: DataFrame, inflation: DataFrame, term_days: int = TERM_DAYS
) -> DataFrame:
    """Compute the ``balance`` per bank and term of a deposit of 100 that is rolled over with its interest.

    The deposit opens on the date of the bank's first client offer and renews until the date of its last. Each term
    earns simple interest at the latest rate as of its opening date. ``inflation_level`` is the initial 100 adjusted
    for inflation to the end of the term. It is null from the first term that spans a month with no inflation data.
    """
    if term_days < 1:
        raise ValueError("A term lasts at least one day.")
    term_window = series_window(["bank"], "term_no")
    price_growth = F.col("price_growth")
    growth_factor = 1 + F.col("offered_rate").cast("double") * term_days / DAYS_PER_YEAR
    has_inflation_data = F.count(price_growth).over(
        cumulative_window(term_window)
    ) == F.col("term_no")
    renewals = _expand_renewal_terms(
        _daily_max_rates(deposit_rates, "client_rate"), term_days
    )
    levels = join_by_date(
        renewals, _term_inflation(inflation, term_days), "opened_on", "left"
    ).select(
        "bank",
        "term_no",
        "opened_on",
        "offered_rate",
        (100 * cumulative_product(growth_factor, term_window)).alias("balance"),
        F.when(
            has_inflation_data, 100 * cumulative_product(price_growth, term_window)
        ).alias("inflation_level"),
    )
    return levels.withColumn("real_gap", F.col("balance") - F.col("inflation_level"))


def _yield_bucket(yield_pct: Column) -> Column:
    return F.floor(
        F.log1p(F.greatest(yield_pct, F.lit(0.0)) / 100) * BUCKETS_PER_LOG_UNIT
    )


def _build_yield_histogram(bank_yields: DataFrame) -> DataFrame:
    """Build a daily histogram of bank yields, with one row per bucket (``rung``) up to the highest non-empty one.

    ``steps`` holds the bucket's distinct yields with their bank counts. ``n_above`` counts the banks in higher buckets.
    """
    # Fund yields never reach the limit, so bank yields above it can be clamped to a single value.
    clamped_pct = clamp(F.col("bank_pct"), 0.0, YIELD_LIMIT)
    bucket = F.col("rung")
    desc_window = Window.partitionBy("price_date").orderBy(F.desc("rung"))
    non_empty_buckets = (
        bank_yields.groupBy("price_date", clamped_pct.alias("pct"))
        .agg(F.sum("count").alias("n"))
        .repartition("price_date")
        .groupBy("price_date", _yield_bucket(F.col("pct")).alias("rung"))
        .agg(F.collect_list(F.struct("pct", "n")).alias("steps"), F.sum("n").alias("n"))
        .withColumns(
            {
                "n_above": F.sum("n").over(desc_window) - F.col("n"),
                "lowest": F.lead(bucket, 1, -1).over(desc_window) + 1,
            }
        )
    )
    # Backfill each empty bucket from the next non-empty one above it. Counts stay correct as all its yields are higher.
    return non_empty_buckets.select(
        "price_date",
        F.explode(F.sequence("lowest", bucket)).alias("rung"),
        "steps",
        "n_above",
    )


def rank_funds_against_banks(
    fund_nav: DataFrame, deposit_rates: DataFrame
) -> DataFrame:
    """For each fund and day, count the banks with a higher yield on a deposit that is renewed monthly.

    To avoid a fund-by-bank join or a per-day sort of funds, bank yields are aggregated into a histogram of
    narrow buckets and each fund is joined to the single bucket that contains its yield.
    """
    bank_yields = (
        _daily_max_rates(deposit_rates, "client_rate")
        .groupBy(F.col("rate_date").alias("price_date"), "offered_rate")
        .count()
        .withColumn("bank_pct", renewed_monthly_pct(F.col("offered_rate")))
    )
    bank_yields = materialize(bank_yields, "bank-yields")
    daily_stats = bank_yields.groupBy("price_date").agg(
        F.sum("count").alias("n_banks"), F.max("bank_pct").alias("best_bank_pct")
    )
    annual_pct = F.col("annual_pct")
    funds = join_by_date(
        non_null_yields(fund_nav), daily_stats, "price_date"
    ).withColumn("rung", _yield_bucket(annual_pct))
    n_banks_higher = F.expr(
        "aggregate(steps, n_above, (total, step) -> total + IF(step.pct > annual_pct, step.n, 0))"
    )
    return join_lookup(
        funds, _build_yield_histogram(bank_yields), ["price_date", "rung"], "left"
    ).select(
        "fund",
        "price_date",
        annual_pct,
        "n_banks",
        F.coalesce(n_banks_higher, F.lit(0)).alias("n_banks_higher"),
        "best_bank_pct",
    )
