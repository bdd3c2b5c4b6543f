"""Attribution of changes in fund AUM to earnings and net flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.analysis.yields import has_valid_price
from realyield.functions.numbers import zero_if_tiny
from realyield.operators.series import series_window


def fund_flows(prices: DataFrame) -> DataFrame:
    """Return each fund's monthly close, with the change in AUM split into ``earnings`` and investor ``net_flow``.

    The close is the month's latest row with a valid price and positive AUM; ties go to the highest ``price_id``.
    It is compared with the previous close, even across missing months. Both metrics are null for a fund's first close.
    """
    closes = (
        prices.where(has_valid_price() & (F.col("aum") > 0))
        .groupBy("fund", F.trunc("price_date", "month").alias("month_start"))
        .agg(F.max(F.struct("price_date", "price_id", "nav", "aum")).alias("close"))
        .withColumn(
            "previous", F.lag("close").over(series_window(["fund"], "month_start"))
        )
    )
    # Subtract as decimals before casting to double, so that an unchanged price gives earnings of exactly 0.
    nav_change, aum_change = (
        (F.col("close")[name] - F.col("previous")[name]).cast("double")
        for name in ("nav", "aum")
    )
    earnings = nav_change / F.col("previous.nav") * F.col("previous.aum")
    return closes.select(
        "fund",
        "month_start",
        F.col("close.price_date").alias("close_date"),
        "close.aum",
        zero_if_tiny(earnings).alias("earnings"),
        zero_if_tiny(aum_change - earnings).alias("net_flow"),
    )
