"""Convert raw prices to panel observations, packing several days into each row.

Shuffle and sort costs scale with row count, and a series' key is larger than its price. Series are therefore shuffled
as *packs*: rows of ``kind``, ``instrument``, a ``panel_date`` and the ``levels`` for that day and the following days.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from realyield.operators.panel import SERIES
from realyield.session import repartition_by_keys

DAYS_PER_PACK = 8


def _split_sum_expressions(slot: int) -> list[str]:
    """Build one day's SQL aggregates, summing the high bits and the low 30 bits separately to avoid overflow."""
    value = f"IF(slot = {slot}, millionths, NULL)"
    aggregates = {
        "high": f"sum(shiftright({value}, 30))",
        "low": f"sum({value} & {2**30 - 1})",
        "n": f"count({value})",
    }
    return [f"{expr} AS {name}{slot}" for name, expr in aggregates.items()]


def _mean(slot: int) -> str:
    """Build the SQL for one day's mean. Integer division is used when exact, so the row count cannot affect it."""
    high = f"high{slot}"
    low = f"low{slot}"
    n = f"n{slot}"
    remainder = f"({high} % {n} * {2**30} + {low})"
    exact_mean = f"({high} div {n} * {2**30} + {remainder} div {n}) / 1e6"
    return f"IF({n} = 0, NULL, IF({remainder} % {n} = 0, {exact_mean}, (double({high}) * {2**30} + {low}) / ({n} * 1e6)))"


def pack_daily_means(prices_df: DataFrame) -> DataFrame:
    """Compute the mean ``level`` per series and day, as packs. A wallet's funds are pre-aggregated before the shuffle.

    Levels have at most twelve digits and six decimals, and are summed exactly as integer millionths. Means are thus
    independent of row order and equal prices give equal means, which matters when detecting price changes.
    """
    is_decimal = isinstance(prices_df.schema["level"].dataType, DecimalType)
    slotted_df = prices_df.selectExpr(
        *SERIES,
        "panel_date",
        f"pmod(unix_date(panel_date), {DAYS_PER_PACK}) AS slot",
        f"bigint({'level * 1000000' if is_decimal else 'rint(level * 1e6)'}) AS millionths",
    )
    slots = range(DAYS_PER_PACK)
    pack_start_date = F.date_sub("panel_date", "slot").alias("panel_date")
    sums_df = slotted_df.groupBy(*SERIES, pack_start_date).agg(
        *(F.expr(expr) for slot in slots for expr in _split_sum_expressions(slot))
    )
    return sums_df.selectExpr(
        *SERIES, "panel_date", f"array({', '.join(map(_mean, slots))}) AS levels"
    )


def pack_singly(observations: DataFrame) -> DataFrame:
    """Convert observations that are already unique per day to single-day packs, keeping any extra columns."""
    return observations.withColumn("levels", F.array("level")).drop("level")


def unpack_daily_means(*packed_dfs: DataFrame) -> DataFrame:
    """Explode packs into one row per series and day with a non-null level.

    Each series ends up in a single partition, sorted by date and ready for window functions.
    """
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), packed_dfs
    )
    extra_columns = [
        name
        for name in combined_df.columns
        if name not in (*SERIES, "panel_date", "levels")
    ]
    return (
        repartition_by_keys(combined_df, "instrument")
        .sortWithinPartitions("instrument", "kind", "panel_date")
        .selectExpr("*", "posexplode_outer(levels) AS (slot, level)")
        .where("level IS NOT NULL")
        .selectExpr(
            *SERIES, "date_add(panel_date, slot) AS panel_date", "level", *extra_columns
        )
    )
