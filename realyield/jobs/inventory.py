"""Daily totals of the warehouse tables, queried through the catalog with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table name -> (date expression, main value column, column derived during the load).
MEASURE_COLUMNS = {
    "fund_nav": ("price_date", "nav", "annual_pct"),
    "fx_history": ("quote_date", "ask", "mid"),
    "fx_spot": ("DATE(loaded_at)", "ask", "mid"),
    "inflation": ("figure_date", "monthly_pct", "NULL"),
    "deposit_rates": ("rate_date", "client_rate", "NULL"),
}

DAILY_TOTALS_SQL = """
    SELECT '{table}' AS table_name, {day} AS row_date, COUNT(*) AS n_rows,
           SUM(CAST({value} AS DECIMAL(18, 6))) AS value_total, COUNT({derived}) AS n_derived
    FROM `{database}`.{table}
    GROUP BY {day}
"""


def daily_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, exact sum of the main value and count of non-null derived values per table and day.

    The tables must already be registered in `database` by `Warehouse.register`.
    """
    selects = (
        DAILY_TOTALS_SQL.format(
            database=database,
            table=table,
            day=date_expr,
            value=value_col,
            derived=derived_col,
        )
        for table, (date_expr, value_col, derived_col) in MEASURE_COLUMNS.items()
    )
    return spark.sql(" UNION ALL ".join(selects))
