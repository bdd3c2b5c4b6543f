"""Formatted statements that combine each plan's projections and alternative terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.text import format_whole_money
from realyield.plans import goals, growth

TEXT_COLUMNS = ("term_text", "amount_text", "paid_in_text", "gain_text")


def _build_section(
    name: str, df: DataFrame, line_no_column: str, **text_exprs: Column
) -> DataFrame:
    text_columns = (
        text_exprs.get(column, F.lit(None).cast("string")).alias(column)
        for column in TEXT_COLUMNS
    )
    return df.select(
        "plan_id",
        F.lit(name).alias("section"),
        F.col(line_no_column).alias("line_no"),
        *text_columns,
    )


def plan_statements(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each plan's statement lines for the ``lump_sum``, ``contribution`` and ``term`` sections, where applicable."""
    balance_text = format_whole_money("balance")
    sections = [
        _build_section(
            "lump_sum",
            growth.lump_sum_schedule(plans, rates),
            "month_no",
            amount_text=balance_text,
            gain_text=format_whole_money("gain"),
        ),
        _build_section(
            "contribution",
            growth.contribution_schedule(plans, rates),
            "month_no",
            amount_text=balance_text,
            paid_in_text=format_whole_money("paid_in"),
            gain_text=format_whole_money("interest"),
        ),
        _build_section(
            "term",
            goals.term_sensitivity(plans, rates),
            "scenario",
            term_text=F.concat("alt_months", F.lit(" meses")),
            amount_text=F.concat(format_whole_money("payment"), F.lit("/mes")),
        ),
    ]
    return reduce(DataFrame.union, sections)
