"""Row-level column expressions for text and arrays. None of them requires a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column of `docs` and adjust ``n_chars``, if present, by the change in length."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    edited_df = docs.select(F.struct("*").alias("doc"), text.alias("text"))
    length_delta = F.coalesce(F.length("text") - F.length("doc.text"), F.lit(0))
    doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("n_chars", F.col("doc.n_chars") + length_delta)
    )
    return edited_df.select(doc.alias("doc")).select("doc.*")


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, normalized to spaces first because a single-character split is faster."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array under an associative `combine` (cumulative sum by default).

    Appending to an array copies it, so a plain fold is quadratic. This uses O(log n) passes instead, doubling the
    offset on each one.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), array, scan_step)

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
