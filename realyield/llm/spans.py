"""Finding, listing and redacting spans of a text with built-in functions only.

A span is a struct of ``start``, ``end`` and ``kind``. Positions count code points from 0, and the end is
exclusive. The spans of a text stay in its row as an array, and no step is quadratic in their number.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from realyield.llm.columns import let, prefix_scan

CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of `pattern`, which must not match the empty text.

    Each is a struct of ``start``, ``end``, its ``value``, and the text ``before`` and ``after`` it as far as
    the neighbouring match. Positions follow from the lengths of the matches and of the gaps between them.
    """

    def place(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: place(values, gaps),
        ),
    )


def span(match: Column, kind: Column | str, score: Column | None = None) -> Column:
    """A match as a span. One without a ``score`` was found ``by_rule``."""
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(score is None).alias("by_rule"),
        F.lit(score).cast("double").alias("score"),
    )


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are spans of one kind, unless they fail a check of their value."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull

    def spans(self, text: Column) -> Column:
        valid = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.transform(valid, lambda match: span(match, self.kind))


def _sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda one: F.struct(F.array(*key(one)).alias("key"), one.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def merge_spans(lists: Sequence[Column], kinds: Sequence[str]) -> Column:
    """Several arrays of spans as one, ordered by start and then by kind as listed.

    Spans found by rule all stay. A scored span goes if it lies within another span; of equal ones the
    highest score stays, and then the kind that is listed first.
    """

    def outermost(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], F.greatest),
            lambda reach: F.filter(
                ordered,
                lambda one, i: one["by_rule"] | (i == 0) | (one["end"] > reach[i - 1]),
            ),
        )

    def as_listed(one: Column) -> list[Column]:
        return [one["start"], F.array_position(F.lit(list(kinds)), one["kind"])]

    def widest_first(one: Column) -> list[Column]:
        return [one["start"], -one["end"], -one["score"], *as_listed(one)]

    return _sort_spans_by(
        let(_sort_spans_by(F.concat(*lists), widest_first), outermost), as_listed
    )


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """`text` with each of its `spans`, ordered by start, replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first. A null text stays null.
    """

    def rewrite(found: Column, wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def up_to(one: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(one["kind"]), F.lit("]"))
            return F.when(
                one["start"] >= reach[i],
                F.concat(between(reach[i], one["start"]), label),
            )

        return F.concat_ws(
            "",
            F.transform(found, up_to),
            between(F.element_at(reach, -1), F.length(text)),
        )

    def replace(found: Column) -> Column:
        reach = prefix_scan(F.concat(F.array(F.lit(0)), found["end"]), F.greatest)
        # With four bytes to a character, a slice is found without walking the text from its start.
        rewritten = let(
            F.encode(text, "UTF-32"),
            lambda wide: let(reach, lambda ends: rewrite(found, wide, ends)),
        )
        return F.when(F.size(found) > 0, rewritten).otherwise(text)

    return let(spans, replace)
