"""Detect periodic runs: consecutive repetitions of the same words, which are common in scraped and generated text.

A *square* is a sequence of words followed by itself, and a *run* is a maximal chain of overlapping squares with the
same smallest period. Runs are found online, one appended word at a time, by dyadic matchers (the "catchers" of
Kosolobov 2015).

Whenever a block of 2, 4, 8, ... words is completed, a matcher is created for it. It detects runs that start in the
block and continue for at least a square beyond it, by comparing the text's suffix with the words that follow the
block. A run of three or more periods meets that condition for some block about as long as its period. A matcher can
therefore expire after a few times its block's length, so only O(log n) are active and no input takes quadratic time.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.llm.batches import Columns, map_blocks
from realyield.llm.columns import select_id_and_text

_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Run(NamedTuple):
    """A periodic run. All fields are measured in words, and `start` is zero-based."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """A run is reported if it has at least `min_words` words and `min_periods` whole periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if self.min_periods < 3:
            raise ValueError("A run must have at least three periods.")

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_periods * period)

    @cached_property
    def smallest_block(self) -> int:
        """The largest power-of-two block size that fits before the last square of every reportable run."""
        min_prefix = min(
            self.shortest(period) - 2 * period
            for period in range(1, max(self.min_words, 1) + 1)
        )
        return 1 << min_prefix.bit_length() - 1

    def reach(self, block: int) -> int:
        """Return the longest period this block size must detect. Larger blocks cover longer periods."""
        return (2 * block - 1) // (self.min_periods - 2)


class _SquareMatcher:
    """Detects squares with periods up to `reach` that begin at `anchor`, the end of the matcher's block.

    The last `matched` words of the text equal the first ones from the anchor. `borders` stores the earlier non-zero
    values of `matched` (the KMP failure function), so a mismatch falls back without rescanning the text.
    """

    __slots__ = ("anchor", "reach", "matched", "borders")

    def __init__(self, anchor: int, reach: int):
        self.anchor = anchor
        self.reach = reach
        self.matched = 0
        self.borders = {}

    def advance(self, words: list) -> int:
        """Consume the last of `words` and return the period of the square it completes, or 0 if there is none."""
        word = words[-1]
        matched = self.matched
        length = len(words) - self.anchor
        while matched and words[self.anchor + matched] != word:
            matched = self.borders.get(matched, 0)
        if words[self.anchor + matched] == word:
            matched = self.borders[length] = matched + 1
        self.matched = matched
        return matched if 2 * matched == length else 0


class RunDetector:
    """Detects runs in a stream of words. A run is added to `closed` as soon as a word breaks it."""

    def __init__(self, limits: RunThresholds = RunThresholds()):
        self.limits = limits
        self.words: list[Hashable] = []
        self.catchers: list[_SquareMatcher] = []
        self.closed: list[Run] = []
        self._open_starts: dict[int, int] = {}

    def append(self, word: Hashable) -> None:
        words = self.words
        if self._open_starts:
            self._close(
                [period for period in self._open_starts if words[-period] != word]
            )
        position = len(words)
        words.append(word)
        for matcher in self.catchers:
            if (matcher.matched or words[matcher.anchor] == word) and (
                period := matcher.advance(words)
            ):
                self._merge_square(matcher.anchor, period)
        if position and not position % self.limits.smallest_block:
            self._cover_block(position)

    def finish(self) -> list[Run]:
        """Close any open runs and return all runs, sorted by start and then by period."""
        self._close(list(self._open_starts))
        return sorted(self.closed, key=lambda run: (run.start, run.period))

    def _cover_block(self, end: int) -> None:
        """Drop expired matchers and add one for the largest block ending at `end`, which covers the smaller ones."""
        self.catchers = [
            matcher
            for matcher in self.catchers
            if end - matcher.anchor < 2 * matcher.reach
        ]
        self.catchers.append(_SquareMatcher(end, self.limits.reach(end & -end)))

    def _merge_square(self, start: int, period: int) -> None:
        """Open a run for the square, extended as far left as possible, unless one with this period is already open."""
        if period not in self._open_starts:
            while start and self.words[start - 1] == self.words[start - 1 + period]:
                start -= 1
            self._open_starts[period] = start

    def _close(self, periods: Iterable[int]) -> None:
        for period in periods:
            start = self._open_starts.pop(period)
            if len(self.words) - start >= self.limits.shortest(period):
                self.closed.append(Run(start, len(self.words) - start, period))


def detect_word_runs(
    words: Iterable[Hashable], limits: RunThresholds = RunThresholds()
) -> list[Run]:
    detector = RunDetector(limits)
    for word in words:
        detector.append(word)
    return detector.finish()


def _collapse_runs(words: list[bytes], runs: list[Run]) -> bytes:
    output_words, cursor = [], 0
    for first_repeat, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        output_words += words[cursor:first_repeat]
        cursor = max(cursor, end)
    return b" ".join(output_words + words[cursor:])


def _scan_block(block: pa.RecordBatch, limits: RunThresholds) -> Columns:
    def scan_text(text: bytes) -> tuple[int, list[Run], bytes]:
        words = text.split()
        runs = detect_word_runs(words, limits)
        return len(words), runs, _collapse_runs(words, runs)

    n_words, runs, collapsed = zip(
        *map(scan_text, block["text"].cast(pa.binary()).to_pylist())
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": n_words,
        "runs": runs,
        "collapsed": collapsed,
    }


def find_runs(docs: DataFrame, limits: RunThresholds = RunThresholds()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. Runs may overlap or be nested. The collapsed text drops
    every word that comes after the first period of a run and joins the rest with single spaces. A null or blank text
    has no words and collapses to an empty string, and invalid UTF-8 is replaced with U+FFFD. Rows are processed
    independently without a shuffle, so null and duplicate ids pass through.
    """
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_blocks(texts, partial(_scan_block, limits=limits), _RESULT_SCHEMA)
