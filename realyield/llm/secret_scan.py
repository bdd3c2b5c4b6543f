"""Secret detection based on known credential patterns and high-entropy strings.

A candidate is a long run of characters from one character class. It is flagged if the Shannon entropy of any
sliding window reaches the class's threshold, so padding or a prefix cannot hide a key. An allow-list first strips
known false positives. The scan uses only built-in Spark functions and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.llm import spans
from realyield.llm.columns import let, text_or_empty, with_text


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of an ASCII `alphabet` in which any `window` has at least `min_bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# About 99% of random strings that are exactly one window long reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.35),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.6
    ),
)

_NAME_PART = "[A-Z]?[a-z]{2,}+|[A-Z][aeoy]|[AIOU][a-z]|[A-Z]{2,}+(?![a-z])|(?<![A-Za-z])[a-z]?[0-9]++(?![A-Za-z])"


def _build_prefix_pattern(sequence: str, at_least: int = 8) -> str:
    """Build a regex that matches the longest prefix of `sequence`, requiring `at_least` characters."""
    suffix = sequence[at_least:]
    return (
        sequence[:at_least]
        + "".join(f"(?:{character}" for character in suffix)
        + ")?" * len(suffix)
    )


# Matches of these patterns are stripped from a candidate before it is scored.
ALLOW_LIST = (
    rf"^(?:{_NAME_PART}|[/_-])++[0-9]{{0,4}}$",  # words and numbers, alone or as an identifier or path
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # a UUID
    r"(?i)example|placeholder|changeme|redacted|your_",  # a placeholder
    "(?i)"
    + "|".join(
        map(
            _build_prefix_pattern, (string.digits, string.ascii_lowercase, "qwertyuiop")
        )
    ),  # a common sequence
    r"^sha(?:256|384|512)-.*",  # a Subresource Integrity checksum
)

_ASSIGNED_VALUE = "[A-Za-z0-9+/_.=-]+"
RULES = (
    spans.Rule(
        "assign",
        rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?{_ASSIGNED_VALUE}""",
        lambda value: F.length(
            F.regexp_extract(value, rf"""[:=]\x20*["']?({_ASSIGNED_VALUE})""", 1)
        )
        >= 6,
    ),
    spans.Rule("access", "AKIA[A-Z0-9]{16,}"),
    spans.Rule("hex", "[0-9a-f]{24,}"),
)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of `value`.

    `value` must have at least `window` characters. Entropy is ``log2(window) - weight / window``, where the weight is
    the sum of ``c * log2(c)`` over the symbol counts. Each step updates the counts and the weight incrementally from
    the symbols that enter and leave the window.
    """
    weights = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    weight_deltas = F.lit(
        [larger - smaller for smaller, larger in zip(weights, weights[1:])]
    )

    def build_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        removed_weight = F.when(
            outgoing >= 0, weight_deltas[counts[outgoing] - 1]
        ).otherwise(0.0)
        new_counts = F.transform(
            counts,
            lambda n, i: F.when(i == incoming, n + 1)
            .when(i == outgoing, n - 1)
            .otherwise(n),
        )
        min_weight = F.least(state["least"], F.when(outgoing >= 0, state["weight"]))
        new_state = build_state(
            new_counts,
            state["weight"] + weight_deltas[counts[incoming]] - removed_weight,
            min_weight,
        )
        return F.when(incoming == outgoing, state).otherwise(new_state)

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            return F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, i - window), F.lit(-1)).alias("leaves"),
            )

        return F.transform(symbols, build_step)

    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    initial_state = build_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
    )
    min_weight = F.aggregate(
        let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda acc: F.least(acc["least"], acc["weight"]),
    )
    return math.log2(window) - min_weight / window


def _find_high_entropy_strings(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def compute_entropy(value: Column) -> Column:
        return F.when(
            F.length(value) >= char_class.window,
            F.round(peak_entropy(value, char_class.alphabet, char_class.window), 6),
        )

    def score_match(match: Column) -> Column:
        # Apply the allow-list twice: once a placeholder is stripped, the remainder may match a whole-string pattern.
        stripped = F.regexp_replace(
            F.regexp_replace(match["value"], allow_pattern, ""), allow_pattern, ""
        )
        return spans.span(match, char_class.kind, let(stripped, compute_entropy))

    escaped_alphabet = re.escape(char_class.alphabet)
    candidates = spans.find_matches(
        text, f"(?<![{escaped_alphabet}])[{escaped_alphabet}]{{{char_class.window},}}+"
    )
    return F.filter(
        F.transform(candidates, score_match),
        lambda span: span["score"] >= char_class.min_bits,
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the spans matched by `RULES`, plus high-entropy spans not contained in them, scored by peak entropy."""
    rule_spans = [rule.spans(text) for rule in RULES]
    entropy_spans = [
        _find_high_entropy_strings(text, char_class, allow_list)
        for char_class in classes
    ]
    return spans.merge_spans(
        rule_spans + entropy_spans, [detector.kind for detector in (*RULES, *classes)]
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array for each row, with spans sorted by start and then by detector order.

    Null or empty text has no spans. Rows are scanned independently, so null and duplicate ids pass through.
    """
    return docs.select(
        "doc_id", secret_spans(text_or_empty(), classes, allow_list).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret with a label for its kind, preserving all rows and columns. Null text stays null."""
    return with_text(
        docs,
        spans.redact(F.col("text"), secret_spans(text_or_empty(), classes, allow_list)),
    )
