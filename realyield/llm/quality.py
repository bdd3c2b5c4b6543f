"""Quality filtering: reject documents whose character or word distribution is atypical for their language.

Each document has two histograms: one of character classes, and one of its language's most common words with a
final bin for all other words. Each is compared with the language's reference using the Jensen-Shannon distance.
References are computed from the input corpus itself, so no word lists or labels are needed.
Only built-in Spark functions are used, and only counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.llm.columns import WHITESPACE_CHARS, let, total, text_or_empty, words
from realyield.llm.common_words import common_words
from realyield.session import materialize

# Digits and lowercase or caseless letters, whitespace, uppercase letters, ordinary punctuation, emphasis, markup symbols.
# Each character counts toward the first class it matches; unmatched characters form a final catch-all class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}",
    WHITESPACE_CHARS,
    r"\p{L}",
    r""".,;:'"()\-""",
    "!?",
    "#*$%&|<>",
)
_SYMBOL_CLASS = len(CHARACTER_CLASSES) - 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least `min_words` words, at most `max_repeat_pct` percent of them in repeated trigrams, and
    histograms within `max_char_distance` and `max_word_distance` of the references. Both distance limits are
    widened by the sampling noise expected for a text of its length. A language gets its own references, based on its
    top `common_words` words, once the corpus contains at least `min_reference_words` words in that language.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25
    common_words: int = 20
    min_reference_words: int = 2000


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance (0 to 1) between two unnormalized histograms, or null if either is empty or null."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).when(p == 0, 0.0)

    def normalize(histogram: Column) -> Column:
        return let(
            total(histogram),
            lambda total_count: F.transform(
                histogram, lambda count: F.try_divide(count, total_count)
            ),
        )

    return F.sqrt(
        F.abs(
            total(
                F.zip_with(
                    normalize(counts),
                    normalize(reference),
                    lambda p, q: kl_term(p, q) + kl_term(q, p),
                )
            )
        )
        / 2
    )


def _count_character_classes(
    text: Column, classes: tuple[str, ...] = CHARACTER_CLASSES
) -> Column:
    """Count characters per class, stripping each class in turn so that only the first regex scans the full text."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda remaining: F.concat(
            F.array(F.length(text) - F.length(remaining)),
            _count_character_classes(remaining, classes[1:]),
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_adjacent_matches(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort `values` and return both elements of each adjacent pair satisfying `is_match`. An element may appear twice."""

    def match_adjacent_pairs(sorted_values: Column) -> Column:
        successors = F.slice(sorted_values, 2, F.size(sorted_values))
        return F.zip_with(
            sorted_values,
            successors,
            lambda a, b: F.when(is_match(a, b), F.array(a, b)),
        )

    return F.flatten(F.array_compact(let(F.sort_array(values), match_adjacent_pairs)))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits. Sorting
    these is cheap and leaves only a few candidates to compare word by word.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [tokens[pos], tokens[pos + 1], tokens[pos + 2]]

    def unpack_trigram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("window"), pos.alias("at")
        )

    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0)))
    packed_keys = F.transform(
        start_tokens,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos,
    )
    candidates = F.array_distinct(
        _find_adjacent_matches(
            packed_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
    )
    repeat_starts = _find_adjacent_matches(
        F.transform(candidates, unpack_trigram), lambda a, b: a["window"] == b["window"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeat_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def _count_common_words(tokens: Column, vocab: Column) -> Column:
    """Return the count of each word in `vocab`, followed by the count of out-of-vocabulary words."""

    def build_histogram(word_ids: Column) -> Column:
        counts = F.transform(
            vocab,
            lambda _, i: F.size(word_ids)
            - F.size(F.array_remove(word_ids, (i + 1).cast("long"))),
        )
        return F.concat(counts, F.array(F.size(tokens) - F.size(word_ids)))

    def lookup_word_ids(max_length: Column) -> Column:
        candidates = F.filter(tokens, lambda word: F.length(word) <= max_length)
        return F.array_remove(
            F.transform(
                candidates, lambda word: F.array_position(vocab, F.lower(word))
            ),
            0,
        )

    return let(
        let(
            F.array_max(F.transform(vocab, lambda word: F.length(word))),
            lookup_word_ids,
        ),
        build_histogram,
    )


def _compute_text_metrics(
    docs_df: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    lang = F.col("lang") if "lang" in docs_df.columns else F.lit(None)
    texts_df = docs_df.select(
        passthrough.alias("doc"),
        lang.cast("string").alias("lang"),
        text_or_empty().alias("text"),
    )
    common_words_df = materialize(
        common_words(texts_df, rules.common_words), "common-words"
    )
    text = F.col("text")
    tokens = F.col("tokens")
    char_counts = F.col("char_counts")
    tokenized_df = texts_df.join(common_words_df, "lang", "left").withColumns(
        {"tokens": words(text), "char_counts": _count_character_classes(text)}
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": total(char_counts)
        - char_counts[CHARACTER_CLASSES.index(WHITESPACE_CHARS)],
        "n_symbols": char_counts[_SYMBOL_CLASS],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    metrics_df = tokenized_df.select(
        "doc",
        "lang",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        char_counts,
        _count_common_words(tokens, F.col("common")).alias("word_counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _build_reference_histograms(
    metrics_df: DataFrame, rules: QualityRules
) -> tuple[DataFrame, Column]:
    """Return the per-language reference histograms and the character reference pooled across all languages.

    Each character class uses its median proportion across documents, which is robust to low-quality outliers.
    """
    valid_df = metrics_df.where(~F.col("base_failed")).withColumn(
        "n_chars", total(F.col("char_counts"))
    )
    proportions = (
        F.try_divide(F.col("char_counts")[i], "n_chars")
        for i in range(len(CHARACTER_CLASSES) + 1)
    )
    char_reference = F.array(
        *(F.percentile_approx(proportion, 0.5) for proportion in proportions)
    )
    word_reference = F.array_compact(
        F.array(
            *(F.sum(F.get("word_counts", i)) for i in range(rules.common_words + 1))
        )
    )
    references_df = (
        valid_df.groupBy("lang")
        .agg(
            char_reference.alias("char_reference"),
            word_reference.alias("word_reference"),
            F.sum("n_words").alias("reference_words"),
        )
        .where(F.col("reference_words") >= rules.min_reference_words)
    )
    return materialize(references_df, "references"), F.lit(
        valid_df.agg(char_reference).first()[0]
    ).cast("array<double>")


def _is_within_limit(distance_col: str, limit: float, counts_col: str) -> Column:
    """Check whether a distance is null or within the limit, widened by the divergence expected from sampling noise.

    Characters within a word are not independent, so the word count is the sample size for both histograms.
    """
    expected_divergence = F.try_divide(
        F.size(counts_col) - 1, 8 * math.log(2) * F.col("n_words")
    )
    return F.coalesce(
        F.col(distance_col) <= F.sqrt(limit**2 + expected_divergence), F.lit(True)
    )


def _evaluate_quality_rules(
    docs_df: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    metrics_df = materialize(
        _compute_text_metrics(docs_df, passthrough, rules), "measures"
    )
    references_df, pooled_char_reference = _build_reference_histograms(
        metrics_df, rules
    )
    distances = {
        "char_distance": jensen_shannon_distance(
            F.col("char_counts"), F.coalesce("char_reference", pooled_char_reference)
        ),
        "word_distance": jensen_shannon_distance(
            F.col("word_counts"), F.col("word_reference")
        ),
    }
    passes_rules = (
        ~F.col("base_failed")
        & _is_within_limit("char_distance", rules.max_char_distance, "char_counts")
        & _is_within_limit("word_distance", rules.max_word_distance, "word_counts")
    )
    return (
        metrics_df.join(references_df, "lang", "left")
        .withColumns(distances)
        .withColumn("kept", passes_rules)
    )


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its counts, character and word distances, and ``kept`` flag.

    ``base_failed`` flags text that is too short or too repetitive; null or empty text counts as too short.
    A document whose ``lang`` is null, missing or too rare falls back to the pooled character reference and has
    a null ``word_distance``. IDs do not affect the result, so null and duplicate IDs pass through. Ties in word
    frequency are broken by code point order.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = _evaluate_quality_rules(docs_df, F.struct("doc_id"), rules)
    return evaluated_df.select(
        "doc.doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as ``kept``, with all input columns unchanged."""
    return (
        _evaluate_quality_rules(docs_df, F.struct("*"), rules)
        .where("kept")
        .select("doc.*")
    )
