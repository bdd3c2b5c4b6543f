import math
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from realyield.llm import quality
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, rows

SCHEMA = "doc_id long, text string, lang string"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def _jensen_shannon_distance(counts, reference):
    p, q = (np.array(histogram) / sum(histogram) for histogram in (counts, reference))
    return math.sqrt(
        abs(
            sum(
                a * math.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a
            )
        )
        / 2
    )


def reference_verdicts(corpus):
    """Return (kept, char_distance, word_distance) for each (text, lang) pair, computed without Spark."""
    char_class_pattern = regex.compile(
        "|".join(f"([{members}])" for members in quality.CHARACTER_CLASSES) + "|(.)",
        regex.DOTALL,
    )
    doc_words = [
        [word.lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text)]
        for text, _ in corpus
    ]
    char_histograms = np.zeros((len(corpus), 7))
    for row, (text, _) in enumerate(corpus):
        for character, count in Counter(text).items():
            char_histograms[
                row, char_class_pattern.match(character).lastindex - 1
            ] += count
    valid_rows = [
        row for row, (text, _) in enumerate(corpus) if not reference_counts(text)[-1]
    ]
    verdicts = {}

    for lang in {lang for _, lang in corpus}:
        lang_rows = [row for row in range(len(corpus)) if corpus[row][1] == lang]
        word_counts = Counter(
            word for row in lang_rows for word in doc_words[row] if word.isalpha()
        )
        top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
            :20
        ]
        word_histograms = {
            row: [
                *map(doc_words[row].count, top_words),
                sum(word not in top_words for word in doc_words[row]),
            ]
            for row in lang_rows
        }
        valid_lang_rows = sorted(set(lang_rows) & set(valid_rows))
        has_profile = (
            lang is not None
            and sum(len(doc_words[row]) for row in valid_lang_rows) >= 2000
        )
        char_distributions = [
            char_histograms[row] / char_histograms[row].sum()
            for row in (valid_lang_rows if has_profile else valid_rows)
        ]
        char_profile = np.quantile(char_distributions, 0.5, axis=0, method="lower")
        word_profile = np.sum([word_histograms[row] for row in valid_lang_rows], axis=0)
        for row in lang_rows:
            char_distance = _jensen_shannon_distance(char_histograms[row], char_profile)
            word_distance = (
                _jensen_shannon_distance(word_histograms[row], word_profile)
                if has_profile
                else None
            )
            sampling_noise = 1 / (8 * math.log(2) * len(doc_words[row]))
            is_inlier = (
                char_distance**2 <= 0.15**2 + 6 * sampling_noise
                and (word_distance or 0) ** 2
                <= 0.25**2 + len(top_words) * sampling_noise
            )
            verdicts[row] = (
                row in valid_lang_rows and is_inlier,
                char_distance,
                word_distance,
            )
    return [verdicts[row] for row in range(len(corpus))]


def test_verdicts_match_reference_including_long_frequent_words(spark):
    def generate_long_word_text(seed):
        return re.sub(r"\b\w{1,4}\b", "notwithstanding", generate_text(seed, 300))

    corpus = [
        *((generate_long_word_text(seed), "xx") for seed in range(15)),
        *((generate_text(seed, 200), "en") for seed in range(20, 35)),
    ]
    corpus += [
        (generate_long_word_text(40).replace("notwithstanding ", ""), "xx"),
        (generate_text(41, 90).upper(), None),
        (generate_text(42, 80), "yy"),
    ]
    assessed_df = quality.assess_quality(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(corpus)], SCHEMA)
    )
    expected = [
        (doc_id, *verdict) for doc_id, verdict in enumerate(reference_verdicts(corpus))
    ]
    assert [doc_id for doc_id, kept, *_ in expected if not kept] == [30, 31]
    assert_same_rows(
        rows(assessed_df, "doc_id", "kept", "char_distance", "word_distance"), expected
    )


def test_counts_match_reference(spark):
    numbers = [str(number) for number in range(100)]
    half_repeated = " ".join(numbers[:75] + numbers[:25])
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated + " 25",
        "a a a",
        "a a a a",
        generate_text(2, 150_000),
    ]
    corpus = with_edge_case_rows(
        [*texts, "x <y>\n\n \n \nx <y>\nx <y>\r\n\u2028\n\u2028\n#*$%&|!"]
    )
    result = quality.assess_quality(documents(spark, corpus)).drop(
        "kept", "char_distance", "word_distance"
    )
    assert_same_rows(
        rows(result),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in corpus],
    )


@pytest.mark.parametrize(
    "counts, reference, distance",
    [
        ([1, 3], [0.25, 0.75], 0),
        ([5, 0], [0, 2], 1),
        ([1, 0], [1, 1], math.sqrt(1.5 - 0.75 * math.log2(3))),
        ([0, 0], [1, 1], None),
    ],
)
def test_jensen_shannon_distance(spark, counts, reference, distance):
    (actual,) = (
        spark.range(1)
        .select(quality.jensen_shannon_distance(F.lit(counts), F.lit(reference)))
        .first()
    )
    assert actual == pytest.approx(distance, abs=1e-7)


def test_drops_language_outliers_and_preserves_other_rows(spark):
    clean_rows = [
        (seed, generate_text(seed, 50 + 7 * seed, lang), lang)
        for seed, lang in enumerate(["en", "es"] * 30)
    ]
    clean_rows += [
        clean_rows[0],
        (None, generate_text(70, 90), "en"),
        (71, generate_text(71, 300), None),
        (72, generate_text(72, 60, "es"), "rare"),
    ]
    # Synthetic texts, deliberately corrupted for this test.
    words = generate_text(99, 600).split()
    corrupted_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(w for w in words if len(w) > 5),
    ]
    rejected_rows = [
        (100 + i, text, "en")
        for i, text in enumerate(
            [*corrupted_texts, generate_text(5, 600, "es"), "", None]
        )
    ]
    docs = documents(
        spark, [*clean_rows, *rejected_rows, (200, corrupted_texts[0], None)], SCHEMA
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(rows(filtered_df, "doc_id", "text", "lang"), clean_rows)


def test_verdicts_agree_with_held_out_labels(spark, datasets):
    docs, labels = (
        spark.read.parquet(f"{datasets('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    assessed_df = quality.assess_quality(docs)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(assessed_df))
    confusion_matrix = Counter(
        rows(
            assessed_df.where("NOT base_failed").join(labels, "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


@pytest.mark.parametrize("corpus", [[], [(1, None, None)]])
def test_empty_or_null_input_returns_no_rows(spark, corpus):
    assert quality.drop_low_quality(documents(spark, corpus, SCHEMA)).isEmpty()
