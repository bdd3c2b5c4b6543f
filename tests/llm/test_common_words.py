import re
from collections import Counter, defaultdict

import pytest

from realyield.llm.common_words import common_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_final_plan, count_joined_rows, count_shuffled_rows

SCHEMA = "lang string, text string"
CORPUS = [
    *(
        (lang, generate_text(seed, 200, lang))
        for seed, lang in enumerate(["en", "es"] * 3)
    ),
    ("es", "Extraordinario EXTRAORDINARIO extraordinario, " * 20),
    # A long word ties with the last top-k short word and wins the alphabetical tie-break.
    ("tied", "x x x y y y z z abcdefgh abcdefgh"),
    # The Kelvin sign makes a word longer in bytes than its lowercase form.
    ("folded", "\u212aind kind a b c"),
    ("few", "a a a a lonesome 12345678"),
    ("long", "absolutely everything lengthy everything"),
    ("numbers", "1 2 345678"),
    *(("odd", text) for text in EDGE_CASE_TEXTS),
    (None, "no language"),
]


def reference_common_words(corpus, top_k):
    word_counts = defaultdict(Counter)
    for lang, text in corpus:
        word_counts[lang].update(
            word.lower()
            for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
            if word.isalpha()
        )
    ranked = {
        lang: sorted(counts, key=lambda word: (-counts[word], word))
        for lang, counts in word_counts.items()
    }
    return {
        lang: sorted(words[:top_k]) for lang, words in ranked.items() if lang and words
    }


@pytest.mark.parametrize("short_bytes, n_buckets", [(4, 2048), (2, 3), (100, 1)])
def test_matches_naive_word_count_for_any_length_threshold_and_bucket_count(
    spark, short_bytes, n_buckets
):
    result = common_words(documents(spark, CORPUS, SCHEMA), 3, short_bytes, n_buckets)
    assert dict(result.collect()) == reference_common_words(CORPUS, 3)


def test_rare_long_words_skip_shuffle_and_second_pass(spark):
    def make_corpus(frequent_words):
        text_expr = f"concat('{frequent_words} ', translate(md5(string(id)), '0123456789', 'ghijklmnop')) AS text"
        return spark.range(50_000, numPartitions=2).selectExpr(
            "'xx' AS lang", text_expr
        )

    assert "Generate" not in get_final_plan(common_words(make_corpus("of the"), 2))
    result = common_words(make_corpus("of the notwithstanding notwithstanding"), 2)
    assert count_shuffled_rows(result) < 200 and result.first().common == [
        "notwithstanding",
        "of",
    ]


def test_frequent_long_word_is_not_joined_once_per_occurrence(spark):
    result = common_words(
        documents(
            spark, [("xx", "of of the" + " notwithstanding" * 200)] * 100, SCHEMA
        ),
        2,
    )
    assert count_joined_rows(result) == 100
    assert result.first().common == ["notwithstanding", "of"]
