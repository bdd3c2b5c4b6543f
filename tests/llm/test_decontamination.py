import random
import re

import pytest

from realyield.llm import decontamination
from realyield.llm.decontamination import SearchConfig
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, rows

BENCHMARK_ITEMS = [
    (item_id, generate_text(500 + item_id, n_words))
    for item_id, n_words in enumerate([5, 6, 14, 21, 37, 54, 150, 600])
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[2],
    (2, BENCHMARK_ITEMS[3][1]),
    (None, BENCHMARK_ITEMS[4][1]),
    (90, None),
    (91, ""),
    (92, "the of"),
    (93, "¿?"),
]
SHORT_ITEMS = [
    (70, "Who wrote Don Quixote?"),
    (71, "下列哪一位作家写了小说《堂吉诃德》？"),
    (72, "¿Quién?"),
]


def split_into_words(text):
    return re.findall(
        r"[一-鿿]|[^\x00-/:-`{-\x7f一-鿿\xa0\u2003¿《》？，。]+", (text or "").lower()
    )


def shingles(words, width=5):
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def reference_matches(corpus, items):
    tokenized_items = [
        (item_id, split_into_words(text)) for item_id, text in set(items)
    ]
    shingled_items = [
        (item_id, shingles(words, min(len(words), 5)))
        for item_id, words in tokenized_items
        if words
    ]
    widths = {
        len(shingle) for _, item_shingles in shingled_items for shingle in item_shingles
    }
    return [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, words in (
            (doc_id, split_into_words(text)) for doc_id, text in corpus
        )
        for doc_shingles in [set().union(*(shingles(words, width) for width in widths))]
        for item_id, item_shingles in shingled_items
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


def benchmark(spark, items):
    return (
        documents(spark, items, "id long, text string")
        .drop("item_id")
        .withColumnRenamed("id", "item_id")
    )


@pytest.fixture(scope="module")
def corpus():
    contaminated_texts = [
        f"{generate_text(item_id, 300)} {text}\n{generate_text(item_id + 50, 40)}"
        for item_id, text in BENCHMARK_ITEMS
    ]
    words = BENCHMARK_ITEMS[5][1].split()
    near_threshold_texts = [
        " ".join([generate_text(7, 90), "xx", *words[:count], "yy"])
        for count in (43, 44, 45)
    ]
    reformatted_text = '"' + BENCHMARK_ITEMS[4][1].upper().replace(" ", ",\n ") + '"'
    long_text = f"{generate_text(8, 90_000)} {BENCHMARK_ITEMS[2][1]}"
    short_texts = [
        "Quiz: WHO wrote Don Quixote, and quién?",
        "Who wrote Don Juan?",
        "请问，下列哪一位作家写了小说堂吉诃德。",
    ]
    return with_edge_case_rows(
        [
            *contaminated_texts,
            *near_threshold_texts,
            reformatted_text,
            long_text,
            *short_texts,
            generate_text(9, 200),
        ]
    )


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(filter_bytes=8)])
def test_matches_equal_brute_force_reference(spark, corpus, search):
    docs = documents(spark, corpus)
    items = benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS + SHORT_ITEMS)
    matches = decontamination.find_contamination(docs, items, search)
    expected = reference_matches(
        corpus, BENCHMARK_ITEMS + EDGE_CASE_ITEMS + SHORT_ITEMS
    )
    assert (50, 40) in [match[2:] for match in expected]
    assert sorted(match[1] for match in expected if match[1] in (70, 71, 72)) == [
        70,
        71,
        72,
    ]
    assert_same_rows(rows(matches.drop("containment")), expected)

    clean_docs = decontamination.drop_contaminated(docs, items, search)
    assert clean_docs.dtypes == docs.dtypes
    expected_clean_rows = [
        row
        for row in corpus
        if not reference_matches([row], BENCHMARK_ITEMS + EDGE_CASE_ITEMS + SHORT_ITEMS)
    ]
    assert_same_rows(rows(clean_docs, "doc_id", "text"), expected_clean_rows)


def test_detects_items_with_non_contiguous_shingles(spark):
    rng = random.Random(0)
    items = [generate_text(1000 + i, rng.randint(9, 70)) for i in range(300)]

    def scatter_shingles(item):
        item_shingles = sorted(shingles(split_into_words(item)))
        return " ".join(
            f"{' '.join(shingle)} {generate_text(rng.random(), 30)}"
            for shingle in item_shingles[len(item_shingles) // 5 :]
        )

    docs = documents(spark, list(enumerate(map(scatter_shingles, items))))
    matches = decontamination.find_contamination(
        docs, benchmark(spark, list(enumerate(items)))
    )
    assert rows(matches, "doc_id", "item_id") == [(i, i) for i in range(300)]


def test_shared_boilerplate_does_not_inflate_candidates(spark):
    boilerplate = "Which of the following statements is true about"
    items = [
        (i, f"{boilerplate} topic{i} {generate_text(i, 5 + i % 20)}")
        for i in range(4000)
    ]
    corpus = [
        (
            i,
            f"{generate_text(i + 0.5, 150)} {boilerplate} {generate_text(i + 0.25, 150)}",
        )
        for i in range(100)
    ]
    corpus += [
        (
            100 + n,
            f"{generate_text(n + 0.5, 50)} {items[n][1].rsplit(' ', 1)[0]} or not",
        )
        for n in range(20)
    ]
    docs = documents(spark, corpus)
    benchmark_df = benchmark(spark, items)
    expected = reference_matches(corpus, items)
    assert len(expected) == 20 and decontamination.candidates(docs, benchmark_df)[
        1
    ].count() < 2 * len(expected)
    assert_same_rows(
        rows(
            decontamination.find_contamination(docs, benchmark_df).drop("containment")
        ),
        expected,
    )


def test_min_item_words_excludes_short_items(spark, corpus):
    docs = documents(spark, corpus)
    items = benchmark(spark, SHORT_ITEMS)
    assert rows(
        decontamination.find_contamination(docs, items, SearchConfig(min_item_words=2)),
        "item_id",
    ) == [(70,), (71,)]


def test_empty_inputs_produce_no_matches(spark, corpus):
    assert decontamination.find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert decontamination.drop_contaminated(
        documents(spark, corpus), benchmark(spark, [])
    ).count() == len(corpus)
