import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from realyield.llm import katz, parcels
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, rows

START, END = "start", "end"


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Textbook Katz backoff model, implemented with dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for skip in range(order):
                    self.followers[context[skip:]][word] += 1
        counts_of_counts = np.zeros((order, 8))
        for context, counts in self.followers.items():
            np.add.at(
                counts_of_counts[len(context)], np.minimum(list(counts.values()), 7), 1
            )
        self.discounts = list(map(katz.good_turing, counts_of_counts))
        self.totals = {
            context: counts.total() + katz.RESERVED_MASS
            for context, counts in self.followers.items()
        }
        self.backoff = cache(self.backoff)

    def events(self, text):
        padded = (START,) * (self.order - 1) + tuple(tokens(text))
        return [
            (padded[end - self.order + 1 : end], padded[end])
            for end in range(self.order - 1, len(padded))
        ]

    def backoff(self, context):
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in self.followers[context]
        )
        if not context:
            return leftover_mass
        return leftover_mass / (
            1
            - math.fsum(
                self.probability(context[1:], word) for word in self.followers[context]
            )
        )

    def probability(self, context, word):
        if count := self.followers[context][word]:
            return (
                self.discounts[len(context)][min(count, 6)]
                * count
                / self.totals[context]
            )
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*event)) for event in self.events(text)
        )


TRAINING_CORPUS = with_edge_case_rows(
    [
        *(generate_text(seed, 3 * seed) for seed in range(60)),
        *["of the of The end"] * 300,
        "of " * 4000,
    ]
)
SCORING_CORPUS = [
    *TRAINING_CORPUS,
    *((1000 + seed, generate_text(seed + 0.5, 40 * seed)) for seed in range(30)),
    (2000, generate_text(0.1, 50_000)),
]


@pytest.mark.parametrize(
    "order, sizes",
    [(3, {}), (1, {}), (4, {"shard_tokens": 500, "coded_words": 20})],
)
def test_scores_match_reference_model(spark, tmp_path, order, sizes):
    katz.fit(documents(spark, TRAINING_CORPUS), str(tmp_path), order, **sizes)
    model = katz.KatzModel(spark, str(tmp_path))
    reference = ReferenceKatzModel([text for _, text in TRAINING_CORPUS], order)
    unigram_counts = reference.followers[()]
    expected = defaultdict(lambda: np.zeros(4, object))
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    for doc_id, text in SCORING_CORPUS:
        token_counts = [unigram_counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected[doc_id] += np.array(
            [
                reference.score(text),
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
            ],
            object,
        )

    docs = documents(spark, SCORING_CORPUS)
    assert_same_rows(
        rows(model.score(docs)),
        [(doc_id, sums[0]) for doc_id, sums in expected.items()],
    )
    assert_same_rows(
        rows(model.baseline(docs)),
        [(doc_id, *sums[1:]) for doc_id, sums in expected.items()],
    )
    assert (model.summary.n_tokens, model.words.count()) == (
        unigram_counts.total(),
        len(unigram_counts),
    )


def test_conditional_probabilities_sum_to_one(spark, tmp_path):
    """Recover a token's probability by dividing its text's probability by those of the other tokens."""
    texts = ["a b c", "a b a b", "b b c a", "c"] + ["a c c"] * 9
    model = katz.fit(documents(spark, list(enumerate(texts))), str(tmp_path))
    reference = ReferenceKatzModel(texts, 3)
    prefixes = ["", "a", "a c", "b b", "c b", "new"]
    probes = [
        f"{prefix} {suffix}"
        for prefix in prefixes
        for suffix in ("", "a", "b", "c", "new")
    ]
    probability_sums = defaultdict(float)
    for doc_id, score in rows(model.score(documents(spark, list(enumerate(probes))))):
        prefix, events = prefixes[doc_id // 5], reference.events(probes[doc_id])
        del events[len(prefix.split())]
        probability_sums[prefix] += 10**score / math.prod(
            reference.probability(*event) for event in events
        )
    assert probability_sums == pytest.approx(dict.fromkeys(prefixes, 1.0), abs=1e-12)


def test_discounted_mass_equals_singleton_ngram_mass():
    counts_of_counts = np.array([0, 5000, 1500, 700, 400, 260, 180.0])
    discounts = katz.good_turing(counts_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216))
    assert sum(
        count * counts_of_counts[count] * (1 - discounts[count]) for count in range(7)
    ) == pytest.approx(5000)
    assert katz.good_turing(np.zeros(7))[1:3] == [0.5, 0.75]


def test_good_turing_is_robust_to_counts_inflated_by_duplicates():
    smooth = np.r_[0, 100_000 / np.arange(1, 7) ** 3]
    inflated = smooth * [1, 1, 1, 1, 1, 2, 1]
    assert 5 * inflated[5] > 4 * inflated[4]
    assert katz.good_turing(inflated) == pytest.approx(
        katz.good_turing(smooth), abs=0.03
    )


def test_scores_match_reference_with_multi_stage_shuffle_and_multiple_shards_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "MAX_TASKS", 3)
    corpus = list(enumerate(text for _, text in TRAINING_CORPUS))
    model = katz.fit(documents(spark, corpus[::2]), str(tmp_path), shard_tokens=200)
    reference = ReferenceKatzModel([text for _, text in corpus[::2]], 3)
    assert model.summary.route.n_tasks == 3 and model.summary.n_shards > 4
    assert_same_rows(
        rows(model.score(documents(spark, corpus))),
        [(doc_id, reference.score(text)) for doc_id, text in corpus],
    )


def test_spark_reader_fallback_matches_arrow_reader(spark, tmp_path, monkeypatch):
    docs = documents(spark, TRAINING_CORPUS)
    model = katz.fit(docs, str(tmp_path / "a model"), order=2)
    arrow_scores = rows(model.score(docs))
    monkeypatch.setattr(katz, "_arrow_can_open", lambda path: False)
    assert_same_rows(rows(model.score(docs)), arrow_scores)


def test_empty_training_corpus_gives_empty_vocabulary(spark, tmp_path):
    model = katz.fit(documents(spark, []), str(tmp_path))
    assert rows(model.score(documents(spark, [(1, "some words")]))) == [(1, 0.0)]
    assert rows(model.baseline(documents(spark, [(1, "some words")]))) == [
        (1, 3, 0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
