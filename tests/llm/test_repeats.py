import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realyield.llm import parcels
from realyield.llm.repeats import Repeats, assign_shard_buckets, remove_repeats
from realyield.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, rows


def assert_valid_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    order = suffix_array(data)
    assert order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


@settings(max_examples=300, deadline=None)
@given(
    st.binary()
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 9])).map(
        b"".join
    )
)
def test_suffix_array_and_lcp_match_naive_sort(text):
    assert_valid_suffix_array(text)


@pytest.mark.parametrize(
    "text",
    [b"a" * 3000, b"\0" * 70, b"ab" * 1500, generate_text(0, 400).encode() * 3],
    ids=len,
)
def test_suffix_array_handles_long_repetitive_texts(text):
    assert_valid_suffix_array(text)


def reference_remove_repeats(corpus, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window_size]] < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def make_mixed_corpus():
    rng = random.Random(0)
    source = generate_text(0, 3000)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 49, 50, 51, 300])]

    spliced_texts = [
        "".join(sample_excerpt() + generate_text(rng.random(), 3) for _ in range(6))
        for _ in range(150)
    ]
    boilerplate_texts = [
        f"{generate_text(seed, 9)}{source[:200]}{generate_text(-seed - 0.5, 9)}"
        for seed in range(300)
    ]
    periodic_texts = [
        "a" * 49,
        "a" * 50,
        "a" * 70_000,
        "ab" * 40,
        "ba" * 500,
        "x" + "a" * 60,
    ]
    doc_boundary_texts = [
        generate_text(7, 40)[:30],
        generate_text(7, 40)[30:],
        generate_text(7, 40)[:60],
        generate_text(8, 20) * 3,
    ]
    texts = [
        *spliced_texts,
        source,
        *boilerplate_texts,
        *[generate_text(6, 30)] * 200,
        *periodic_texts,
        *[generate_text(5, 30_000)] * 2,
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts + doc_boundary_texts)


@pytest.mark.parametrize(
    "repeats",
    [Repeats(), Repeats(shard_bytes=4000), Repeats(min_bytes=13, shard_bytes=50_000)],
)
def test_removal_matches_sliding_window_reference(spark, repeats):
    corpus = make_mixed_corpus()
    result = remove_repeats(documents(spark, corpus), repeats)
    assert_same_rows(
        rows(result), list(reference_remove_repeats(corpus, repeats.min_bytes))
    )


def test_removal_matches_reference_with_multi_stage_shuffle_and_no_listed_anchors(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(parcels, "MAX_TASKS", 2)
    corpus = make_mixed_corpus()
    result = remove_repeats(
        documents(spark, corpus), Repeats(shard_bytes=4000, listed_anchors=0)
    )
    assert_same_rows(rows(result), list(reference_remove_repeats(corpus, 50)))


def test_unlisted_hot_anchors_are_redistributed_without_buffering():
    def make_batch(batch_index):
        anchors = np.r_[np.arange(6000) % 30, 999]
        return np.stack(
            [
                anchors,
                batch_index * 10_000 + np.arange(6001),
                np.zeros(6001, int),
                np.ones(6001, int),
            ]
        )

    *streamed, buffered = assign_shard_buckets(
        map(make_batch, range(5)), min_bytes=50, address_bytes=4000
    )
    assert [(records.shape[1], set(records[3])) for records in streamed] == [
        (6000, {-1})
    ] * 5
    assert (
        buffered[0].tolist() == [6000, 16_000, 26_000, 36_000, 46_000]
        and len(set(buffered[3]) - {-1}) == 1
    )


@pytest.mark.parametrize(
    "corpus",
    [[], [(1, None), (2, "short")], [(2**63 - 1, "z" * 60), (-(2**63), "z" * 50)]],
)
def test_handles_empty_and_minimal_inputs(spark, corpus):
    assert_same_rows(
        rows(remove_repeats(documents(spark, corpus))),
        list(reference_remove_repeats(corpus, 50)),
    )
