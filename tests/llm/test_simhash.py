import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from realyield.llm import bk_tree, simhash
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def corpus():
    long_text = generate_text(1, 1500)
    variants = [f"{long_text} {generate_text(seed, seed % 9)}" for seed in range(40)]
    return with_edge_case_rows(
        [
            *(generate_text(seed, 80) for seed in range(20)),
            *variants,
            long_text.upper(),
            generate_text(2, 40_000),
        ]
    )


def test_groups_match_brute_force_reference(spark, corpus):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in corpus]
    groups = reference_groups([value for _, value in fingerprints])
    assert max(map(len, groups.values())) > 5

    def get_canonical_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    result_df = simhash.near_duplicate_groups(documents(spark, corpus))
    assert_same_rows(
        rows(result_df),
        [
            (doc_id, to_signed_int64(value), get_canonical_id(value))
            for doc_id, value in fingerprints
        ],
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, corpus):
    docs_df = documents(spark, corpus)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    fingerprints = {text: reference_fingerprint(text) for _, text in corpus}
    groups = reference_groups(fingerprints.values())
    canonical_rows = {}
    for doc_id, text in sorted(corpus, key=lambda row: (row[0] is None, row[0])):
        canonical_rows.setdefault(min(groups[fingerprints[text]]), (doc_id, text))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"), list(canonical_rows.values())
    )


def test_texts_are_not_shuffled_when_few_rows_are_dropped(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, generate_text(doc_id % 7, 60)) for doc_id in range(10)],
        "doc_id long, text string",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert_same_rows(
        rows(deduplicated_df, "doc_id"), [(doc_id,) for doc_id in range(7)]
    )
    assert "hashpartitioning" not in get_final_plan(deduplicated_df)


@pytest.mark.parametrize(
    "settings", [simhash.SimHash(), simhash.SimHash(tree_size=40, broadcast_nodes=0)]
)
def test_finds_all_pairs_when_oversized_shards_are_split(spark, settings):
    rng = random.Random(3)
    base_fingerprint = 0xF00DFACECAFEBEEF
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(1500)
    }
    pairs_df = simhash.find_similar_pairs(
        spark.createDataFrame(
            [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
        ),
        settings,
    )
    expected_pairs = {
        (to_signed_int64(a), to_signed_int64(b))
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= 2
    }
    assert set(rows(pairs_df)) == {(a, b) for a, b in expected_pairs if a < b}


def test_empty_input_has_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


@given(
    st.lists(
        st.lists(st.integers(-40, 200), min_size=1, unique=True), min_size=1, max_size=4
    ),
    st.integers(0, 4),
)
def test_bk_tree_search_matches_linear_scan(trees, radius):
    nodes = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    forest = bk_tree.BKForest(nodes, bk_tree.build(nodes, sizes), sizes)
    probes = np.arange(-8, 64)
    for tree_index, tree in enumerate(trees):
        matches = forest.search(probes, np.full(len(probes), tree_index), radius)
        expected_pairs = [
            (a, b)
            for a in probes.tolist()
            for b in tree
            if ((a ^ b) % 2**64).bit_count() <= radius
        ]
        assert sorted(zip(*matches)) == sorted(expected_pairs)
