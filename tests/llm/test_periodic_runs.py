import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realyield.llm.periodic_runs import (
    RunDetector,
    RunThresholds,
    find_runs,
    detect_word_runs,
)
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, rows


def reference_runs(words, min_words=6, min_periods=4):
    """Find runs by brute force over all periods and positions, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(list(words), object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        edges = np.flatnonzero(
            np.diff(np.r_[False, word_ids[period:] == word_ids[:-period], False])
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long = lengths >= max(min_words, min_periods * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return b" ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


NESTED_REPEATS = st.recursive(
    st.text("abc", min_size=1, max_size=5),
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 5)), min_size=1, max_size=3
    ).map(lambda parts: "".join(part * times for part, times in parts)),
    max_leaves=5,
)


@settings(max_examples=600, deadline=None)
@given(
    st.text("ab", max_size=80) | NESTED_REPEATS,
    st.sampled_from([(6, 4), (0, 3), (20, 3), (5, 5), (9, 7)]),
)
def test_detected_runs_match_brute_force(letters, thresholds):
    assert detect_word_runs(letters, RunThresholds(*thresholds)) == reference_runs(
        letters, *thresholds
    )


@pytest.mark.parametrize("period", [1, 2, 3, 4, 7, 8, 15, 16, 17])
def test_detects_minimum_length_run_at_any_block_offset(period):
    length = max(6, 4 * period)
    for start in range(70):
        words = [*range(-start, 0), *(position % period for position in range(length))]
        assert (
            detect_word_runs(words)
            == detect_word_runs([*words, "end"])
            == [(start, length, period)]
        )
        assert detect_word_runs(words[:-1]) == []


def test_run_is_emitted_on_first_mismatch():
    detector = RunDetector()
    for word in "xabababab":
        detector.append(word)
    assert detector.closed == []
    detector.append("b")
    assert detector.closed == [(1, 8, 2)]


def test_active_catcher_count_is_logarithmic_on_repetitive_text():
    detector, size = RunDetector(), 30_000
    for word in ("a" * size + "b") * 4:
        detector.append(word)
        assert len(detector.catchers) <= len(detector.words).bit_length()
    inner_runs = [(start, size, 1) for start in range(0, 4 * size, size + 1)]
    assert detector.finish() == [
        inner_runs[0],
        (0, 4 * size + 4, size + 1),
        *inner_runs[1:],
    ]


def test_returns_runs_and_collapsed_text_for_each_row(spark):
    repeated_phrase = f"{generate_text(1, 9)} {'la ' * 6}"
    long_text = generate_text(2, 15_000) + f" {generate_text(3, 900)}" * 4
    texts = [
        repeated_phrase * 5,
        "é\t日本\n" * 4,
        "a A a a a a",
        "a\xa0a " * 6,
        long_text,
    ]
    corpus = with_edge_case_rows([*texts, "a " * 6 + "b a " * 4])
    expected = []
    for doc_id, text in corpus:
        words = (text or "").encode().split()
        runs = reference_runs(words)
        expected.append(
            (doc_id, len(words), runs, reference_collapse(words, runs).decode())
        )
    assert expected[0][3] == f"{generate_text(1, 9)} la"
    assert_same_rows(rows(find_runs(documents(spark, corpus))), expected)


def test_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_final_plan(
        find_runs(spark.range(3).selectExpr("id AS doc_id", "string(X'ff') AS text"))
    )
    assert find_runs(documents(spark, [])).isEmpty()


def test_rejects_min_periods_of_two():
    with pytest.raises(ValueError):
        RunThresholds(min_periods=2)
