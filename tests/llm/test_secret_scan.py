"""All keys, tokens and passwords in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from realyield.llm import secret_scan
from tests.llm import hand_written
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, rows

FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "token",
        "API_KEY",
        "apikey",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ],
    *["AKIA", "ZZZZ9999ZZZZ", "Q7Q7", "0123abcd4567", "deadbeef", "abc", "x.y", "é😀"],
]


def plain_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, m.end(), "assign")
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, m.end(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, m.end(), "hex")
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def redact_texts(spark, texts, **options):
    result = secret_scan.redact_secrets(
        documents(spark, list(enumerate(texts))), **options
    )
    return [text for _, text in rows(result, "doc_id", "text")]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(500)]
    corpus = with_edge_case_rows(
        [*texts, "é token=abcdef " * 30_000, "f" * 300_000, "Ab" * 200_000 + "1x"]
    )
    actual = secret_scan.find_secrets(documents(spark, corpus)).collect()
    expected = [(doc_id, plain_spans(text or "")) for doc_id, text in corpus]
    assert {span[2] for _, spans in expected[:500] for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(
        [
            (row.doc_id, [span[:3] for span in row.spans if span.by_rule])
            for row in actual
        ],
        expected,
    )


def test_incremental_peak_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("abcdefgh"[: 1 + n % 8], k=12 + n % 40)) for n in range(200)
    ]
    entropy_col = secret_scan.peak_entropy(F.col("value"), "abcdefgh", 12)
    for value, entropy in (
        spark.createDataFrame(zip(values), "value string")
        .select("value", entropy_col)
        .collect()
    ):
        window_counts = (
            Counter(value[start : start + 12]).values()
            for start in range(len(value) - 11)
        )
        assert entropy == pytest.approx(
            max(
                sum(n / 12 * math.log2(12 / n) for n in counts)
                for counts in window_counts
            )
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_redacts_high_entropy_keys_of_unknown_format(spark, alphabet):
    rng = random.Random(2)
    texts = redact_texts(
        spark, [f"use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(300)]
    )
    assert (
        sum(bool(re.fullmatch(r"use \[ENTROPY_\w+\] here", text)) for text in texts)
        >= 294
    )


def test_redacts_key_surrounded_by_padding(spark):
    assert redact_texts(spark, ["A" * 200 + "q7Zp2Xw9Lk4Vb8Rt1Ms6" + "A" * 200]) == [
        "[ENTROPY_MIXED]"
    ]


def test_redacts_key_adjacent_to_allow_listed_word(spark):
    key = "q7Zp2Xw9Lk4Vb8Rt1Ms6Hn3D"
    texts = [
        f"https://h.io/examples/{key}",
        f"your_{key}",
        f"{key[:12]}changeme{key[12:]}",
        f"abcdefghij{key}",
    ]
    assert redact_texts(spark, texts) == [
        "https://h.[ENTROPY_MIXED]",
        *["[ENTROPY_MIXED]"] * 3,
    ]


def test_benign_strings_are_not_redacted(spark):
    benign_texts = [
        "getDefaultQuickJobWatcherByName2 src/main/java/org/quickfox/v2/Lazy_jump MAX_QUEUE_WORKER_LIFESPAN",
        "Donaudampfschifffahrtsgesellschaft 123e4567-e89b-12d3-a456-426614174000 31415926535897932384626",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567 q7Zp2Xw9Lk4Vb8RtEXAMPLEKEY ------------------------",
        generate_text(3, 500),
        None,
        "",
    ]
    assert redact_texts(spark, benign_texts) == benign_texts
    assert (
        "[ENTROPY_UPPER] [ENTROPY_MIXED] ---"
        in redact_texts(spark, benign_texts, allow_list=())[2]
    )


def test_precision_and_recall_on_hand_written_samples(spark):
    true_positives, false_negatives, false_positives = hand_written.evaluate_detector(
        spark, secret_scan.find_secrets, hand_written.SECRET_SAMPLES
    )
    assert len(true_positives) >= 0.9 * len(
        true_positives + false_negatives
    ), false_negatives
    assert len(true_positives) >= 0.9 * len(
        true_positives + false_positives
    ), false_positives


def test_scan_avoids_python_udfs_and_shuffles(spark):
    plan = get_final_plan(
        secret_scan.find_secrets(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()
