"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from realyield.llm import boosting, personal_data
from realyield.llm.personal_data_examples import generate_labelled_sentences
from tests.llm import hand_written
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, rows

FRAGMENTS = ["a", "b_c", *"@@...- +()1", "25", "255", "256", "007", "4111", "é😀"]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def redact_texts(spark, texts):
    result = personal_data.redact_personal_data(
        documents(spark, list(enumerate(texts)))
    )
    return [text for _, text in rows(result, "doc_id", "text")]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS[i % 3 * 4 :], k=80)) for i in range(900)]
    corpus = with_edge_case_rows(
        [
            *texts,
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8",
            "999.1.2.3.4",
            "00000000000000000001.2.3.4",
        ]
    )
    actual = personal_data.find_personal_data(documents(spark, corpus)).collect()
    expected = [(doc_id, plain_spans(text or "")) for doc_id, text in corpus]
    assert {span[2] for _, spans in expected[:900] for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_same_rows(
        [
            (row.doc_id, [span[:3] for span in row.spans if span.by_rule])
            for row in actual
        ],
        expected,
    )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 500_000,
        "7" * 500_000,
        "+1" + " " * 500_000,
        "a@b" + ".c" * 100_000,
        "é a@b.org" * 20_000,
    ]
    assert redact_texts(spark, texts) == [*texts[:3], "[EMAIL]", "é [EMAIL]" * 20_000]


def test_classifier_detects_pii_from_context_and_format(spark):
    cases = {
        "Write to jo.doe [at] example [dot] org today.": "Write to [EMAIL] today.",
        "You can call me on 4155550123 tonight.": "You can call me on [PHONE] tonight.",
        "The desk, (415) 555-0123, is empty.": "The desk, [PHONE], is empty.",
        "Try +1 (208) 555-0177 4111111111111111 next": "Try [PHONE] [CARD] next",
        "SSN: 536-22-1234": "SSN: [IDENTITY]",
        "Pay into DE89 3704 0044 0532 0130 00 please": "Pay into [ACCOUNT] please",
        "Dear Ada Quill, born 04/07/1985,": "Dear [NAME], born [BIRTHDAY],",
        "who lives at 12 Maple Street.": "who lives at [ADDRESS].",
        "Blocked 2001:db8::8a2e:370 and 192[.]0[.]2[.]17": "Blocked [IP] and [IP]",
        "\ufeff😀 192.0.2.1@example.com\ufeff": "\ufeff😀 [EMAIL]\ufeff",
    }
    assert redact_texts(spark, cases) == list(cases.values())


def test_pii_lookalikes_and_clean_texts_are_not_redacted(spark):
    clean_texts = [
        "Your order 4155550123 was published 04/07/1985 at 12:30:45.",
        "Have a look at example.com, the General Public License or Chapter 12.",
        "It cost $4155550123 in 1999-2004, for 123456789 people; serial 4111111111111112.",
        generate_text(4, 3000),
        None,
        "",
    ]
    assert redact_texts(spark, clean_texts) == clean_texts


def test_precision_and_recall_on_held_out_sentences(spark):
    examples = list(generate_labelled_sentences(3000, seed=99))
    docs = documents(
        spark, [(doc_id, example["text"]) for doc_id, example in enumerate(examples)]
    )
    detected_spans = [
        (row.doc_id, span)
        for row in personal_data.find_personal_data(docs).collect()
        for span in row.spans
    ]
    true_spans = {
        (doc_id, *span.values())
        for doc_id, example in enumerate(examples)
        for span in example["spans"]
    }
    classifier_spans = {
        (doc_id, *span[:3]) for doc_id, span in detected_spans if not span.by_rule
    }
    assert (
        len(classifier_spans & true_spans)
        >= 0.97 * len(classifier_spans)
        > 0.5 * len(true_spans)
    )
    assert len(
        true_spans & {(doc_id, *span[:3]) for doc_id, span in detected_spans}
    ) >= 0.97 * len(true_spans)


def test_redacts_titled_names_long_dates_and_accented_emails_but_not_roles_or_domains(
    spark,
):
    cases = {
        "Ask Dr. Chen about it.": "Ask Dr. [NAME] about it.",
        "She was born on March 3, 1984.": "She was born on [BIRTHDAY].",
        "Escribe a josé@correo.es hoy": "Escribe a [EMAIL] hoy",
        "Patient Maria Gonzalez is well.": "Patient [NAME] is well.",
        **{
            text: text
            for text in ("Dear Hiring Manager,", "Please contact us at example.com")
        },
    }
    assert redact_texts(spark, cases) == list(cases.values())


def test_precision_and_recall_on_hand_written_samples(spark):
    true_positives, false_negatives, false_positives = hand_written.evaluate_detector(
        spark, personal_data.find_personal_data, hand_written.PII_SAMPLES
    )
    assert len(true_positives) >= 0.9 * len(
        true_positives + false_negatives
    ), false_negatives
    assert len(true_positives) >= 0.9 * len(
        true_positives + false_positives
    ), false_positives


def test_redaction_preserves_schema_and_updates_n_chars(spark):
    docs = documents(
        spark,
        [(1, "to a@example.com", 16), (2, None, 3)],
        "doc_id long, text string, n_chars long",
    )
    result = personal_data.redact_personal_data(docs)
    assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id", "text", "n_chars", "doc") == [
        (1, "to [EMAIL]", 10, "extra"),
        (2, None, 3, "extra"),
    ]


def test_detection_avoids_python_udfs_and_shuffles(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        get_final_plan(personal_data.find_personal_data(docs)),
    )
    assert personal_data.redact_personal_data(documents(spark, [])).isEmpty()


def test_boosted_trees_learn_interaction_and_return_calibrated_probabilities_in_spark(
    spark,
):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (12_000, 3)).astype(float)
    true_probabilities = np.where(
        (features[:, 0] > 2) != (features[:, 1] > 6), 0.9, 0.2
    )
    labels = rng.random(len(true_probabilities)) < true_probabilities
    model = boosting.fit(features[:8000], labels[:8000], n_trees=20).calibrated(
        features[8000:], labels[8000:]
    )
    assert np.abs(model.predict(features) - true_probabilities).mean() < 0.03

    sample_df = spark.createDataFrame(
        zip(features[:50].tolist()), "features array<double>"
    )
    spark_probabilities = [
        value
        for (value,) in sample_df.select(model.probability(F.col("features"))).collect()
    ]
    assert spark_probabilities == pytest.approx(model.predict(features[:50]))
