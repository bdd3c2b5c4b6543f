"""PII detection: high-recall patterns generate overlapping candidate spans, and gradient-boosted trees classify them.

Four rules match what is always treated as PII: e-mail addresses, IPv4 addresses, card numbers and international
phone numbers. In addition, the matches of each candidate pattern are scored on their format and context. A
match is kept if its calibrated probability reaches the threshold for its kind and no other span contains it.
Detection and redaction use built-in Spark functions within each row and require no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield.llm import boosting, spans
from realyield.llm.columns import let, text_or_empty, with_text
from realyield.llm.personal_data_examples import generate_labelled_sentences
from realyield.llm.personal_data_patterns import (
    CANDIDATE_PATTERNS,
    KINDS,
    RULES,
    CandidatePattern,
    features,
)

LABELLED_SCHEMA = (
    "text: string, spans: array<struct<start: int, end: int, kind: string>>"
)


def candidates(text: Column) -> Column:
    """Return the matches of all candidate patterns, each with ``start``, ``end``, ``kind`` and ``features``."""

    def find_candidates(candidate_pattern: CandidatePattern) -> Column:
        def build_candidate(match: Column) -> Column:
            kind = F.lit(candidate_pattern.kind).alias("kind")
            feature_vector = features(match, candidate_pattern).alias("features")
            return F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                kind,
                feature_vector,
            )

        return F.transform(
            spans.find_matches(text, candidate_pattern.pattern), build_candidate
        )

    return F.concat(*map(find_candidates, CANDIDATE_PATTERNS))


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated boosted trees and, for each kind, the minimum probability for a candidate to count as PII."""

    trees: boosting.BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: Column) -> Column:
        """Return the rule-based spans, and the accepted candidates with their probability as ``score``."""

        def score_candidate(candidate: Column) -> Column:
            return spans.span(
                candidate,
                candidate["kind"],
                let(candidate["features"], self.trees.probability),
            )

        threshold_by_kind = F.map_from_arrays(
            F.lit(list(self.thresholds)), F.lit(list(self.thresholds.values()))
        )
        accepted = F.filter(
            F.transform(candidates(text), score_candidate),
            lambda span: span["score"] >= threshold_by_kind[span["kind"]],
        )
        return spans.merge_spans(
            [*(rule.spans(text) for rule in RULES), accepted], KINDS
        )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 up that achieves `min_precision`, or 1.0 if none does."""
    grid = np.linspace(0.5, 1.0, 51).tolist()
    return next(
        (
            cutoff
            for cutoff in grid
            if labels[scores >= cutoff].sum()
            >= min_precision * (scores >= cutoff).sum()
        ),
        1.0,
    )


def fit_detector(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> PiiDetector:
    """Fit a detector on `examples`, each a ``text`` and its ground-truth ``spans`` (``start``, ``end``, ``kind``).

    At most `max_candidates` candidates, sampled by hash, are collected to the driver. Two thirds of the texts train
    the trees. The rest are held out to calibrate them and tune each kind's threshold for `min_precision`.
    """
    candidates_df = examples.select(
        F.xxhash64("text").alias("draw"), "spans", F.inline(candidates(text_or_empty()))
    )
    span_fields = ("start", "end", "kind")
    is_positive = F.exists(
        "spans",
        lambda span: F.struct(*(span[name].alias(name) for name in span_fields))
        == F.struct(*span_fields),
    )
    sampled_df = candidates_df.orderBy("draw", *span_fields).limit(max_candidates)
    rows = sampled_df.select("draw", "kind", "features", is_positive).collect()
    if len({text_hash % 3 == 0 for text_hash, *_ in rows}) < 2:
        raise ValueError(
            "Too few examples have a candidate to both fit and calibrate a detector."
        )
    text_hashes, kinds, feature_matrix, labels = map(np.array, zip(*rows))
    labels, held_out = labels.astype(bool), text_hashes % 3 == 0
    trees = boosting.fit(feature_matrix[~held_out], labels[~held_out]).calibrated(
        feature_matrix[held_out], labels[held_out]
    )
    held_out_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    scores = trees.predict(feature_matrix)
    return PiiDetector(
        trees,
        {
            kind: _select_threshold(scores[mask], labels[mask], min_precision)
            for kind, mask in held_out_masks.items()
        },
    )


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession, n_examples: int = 12_000) -> PiiDetector:
    """Return a detector fitted on `n_examples` synthetic sentences; see `personal_data_examples`."""
    sentences = F.from_json(
        F.lit(json.dumps(list(generate_labelled_sentences(n_examples)))),
        f"array<struct<{LABELLED_SCHEMA}>>",
    )
    return fit_detector(spark.range(1, numPartitions=1).select(F.inline(sentences)))


def find_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array for each row of `docs`, sorted by start and then in `KINDS` order.

    A null or empty text has no spans. Rows are processed independently, so null and duplicate ids pass through.
    """
    detector = detector or default_detector(docs.sparkSession)
    return docs.select("doc_id", detector.spans(text_or_empty()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    detector: PiiDetector | None = None,
    also: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each detected span with its kind, keeping all rows and columns of `docs`. A null text stays null.

    `also` detects additional spans, such as secrets. All detection runs on the original text, so one redaction
    cannot break another match.
    """
    detected_spans = (detector or default_detector(docs.sparkSession)).spans(
        text_or_empty()
    )
    if also:
        detected_spans = F.sort_array(F.concat(detected_spans, also(text_or_empty())))
    return with_text(docs, spans.redact(F.col("text"), detected_spans))
