"""Compare the built-in queries with their reference implementations on the sample corpus."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from realyield.llm import queries
from realyield.llm.tokenization import get_tokenizer_path
from tests.llm import (
    test_packing,
    test_personal_data,
    test_repeats,
    test_secret_scan,
    test_simhash,
)
from tests.llm.test_clustering import reference_clusters
from tests.llm.test_decontamination import reference_matches
from tests.llm.test_katz import ReferenceKatzModel, tokens
from tests.llm.test_quality import reference_counts, reference_verdicts
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def run(spark, datasets):
    return lambda query, *args: query(spark, datasets("sf0.01"), *args)


@pytest.fixture(scope="module")
def corpus(run):
    return rows(run(queries.read_table, "documents"), "doc_id", "text")


def test_repeated_text_removal(run, corpus):
    assert rows(run(queries.repeated_text_removal)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in test_repeats.reference_remove_repeats(
            corpus, 50
        )
    ]


def test_near_duplicate_groups(run, corpus):
    fingerprints = {
        doc_id: test_simhash.reference_fingerprint(text) for doc_id, text in corpus
    }
    groups = test_simhash.reference_groups(fingerprints.values())
    assert rows(run(queries.near_duplicate_groups)) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_token_file_checksums(run, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in corpus
    ]
    assert rows(run(queries.token_file_checksums)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, start in zip(
            corpus, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def test_language_model_scores(run, corpus):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in corpus
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in corpus if not held_out[doc_id]], 3
    )
    result = rows(run(queries.language_model_scores))
    unigram_counts = reference.followers[()]
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(words),
            sum(word in unigram_counts for word in words),
            unigram_counts.total(),
            reference.score(text),
        )
        for doc_id, text, words in (
            (doc_id, text, tokens(text)) for doc_id, text in corpus
        )
    ]
    assert_same_rows([(*row[:5], row[6]) for row in result], expected)
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in result
            if is_held_out
        )
        > 0
    )


@pytest.mark.parametrize(
    "query, plain_spans, kinds",
    [
        (
            queries.personal_data_spans,
            test_personal_data.plain_spans,
            ["email", "ip", "card", "phone"],
        ),
        (
            queries.secret_spans,
            test_secret_scan.plain_spans,
            ["assign", "access", "hex"],
        ),
    ],
)
def test_span_reports(run, corpus, query, plain_spans, kinds):
    result = run(query)
    assert result.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    for (doc_id, text), (*summary, spans) in zip(corpus, rows(result), strict=True):
        expected_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in plain_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert summary == [
            doc_id,
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        assert expected_spans or not spans


def test_document_quality(run, corpus):
    verdicts = reference_verdicts(
        [
            row[1:]
            for row in rows(
                run(queries.read_table, "documents"), "doc_id", "text", "lang"
            )
        ]
    )
    expected = [
        (doc_id, *reference_counts(text), *verdict)
        for (doc_id, text), verdict in zip(corpus, verdicts)
    ]
    assert_same_rows(rows(run(queries.document_quality)), expected)


def test_packed_pieces(run, corpus):
    result = rows(run(queries.packed_pieces))
    assert [row[:5] for row in result] == [
        (*piece[:4], piece[5]) for piece in test_packing.reference_chunks(corpus, 2048)
    ]
    assert len({row[5] for row in result}) <= sum(row[3] for row in result) / 2048 + 2


@pytest.mark.parametrize("n_files", [1, 5])
def test_trailing_whitespace_tokenization_is_independent_of_partitioning(
    spark, tmp_path, n_files
):
    corpus = list(
        enumerate(f"Line {n}." + ("\n\n", "  ", " \n", "")[n % 4] for n in range(60))
    )
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(
        n_files
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for check in (test_token_file_checksums, test_packed_pieces):
        check(lambda query: query(spark, str(tmp_path)), corpus)


def test_benchmark_contamination(run, corpus):
    expected = reference_matches(corpus, rows(run(queries.read_table, "benchmark")))
    assert (
        rows(run(queries.benchmark_contamination).drop("containment"))
        == sorted(expected)
        != []
    )


def test_embedding_clusters(run):
    assignments, centroids = reference_clusters(
        rows(run(queries.read_table, "embeddings"), "vec_id", "embedding")
    )
    inertias = [
        sum(
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        )
        for cluster in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert rows(run(queries.embedding_clusters)) == [
        (*assignment, inertias[assignment[1]], sum(inertias), digests[assignment[1]])
        for assignment in assignments
    ]


def test_url_verdicts(run, datasets):
    connection = duckdb.connect()
    connection.read_parquet(f"{datasets('sf0.01')}/pages.parquet").create_view("pages")
    expected = connection.execute(
        queries.URL_VERDICTS_SQL.read_text(encoding="utf-8")
    ).fetchall()
    assert {row[3] for row in expected} == {None, *queries.URL_RULES}
    assert_same_rows(rows(run(queries.url_verdicts)), expected)
