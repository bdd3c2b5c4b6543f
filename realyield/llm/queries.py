"""Predefined corpus queries. Each takes a Spark session and a data directory, and runs one operator on a full table.

Large outputs are summarized as counts and checksums. Tokenizers are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield.llm import (
    decontamination,
    katz,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    simhash,
    spans,
)
from realyield.llm.arrays import lengths_to_offsets, flatten_list_array
from realyield.llm.batches import Columns, map_batches, small_arrow_batches
from realyield.llm.clustering import cluster_embeddings
from realyield.llm.token_files import TokenFiles
from realyield.llm.tokenization import get_tokenizer_path
from realyield.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from realyield.session import materialize, new_scratch_path

OUTPUT_TOKENIZER = "word_bpe_49k.json"
OUTPUT_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
URL_VERDICTS_SQL = Path(__file__).with_name("url_verdicts.sql")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _build_span_report(spans_df: DataFrame, rules: Sequence[spans.Rule]) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in rules),
        F.sha2(spans.format_spans(rule_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and the SHA-256 of the remaining text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its connected component of near duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            token_ids, lengths = flatten_list_array(batch["ids"])
            checksums = [
                zlib.crc32(token_ids[start:end].astype("<u4"))
                for start, end in pairwise(lengths_to_offsets(lengths))
            ]
            yield {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": lengths,
                "ids_crc32": checksums,
            }

    token_files = TokenFiles(spark, new_scratch_path(spark, "token-files"))
    token_files.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(OUTPUT_TOKENIZER),
        OUTPUT_END_ID,
    )
    checksums_df = map_batches(
        token_files.documents(),
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
    # Spark reads the Arrow batch size from the session at execution time, so materialize inside this block.
    with small_arrow_batches(spark):
        return materialize(checksums_df, "token-checksums")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline, both fit on an 80% split."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = katz.fit(
        docs_df.where(~is_held_out), new_scratch_path(spark, "language-model")
    )
    scores_df = model.score(docs_df).toDF("scored_id", "score")
    joined_df = model.baseline(docs_df).join(
        scores_df, F.col("doc_id").eqNullSafe(F.col("scored_id"))
    )
    train_tokens = F.lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    return joined_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and SHA-256 of each document's rule-based matches, along with all detected PII spans."""
    return _build_span_report(
        personal_data.find_personal_data(read_table(spark, data_dir, "documents")),
        personal_data.RULES,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference histograms, and ``kept`` flag."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs_df = read_table(spark, data_dir, "documents")
    return packing.pack_pieces(
        packing.split_into_pieces(
            docs_df, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
        ).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and SHA-256 of each document's rule-based matches, along with all detected secret spans."""
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.RULES,
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, squared distance, per-cluster and total inertia, and centroid SHA-256."""
    clustering = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    clusters_df = clustering.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.members.agg(F.try_sum("distance")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    # Safe to broadcast: there is only one row per centroid.
    return clustering.members.join(F.broadcast(clusters_df), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Return each page's host and path, the longest matching rule in `rules`, and whether the page is allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, rules)
    )
