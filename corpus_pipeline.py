"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input schema. See the operator that each stage calls for how it handles nulls, duplicate rows
and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realyield.llm import (
    decontamination,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
)
from realyield.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, read_table
from realyield.llm.tokenization import get_tokenizer_path
from realyield.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or atypical for their language."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return personal_data.redact_personal_data(docs, also=secret_scan.secret_spans)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position; see `packing.assemble_sequences`."""
    return packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
