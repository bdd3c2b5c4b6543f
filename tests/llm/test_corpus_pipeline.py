"""End-to-end pipeline tests on a corpus with a test case for each stage. The email address and token are fake."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from realyield.llm.queries import PACKING_TOKENIZER
from realyield.llm.tokenization import get_tokenizer_path
from tests.llm.support import documents, generate_text
from tests.support import rows

SCHEMA = "doc_id long, text string, lang string, n_chars long"
ITEM = generate_text(900, 30)
LONG = generate_text(901, 6000)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(20)} | {
    20: LONG,
    None: generate_text(902, 80),
}
DIRTY_DOCS = {
    30: " | ".join(generate_text(30, 300).split()),
    31: None,
    32: "",
    40: CLEAN_DOCS[3],
    41: f"{LONG} Postscript.",
    50: f"{generate_text(50, 90)} {ITEM}",
    60: f"{generate_text(60, 90)} ana@example.com",
    61: f"{generate_text(61, 90)} token=x-4111111111111111-q7Zp2Xw9\n\n",
}
EXPECTED_PACKED_DOCS = CLEAN_DOCS | {
    60: f"{generate_text(60, 90)} [EMAIL]",
    61: f"{generate_text(61, 90)} [ASSIGN]\n\n",
}


def write_tables(spark, data_dir, corpus):
    documents(spark, corpus, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    items = spark.createDataFrame(
        [(1, ITEM), (None, None)], "item_id long, text string"
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def make_dirty_corpus():
    corpus = [
        (doc_id, text, "en" if doc_id else None, len(text))
        for doc_id, text in CLEAN_DOCS.items()
    ]
    return [
        *corpus,
        corpus[1],
        *((doc_id, text, "en", None) for doc_id, text in DIRTY_DOCS.items()),
    ]


def unpack_documents(packed_df):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    token_bytes = {}
    for doc_id, _, chunk in rows(packed_df, "doc_id", "piece", "ids"):
        token_bytes[doc_id] = token_bytes.get(doc_id, b"") + chunk
    return {
        doc_id: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_bytes.items()
    }


def test_each_stage_drops_expected_documents_and_remainder_is_packed(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, make_dirty_corpus())
    expected_ids = {*CLEAN_DOCS, *DIRTY_DOCS}
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31, 32}, {40, 41}, {50}, (), ()], strict=True
    ):
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs, expected_ids = spark.read.parquet(
            f"{data_dir}/{name}"
        ), expected_ids.difference(dropped_ids)
        assert {doc_id for (doc_id,) in rows(docs, "doc_id")} == expected_ids
    assert unpack_documents(docs) == EXPECTED_PACKED_DOCS


def test_full_run_packs_clean_and_redacted_documents(spark, tmp_path):
    assert (
        unpack_documents(
            corpus_pipeline.run(
                spark, write_tables(spark, tmp_path, make_dirty_corpus())
            )
        )
        == EXPECTED_PACKED_DOCS
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
