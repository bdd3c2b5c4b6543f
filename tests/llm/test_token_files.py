import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from realyield.llm import queries, token_files
from realyield.llm.batches import map_batches
from realyield.llm.token_files import Layout, TokenFiles
from realyield.llm.tokenization import BLOCK_BYTES, get_tokenizer_path
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_final_plan, settings

NAME, END = "word_bpe_49k.json", 2
CORPUS = with_edge_case_rows(
    [*(generate_text(seed, 5 + seed) for seed in range(400)), generate_text(1, 60_000)]
)
ENCODINGS = {"dictionary": "PLAIN_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


@pytest.fixture(scope="module", params=ENCODINGS)
def files(request, spark, tmp_path_factory):
    layout = Layout(
        request.param,
        shard_text_bytes=200_000,
        row_group_bytes=20_000,
        page_bytes=4000,
        page_rows=8,
    )
    output_dir = tmp_path_factory.mktemp("tokens") / request.param
    return TokenFiles(spark, str(output_dir)).write(
        documents(spark, CORPUS), get_tokenizer_path(NAME), END, layout
    )


def test_rows_round_trip_in_id_order_with_contiguous_offsets(files):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(NAME))
    stored_rows = files.documents().orderBy("start").collect()
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [END])
        for doc_id, text in CORPUS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in CORPUS[:-2]),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) for row in stored_rows)
    )


def test_files_have_configured_encoding_small_row_groups_and_page_indexes(files):
    footers = [
        pq.read_metadata(path) for path in Path(files.path, "tokens").glob("*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    chunks = [
        footer.row_group(0).column(index)
        for footer in footers
        for index in range(footer.num_columns)
    ]
    assert all(chunk.has_offset_index and chunk.has_column_index for chunk in chunks)
    encoding = ENCODINGS[Path(files.path).name]
    assert any(
        encoding in chunk.encodings
        for chunk in chunks
        if chunk.path_in_schema.startswith("ids.")
    )


def test_reads_use_column_pruning_and_predicate_pushdown(files):
    assert "ids" not in get_final_plan(
        files.documents().select("doc_id", "start", "n_tokens")
    )
    assert "EqualTo(doc_id,17)" in get_final_plan(
        files.documents().where("doc_id = 17")
    )


@pytest.mark.parametrize(
    "start, end", [(0, 1), (10, 30_000), (250_000, 10**9), (10**9, 10**9 + 5), (7, 7)]
)
def test_stream_range_matches_slice_of_full_token_stream(files, start, end):
    stream = [
        token
        for row in files.documents().orderBy("start").collect()
        for token in row.ids
    ]
    slices = files.stream_range(start, end).orderBy("start").collect()
    assert [token for row in slices for token in row.ids] == stream[start:end]


def test_shards_are_balanced_when_long_texts_have_adjacent_ids(spark, tmp_path):
    docs_df = spark.range(4000, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('so ', IF(id < 200, 2000, 5)) AS text"
    )
    # Batches this small can consist entirely of padding rows.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}):
        files = TokenFiles(spark, str(tmp_path)).write(
            docs_df, get_tokenizer_path(NAME), END, Layout(shard_text_bytes=160_000)
        )
    n_docs, n_tokens = zip(*files.manifest().select("n_docs", "shard_tokens").collect())
    assert (
        sum(n_docs) == 4000
        and len(n_tokens) >= 8
        and max(n_tokens) < 2 * sum(n_tokens) / len(n_tokens)
    )


@pytest.mark.parametrize("module", [token_files, queries], ids=["writing", "reading"])
def test_worker_batches_stay_within_byte_limit(spark, tmp_path, monkeypatch, module):
    bytes_sent = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def record_batch_size(batch):
        bytes_sent.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > BLOCK_BYTES))
        return batch

    def map_batches_with_metrics(df, func, schema):
        return map_batches(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(module, "map_batches", map_batches_with_metrics)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    n_docs = 500 * spark.sparkContext.defaultParallelism
    original_value = spark.conf.get(conf_key)
    docs_df = spark.range(n_docs).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(
        map(tuple, queries.token_file_checksums(spark, str(tmp_path)).collect())
    )

    ids = Tokenizer.from_file(get_tokenizer_path(NAME)).encode(
        "word " * 2000, add_special_tokens=False
    ).ids + [END]
    checksum = zlib.crc32(np.array(ids, "<u4"))
    assert actual == [
        (doc_id, doc_id * len(ids), len(ids), checksum) for doc_id in range(n_docs)
    ]
    assert bytes_sent.value > BLOCK_BYTES and oversized_batches.value == 0
    assert spark.conf.get(conf_key) == original_value


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path)).write(
        documents(spark, []), get_tokenizer_path(NAME), END
    )
    assert files.documents().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write(documents(spark, []), get_tokenizer_path(NAME), END)
