import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from realyield.llm import cutting_stock, packing
from realyield.llm.batches import map_batches
from realyield.llm.tokenization import BLOCK_BYTES, get_tokenizer_path
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, rows

TOKENIZER_NAME = "byte_bpe_50k.json"


def reference_chunks(corpus, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_NAME))
    for doc_id, text in corpus:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            id_bytes = np.array(ids[start:end], "<u4").tobytes()
            yield doc_id, piece_index, start, end - start, id_bytes, zlib.crc32(
                id_bytes
            )


def test_packs_each_piece_exactly_once_without_gaps(spark):
    boundary_texts = [" a" * count for count in (254, 255, 256, 511)]
    duplicates = [generate_text(0, 20)] * 700
    corpus = with_edge_case_rows(
        [
            *(generate_text(seed, seed) for seed in range(200)),
            *boundary_texts,
            *duplicates,
            generate_text(5, 30_000),
        ]
    )
    packed_df = packing.pack_documents(
        documents(spark, corpus), get_tokenizer_path(TOKENIZER_NAME), 0, capacity=256
    )
    expected = list(reference_chunks(corpus, 256))
    assert_same_rows(rows(packed_df.drop("sequence_id", "offset")), expected)

    sequences = rows(packing.assemble_sequences(packed_df))
    pieces_by_sequence = {}
    for sequence_id, offset, doc_id, ids in rows(
        packed_df, "sequence_id", "offset", "doc_id", "ids"
    ):
        pieces_by_sequence.setdefault(sequence_id, []).append(ids)
    for sequence_id, ids, _, offsets in sequences:
        assert ids == b"".join(pieces_by_sequence[sequence_id]) and len(ids) <= 4 * 256
        assert offsets == [
            0,
            *accumulate(
                len(piece) // 4 for piece in pieces_by_sequence[sequence_id][:-1]
            ),
        ]
    demand = np.bincount([piece[3] for piece in expected], minlength=257)
    assert list(pieces_by_sequence) == list(
        range(cutting_stock.solve_cutting_stock(demand).total())
    )


def test_arrow_batches_do_not_exceed_tokenizer_block_size(spark):
    def record_batch_sizes(batches):
        for batch in batches:
            ones = np.ones(len(batch), np.int64)
            yield {
                "doc_id": batch["id"],
                "piece": ones,
                "length": ones,
                "ids_crc32": ones,
                "sent": ones * batch.nbytes,
            }

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs = spark.range(1000, numPartitions=1).selectExpr(
        "id", "repeat('word ', 2000) AS text"
    )
    pieces_df = map_batches(
        docs,
        record_batch_sizes,
        "doc_id long, piece long, length long, ids_crc32 long, sent long",
    )
    batch_sizes = [size for (size,) in rows(packing.pack_pieces(pieces_df, 16), "sent")]
    assert len(batch_sizes) == 1000 and max(batch_sizes) <= BLOCK_BYTES
    assert spark.conf.get(conf_key) == original_value


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(
        documents(spark, []), get_tokenizer_path(TOKENIZER_NAME), 0
    ).isEmpty()


def test_rejects_pieces_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_pieces(
            packing.split_into_pieces(
                documents(spark, [(1, generate_text(1, 99))]),
                get_tokenizer_path(TOKENIZER_NAME),
                0,
            ),
            16,
        )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_cutting_stock_meets_demand_exactly(counts):
    bins = cutting_stock.solve_cutting_stock(np.array([0, *counts]))
    packed_counts = Counter()
    for pattern, count in bins.items():
        assert count > 0 and sum(pattern) <= len(counts)
        packed_counts.update(
            {length: count * copies for length, copies in Counter(pattern).items()}
        )
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


@given(st.lists(st.integers(0, 30), min_size=1, max_size=20))
def test_knapsack_table_matches_recurrence(prices):
    prices, expected = [0, *prices], [0]
    for capacity in range(1, len(prices)):
        expected.append(
            max(
                prices[length] + expected[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    assert cutting_stock.knapsack_table(np.array(prices, float)).tolist() == expected


def test_solver_finds_optimum_on_best_fit_decreasing_worst_case():
    demand = np.zeros(2049, np.int64)
    demand[[1030, 530, 520, 490]] = [6000, 6000, 6000, 12000]
    assert cutting_stock.best_fit_decreasing(Counter(), demand).total() == 11_000
    assert cutting_stock.solve_cutting_stock(demand).total() == 9000


def test_padding_is_negligible_for_typical_lengths():
    lengths = np.random.default_rng(0).lognormal(6, 0.7, 50_000).astype(int) % 2048 + 1
    assert (
        cutting_stock.solve_cutting_stock(np.bincount(lengths, minlength=2049)).total()
        <= 1.0005 * lengths.sum() / 2048
    )
