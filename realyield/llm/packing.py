"""Best-fit packing: pack tokenised documents into as few training sequences as possible, splitting only long ones.

The packing is planned on the histogram of piece lengths, which has at most one entry per token of a sequence
(see `cutting_stock`). The plan has a numbered slot for every piece of each length, and the executors assign the
k-th piece of a length to its k-th slot. This packs the whole corpus at once while collecting only counts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realyield.llm import cutting_stock
from realyield.llm.arrays import from_bytes, lengths_to_offsets, segment_ids, ranges
from realyield.llm.batches import Columns, map_blocks, small_arrow_batches
from realyield.llm.columns import select_id_and_text
from realyield.llm.tokenization import BLOCK_BYTES, broadcast_tokenizer, worker_encoder
from realyield.session import materialize

SEQUENCE_TOKENS = 2048
_PIECES_PER_GROUP = 256
_MAX_GROUPS_PER_LENGTH = 1 << 16
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each document, append `eos_id` and split into pieces of `capacity`. Only the first can be shorter.

    The columns are ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, the
    ``ids`` as little-endian 32-bit integers and their ``ids_crc32``. A null or empty text yields one piece
    containing only `eos_id`. Every row is treated as a separate document, even if its id is null or duplicated.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_block(block: pa.RecordBatch) -> Columns:
        ids, n_tokens = worker_encoder(tokenizer.value).encode(block["text"], eos_id)
        # The worker outlives this stage and would otherwise retain freed memory while the JVM shuffles the ids.
        pa.default_memory_pool().release_unused()
        n_pieces = -(-n_tokens // capacity)
        doc_index = segment_ids(n_pieces)
        piece_index = ranges(0, n_pieces)
        end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": block["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": end - length,
            "length": length,
            "ids": from_bytes(
                ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(length)
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(
        select_id_and_text(docs), split_block, schema, BLOCK_BYTES
    ).withColumn("ids_crc32", F.crc32("ids"))


def _slots(pattern_counts: Counter[cutting_stock.Pattern]) -> pa.Table:
    """Build one row per pattern and piece length, with its range of piece ranks and its first sequence and offset."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, count in pattern_counts.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * copies
            offset += length * copies
        sequence_id += count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _rank_within_length(pieces: DataFrame, demand: np.ndarray) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length, salting the window to avoid skew."""
    n_groups = F.lit(
        np.clip(-(-demand // _PIECES_PER_GROUP), 1, _MAX_GROUPS_PER_LENGTH)
    )[F.col("length").cast("int")]
    key_columns = ["piece.doc_id", "piece.piece", "piece.ids_crc32"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*key_columns), n_groups))
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", group_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*key_columns)
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + row_number - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of `split_into_pieces`; ``ids`` is optional.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps.
    """
    with small_arrow_batches(pieces.sparkSession):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    pieces = pieces.select("length", F.struct("*").alias("piece"))
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}."
            )
        demand[length] = count

    # Safe to broadcast: the capacity alone bounds the number of patterns, and so the size of this table.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _slots(cutting_stock.solve_cutting_stock(demand))
        )
    )
    length = F.col("length")
    rank = F.col("rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("copies")
    )
    offset = F.col("first_offset") + relative_rank % F.col("copies") * length
    assigned = _rank_within_length(pieces, demand).join(slots, join_condition)
    return assigned.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign the pieces, with their ids, using `pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, eos_id, capacity), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for an attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
