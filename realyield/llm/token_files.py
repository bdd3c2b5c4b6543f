"""Token-ID output: a tokenised corpus stored as Parquet list columns that support selective reads.

A corpus is a directory with two tables. ``tokens`` has one file per *shard* (a range of document ids), sorted by
document id. Small row groups and pages, together with Parquet page indexes, let a reader seek to a document or a
token position, and document lengths can be read without the token ids. ``manifest`` stores each shard's start
offset in the token stream; it is written last, so its presence marks the corpus as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realyield.llm.arrays import build_list_array, lengths_to_offsets
from realyield.llm.batches import Columns, blocks, map_batches, small_arrow_batches
from realyield.llm.columns import select_id_and_text
from realyield.llm.parcels import MAX_TASKS
from realyield.llm.tokenization import BLOCK_BYTES, broadcast_tokenizer, worker_encoder

_ENCODED_SCHEMA = "doc_id long, shard_offset long, n_tokens long, ids array<int>"
_WRITER_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}
# Padding rows per text of mean length. This keeps a range partition at most 25% above the average size in bytes.
_PADDING_ROWS = 4


def _with_padding_rows(texts: DataFrame, bytes_per_row: int) -> DataFrame:
    """Add ``text_hash`` and follow each row with one null-text padding row per `bytes_per_row` bytes of text.

    Range partitioning balances row counts, so the padding makes it roughly balance bytes as well.
    """
    padding = F.array_repeat(
        F.lit(None).cast("string"), (F.octet_length("text") / bytes_per_row).cast("int")
    )
    hashed_df = texts.withColumn("text_hash", F.xxhash64("text"))
    return hashed_df.withColumn("text", F.explode(F.concat(F.array("text"), padding)))


@dataclass(frozen=True)
class Layout:
    """Parquet layout settings: token id encoding, text bytes per shard, and row group and page sizes.

    Shards exceed the target size once their number reaches `MAX_TASKS`.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        return {
            **_WRITER_OPTIONS[self.encoding],
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a tokenised corpus in the directory `path`."""

    spark: SparkSession
    path: str

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
            f"{self.path}/tokens"
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``shard`` with its document id range, document and token counts, and ``shard_start``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
        joined_df = tokens.join(self.manifest().select("shard", "shard_start"), "shard")
        return joined_df.select("doc_id", start, "n_tokens", "ids")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

        Unused columns are pruned, and a filter on ``doc_id`` is pushed down to skip files, row groups and pages.
        """
        return self._placed(self._tokens())

    def stream_range(self, start: int, end: int) -> DataFrame:
        """Return the documents that overlap token stream positions [`start`, `end`), sliced to that range."""
        shard_overlaps = (F.col("shard_start") < end) & (
            F.col("shard_start") + F.col("shard_tokens") > start
        )
        bounds = F.min("shard"), F.max("shard"), F.max("shard_start")
        first_shard, last_shard, last_start = (
            value or 0
            for value in self.manifest().where(shard_overlaps).agg(*bounds).first()
        )
        starts_before_end = (F.col("shard") < last_shard) | (
            F.col("shard_offset") < end - last_start
        )
        scan_filter = (
            F.col("shard").between(first_shard, last_shard) & starts_before_end
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        overlapping_df = self._placed(self._tokens().where(scan_filter)).where(
            length > 0
        )
        return overlapping_df.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        layout: Layout = Layout(),
    ) -> TokenFiles:
        """Tokenise each text in `docs`, append `eos_id` and write the corpus, which must not already exist.

        A null or empty text encodes to just `eos_id`. Rows are not deduplicated: those with the same id are
        ordered by text hash, and those with a null id sort last.
        """
        texts = select_id_and_text(docs)
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_path)
        n_texts, text_bytes = texts.agg(
            F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
        ).first()
        n_shards = max(
            self.spark.sparkContext.defaultParallelism,
            -(-text_bytes // layout.shard_text_bytes),
        )
        sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
        padded_df = _with_padding_rows(
            texts, 1 + text_bytes // (_PADDING_ROWS * max(n_texts, 1))
        )
        sorted_df = padded_df.repartitionByRange(
            min(n_shards, MAX_TASKS), *sort_keys
        ).sortWithinPartitions(*sort_keys)

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tokens_written = 0
            for block in blocks(
                (batch.filter(batch["text"].is_valid()) for batch in batches),
                BLOCK_BYTES,
            ):
                ids, lengths = worker_encoder(tokenizer.value).encode(
                    block["text"], eos_id
                )
                offsets = tokens_written + lengths_to_offsets(lengths)[:-1]
                tokens_written = tokens_written + len(ids)
                id_lists = build_list_array(ids, lengths)
                yield {
                    "doc_id": block["doc_id"],
                    "shard_offset": offsets,
                    "n_tokens": lengths,
                    "ids": id_lists,
                }

        sharded_df = map_batches(
            sorted_df, encode_partition, _ENCODED_SCHEMA
        ).withColumn("shard", F.spark_partition_id())
        with small_arrow_batches(self.spark):
            sharded_df.write.options(**layout.writer_options()).parquet(
                f"{self.path}/tokens"
            )
        self._write_manifest()
        return self

    def _write_manifest(self) -> None:
        shard_stats = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("n_docs"),
                F.sum("n_tokens").alias("shard_tokens"),
            )
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_stats.withColumn("shard_start", shard_start).write.parquet(
            f"{self.path}/manifest"
        )
