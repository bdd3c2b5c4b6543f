"""Benchmark decontamination: find test items inside documents by size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles that occur in the
document. Plain MinHash cannot detect it, because a short item rarely contributes to a long document's signature.
Items are therefore partitioned by size, in powers of two, and for each partition a document is split into windows
of that size, each with its own signature (following Zhu et al. 2016).

An item's minimum shingle under one hash function occurs in the document with probability equal to the containment.
If it does, it is also the minimum of its window with probability at least 1/2, since a window is no larger than the
item. This holds regardless of shingle position and document length, so the number of hashes can be derived from the
target miss rate. Shingles shared by many items, such as template boilerplate, are excluded from the signatures as
far as the threshold allows. Candidates are verified against the actual words, so there are no false positives.

The signature table is built on the executors. A single scan keeps the documents with a window MinHash that passes a
size-bounded Bloom filter, and only those are joined with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realyield.llm.arrays import (
    build_list_array,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    to_bytes,
)
from realyield.llm.batches import Columns, map_batches, map_blocks, map_text_column
from realyield.llm.bloom import BloomFilter
from realyield.llm.columns import text_or_empty
from realyield.llm.word_hashes import (
    build_normalization_table,
    hash_sequences,
    hash_words,
)
from realyield.operators.joins import join_lookup
from realyield.session import materialize

# Words are compared case-insensitively and delimited by whitespace and punctuation.
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Non-ASCII spaces and punctuation: Latin, general, East Asian and full-width.
_UNICODE_PUNCTUATION = "[\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\uff01-\uff0f\uff1a-\uff20]"
# Scripts without spaces, where each character is treated as a word: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
_BLOCK_BYTES = 1 << 19
# A shingle that occurs in more items than this is treated as template boilerplate.
_MAX_RARE_SHINGLE_ITEMS = 8
_ITEMS_PER_CHECK = 256
_SIGNATURE_SCHEMA = "item long, width int, window int, minima array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Matching criteria and sizing parameters for the containment search.

    An item matches a document that contains at least a `threshold` fraction of its shingles, each `shingle_words`
    words long. A shorter item is treated as a single shingle; raise `min_item_words` if the benchmark has items like
    "yes". `miss_rate` bounds the false-negative probability per pair. The Bloom filter uses at most `filter_bytes`:
    a benchmark too large for that limit only causes more documents to reach the join.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    min_item_words: int = 1
    filter_bytes: int = 16 << 20

    def needed(self, n_shingles: int) -> int:
        """Return the minimum number of an item's shingles that a document must contain to match."""
        return max(1, math.ceil(round(self.threshold * n_shingles, 9)))


class _SignaturePartition(NamedTuple):
    """A group of items with the same shingle `width` and `window` size, and signatures of up to `n_hashes` values."""

    width: int
    window: int
    n_hashes: int


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    """Return one odd multiplier per hash function. Multiplying by it permutes the shingle hashes."""
    return splitmix64(np.arange(1, count + 1)) | 1


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace Unicode word boundaries with spaces. Most blocks can skip the regex passes."""
    texts = pc.utf8_lower(texts)
    data = to_bytes(texts)[0]
    if not ((data == 0xC2) | (data >= 0xE0)).any():
        return texts
    return pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " "),
        _UNSPACED_SCRIPTS,
        r" \0 ",
    )


def _shingle_hashes(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the number of shingles per text."""
    counts = np.maximum(n_words - width + 1, 0)
    starts = ranges(lengths_to_offsets(n_words)[:-1], counts)
    return (
        hash_sequences((word_hashes[starts + i] for i in range(width)), len(starts)),
        counts,
    )


def _item_shingles(block: pa.RecordBatch, search: SearchConfig) -> Columns:
    word_hashes, n_words = hash_words(
        _normalize_texts(block["text"]), _NORMALIZATION_TABLE
    )
    widths = np.where(
        n_words >= search.min_item_words, np.minimum(n_words, search.shingle_words), 0
    )
    chunks = [np.empty((2, 0), np.int64)]
    for width in set(widths.tolist()) - {0}:
        shingles, counts = _shingle_hashes(word_hashes, n_words, width)
        chunks.append(
            np.stack([segment_ids(counts), shingles.view(np.int64)])[
                :, np.repeat(widths == width, counts)
            ]
        )
    row, shingle = np.hstack(chunks)
    return {"item": block["item"].take(row), "width": widths[row], "shingle": shingle}


def _minhash_items(items: pa.RecordBatch, search: SearchConfig) -> Columns:
    """Compute each item's signature from its ``shingles``, sorted rarest first. The first ``n_rare`` are non-template."""

    def compute_signature(
        shingles: pa.ListScalar, n_rare: int
    ) -> tuple[int, np.ndarray]:
        max_missing = len(shingles) - search.needed(len(shingles))
        selected = shingles.values.to_numpy()[: max(n_rare, 2 * max_missing + 1)].view(
            np.uint64
        )
        window = 1 << len(selected).bit_length() - 1
        miss_prob = 1 - (len(selected) - max_missing) / (len(selected) + window - 1)
        n_hashes = (
            math.ceil(math.log(search.miss_rate) / math.log(miss_prob))
            if miss_prob
            else 1
        )
        return window, np.outer(_hash_multipliers(n_hashes), selected).min(axis=1).view(
            np.int64
        )

    windows, minhashes = zip(
        *map(compute_signature, items["shingles"], items["n_rare"].to_pylist())
    )
    return {
        "item": items["item"],
        "width": items["width"],
        "window": windows,
        "minima": minhashes,
    }


def _build_signatures(items: DataFrame, search: SearchConfig) -> DataFrame:
    extract_shingles = partial(_item_shingles, search=search)
    shingles = map_blocks(
        items.select("item", "text"),
        extract_shingles,
        "item long, width int, shingle long",
    ).distinct()
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    ranked = (
        join_lookup(shingles, shingles.groupBy("shingle").count(), ["shingle"])
        .groupBy("item", "width")
        .agg(
            by_rarity,
            F.count_if(F.col("count") <= _MAX_RARE_SHINGLE_ITEMS).alias("n_rare"),
        )
    )
    return materialize(
        map_batches(
            ranked,
            partial(map, partial(_minhash_items, search=search)),
            _SIGNATURE_SCHEMA,
        ),
        "signatures",
    )


def _window_minhashes(
    texts: pa.Array, partitions: list[_SignaturePartition], bloom_filter: BloomFilter
) -> pa.Array:
    """Return each text's distinct window MinHashes that pass the Bloom filter of item signatures."""
    (word_hashes, n_words), chunks = hash_words(
        _normalize_texts(texts), _NORMALIZATION_TABLE
    ), [np.empty((2, 0), np.int64)]
    for width, width_partitions in groupby(
        partitions, lambda partition: partition.width
    ):
        (shingles, counts), levels, prev_window = (
            _shingle_hashes(word_hashes, n_words, width),
            [],
            1,
        )
        # Windows are nested, so each size is reduced from the MinHashes of the next smaller size.
        for _, window, n_hashes in width_partitions:
            step = window // prev_window
            offsets = lengths_to_offsets(counts)[:-1]
            counts = -(-counts // step)
            prev_window = window
            levels.append(
                (
                    n_hashes,
                    np.repeat(offsets, counts) + step * ranges(0, counts),
                    segment_ids(counts),
                )
            )
        for hash_index, multiplier in enumerate(
            _hash_multipliers(max(level[0] for level in levels))
        ):
            minhashes = shingles * multiplier
            for n_hashes, starts, window_rows in levels:
                minhashes = (
                    np.minimum.reduceat(minhashes, starts)
                    if len(starts) < len(minhashes)
                    else minhashes
                )
                if hash_index < n_hashes and len(
                    hits := bloom_filter.may_have(minhashes)
                ):
                    chunks.append(
                        np.stack([window_rows[hits], minhashes[hits].view(np.int64)])
                    )
    row, minhash = (
        pd.DataFrame(np.hstack(chunks).T).drop_duplicates().sort_values(0).to_numpy().T
    )
    return build_list_array(minhash, np.bincount(row, minlength=len(texts)))


def _verify_block(block: pa.RecordBatch, search: SearchConfig) -> Columns:
    def tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
        return (
            text.as_py().encode().translate(_NORMALIZATION_TABLE).split()
            for text in _normalize_texts(texts)
        )

    def build_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
        return set(zip(*(words[i:] for i in range(width))))

    def find_matches(
        words: list[bytes], items: pa.ListScalar
    ) -> Iterator[tuple[int | None, int, int]]:
        get_doc_shingles = cache(partial(build_shingles, words))
        for item_id, item_words in zip(
            items.values.field("item_id").to_pylist(),
            tokenize(items.values.field("text")),
        ):
            width = min(len(item_words), search.shingle_words)
            item_shingles = build_shingles(item_words, width)
            if (
                n_shared := len(item_shingles & get_doc_shingles(width))
            ) >= search.needed(len(item_shingles)):
                yield item_id, len(item_shingles), n_shared

    matches = [
        list(find_matches(words, items))
        for words, items in zip(tokenize(block["text"]), block["items"])
    ]
    return {"digest": block["digest"], "matches": matches}


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _text_digest() -> Column:
    """Return the SHA-256 digest of the text, used as a key so that duplicates are searched and verified only once."""
    return F.unhex(F.sha2(_valid_utf8_text(), 256)).alias("digest")


def candidates(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that pass the Bloom filter and the (``digest``, item) pairs that share a MinHash."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), _valid_utf8_text().alias("text")
    ).distinct()
    items = materialize(items.withColumn("item", F.xxhash64("text")), "items")
    signatures = _build_signatures(items, search)
    partition_specs = (
        signatures.groupBy("width", "window").agg(F.max(F.size("minima"))).collect()
    )
    index = signatures.select("item", F.explode("minima").alias("minimum"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(index.select("minimum"), search.filter_bytes)
    )

    def scan_texts(texts: pa.Array) -> pa.Array:
        return _window_minhashes(
            texts,
            sorted(_SignaturePartition(*spec) for spec in partition_specs),
            bloom_filter.value,
        )

    # Filter inside a generator (explode) to prevent predicate pushdown, which would evaluate the UDF twice.
    minhashes = F.array(
        map_text_column(_valid_utf8_text(), scan_texts, "array<long>", _BLOCK_BYTES)
    )
    filtered_docs = docs.select(
        "doc_id",
        "text",
        F.explode(F.filter(minhashes, lambda x: F.size(x) > 0)).alias("minima"),
    )
    candidate_docs = materialize(
        filtered_docs.select(
            "doc_id", _valid_utf8_text().alias("text"), _text_digest(), "minima"
        ),
        "suspects",
    )
    probes = candidate_docs.select(
        "digest", F.explode("minima").alias("minimum")
    ).distinct()
    pairs = join_lookup(probes, index, ["minimum"]).select("digest", "item").distinct()
    return candidate_docs, join_lookup(pairs, items, ["item"])


def _verify_candidates(
    candidate_docs: DataFrame, pairs: DataFrame, search: SearchConfig
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy("item", "item_id")
    )
    blocks = pairs.withColumn("block", F.floor(row_number / _ITEMS_PER_CHECK)).groupBy(
        "digest", "block"
    )
    texts = candidate_docs.select("digest", "text").distinct()
    texts_with_items = blocks.agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    ).join(texts, "digest")
    schema = "digest binary, matches array<struct<item_id: long, n_shingles: long, n_shared: long>>"
    matches = map_blocks(
        texts_with_items, partial(_verify_block, search=search), schema
    ).select("digest", F.inline("matches"))
    return materialize(matches, "contamination")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row for each row of `docs` and each `benchmark` item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, the item's ``n_shingles``, the ``n_shared`` found in the document
    and their ratio ``containment``. A null text, or one without words, matches nothing. Null and duplicate ids
    are preserved on both sides, except that identical benchmark rows are deduplicated.
    """
    candidate_docs, pairs = candidates(docs, benchmark, search)
    matches = join_lookup(
        candidate_docs.select("doc_id", "digest"),
        _verify_candidates(candidate_docs, pairs, search),
        ["digest"],
    )
    return matches.drop("digest").withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, with all columns unchanged.

    The documents are only anti-joined with the contaminated digests, so they are not shuffled if Spark can
    broadcast that side.
    """
    contaminated = _verify_candidates(
        *candidates(docs, benchmark, search), search
    ).select("digest")
    return (
        docs.select(_text_digest(), F.struct("*").alias("doc"))
        .join(contaminated, "digest", "left_anti")
        .select("doc.*")
    )
