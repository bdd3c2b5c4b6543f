"""Count all n-grams in a corpus and assign each one to a shard.

N-grams are stored as a matrix of word *codes* with one row per position. Frequent words have small codes, which
compress well; every other word is encoded as its 63-bit hash, so the vocabulary size is unbounded.

An n-gram is a *hot key* (``crowded``) if it alone would fill a large part of a shard. A word sequence is
partitioned by its shortest suffix that is not a hot key. Sequences that share a suffix are therefore co-located,
unless there are too many of them, in which case the suffix's own count is broadcast.

Frequent words and hot keys are estimated from a sample. This only affects how records are encoded and
partitioned: every count covers the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.llm.arrays import build_list_array, lengths_to_offsets, ranges
from realyield.llm.batches import Columns, map_batches, map_blocks, block_slices
from realyield.llm.parcels import (
    PARCEL_SCHEMA,
    ShardRouter,
    group_by_shard,
    iter_record_batches,
)
from realyield.llm.word_hashes import (
    extend,
    build_normalization_table,
    hash_sequences,
    hash_words,
)
from realyield.session import materialize, get_target_parallelism

START, END = 0, -1
# Placeholder for the count of a hot key, which no single shard has in full.
SUMMED_APART = 0
COUNTS_SCHEMA = "key long, count long"

_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")
_SIGN_BIT = np.int64(-(2**63))
# Distinguishes a word that follows a context from the same word preceding that context.
_FOLLOWER_FLAG = 1 << 62
_RECORDS_PER_MERGE = 1 << 20
_CACHE_BLOCK_BYTES = 1 << 18
_SAMPLE_ONE_IN = 12
_SHARDS_PER_TASK = 4
_MAX_HOT_KEYS_PER_ORDER = 1 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's words as negative hashes followed by `END`, and the token count of each text."""
    hashed = (
        hash_words(texts[chunk], _NORMALIZATION_TABLE)
        for chunk in block_slices(texts, _CACHE_BLOCK_BYTES)
    )
    hashes, n_words = map(np.concatenate, zip(*hashed))
    return (
        np.insert(
            hashes.view(np.int64) | _SIGN_BIT, lengths_to_offsets(n_words)[1:], END
        ),
        n_words + 1,
    )


def keys(grams: np.ndarray) -> np.ndarray:
    """Hash each n-gram from its last word to its first."""
    return hash_sequences(grams[::-1], grams.shape[1]).view(np.int64)


def follower_keys(context_keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute an alternative n-gram hash by extending the `keys` of each context with the next word."""
    return extend(context_keys, words ^ _FOLLOWER_FLAG).view(np.int64)


def start_context_keys(order: int) -> np.ndarray:
    """Return the keys of the empty context and the all-`START` contexts, which are always treated as hot keys."""
    return np.concatenate(
        [keys(np.full((length, 1), START)) for length in range(order)]
    )


def group(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal n-grams. Return each n-gram's group id, and each group's key and index of first occurrence."""
    group_ids, unique_keys = pd.factorize(keys(grams))
    return (
        group_ids,
        unique_keys,
        np.flatnonzero(np.diff(np.maximum.accumulate(group_ids), prepend=-1)),
    )


def lookup_or_default(
    table: pd.Series, lookup_keys: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    indices = table.index.get_indexer(lookup_keys)
    return np.where(
        indices >= 0, table.to_numpy().take(indices) if len(table) else 0, default
    )


def to_sorted_series(df: DataFrame) -> pd.Series:
    """Collect a key-value DataFrame of bounded size into a Series sorted by key."""
    key, value = (column.to_numpy() for column in df.toArrow().columns)
    return pd.Series(value, key).sort_index()


def to_single_row_array(**fields: np.ndarray) -> pa.Array:
    """Build a single-row list array with one struct per ``key``."""
    return build_list_array(
        pa.record_batch(fields).to_struct_array(), [len(fields["key"])]
    )


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables broadcast to every task: `frequent` word counts, and a value for each hot key in `crowded`.

    Words are ordered by code. During model training, a hot key's value is its count.
    """

    frequent: pd.Series
    crowded: pd.Series

    def encode(self, words: np.ndarray) -> np.ndarray:
        indices = self.frequent.index.get_indexer(words)
        return np.where(indices >= 0, indices + START + 1, words)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        words = codes.copy()
        words[codes > START] = self.frequent.index.to_numpy()[
            codes[codes > START] - START - 1
        ]
        return words

    def is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        return self.crowded.index.get_indexer(hashes.view(np.int64)) >= 0

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, left-padded with `START`, and the token count of each text."""
        words, n_tokens = tokens(texts)
        padded = np.append(np.full(order - 1, START), self.encode(words))
        starts = lengths_to_offsets(n_tokens)[:-1]
        grams = np.lib.stride_tricks.sliding_window_view(padded, len(words)).copy()
        for lag in range(1, order):
            grams[-1 - lag, ranges(starts, np.minimum(n_tokens, lag))] = START
        return grams, n_tokens

    def place(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Compute partition keys: hash the first of `words`, then add the next word while the hash is a hot key."""
        hashes = hash_sequences(words[:1], len(words[0]))
        pending = np.arange(len(words[0]))
        pending_hashes = hashes
        for word in words[1:]:
            hot_indices = np.flatnonzero(self.is_crowded(pending_hashes))
            pending = pending[hot_indices]
            hashes[pending] = pending_hashes = extend(
                pending_hashes[hot_indices], word[pending]
            )
        return hashes

    def place_by_context(self, grams: np.ndarray, *salt: np.ndarray) -> np.ndarray:
        """Co-locate n-grams that share a context, unless it is a hot key. A `salt` spreads out a hot next word."""
        return self.place([*grams[:-1][::-1], grams[-1] ^ _FOLLOWER_FLAG, *salt])


def _count_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> Columns:
        return dict(
            zip(("key", "count"), np.unique(hash_fn(block["text"]), return_counts=True))
        )

    return (
        map_blocks(texts, count_block, COUNTS_SCHEMA)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _hot_key_candidates(texts: pa.Array, lexicon: Lexicon, order: int) -> np.ndarray:
    """Return the keys of n-grams whose (n-1)-gram prefix and suffix are both hot keys. No others can be hot."""
    grams = lexicon.ngrams(texts, order)[0]
    return keys(
        grams.compress(
            lexicon.is_crowded(keys(grams[1:])) & lexicon.is_crowded(keys(grams[:-1])),
            axis=1,
        )
    )


def plan_sharding(
    texts: DataFrame, order: int, tokens_per_shard: int, max_coded_words: int
) -> tuple[Lexicon, ShardRouter]:
    """Return a lexicon with counts from a sample, and a shard router sized for all of `texts`."""
    spark = texts.sparkSession
    sample = materialize(texts.sample(1 / _SAMPLE_ONE_IN, seed=0), "sample")
    word_counts = materialize(
        _count_hashes(sample, lambda block: tokens(block)[0]), "sampled-words"
    )
    # Safe to collect: N tokens have fewer than sqrt(2 * N) distinct counts.
    count_of_counts = to_sorted_series(
        word_counts.groupBy("count").agg(F.count("*"))
    ).iloc[::-1]
    counts = count_of_counts.index.to_numpy()
    n_words = count_of_counts.to_numpy()
    n_shards = max(
        get_target_parallelism(spark),
        int(counts @ n_words) * _SAMPLE_ONE_IN // tokens_per_shard,
    )
    route = ShardRouter.to(
        n_shards,
        per_task=min(
            _SHARDS_PER_TASK, n_shards // spark.sparkContext.defaultParallelism
        ),
    )
    is_hot = F.col("count") >= hot_key_threshold(int(counts @ n_words), n_shards)

    top_words = word_counts.where(
        F.col("count") > int(counts[n_words.cumsum() > max_coded_words].max(initial=0))
    )
    frequent = to_sorted_series(top_words).sort_values(ascending=False, kind="stable")
    hot_words = to_sorted_series(word_counts.where(is_hot))
    lexicon = Lexicon(
        frequent.iloc[: len(hot_words)], pd.Series(0, start_context_keys(order))
    )
    for length in range(1, order):
        if length == 1:
            hot_counts = hot_words.set_axis(
                keys(lexicon.encode(hot_words.index.to_numpy())[None])
            )
        else:
            hot_counts = to_sorted_series(
                _count_hashes(
                    sample, partial(_hot_key_candidates, lexicon=lexicon, order=length)
                ).where(is_hot)
            )
        lexicon = replace(lexicon, crowded=pd.concat([lexicon.crowded, hot_counts]))
    return replace(lexicon, frequent=frequent), route


def hot_key_threshold(n_tokens: int, n_shards: int) -> int:
    """Return the count at which an n-gram becomes a hot key, chosen to bound the number of hot keys."""
    return 2 + n_tokens // min(8 * n_shards, _MAX_HOT_KEYS_PER_ORDER)


def _merge_counts(grams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Deduplicate n-grams and append their total counts as the last matrix row."""
    group_ids, _, first_indices = group(grams)
    return np.stack(
        [
            *(word[first_indices] for word in grams),
            np.bincount(group_ids, counts).astype(np.int64),
        ]
    )


def count_ngrams(
    texts: DataFrame,
    lexicon: Broadcast,
    route: ShardRouter,
    order: int,
    max_rare_count: int,
) -> DataFrame:
    """Count the n-grams of each ``order`` up to the given one and return them as parcels sharded by context.

    A record holds the n-gram, its count, and the count of the n-gram without its first word. Rows without a parcel
    hold partial aggregates that must still be summed across shards: the hot key counts in ``crowded``, and in
    ``spectrum`` the number of other n-grams that occur 0, 1, ... `max_rare_count` times.
    """

    def count_and_shard(block: pa.RecordBatch) -> Columns:
        records = _merge_counts(lexicon.value.ngrams(block["text"], order)[0])
        return route.deal(lexicon.value.place(records[-2::-1]), records)

    def aggregate_shard(rows: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = None
        for batch in iter_record_batches(rows, _RECORDS_PER_MERGE):
            batch = batch if records is None else np.hstack([records, batch])
            records = _merge_counts(batch[:-1], batch[-1])
        lower_order_counts = np.zeros_like(records[-1])
        for length in range(1, order):
            group_ids, group_keys, first_indices = group(records[-1 - length : -1])
            counts = np.bincount(group_ids, records[-1]).astype(np.int64)
            is_hot = lexicon.value.is_crowded(group_keys)
            hot_counts = to_single_row_array(
                key=group_keys[is_hot], count=counts[is_hot]
            )
            counts[is_hot] = SUMMED_APART
            suffixes = (word[first_indices] for word in records[-1 - length : -1])
            yield from emit_rows(
                np.stack([*suffixes, counts, lower_order_counts[first_indices]]),
                hot_counts,
            )
            lower_order_counts = counts[group_ids]
        yield from emit_rows(
            np.vstack([records, lower_order_counts]),
            to_single_row_array(
                key=start_context_keys(1), count=records[-1:].sum(axis=1)
            ),
        )

    def emit_rows(records: np.ndarray, hot_counts: pa.Array) -> Iterator[Columns]:
        length = len(records) - 2
        parcels = route.deal(lexicon.value.place_by_context(records[:-2]), records)
        count_of_counts = np.bincount(np.minimum(records[-2], max_rare_count + 1))[
            : max_rare_count + 1
        ]
        nulls = [None] * len(parcels["shard"])
        yield {
            **parcels,
            "order": [length] * len(nulls),
            "spectrum": nulls,
            "crowded": nulls,
        }
        yield {
            "shard": [None],
            "parcel": [None],
            "order": [length],
            "spectrum": [count_of_counts],
            "crowded": hot_counts,
        }

    return map_batches(
        route.deliver(map_blocks(texts, count_and_shard, PARCEL_SCHEMA)),
        lambda batches: (
            columns
            for _, rows in group_by_shard(batches)
            for columns in aggregate_shard(rows)
        ),
        f"{PARCEL_SCHEMA}, order int, spectrum array<long>, crowded array<struct<{COUNTS_SCHEMA}>>",
    )
