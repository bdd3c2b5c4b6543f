"""A Bloom filter over 64-bit hashes, built on the executors and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.llm.arrays import splitmix64
from realyield.llm.batches import Columns, map_batches

# Eight hash functions and eight bytes per value give a false positive rate of about 1 in 20 million.
_PROBE_MULTIPLIERS = splitmix64(np.arange(-8, 0)) | 1
_BYTES_PER_VALUE = 8


def _bit_positions(
    values: np.ndarray, multiplier: np.uint64, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's word index and bit mask under the multiply-shift hash with `multiplier`."""
    bit_index = values * multiplier >> 59 - n_words.bit_length()
    return (bit_index >> 6).view(np.int64), np.uint64(1) << (bit_index & 63)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> BloomFilter:
        """Build a filter from a single column of longs, collecting at most `max_bytes` of bitset to the driver."""
        n_words = (
            1
            << max(
                min(2 * _BYTES_PER_VALUE * df.count(), max_bytes) // 8, 1
            ).bit_length()
            - 1
        )

        def compute_masks(batch: pa.RecordBatch) -> Columns:
            word_idx, masks = _bit_positions(
                batch[0].to_numpy().view(np.uint64),
                _PROBE_MULTIPLIERS[:, None],
                n_words,
            )
            return {"word": word_idx.ravel(), "bits": masks.ravel().view(np.int64)}

        masks_df = map_batches(
            df, lambda batches: map(compute_masks, batches), "word long, bits long"
        )
        word_idx, masks = (
            column.to_numpy()
            for column in masks_df.groupBy("word")
            .agg(F.bit_or("bits"))
            .toArrow()
            .columns
        )
        words = np.zeros(n_words, np.uint64)
        words[word_idx] = masks.view(np.uint64)
        return cls(words)

    def may_have(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the `values` that may be in the filter. There are no false negatives."""
        candidates = np.arange(len(values))
        for multiplier in _PROBE_MULTIPLIERS:
            word_idx, masks = _bit_positions(values, multiplier, len(self.words))
            hits = np.flatnonzero(self.words[word_idx] & masks != 0)
            candidates = candidates[hits]
            values = values[hits]
            if len(candidates) == 0:
                break
        return candidates
