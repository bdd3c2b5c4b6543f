"""Vectorised word splitting and hashing of words and word sequences over a block of texts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa

from realyield.llm.arrays import (
    uint64_windows,
    splitmix64,
    lengths_to_offsets,
    ranges,
    to_bytes,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps `separators` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each slice of the byte array `data`, processed in 8-byte chunks."""
    windows = uint64_windows(data)
    hashes = (
        splitmix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_slices] - 1) // 8
    slice_idx = np.repeat(long_slices, n_tail_chunks)
    chunk_offsets = 8 * ranges(1, n_tail_chunks)
    tail_chunks = (
        windows[starts[slice_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - chunk_offsets, 8)]
    )
    hashes[long_slices] += np.add.reduceat(
        splitmix64(splitmix64(tail_chunks) + chunk_offsets.astype(np.uint64)),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return hashes


def hash_words(
    texts: pa.Array, normalization_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with a 64-bit hash of each word in `texts`, and the word count per text."""
    data, offsets = to_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(normalization_table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return hash_slices(data, starts, inclusive_ends + 1 - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def extend(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the corresponding 64-bit integer in `column`."""
    combined = hashes.view(np.uint64) ^ column.view(np.uint64)
    combined *= _HASH_MULTIPLIER
    combined ^= combined >> 32
    return combined


def hash_sequences(columns: Iterable[np.ndarray], n_sequences: int) -> np.ndarray:
    """Return a 64-bit hash for each of `n_sequences` sequences, given as one column per position."""
    return reduce(extend, columns, np.full(n_sequences, _HASH_MULTIPLIER))
