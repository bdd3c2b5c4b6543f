"""Suffix array construction with SA-IS (Nong, Zhang and Chan 2009) and the permuted LCP array, for a single shard."""

from __future__ import annotations

import numpy as np

from realyield.llm.arrays import uint64_windows, lengths_to_offsets, ranges, runs

_PENDING = -1
_SHORT_SEGMENT_LENGTH = 48


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). A run of one symbol has its last suffix's type."""
    starts, lengths = runs(text)
    return np.repeat(np.append(text[starts[:-1]] < text[starts[1:]], True), lengths)


def _induce_pass(
    order: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan `order` once, placing each suffix's predecessor at the head of its bucket, if it has one.

    All slots before the next pending one are final, so each such segment is processed in one vectorised step.
    """
    order_view = memoryview(order)
    buckets_view = memoryview(predecessor_buckets)
    heads_view = memoryview(heads)
    pos, lookahead = 0, 1024
    while pos < len(order):
        window = order[pos : pos + lookahead]
        min_idx = int(window.argmin())
        n_ready = min_idx if window[min_idx] == _PENDING else len(window)
        if n_ready < _SHORT_SEGMENT_LENGTH:
            n_ready = min(2 * _SHORT_SEGMENT_LENGTH, len(order) - pos)
            for slot in range(pos, pos + n_ready):
                if (bucket := buckets_view[order_view[slot]]) >= 0:
                    order_view[heads_view[bucket]] = order_view[slot] - 1
                    heads_view[bucket] += 1
        else:
            target_buckets = predecessor_buckets.take(window[:n_ready])
            inducing_idx = np.flatnonzero(target_buckets >= 0)
            sorted_keys = np.sort(
                target_buckets[inducing_idx].astype(np.int64) << 32 | inducing_idx
            )
            starts, counts = runs(sorted_keys >> 32)
            unique_buckets = sorted_keys[starts] >> 32
            order[ranges(heads[unique_buckets], counts)] = (
                window[sorted_keys & 0xFFFFFFFF] - 1
            )
            heads[unique_buckets] += counts
        pos, lookahead = pos + n_ready, 1024 + 2 * n_ready


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS (leftmost S-type) ones, sorted at least by their first symbol."""
    bucket_sizes = np.bincount(text)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    n_s_type = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    n_lms = np.bincount(text[lms_positions], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack([bucket_sizes - n_s_type, n_s_type]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    def get_predecessor_buckets(is_induced: np.ndarray) -> np.ndarray:
        return np.insert(np.where(is_induced, text, -1)[:-1], 0, -1)

    # Suffix 0 has no predecessor, so it doubles as the marker for an empty slot.
    order = np.where(is_s_slot, 0, np.int32(_PENDING))
    order[ranges(bucket_offsets[1:] - n_lms, n_lms)] = lms_positions
    _induce_pass(order, get_predecessor_buckets(~is_s_type), bucket_offsets[:-1].copy())
    order[1:][is_s_slot[1:]] = _PENDING
    reversed_order = order[::-1].copy()
    _induce_pass(
        reversed_order,
        get_predecessor_buckets(is_s_type),
        len(text) - bucket_offsets[1:],
    )
    return reversed_order[::-1]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of `text`, which must have at least two symbols and end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    # Inducing from unsorted LMS suffixes sorts the LMS substrings, which run from one LMS position to the next.
    lms_by_symbol = (
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    lms_order = lms_index.take(_induced_sort(text, is_s_type, lms_by_symbol))
    lms_order = lms_order[lms_order >= 0]
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    mismatch = (
        text[ranges(starts[same_length], lengths[same_length])]
        != text[ranges(starts[same_length + 1], lengths[same_length])]
    )
    differs[same_length] = np.logical_or.reduceat(
        mismatch, lengths_to_offsets(lengths[same_length])[:-1]
    )

    if not differs.all():
        reduced_text = np.empty(len(lms_positions), np.int32)
        reduced_text[lms_order] = lengths_to_offsets(differs)
        starts = lms_positions[_sort_suffixes(reduced_text)]
    return _induced_sort(text, is_s_type, starts)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of the byte array `data`, in lexicographic order."""
    if len(data) == 0:
        return np.empty(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing 8-byte words in exponentially growing blocks."""
    words = uint64_windows(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active, iteration = np.zeros(len(left), np.int64), np.arange(len(left)), 0
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(1 << iteration // 2)
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, len(data))]
            for starts in (left, right)
        )
        lane = (left_words != right_words).argmax(axis=1)
        diff_bits = (left_words ^ right_words)[np.arange(len(active)), lane]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        lengths[active] += np.where(
            diff_bits == 0, 8 * offsets.shape[1], 8 * lane + equal_bytes
        )
        active, iteration = (
            active[(diff_bits == 0) & (lengths[active] < max_lengths[active])],
            iteration + 1,
        )
    return np.minimum(lengths, max_lengths)


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the longest common prefix (LCP) length of its suffix and the previous one in `order`.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values are computed by comparison (Kärkkäinen, Manzini and Puglisi 2009).
    """
    previous = np.full(len(data), len(data))
    previous[order[1:]] = order[:-1]
    irreducible = np.flatnonzero(
        (np.diff(previous, prepend=-2) != 1) | (np.roll(data, 1) != data[previous - 1])
    )
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))
