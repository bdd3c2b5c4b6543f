"""Suffix-array deduplication: remove substrings that also occur in a document with a smaller id.

A *window* is a substring of the minimum length. The corpus is too large for a single suffix array, so it is
partitioned such that equal windows always land in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*. Segments are shuffled without their text.
2. An anchor found in only one document cannot be part of a repeat. Every other anchor is assigned a *bucket* (the
   ``address`` column) based on its first occurrence, which co-locates the segments of a duplicated *passage*.
3. Passages are shuffled by bucket. Each shard builds a suffix array over them, in which equal windows are adjacent.

The more frequent an anchor, the less text shares its bucket. An anchor with too much text for one shard is
*skewed*: its windows are partitioned by their own hashes and deduplicated before the shuffle. The most skewed anchors
are identified up front by sampling; the rest are detected as their segments stream into a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.llm.arrays import (
    chunk_slices,
    from_bytes,
    build_list_array,
    uint64_windows,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    runs,
    stable_argsort,
    to_bytes,
)
from realyield.llm.batches import Columns, blocks, by_name, map_batches, map_blocks
from realyield.llm.columns import select_id_and_text
from realyield.llm.parcels import (
    PARCEL_SCHEMA,
    ShardRouter,
    group_by_shard,
    iter_record_batches,
)
from realyield.llm.suffix_array import permuted_lcp, suffix_array
from realyield.llm.word_hashes import hash_sequences, hash_slices
from realyield.session import get_target_parallelism

_TEXT_BYTES_PER_STEP = 8 << 20
_PASSAGE_BLOCK_BYTES = 2 << 20
_WINDOWS_PER_STEP = 1 << 15
_SEGMENT_BYTES = 12
_SAMPLING_INTERVAL = 32
_MIN_BUCKET_BYTES = 1 << 15
_ROUTE_BY_WINDOW = -1
_INT64_MAX = np.iinfo(np.int64).max
# `variant` is a hash of the text that distinguishes rows with the same id.
_SPANS_SCHEMA = "doc_id long, variant long, start long, end long"
_PASSAGES_SCHEMA = f"{_SPANS_SCHEMA}, address long, passage binary"


@dataclass(frozen=True)
class Repeats:
    """Settings for substring deduplication. Substrings of at least `min_bytes` count as repeats.

    Each suffix array indexes about `shard_bytes`, and at most `listed_anchors` skewed anchors are broadcast.
    Neither of these two limits affects the result.
    """

    min_bytes: int = 50
    shard_bytes: int = 1 << 20
    listed_anchors: int = 1 << 19

    def __post_init__(self):
        if self.min_bytes < 8:
            raise ValueError("Repeats must be at least 8 bytes long.")


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> 33).view(np.int64)


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element. Group ids must be small non-negative integers."""
    minima = np.full(group_ids.max(initial=0) + 1, _INT64_MAX)
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute each window's anchor: the minimum hash of its substrings of about half the window length."""
    n_lanes = max(min_bytes // 16, 1)
    words = uint64_windows(data)
    n_hashes = len(data) - 8 * n_lanes + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for lane in range(n_lanes):
        hashes ^= hashes >> 31
        hashes += words[8 * lane : 8 * lane + n_hashes]
        hashes *= 0x9E3779B97F4A7C15
    covered = 1
    hashes_per_window = min_bytes - 8 * n_lanes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _split_into_segments(texts: pa.Array, min_bytes: int) -> np.ndarray:
    """Return the anchor, row, start and window count of each segment. Every window is in exactly one segment."""
    data, offsets = to_bytes(texts)
    boundaries = np.union1d(offsets, offsets - min_bytes + 1)
    segments = [np.empty((4, 0), np.int64)]
    for base in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP):
        anchors = _compute_anchors(
            data[base : base + _WINDOWS_PER_STEP + min_bytes - 1], min_bytes
        )
        is_split = np.insert(anchors[1:] != anchors[:-1], 0, True)
        is_split[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        splits = np.flatnonzero(is_split)
        row = np.searchsorted(offsets, base + splits, "right") - 1
        start = base + splits - offsets[row]
        length = np.diff(splits, append=len(anchors))
        in_bounds = base + splits + min_bytes <= offsets[row + 1]
        segments.append(
            np.stack([splitmix64(anchors[splits]).view(np.int64), row, start, length])[
                :, in_bounds
            ]
        )
    return np.hstack(segments)


def _find_skewed_anchors(
    texts: DataFrame, settings: Repeats, address_bytes: int
) -> pd.Index:
    """Find anchors large enough to cause straggler tasks. They only affect partitioning, so sampling is sufficient."""

    def estimate_sizes(block: pa.RecordBatch) -> Columns:
        anchor, _, _, length = _split_into_segments(block["text"], settings.min_bytes)
        return {
            "anchor": anchor,
            "n_bytes": (length + settings.min_bytes - 1) * _SAMPLING_INTERVAL,
        }

    estimates = map_blocks(
        texts.sample(1 / _SAMPLING_INTERVAL, seed=0),
        estimate_sizes,
        "anchor long, n_bytes long",
    )
    totals = estimates.groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))
    skewed = totals.where(F.col("n_bytes") > address_bytes).orderBy(F.desc("n_bytes"))
    return pd.Index(
        skewed.limit(settings.listed_anchors).toArrow()["anchor"].to_numpy()
    )


def _partition_segments(
    block: pa.RecordBatch, crowded: Broadcast, route: ShardRouter, settings: Repeats
) -> Columns:
    """Partition segments by anchor, or by document if the anchor is skewed.

    Anchors are truncated to 31 bits for the shuffle. A collision only sends extra text to the suffix arrays.
    """
    anchor, row, start, length = _split_into_segments(block["text"], settings.min_bytes)
    doc_id = block["doc_id"].to_numpy()[row]
    is_skewed = crowded.value.get_indexer(anchor) >= 0
    records = np.stack(
        [
            np.where(is_skewed, _ROUTE_BY_WINDOW, _truncate_hashes(anchor)),
            doc_id,
            start,
            length,
        ]
    )
    return route.deal(
        np.where(is_skewed, _truncate_hashes(splitmix64(doc_id)), anchor), records
    )


def _bucket_shared_segments(records: np.ndarray, address_bytes: int) -> np.ndarray:
    """Return the document id, start, length and bucket of segments whose anchor occurs in multiple documents."""
    anchor_hash, doc_id, start, length = records
    anchor_id, unique_anchors = pd.factorize(anchor_hash)
    first_doc = _min_per_group(anchor_id, doc_id)
    first_start = _min_per_group(
        anchor_id, np.where(doc_id == first_doc, start, _INT64_MAX)
    )
    n_repeats = np.bincount(
        anchor_id[doc_id > first_doc], minlength=len(unique_anchors)
    )[anchor_id]

    shared = np.flatnonzero(n_repeats > 0)
    # The bucket width shrinks in powers of 16, so that the anchors of one passage usually get the same width.
    width = np.maximum(
        address_bytes // 32 >> np.log2(n_repeats[shared] + 1).astype(np.int64) // 4 * 4,
        1,
    )
    bucket = _truncate_hashes(
        hash_sequences(
            [first_doc[shared], width, first_start[shared] // width], len(shared)
        )
    )
    return np.stack([doc_id[shared], start[shared], length[shared], bucket])


def assign_shard_buckets(
    chunks: Iterable[np.ndarray], min_bytes: int, address_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the segments of a shard that may be repeats, with their buckets.

    An anchor is treated as skewed once its text exceeds twice the bucket size, `address_bytes`. From then on its
    segments are emitted immediately instead of being buffered.
    """
    buffered = np.empty((4, 0), np.int64)
    skewed = np.array([_ROUTE_BY_WINDOW])
    for chunk in chunks:
        buffered = np.hstack([buffered, chunk])
        anchor_id, unique_anchors = pd.factorize(buffered[0])
        skewed = np.union1d(
            skewed,
            unique_anchors[
                np.bincount(anchor_id, buffered[3] + min_bytes - 1) > 2 * address_bytes
            ],
        )
        is_skewed = np.isin(unique_anchors, skewed)[anchor_id]
        yield np.vstack(
            [
                buffered[1:].compress(is_skewed, axis=1),
                np.full(is_skewed.sum(), _ROUTE_BY_WINDOW),
            ]
        )
        buffered = buffered.compress(~is_skewed, axis=1)
    yield _bucket_shared_segments(buffered, address_bytes)


def _assign_segment_buckets(
    batches: Iterator[pa.RecordBatch], route: ShardRouter, sizes: tuple[int, int]
) -> Iterator[Columns]:
    for _, rows in group_by_shard(batches):
        yield from (
            route.deal(splitmix64(records[0]), records)
            for records in assign_shard_buckets(iter_record_batches(rows), *sizes)
        )


def _group_segments_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield one row per document with the start, length and bucket of each of its distinct segments."""
    for _, rows in group_by_shard(batches):
        records = np.hstack(list(iter_record_batches(rows)))
        records = records.take(
            stable_argsort(pd.factorize(records[0])[0] << 31 | records[1]), axis=1
        )
        doc_id, *segments = records.take(runs(*records)[0], axis=1)
        (run_starts, counts), packed = runs(doc_id), np.column_stack(segments).astype(
            "<i4"
        ).ravel().view(np.uint8)
        yield {
            "doc_id": doc_id[run_starts],
            "stretches": from_bytes(
                packed, _SEGMENT_BYTES * lengths_to_offsets(counts)
            ),
        }


def _merge_intervals(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort intervals and merge those that overlap or touch within a group. All values must fit in 31 bits."""
    order = np.argsort(group_ids << 32 | start)
    start = (group_ids << 32 | start)[order]
    max_end = np.maximum.accumulate((group_ids << 32 | end)[order])
    run_starts, counts = runs(np.cumsum(start > np.roll(max_end, 1)))
    return (
        group_ids[order[run_starts]],
        start[run_starts] & 0xFFFFFFFF,
        max_end[run_starts + counts - 1] & 0xFFFFFFFF,
    )


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _build_document_spans(
    passages: pa.RecordBatch, selection: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Merge the intervals of the selected passages into spans per source document."""
    doc_id, variant = _columns_to_numpy(passages, "doc_id", "variant")
    doc_key = pd.factorize(pd.factorize(doc_id)[0] << 32 | pd.factorize(variant)[0])[0]
    first_idx, start, end = _merge_intervals(
        _min_per_group(doc_key, np.arange(len(doc_key)))[selection], start, end
    )
    return pa.record_batch(
        {
            "doc_id": doc_id[first_idx],
            "variant": variant[first_idx],
            "start": start,
            "end": end,
        }
    )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Keep identical passages only for the smallest document id. Return those and the spans of the duplicates."""
    doc_id, start, end = _columns_to_numpy(passages, "doc_id", "start", "end")
    is_duplicate = doc_id > _min_per_group(
        passages["passage"].dictionary_encode().indices.to_numpy(), doc_id
    )
    return passages.filter(~is_duplicate), _build_document_spans(
        passages, is_duplicate, start[is_duplicate], end[is_duplicate]
    )


def _merge_periodic_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge identical overlapping windows of a text into the first one, extending its end to that of the last.

    This is safe because such windows are either all kept or all removed.
    """
    row, start, end = _columns_to_numpy(windows, "row", "start", "end")
    group_ids = pd.factorize(
        row << 32 | windows["passage"].dictionary_encode().indices.to_numpy()
    )[0]
    first_idx, start, end = _merge_intervals(
        _min_per_group(group_ids, np.arange(len(group_ids))), start, end
    )
    return pa.record_batch(
        by_name(windows.take(first_idx)) | {"start": start, "end": end}
    )


def _extract_passages(
    block: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the passages of a block of documents. Duplicates within the block are emitted as spans without text."""
    (data, offsets), (packed, packed_offsets) = to_bytes(block["text"]), to_bytes(
        block["stretches"]
    )
    start, length, bucket = packed.view("<i4").reshape(-1, 3).T.astype(np.int64)
    row = segment_ids(np.diff(packed_offsets) // _SEGMENT_BYTES)
    # Rows with the same id also receive each other's segments, which is harmless once clipped to the row's length.
    end = np.minimum(start + length + min_bytes - 1, np.diff(offsets)[row])
    row, start, end, bucket = (
        column[end - start >= min_bytes] for column in (row, start, end, bucket)
    )
    group_ids = pd.factorize(
        np.where(
            bucket == _ROUTE_BY_WINDOW, -1 - np.arange(len(row)), row << 32 | bucket
        )
    )[0]
    first_idx, start, end = _merge_intervals(
        _min_per_group(group_ids, np.arange(len(group_ids))), start, end
    )

    def slice_passages(
        row: np.ndarray, start: np.ndarray, end: np.ndarray, bucket: np.ndarray
    ) -> pa.RecordBatch:
        passage = from_bytes(
            data[ranges(offsets[row] + start, end - start)],
            lengths_to_offsets(end - start),
        )
        source_columns = {
            "doc_id": block["doc_id"].take(row),
            "variant": block["variant"].take(row),
            "row": row,
        }
        return pa.record_batch(
            {
                **source_columns,
                "start": start,
                "end": end,
                "address": bucket,
                "passage": passage,
            }
        )

    passages, duplicate_spans = _deduplicate_passages(
        slice_passages(row[first_idx], start, end, bucket[first_idx])
    )
    is_skewed = passages["address"].to_numpy() == _ROUTE_BY_WINDOW
    yield from (passages.filter(~is_skewed), duplicate_spans)
    row, start, end = _columns_to_numpy(
        passages.filter(is_skewed), "row", "start", "end"
    )
    n_windows = end - start - min_bytes + 1
    for chunk in chunk_slices(n_windows, _WINDOWS_PER_STEP):
        rows = np.repeat(row[chunk], n_windows[chunk])
        starts = ranges(start[chunk], n_windows[chunk])
        hashes = hash_slices(
            data, offsets[rows] + starts, np.full(len(rows), min_bytes)
        )
        yield from _deduplicate_passages(
            _merge_periodic_windows(
                slice_passages(
                    rows, starts, starts + min_bytes, _truncate_hashes(hashes)
                )
            )
        )


def _partition_passages(
    batches: Iterator[pa.RecordBatch], settings: Repeats
) -> Iterator[Columns]:
    for block in blocks(
        (batch.filter(batch["stretches"].is_valid()) for batch in batches),
        _PASSAGE_BLOCK_BYTES,
    ):
        for rows in _extract_passages(block, settings.min_bytes):
            defaults = {
                "address": _truncate_hashes(splitmix64(rows["doc_id"].to_numpy())),
                "passage": pa.nulls(len(rows)),
            }
            yield defaults | by_name(rows)


def _find_repeated_spans(passages: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Use a suffix array over all passages to find the spans of windows that also occur under a smaller id."""
    (data, offsets), (doc_id, passage_start, end) = to_bytes(
        passages["passage"]
    ), _columns_to_numpy(passages, "doc_id", "start", "end")
    passage_ids = segment_ids(np.diff(offsets))
    periodic_extension = end - passage_start - np.diff(offsets)
    is_window = np.arange(min_bytes, len(data) + min_bytes) <= offsets[1:][passage_ids]
    order = suffix_array(data)
    window_groups = (
        np.cumsum(permuted_lcp(data, order)[order] < min_bytes)[is_window[order]] - 1
    )
    windows = order[is_window[order]]
    window_doc_ids = doc_id[passage_ids[windows]]
    repeated = np.sort(
        windows[window_doc_ids > _min_per_group(window_groups, window_doc_ids)]
    )
    run_starts, counts = runs(repeated - np.arange(len(repeated)))
    selection = passage_ids[repeated[run_starts]]
    start = passage_start[selection] + repeated[run_starts] - offsets[selection]
    return _build_document_spans(
        passages,
        selection,
        start,
        start + counts - 1 + min_bytes + periodic_extension[selection],
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], settings: Repeats
) -> Iterator[Columns]:
    """Find repeated spans in rows sorted by bucket. A shard is flushed at a bucket boundary once it is large enough."""
    pending = []
    for batch in batches:
        yield by_name(batch.filter(batch["passage"].is_null()))
        passages, duplicate_spans = _deduplicate_passages(
            batch.filter(batch["passage"].is_valid())
        )
        yield by_name(duplicate_spans)
        passages = pa.concat_batches([*pending, passages])
        bucket_offsets = np.append(
            runs(passages["address"].to_numpy())[0], len(passages)
        )
        sizes = np.diff(to_bytes(passages["passage"])[1][bucket_offsets])
        shards = [
            passages[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            for chunk in chunk_slices(sizes, settings.shard_bytes)
        ]
        yield from (
            by_name(_find_repeated_spans(shard, settings.min_bytes))
            for shard in shards[:-1]
        )
        pending = shards[-1:]
    yield from (
        by_name(_find_repeated_spans(shard, settings.min_bytes)) for shard in pending
    )


def _remove_spans(block: pa.RecordBatch) -> Columns:
    (data, offsets), repeated_spans = to_bytes(
        block["text"]
    ), pa.RecordBatch.from_struct_array(block["found"].flatten())
    variant, start, end = _columns_to_numpy(repeated_spans, "variant", "start", "end")
    row = segment_ids(block["found"].value_lengths().fill_null(0).to_numpy())
    is_same_variant = variant == block["variant"].to_numpy()[row]
    row, start, end = _merge_intervals(
        row[is_same_variant], start[is_same_variant], end[is_same_variant]
    )
    removed_bytes = np.bincount(row, end - start, len(block)).astype(np.int64)
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": build_list_array(spans, np.bincount(row, minlength=len(block))),
        "kept": from_bytes(
            np.delete(data, ranges(offsets[row] + start, end - start)),
            offsets - lengths_to_offsets(removed_bytes),
        ),
    }


def remove_repeats(docs: DataFrame, settings: Repeats = Repeats()) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the UTF-8 length of the text), the maximal ``removed``
    byte spans and the ``kept`` bytes, which may start or end mid-character. Substrings are matched against the
    original texts and never cross document boundaries. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are left intact and do not affect other rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    router = ShardRouter.to(
        max(get_target_parallelism(spark), text_bytes // _TEXT_BYTES_PER_STEP)
    )
    bucket_bytes = min(
        settings.shard_bytes, max(text_bytes // router.n_shards // 4, _MIN_BUCKET_BYTES)
    )
    skewed_anchors = spark.sparkContext.broadcast(
        _find_skewed_anchors(texts_with_id, settings, bucket_bytes)
    )

    def join_texts(per_doc: DataFrame) -> DataFrame:
        """Left join the texts with `per_doc`. Both calls reuse the same shuffle of the texts."""
        return texts.join(per_doc, "doc_id", "left").withColumn(
            "variant", F.xxhash64("text")
        )

    partition_segments = partial(
        _partition_segments, crowded=skewed_anchors, route=router, settings=settings
    )
    segments = router.deliver(
        map_blocks(texts_with_id, partition_segments, PARCEL_SCHEMA)
    )
    assign_buckets = partial(
        _assign_segment_buckets, route=router, sizes=(settings.min_bytes, bucket_bytes)
    )
    bucketed = map_batches(segments, assign_buckets, PARCEL_SCHEMA)
    texts_with_segments = join_texts(
        map_batches(
            router.deliver(bucketed),
            _group_segments_by_document,
            "doc_id long, stretches binary",
        )
    )
    passages = map_batches(
        texts_with_segments,
        partial(_partition_passages, settings=settings),
        _PASSAGES_SCHEMA,
    )
    shards = passages.repartition(router.n_tasks, "address").sortWithinPartitions(
        "address"
    )
    spans = map_batches(
        shards, partial(_search_shards, settings=settings), _SPANS_SCHEMA
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("variant", "start", "end")).alias("found")
    )
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_blocks(join_texts(spans_by_doc), _remove_spans, output_schema)
