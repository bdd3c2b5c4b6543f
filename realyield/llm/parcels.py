"""Shuffle large numbers of small integer records as compressed batches, one *parcel* per Spark row.

A Spark row per token would cost several times the text itself. Records are a matrix of 64-bit integers with one
row per field, and all records of a block that go to the same shard are serialized together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.llm.arrays import runs
from realyield.llm.batches import Columns, map_batches

PARCEL_SCHEMA = "shard int, parcel binary"
RECORDS_PER_STEP = 400_000
FAN_OUT = 2048
# Spark tracks every shuffle partition on the driver. Above this limit, a task processes several shards sequentially.
MAX_TASKS = 1 << 15
# Parquet options for parcels, which are already compressed and all distinct.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_BYTE_PLANES = 3
_LARGE_VALUE_THRESHOLD = (1 << 8 * _BYTE_PLANES) - 1


def serialize_records(records: np.ndarray) -> bytes:
    """Compress records into a parcel: small values (the majority) by byte plane, and large values separately.

    A field whose leading values are mostly ascending is delta-encoded.
    """
    is_large = records.view(np.uint64) >= _LARGE_VALUE_THRESHOLD
    clipped = np.minimum(records.view(np.uint64), _LARGE_VALUE_THRESHOLD).astype(
        np.int32, order="C"
    )
    is_ascending = (np.diff(clipped[:, :256]) < 0).sum(axis=1) < 64
    clipped[is_ascending] = np.diff(clipped[is_ascending], prepend=np.int32(0))
    header = np.array([*records.shape, *is_ascending], "<i8")
    planes = [
        (clipped >> 8 * byte_index).astype(np.uint8)
        for byte_index in range(_BYTE_PLANES)
    ]
    parts = [header, *planes, records[is_large].astype("<i8")]
    stream = zstandard.ZstdCompressor(1).compressobj()
    blocks = (
        stream.compress(part.ravel()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    )
    return b"".join(blocks) + stream.flush()


def deserialize_records(parcel: bytes) -> np.ndarray:
    with zstandard.ZstdDecompressor().stream_reader(parcel) as stream:
        n_fields, n_records = np.frombuffer(stream.read(16), "<i8").tolist()
        is_ascending, clipped = np.frombuffer(
            stream.read(8 * n_fields), "<i8"
        ) == 1, np.zeros((n_fields, n_records), np.int32)
        for byte_index in range(_BYTE_PLANES):
            plane = np.frombuffer(stream.read(clipped.size), np.uint8).reshape(
                clipped.shape
            )
            clipped |= plane.astype(np.int32) << 8 * byte_index
        clipped[is_ascending] = (
            np.cumsum(clipped[is_ascending], axis=1, dtype=np.int32)
            & _LARGE_VALUE_THRESHOLD
        )
        records = clipped.astype(np.int64)
        large_indices = np.flatnonzero(clipped == _LARGE_VALUE_THRESHOLD)
        records.ravel()[large_indices] = np.frombuffer(
            stream.read(8 * len(large_indices)), "<i8"
        )
    return records


def iter_record_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int = RECORDS_PER_STEP
) -> Iterator[np.ndarray]:
    """Deserialize the ``parcel`` column and yield about `batch_size` records at a time."""
    buffer, count = [], 0
    for batch in batches:
        for parcel in batch["parcel"]:
            buffer.append(deserialize_records(parcel.as_py()))
            count += buffer[-1].shape[1]
            if count >= batch_size:
                records, buffer, count = np.hstack(buffer), [], 0
                yield records
    if count:
        records, buffer = np.hstack(buffer), []
        yield records


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group the rows of a partition from `ShardRouter.deliver` by shard."""
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*runs(batch["shard"].to_numpy()))
    )
    return groupby(slices, lambda batch: batch["shard"][0].as_py())


def _serialize_by_shard(shard_ids: np.ndarray, records: np.ndarray) -> Columns:
    downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    inverse_order = np.empty(len(downcast_ids), np.int32)
    inverse_order[order] = np.arange(len(order), dtype=np.int32)
    # A scatter reads memory sequentially, which is far faster than a gather.
    sorted_records = np.empty(records.shape, np.int64)
    for field, target in zip(records, sorted_records):
        target[inverse_order] = field
    starts, lengths = runs(downcast_ids[order])
    parcels = [
        serialize_records(sorted_records[:, start : start + length])
        for start, length in zip(starts, lengths)
    ]
    return {"shard": shard_ids[order[starts]], "parcel": parcels}


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to `n_shards` shards, with `per_task` shards per partition.

    Parcels would be too small if a block had more than `fan_out` destinations. Above that, the shuffle has two
    stages: records first go to a range of shards, where parcels from many blocks are merged and split by shard.
    """

    n_shards: int
    fan_out: int = FAN_OUT
    per_task: int = 1

    @classmethod
    def to(cls, n_shards: int, per_task: int = 1) -> ShardRouter:
        """Create a router with at least `per_task` shards per partition, or more to stay within `MAX_TASKS`."""
        return cls(n_shards, FAN_OUT, max(per_task, -(-n_shards // MAX_TASKS)))

    @property
    def n_tasks(self) -> int:
        return -(-self.n_shards // self.per_task)

    @property
    def _stride(self) -> int:
        return -(-self.n_shards // self.fan_out)

    def deal(self, hashes: np.ndarray, records: np.ndarray) -> Columns:
        """Hash-partition `records` into `PARCEL_SCHEMA` rows. Records with equal `hashes` go to the same shard."""
        shards = (hashes % self.n_shards).astype(np.int64)
        if self._stride == 1:
            return _serialize_by_shard(shards, records)
        return _serialize_by_shard(
            shards - shards % self._stride, np.vstack([shards, records])
        )

    def deliver(self, parcels: DataFrame, tables: DataFrame | None = None) -> DataFrame:
        """Shuffle the output of `deal` and sort partitions by shard, with each shard's `tables` row (if any) first."""

        def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                _serialize_by_shard(records[0], records[1:])
                for records in iter_record_batches(batches)
            )

        if self._stride > 1:
            partition_id = (
                (F.col("shard") + F.pmod(F.hash("parcel"), self._stride))
                / self.per_task
            ).cast("int")
            parcels = map_batches(
                parcels.repartitionById(self.n_tasks, partition_id),
                reshard,
                PARCEL_SCHEMA,
            )
        rows = (
            parcels
            if tables is None
            else parcels.unionByName(tables, allowMissingColumns=True)
        )
        return rows.repartitionById(self.n_tasks, "shard").sortWithinPartitions(
            "shard", F.isnotnull("parcel")
        )
