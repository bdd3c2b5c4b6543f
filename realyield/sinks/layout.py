"""Physical table layout: rows are partitioned by month or day and bucketed by a hash of their key.

Within a folder, files are sorted by the key and have small row groups, page indexes and Bloom filters. An update
therefore rewrites only the affected bucket of a day, and a lookup of a few keys decodes little other data.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

BASE = "whole"
MONTH = "month"
DAY_PARTITION = "rows_of"
DELTA_SUFFIX = "_added"

# Each key hashes to one slot and each bucket is a set of slots, so this is also the maximum bucket count.
NUM_HASH_SLOTS = 256
# Placeholder partition date for tables without a date column. It appears as "all" in folder names.
DEFAULT_PARTITION_DATE = date(1970, 1, 1)

_FOLDER_NAME_PATTERN = re.compile(
    rf"(\w+)=(all|[\d-]+)(?:_(\d+)of(\d+))?({DELTA_SUFFIX})?"
)


@dataclass(frozen=True)
class TableLayout:
    """Bucket and row group sizing. The bucket count doubles from `min_buckets` to keep daily buckets near `bucket_bytes`.

    A row group has at most `row_group_rows` rows. All three settings can change at any time without affecting results.
    """

    min_buckets: int = 1
    bucket_bytes: int = 64 << 20
    row_group_rows: int = 250_000

    def buckets(self, day_bytes: float) -> int:
        """Return the bucket count, always a power of two so that smaller buckets nest in larger ones."""
        target_buckets = max(
            self.min_buckets, math.ceil(day_bytes / self.bucket_bytes), 1
        )
        return min(1 << (target_buckets - 1).bit_length(), NUM_HASH_SLOTS)

    def writer_options(self, key: str | None) -> dict[str, str | int]:
        """Return the Parquet writer options.

        Parquet picks the smallest Bloom filter that fits a row group's keys, halving from 256 KB down to 2 KB.
        """
        bloom_options = {
            f"parquet.bloom.filter.enabled#{key}": "true",
            f"parquet.bloom.filter.candidates.number#{key}": 8,
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": 256 << 10,
        }
        return {
            "parquet.block.row.count.limit": self.row_group_rows,
            **(bloom_options if key else {}),
        }


class PartitionBucket(NamedTuple):
    """One hash bucket of the daily partition for `day`, or of the monthly partition that starts on `day`."""

    day: date
    bucket: int = 0
    buckets: int = 1

    @property
    def slots(self) -> range:
        return range(self.bucket, NUM_HASH_SLOTS, self.buckets)


class DataFolder(NamedTuple):
    """A data folder of a version. Depending on `kind`, it holds a full copy of the bucket `cell` or an appended delta."""

    folder: str
    version: str
    kind: str
    cell: PartitionBucket

    @classmethod
    def at(cls, folder: str) -> DataFolder:
        """Parse a relative folder path. A version without subfolders is the single data folder of an undated table."""
        version, _, name = folder.partition("/")
        kind, day, bucket, num_buckets, delta_suffix = _FOLDER_NAME_PATTERN.fullmatch(
            name or f"{BASE}=all"
        ).groups()
        partition_bucket = PartitionBucket(
            DEFAULT_PARTITION_DATE if day == "all" else date.fromisoformat(day),
            int(bucket or 0),
            int(num_buckets or 1),
        )
        return cls(folder, version, delta_suffix or kind, partition_bucket)

    @property
    def first_day(self) -> date:
        return self.cell.day


def get_active_folders(
    folders: list[DataFolder], versions: Collection[str]
) -> list[DataFolder]:
    """Return the folders of `versions` that no later write has superseded, newest first.

    `folders` must be in write order. A month is always written in full, as is a day whose bucket count changes.
    """
    active_folders, versions = [], set(versions)
    month_versions = {}
    day_bucket_counts = {}
    overwritten_buckets = set()
    for folder in reversed(folders):
        month = folder.first_day.replace(day=1)
        partition_bucket = folder.cell
        if (
            folder.version not in versions
            or month_versions.get(month, folder.version) != folder.version
        ):
            continue
        if folder.kind in (MONTH, BASE):
            month_versions[month] = folder.version
        if folder.kind == MONTH:
            active_folders.append(folder)
        elif (
            day_bucket_counts.setdefault(partition_bucket.day, partition_bucket.buckets)
            == partition_bucket.buckets
            and partition_bucket not in overwritten_buckets
        ):
            active_folders.append(folder)
            if folder.kind != DELTA_SUFFIX:
                overwritten_buckets.add(partition_bucket)
    return active_folders


@dataclass(frozen=True)
class PartitionSpec:
    """Builds SQL expressions for a row's partition and bucket from `date_column` and `key`. Either may be None."""

    date_column: str | None
    key: str | None

    @property
    def day(self) -> str:
        return (
            f"`{self.date_column}`"
            if self.date_column
            else f"DATE'{DEFAULT_PARTITION_DATE}'"
        )

    def bucket(self, num_buckets: int = NUM_HASH_SLOTS) -> str:
        return f"pmod(xxhash64(`{self.key}`), {num_buckets})" if self.key else "0"

    def is_in(self, partition_buckets: Iterable[PartitionBucket]) -> str:
        """Return a SQL predicate matching rows in the given daily buckets. Its date condition can be pushed down."""
        by_bucket_count = defaultdict(list)
        predicates = []
        for partition_bucket in sorted(partition_buckets):
            by_bucket_count[partition_bucket.buckets].append(partition_bucket)
        for num_buckets, group in by_bucket_count.items():
            days = ", ".join(dict.fromkeys(f"DATE'{b.day}'" for b in group))
            bucket_ids = ", ".join(
                str((b.day - DEFAULT_PARTITION_DATE).days * num_buckets + b.bucket)
                for b in group
            )
            in_bucket = f" AND unix_date({self.day}) * {num_buckets} + {self.bucket(num_buckets)} IN ({bucket_ids})"
            predicates.append(
                f"({self.day} IN ({days}){in_bucket if num_buckets > 1 else ''})"
            )
        return f"({' OR '.join(predicates) or 'false'})"

    def folder_name(self, kind: str, num_buckets: int) -> str:
        """Return a SQL expression for the partition value after ``kind=`` in a folder name, e.g. ``2025-01-06_3of8``."""
        day = f"trunc({self.day}, 'month')" if kind == MONTH else self.day
        non_null_date = f"coalesce(string({day}), raise_error('{self.date_column} must not be null'))"
        period = non_null_date if self.date_column else "'all'"
        return (
            f"concat({period}, '_', {self.bucket(num_buckets)}, 'of{num_buckets}')"
            if num_buckets > 1
            else period
        )
