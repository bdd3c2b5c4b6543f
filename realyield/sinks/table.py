"""Versioned Parquet tables with atomic writes and no dependency on a table format.

Plain Parquet supports neither updates nor rollback. Here, every write goes to a new version folder and is
committed by a success marker. Readers keep the snapshot they started with, and a failed write is never visible.
There is no transaction log: folder names carry all the metadata a reader needs (see `layout`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import takewhile
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from realyield import filesystem, schemas
from realyield.functions.rates import DAYS_PER_MONTH, DAYS_PER_YEAR
from realyield.operators import merge
from realyield.operators.calendar import date_literal
from realyield.operators.merge import MERGE_ACTION, conform_to_schema
from realyield.session import estimate_size_bytes
from realyield.sinks.catalog import Scan, CatalogTable
from realyield.sinks.footprint import PruningFilter
from realyield.sinks.layout import (
    DELTA_SUFFIX,
    DAY_PARTITION,
    MONTH,
    BASE,
    PartitionBucket,
    TableLayout,
    DataFolder,
    PartitionSpec,
    get_active_folders,
)
from realyield.sinks.versions import VersionStore, label_of

# A daily bucket with this many folders is compacted into one on its next change.
MAX_FOLDERS_PER_DAY = 6
# Superseded data is retained for this many further writes so that in-flight readers can finish.
RETENTION_WRITES = 3
# Label of a version that is an unmodified copy of the inherited rows.
AS_IS_LABEL = "as-given"

_NAMES_DIR = "_names"


class WriteMetrics(NamedTuple):
    """Row counts per `realyield.operators.merge.MERGE_ACTION`, observed during a write.

    `kept` counts existing rows that were rewritten only because they share a folder with a changed row.
    """

    inserted: int = 0
    updated: int = 0
    recomputed: int = 0
    replaced: int = 0
    kept: int = 0

    @property
    def removed(self) -> int:
        """The number of existing rows deleted without a replacement."""
        return self.replaced - self.updated - self.recomputed

    @property
    def in_files(self) -> int:
        return self.inserted + self.updated + self.recomputed + self.kept


@dataclass(frozen=True)
class Table:
    """A table partitioned by an optional `date_column` and bucketed by its key, the first column of `sort_by`.

    Until the first write, reads return the `inherited` rows. Columns missing from older files are read as null,
    so adding a column only requires changing `schema`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str | None = None
    sort_by: Sequence[str] = ()
    inherited: DataFrame | None = None
    layout: TableLayout = TableLayout()
    hidden_from: str | None = None
    unpublished: list[str] | None = None

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.path, self.unpublished)

    @property
    def _placement(self) -> PartitionSpec:
        return PartitionSpec(
            self.date_column, self.sort_by[0] if self.sort_by else None
        )

    def versions(self) -> list[str]:
        """Return the completed versions, oldest first."""
        return list(
            takewhile(
                lambda version: label_of(version) != self.hidden_from,
                self._versions.complete(),
            )
        )

    def has_label(self, label: str) -> bool:
        return label in map(label_of, self.versions())

    def is_as_given(self) -> bool:
        """Return whether the table still holds only the inherited rows, with derived columns not yet populated."""
        return all(label_of(version) == AS_IS_LABEL for version in self.versions())

    def before(self, label: str) -> Table:
        """Return a snapshot of the table from before the first write with `label`."""
        return replace(self, hidden_from=label)

    def draft(self) -> Table:
        """Return a draft of the table whose writes are invisible to other readers until it is passed to `publish`."""
        return replace(self, unpublished=[])

    @staticmethod
    def publish(*drafts: Table) -> None:
        """Commit the pending writes of `drafts` in order, each by creating one empty marker file."""
        for draft in drafts:
            draft._versions.mark()
        for draft in drafts:
            draft._after_write()

    def _after_write(self) -> None:
        if not self.unpublished:
            self._update_names()
            self._tidy()

    def _all_parts(self) -> list[DataFolder]:
        folders = set(filesystem.glob_paths(self.spark, self.path, "v[0-9]*/*=*"))
        if self.date_column is None:
            folders.update(
                file.split("/")[0]
                for file in filesystem.glob_paths(
                    self.spark, self.path, "v[0-9]*/*.parquet"
                )
            )
        return list(map(DataFolder.at, sorted(folders)))

    def parts(self) -> list[DataFolder]:
        """Return the active data folders, newest first."""
        return get_active_folders(self._all_parts(), self.versions())

    def footprint(self, df: DataFrame) -> PruningFilter:
        """Build a pruning filter for `df` using this table's partitioning."""
        return PruningFilter(df, self._placement)

    def stage(self, df: DataFrame) -> PruningFilter:
        """Materialize `df` and return its pruning filter, for a batch that is used several times."""
        return PruningFilter.of_written(df, self._placement, "staged")

    def _scans(
        self, folders: list[DataFolder], should_read: Callable[[DataFolder], bool]
    ) -> list[Scan]:
        """Build scans of the folders matching `should_read`. Monthly folders exclude daily buckets rewritten since."""
        month_folders = [
            folder for folder in folders if folder.kind == MONTH and should_read(folder)
        ]
        month_starts = {folder.first_day for folder in month_folders}
        rewritten_buckets = [
            folder.cell
            for folder in folders
            if folder.kind == DAY_PARTITION
            and folder.first_day.replace(day=1) in month_starts
        ]
        return [
            Scan(
                [folder.folder for folder in month_folders],
                f"NOT {self._placement.is_in(rewritten_buckets)}",
            ),
            Scan(
                [
                    folder.folder
                    for folder in folders
                    if folder.kind != MONTH and should_read(folder)
                ]
            ),
        ]

    def _read(
        self,
        should_read: Callable[[DataFolder], bool],
        keys_of: PruningFilter | None = None,
    ) -> DataFrame:
        folders = self.parts()
        if not folders and self.inherited is not None and not self.versions():
            return conform_to_schema(self.inherited, self.schema)
        slots = keys_of.slots if keys_of and folders else None
        scans = self._scans(
            folders,
            lambda folder: should_read(folder)
            and (slots is None or slots.intersection(folder.cell.slots)),
        )
        scan_dfs = [
            self._versions.read(paths, self.schema).where(predicate)
            for paths, predicate in scans
            if paths
        ]
        if not scan_dfs:
            return self._versions.read([], self.schema)
        df = reduce(DataFrame.union, scan_dfs)
        return keys_of.narrow(df) if keys_of else df

    def read(
        self,
        since: date | None = None,
        until: date | None = None,
        keys_of: PruningFilter | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to dates in [`since`, `until`). Other partitions are pruned.

        With `keys_of`, buckets and row groups that contain none of the batch's keys are skipped too.
        """
        start_date = since or date.min
        end_date = until or date.max

        def is_in_date_range(folder: DataFolder) -> bool:
            return (
                (start_date.replace(day=1) if folder.kind == MONTH else start_date)
                <= folder.first_day
                < end_date
            )

        df = self._read(is_in_date_range, keys_of)
        if since:
            df = df.where(F.col(self.date_column) >= date_literal(since))
        if until:
            df = df.where(F.col(self.date_column) < date_literal(until))
        return df

    def _read_cells(
        self,
        partition_buckets: Collection[PartitionBucket],
        keys_of: PruningFilter | None = None,
    ) -> DataFrame:
        day_slots = {
            (bucket.day, slot) for bucket in partition_buckets for slot in bucket.slots
        }
        month_slots = {(day.replace(day=1), slot) for day, slot in day_slots}

        def overlaps(folder: DataFolder) -> bool:
            target_slots = month_slots if folder.kind == MONTH else day_slots
            return any(
                (folder.first_day, slot) in target_slots for slot in folder.cell.slots
            )

        return self._read(overlaps, keys_of).where(
            self._placement.is_in(partition_buckets)
        )

    def read_days(
        self, days: Collection[date], keys_of: PruningFilter | None = None
    ) -> DataFrame:
        """Like `read`, but limited to the given days."""
        return self._read_cells(list(map(PartitionBucket, days)), keys_of)

    def read_around(self, batch: PruningFilter) -> DataFrame:
        """Read a superset of the current rows that match a row of `batch` on day and key."""
        if self.inherited is None and not self.versions():
            return self.read()
        return self.read_days(batch.days, batch)

    def _buckets(self, folders: list[DataFolder]) -> int:
        """Estimate the buckets needed per day from the size of the newest folders, or else of the inherited files."""
        if self._placement.key is None:
            return 1
        if not folders:
            inherited_bytes = (
                self.inherited is not None and estimate_size_bytes(self.inherited)
            ) or 0
            return self.layout.buckets(
                inherited_bytes / DAYS_PER_YEAR if self.date_column else inherited_bytes
            )

        def estimate_day_bytes(folder: DataFolder) -> float:
            n_bytes = (
                filesystem.size(self.spark, f"{self.path}/{folder.folder}")
                * folder.cell.buckets
            )
            return n_bytes / DAYS_PER_MONTH if folder.kind == MONTH else n_bytes

        return max(
            self.layout.buckets(median(map(estimate_day_bytes, folders[:3]))),
            *(folder.cell.buckets for folder in folders),
        )

    def _with_fate(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df, schemas.extend(self.schema, **{MERGE_ACTION: schemas.TEXT})
        )

    def _write_parts(
        self, df: DataFrame, partition_column: str, partition_expr: str, label: str
    ) -> WriteMetrics:
        merge_action = F.coalesce(MERGE_ACTION, F.lit("kept"))
        observation = Observation()
        # Rebalancing splits large partitions across tasks and keeps small ones in one file. Rows are counted after
        # the shuffle, in the write tasks, because Spark double-counts retried tasks from earlier stages.
        sorted_df = (
            self._with_fate(df)
            .withColumn(partition_column, F.expr(partition_expr))
            .hint("rebalance", partition_column)
            .observe(
                observation,
                *(
                    F.count_if(merge_action == action).alias(action)
                    for action in WriteMetrics._fields
                ),
            )
            .where(merge_action != merge.REPLACED)
            .drop(MERGE_ACTION)
            .sortWithinPartitions(partition_column, *self.sort_by)
        )
        options = self.layout.writer_options(self._placement.key)
        self._versions.add(
            sorted_df.write.options(**options).partitionBy(partition_column), label
        )
        self._after_write()
        return WriteMetrics(**observation.get)

    def write(self, df: DataFrame, label: str = "") -> WriteMetrics:
        """Overwrite the months present in `df`. An undated table is overwritten in full unless `df` is empty."""
        kind = MONTH if self.date_column else BASE
        return self._write_parts(
            df,
            kind,
            self._placement.folder_name(kind, self._buckets(self.parts())),
            label,
        )

    def append(self, df: DataFrame, label: str = "") -> WriteMetrics:
        """Append `df` without changing existing rows. The first call creates the table, even if `df` is empty."""
        if self.versions():
            return self.upsert(df, (), label)
        return self.write(merge.upsert(self.read(), self._with_fate(df), ()), label)

    def _cells_to_rewrite(
        self,
        batch: PruningFilter,
        keys: Sequence[str],
        folders: list[DataFolder],
        num_buckets: int,
    ) -> set[PartitionBucket]:
        """Return the buckets that contain matched rows, need compaction, or belong to a day with too few buckets."""
        days = set(batch.days)
        slots = batch.slots
        partition_spec = self._placement
        folder_counts = Counter(
            folder.cell
            for folder in folders
            if folder.kind != MONTH and folder.first_day in days
        )
        days_to_rebucket = {
            bucket.day for bucket in folder_counts if bucket.buckets != num_buckets
        }
        fragmented_buckets = (
            bucket
            for bucket, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_DAY and bucket.day not in days_to_rebucket
        )
        rewrite_buckets = {
            PartitionBucket(day, bucket_id, num_buckets)
            for day in days_to_rebucket
            for bucket_id in range(num_buckets)
        }
        rewrite_buckets.update(
            bucket for bucket in fragmented_buckets if slots.intersection(bucket.slots)
        )
        if keys:
            matched_df = self.read_around(batch).join(
                batch.rows, list(keys), "left_semi"
            )
            matched_buckets_df = matched_df.selectExpr(
                f"collect_set(struct({partition_spec.day}, {partition_spec.bucket(num_buckets)}))"
            )
            rewrite_buckets.update(
                PartitionBucket(day, bucket_id, num_buckets)
                for day, bucket_id in matched_buckets_df.first()[0]
            )
        return rewrite_buckets

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], label: str = ""
    ) -> WriteMetrics:
        """Upsert `changes_df` on `keys`, which must include the table's date column and bucketing key.

        Daily buckets that contain a matched row are rewritten, and changes to other buckets are appended as deltas.
        An empty batch writes nothing. The first write includes all rows, because the inherited ones are not yet
        stored in the table's folders.
        """
        batch = self.stage(self._with_fate(changes_df))
        if not self.versions() and (self.inherited is not None or batch.slots):
            return self.write(merge.upsert(self.read(), batch.rows, keys), label)
        if not batch.slots:
            self._after_write()
            return WriteMetrics()

        folders = self.parts()
        num_buckets = self._buckets(folders)
        rewrite_buckets = self._cells_to_rewrite(batch, keys, folders, num_buckets)
        partition_spec = self._placement
        partition_expr = f"concat({partition_spec.folder_name(DAY_PARTITION, num_buckets)}, IF({partition_spec.is_in(rewrite_buckets)}, '', '{DELTA_SUFFIX}'))"
        merged_df = merge.upsert(
            self._read_cells(rewrite_buckets),
            batch.rows,
            keys if rewrite_buckets else (),
        )
        return self._write_parts(merged_df, DAY_PARTITION, partition_expr, label)

    def name_as(self, name: str) -> None:
        """Register the table in the catalog as ``database.table``, copying the inherited rows first if it is new.

        The name is saved in the table's folder, so every later write refreshes the entry in the writer's catalog.
        """
        view = CatalogTable(self.spark, name, self.path, self.schema)
        if not self.versions():
            self.write(self.read(), AS_IS_LABEL)
        self._show(view)
        filesystem.make_folder(self.spark, f"{self.path}/{_NAMES_DIR}/{name}")

    def _show(self, view: CatalogTable) -> None:
        view.show(
            self._scans(self.parts(), bool),
            [folder.folder for folder in self._all_parts()],
        )

    def _update_names(self) -> None:
        for registered_name in filesystem.glob_paths(
            self.spark, f"{self.path}/{_NAMES_DIR}", "*"
        ):
            if (
                view := CatalogTable(
                    self.spark, registered_name, self.path, self.schema
                )
            ).exists():
                self._show(view)

    def _unused_folders(self, snapshots: list[list[str]]) -> list[str]:
        """Return the folders that no snapshot (a list of versions) references. Labelled versions remain as markers."""
        older_versions = self._versions.before_latest()
        labelled_versions = set(filter(label_of, snapshots[-1]))
        folders = self._all_parts()
        referenced_folders = {
            folder
            for snapshot in snapshots
            for folder in get_active_folders(folders, snapshot)
        }
        retained_versions = labelled_versions | {
            folder.version for folder in referenced_folders
        }
        superseded_paths = [
            folder.folder
            for folder in folders
            if folder.version in retained_versions and folder not in referenced_folders
        ]
        return sorted({*older_versions, *superseded_paths} - retained_versions)

    def _tidy(self) -> None:
        """Delete superseded folders written by this run, so that a streaming job does not accumulate them."""
        if len(owned_versions := self._versions.own()) > RETENTION_WRITES + 1:
            versions = self._versions.complete()
            recent_ends = range(
                max(len(versions) - RETENTION_WRITES, 0), len(versions) + 1
            )
            labelled_ends = [
                end
                for end, version in enumerate(versions)
                if label_of(version) and version > min(owned_versions)
            ]
            self._versions.retire(
                self._unused_folders(
                    [versions[:end] for end in (*labelled_ends, *recent_ends)]
                )
            )

    def obsolete_paths(self) -> list[str]:
        """Return superseded and abandoned folders, which a retention job may delete once their readers finish."""
        return [
            f"{self.path}/{folder}"
            for folder in self._unused_folders([self._versions.complete()])
        ]
