"""Write modes implemented as pure functions of the stored rows and an incoming batch.

Batches carry an ``origin`` lineage column that orders their rows (see `realyield.schemas.LINEAGE`). Keys are
deduplicated by aggregation, so heavily duplicated keys are reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from realyield.operators.constraints import all_not_null
from realyield.operators.joins import join_lookup

# Column recording each row's merge action, so that the write can count rows per action. Null means unchanged.
MERGE_ACTION = "_fate"
INSERTED = "inserted"
# An incoming row that replaces a stored row.
UPDATED = "updated"
# A stored row whose derived values changed.
RECOMPUTED = "recomputed"
# A stored row that was superseded. It is counted, but not written.
REPLACED = "replaced"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                field.name
                if field.name in existing_columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


def backfill(df: DataFrame, derived_columns: Mapping[str, Column]) -> DataFrame:
    """Overwrite columns with recomputed values. A null result keeps the old value."""
    return df.withColumns(
        {name: F.coalesce(value, name) for name, value in derived_columns.items()}
    )


def _deduplicate_by_key(
    agg_function: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_function(F.struct(*order, *other_columns)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("origin",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`. The remaining columns break ties."""
    return _deduplicate_by_key(F.min, df, keys, order)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("origin",)
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order`. The remaining columns break ties."""
    return _deduplicate_by_key(F.max, df, keys, order)


def select_new_rows(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to insert under first-write-wins: the first batch row of each key that is not yet stored."""
    return keep_first(batch_df, keys).join(
        stored_df.select(*keys), list(keys), "left_anti"
    )


def _exclude_superseded_rows(
    candidates_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    superseded_condition: str,
) -> DataFrame:
    join_condition = " AND ".join(
        [
            *(f"offer.{key} <=> stored.{key}" for key in keys),
            f"({superseded_condition})",
        ]
    )
    return candidates_df.alias("offer").join(
        stored_df.select(*keys, "origin").alias("stored"),
        F.expr(join_condition),
        "left_anti",
    )


def select_first_write_rows(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `select_new_rows`, but also return rows fetched earlier than a stored row with a non-null ``origin``."""
    superseded_condition = "stored.origin IS NULL OR stored.origin <= offer.origin"
    return _exclude_superseded_rows(
        keep_first(batch_df, keys), stored_df, keys, superseded_condition
    )


def select_last_write_rows(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the last batch row of each key, unless it or a later row is already stored (last-write-wins).

    A row with a null key column conflicts only with duplicates that have the same ``origin``.
    """
    null_key_origin = F.when(~all_not_null(keys), F.col("origin"))
    dedup_keys = [*keys, "_own_origin"]
    latest_df = keep_last(
        batch_df.withColumn("_own_origin", null_key_origin), dedup_keys
    )
    stored_with_origin_df = stored_df.where(F.isnotnull("origin")).withColumn(
        "_own_origin", null_key_origin
    )
    return _exclude_superseded_rows(
        latest_df, stored_with_origin_df, dedup_keys, "stored.origin >= offer.origin"
    ).drop("_own_origin")


def _merge_action_or_default(df: DataFrame, default: Column) -> Column:
    return F.coalesce(MERGE_ACTION, default) if MERGE_ACTION in df.columns else default


def upsert(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all stored and changed rows, each tagged with the `MERGE_ACTION` that results from upserting by key.

    A change that already has a merge action keeps it. Rows with a null key column never match another row,
    and no rows match if `keys` is empty.
    """
    if not keys:
        inserted_df = changes_df.withColumn(
            MERGE_ACTION, _merge_action_or_default(changes_df, F.lit(INSERTED))
        )
        return stored_df.unionByName(inserted_df, allowMissingColumns=True)
    is_change = F.col("_is_change")
    is_matched = F.col("_is_contested")
    matched_keys_df = (
        stored_df.select(*keys).join(changes_df, list(keys), "left_semi").distinct()
    )
    combined_df = stored_df.unionByName(
        changes_df.withColumn("_is_change", F.lit(True)), allowMissingColumns=True
    )
    merge_action = (
        F.when(is_change & is_matched, UPDATED)
        .when(is_change, INSERTED)
        .when(is_matched, REPLACED)
    )
    flagged_df = join_lookup(
        combined_df,
        matched_keys_df.withColumn("_is_contested", F.lit(True)),
        keys,
        "left",
    )
    return flagged_df.withColumn(
        MERGE_ACTION, _merge_action_or_default(combined_df, merge_action)
    ).drop("_is_change", "_is_contested")


@dataclass(frozen=True)
class FirstWriteWins:
    """First-write-wins write mode, used for prices and the dollar history.

    In a batch load, written rows are final. A stream may read deliveries out of order, so its rows are
    `provisional`: they keep their ``origin`` and can be replaced by a row that was fetched earlier.
    """

    keys: Sequence[str]
    provisional: bool = False

    def changes(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the rows of `batch_df` that should be written."""
        if self.provisional:
            return select_first_write_rows(stored_df, batch_df, self.keys)
        return select_new_rows(stored_df, batch_df, self.keys)

    def merged(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert `changes_df` into `stored_df`. Final changes never match a stored row, so they are appended."""
        return (
            upsert(stored_df, changes_df, self.keys)
            if self.provisional
            else upsert(stored_df, changes_df.drop("origin"), ())
        )


def build_audited_upserts(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build last-write-wins upserts, maintaining ``created_at`` and ``updated_at`` from fetch times.

    ``updated_at`` advances even if the values are unchanged. A row not created by a feed keeps its ``created_at``,
    even if null; a row created by a feed takes the earliest fetch time seen so far. Duplicate stored keys are
    collapsed into one row.
    """
    fetched_at = F.col("origin.fetched_at")
    is_stored = F.isnull("_is_offered")
    incoming_df = batch_df.withColumns(
        {"created_at": fetched_at, "updated_at": fetched_at}
    )
    incoming_df = incoming_df.withColumns(
        {"created_by_feed": F.lit(True), "_is_offered": F.lit(True)}
    )
    value_columns = [name for name in batch_df.columns if name not in (*keys, "origin")]
    row_version = F.struct("origin", "updated_at", *value_columns)
    creation_info = F.struct("created_by_feed", "created_at")
    merge_action = (
        F.when(F.count_if(is_stored) == 0, INSERTED)
        .when(F.max(row_version) != F.max(F.when(is_stored, row_version)), UPDATED)
        .when(
            (F.count_if(is_stored) > 1)
            | (F.min(creation_info) != F.min(F.when(is_stored, creation_info))),
            RECOMPUTED,
        )
    )
    return (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max(row_version).alias("latest"),
            F.min(creation_info).alias("creation"),
            merge_action.alias(MERGE_ACTION),
        )
        .where(F.isnotnull(MERGE_ACTION))
        .select(*keys, "latest.*", "creation.*", MERGE_ACTION)
    )


def select_newer_snapshots(
    stored_df: DataFrame, batch_df: DataFrame, owner_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of each owner's latest delivery, unless it or a later delivery is already stored.

    A delivery is a full snapshot, so these rows replace all of the owner's stored rows.
    """

    def delivery_version(is_stored: bool) -> Column:
        return F.struct(
            "origin.fetched_at",
            "origin.delivery_id",
            F.lit(is_stored).alias("is_stored"),
        )

    stored_versions_df = stored_df.where(F.isnotnull("origin")).select(
        owner_column, delivery_version(True).alias("_delivery")
    )
    latest_versions_df = (
        stored_versions_df.union(batch_df.select(owner_column, delivery_version(False)))
        .groupBy(owner_column)
        .agg(F.max("_delivery").alias("_latest"))
    )
    snapshots_df = join_lookup(
        keep_last(batch_df, [owner_column, *keys]), latest_versions_df, [owner_column]
    ).where(F.col("_latest") == delivery_version(False))
    return snapshots_df.drop("_latest").withColumn(MERGE_ACTION, F.lit(INSERTED))
