"""A sort-merge range join that matches keys to their prefixes, for two tables of any size.

In byte order, the keys that start with a prefix form an interval, and any two such intervals are either nested or
disjoint. Both tables are therefore range-partitioned on the same bounds and sorted together. A single sweep over
each partition maintains a stack of open intervals, whose depth is bounded by the key length. Only the range bounds
are broadcast.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.session import add_library_to_worker_path, materialize

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 20
_BOUND_BYTES = 256
# These sentinel bytes never occur in UTF-8, so they sort after any valid continuation of a string.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"


def _encode_with_suffix(key: Column, suffix: bytes = b"") -> Column:
    return F.concat(F.make_valid_utf8(key).cast("binary"), F.lit(suffix))


def _sample_range_bounds(points_df: DataFrame, rows_per_range: int) -> list[bytes]:
    """Sample bounds that split `points_df` into similarly sized ranges. They affect partition balance, not results."""
    n_rows = points_df.count()
    n_ranges = min(
        MAX_RANGES,
        max(
            points_df.sparkSession.sparkContext.defaultParallelism,
            n_rows // rows_per_range,
        ),
    )
    sample_df = points_df.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1)), seed=0
    )
    sampled_keys = sorted(
        bytes(sort_key)
        for (sort_key,) in sample_df.select(
            F.substring("start", 1, _BOUND_BYTES)
        ).collect()
    )
    return sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_index(col_name: str, bounds: list[bytes]) -> Column:
    """Return the number of `bounds` less than or equal to the value in `col_name`, using binary search."""
    bounds_array = F.from_json(
        F.lit(json.dumps([b64encode(bound).decode() for bound in bounds])),
        "array<binary>",
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= F.col(col_name), index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)]),
        F.lit(0),
        advance_index,
    )


def _sweep_intervals(
    batches: Iterator[pa.RecordBatch], innermost: bool
) -> Iterator[pa.RecordBatch]:
    """Match points (null ``end``) to their enclosing intervals. The input must be sorted by ``start``."""
    open_intervals = []
    for batch in batches:
        rows = pa.concat_batches([*open_intervals, batch])
        stack = []
        point_indices = []
        interval_indices = []
        ends = rows["end"].to_pylist()
        for row_index, start in enumerate(rows["start"].to_pylist()):
            while stack and ends[stack[-1]] <= start:
                stack.pop()
            if ends[row_index] is not None:
                stack.append(row_index)
                continue
            enclosing_indices = stack[-1:] if innermost else stack
            point_indices += [row_index] * len(enclosing_indices)
            interval_indices += enclosing_indices
        open_intervals = [rows.take(stack)] if stack else []
        if point_indices:
            yield pa.record_batch(
                {
                    "row": rows["row"].take(point_indices),
                    "prefix": rows["prefix"].take(interval_indices),
                }
            )


def prefix_join(
    df: DataFrame,
    key: Column,
    prefixes_df: DataFrame,
    prefix: Column,
    innermost: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Join `df` to `prefixes_df` where `key` starts with `prefix`, returning struct columns ``row`` and ``prefix``.

    With `innermost`, each row matches only its longest prefix. Prefixes should be distinct; nulls never match. Keys
    are salted with a hash of the row's columns, so a skewed key is spread over several ranges. Each interval is
    replicated to every range it overlaps, which adds one stack of open intervals per range.
    """
    add_library_to_worker_path(df.sparkSession)
    salted_key = F.concat(
        _encode_with_suffix(key, _END_OF_KEY), F.unhex(F.hex(F.hash("*")))
    ).alias("start")
    points_df = materialize(
        df.where(key.isNotNull()).select(salted_key, F.struct("*").alias("row")), "keys"
    )
    intervals_df = prefixes_df.where(prefix.isNotNull()).select(
        _encode_with_suffix(prefix).alias("start"),
        _encode_with_suffix(prefix, _END_OF_INTERVAL).alias("end"),
        F.struct("*").alias("prefix"),
    )
    bounds = _sample_range_bounds(points_df, rows_per_range)
    start_range = _find_range_index("start", bounds)
    end_range = _find_range_index("end", bounds)
    merged_df = (
        points_df.withColumn("range", start_range)
        .unionByName(
            intervals_df.withColumn(
                "range", F.explode(F.sequence(start_range, end_range))
            ),
            allowMissingColumns=True,
        )
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("start")
    )
    return merged_df.mapInArrow(
        partial(_sweep_intervals, innermost=innermost),
        merged_df.select("row", "prefix").schema,
    )
