"""Approximate nearest neighbour search over unit vectors, avoiding an all-pairs comparison.

Vectors are assigned to cells around sampled pivots, and each query probes only its nearest cells (an inverted
file index; Jégou, Douze and Schmid 2011). Similarities are always exact; only the search is approximate.
Oversized cells are split recursively on the executors, using pivots sampled from each cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from realyield.operators.joins import join_lookup
from realyield.operators.ranking import top_n_per_group
from realyield.session import add_library_to_worker_path, materialize, spread

# Number of vectors on each side of a block comparison within a task.
BLOCK_SIZE = 1024

# Maximum number of pivots used at once. This caps the top-level pivots, which are collected and broadcast.
MAX_PIVOTS = 16_384
MIN_CELLS = 32
MIN_CELL_SIZE = 8
# A cell larger than BLOCKS_PER_CELL blocks is split, and each query then probes PROBES_PER_SPLIT of its subcells.
BLOCKS_PER_CELL = 4
PROBES_PER_SPLIT = 4

# Minimum number of cells probed per query, and minimum sample size for estimating the common direction.
MIN_PROBES = 12
MIN_SAMPLE = 256

_MATCH_SCHEMA = "peer string, similarity double"
_CELL_ASSIGNMENT_SCHEMA = (
    "id string, vector array<double>, seeks boolean, cell long, size long"
)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["vector"]).to_numpy().reshape(len(batch), -1)


def _remove_common_direction(pivots: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Project the mean direction of `sample` out of `pivots` and renormalise them.

    Series from the same market are nearly parallel, so only their residuals distribute them evenly across cells.
    """
    mean_direction = sample.mean(axis=0)
    mean_direction /= np.linalg.norm(mean_direction) or 1.0
    pivots = pivots - np.outer(pivots @ mean_direction, mean_direction)
    return pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-12)


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, k: int) -> pa.Array:
    return pa.array(
        np.argsort(-(matrix @ pivots.T), axis=1, kind="stable")[:, :k].tolist()
    )


def _assign_cells(
    vectors_df: DataFrame, probes: int | None, block_size: int, max_pivots: int
) -> DataFrame:
    """Add each vector's nearest ``cells`` and an initial ``peer``.

    The initial peer is the best match in the vector's own block plus two sampled vectors, so every vector has one.
    """
    n_vectors = vectors_df.count()
    # Small inputs get so few cells that all of them are probed.
    n_cells = min(
        max_pivots,
        max(MIN_CELLS, 2 * n_vectors // BLOCK_SIZE),
        math.ceil(n_vectors / MIN_CELL_SIZE),
    )
    n_sampled, probes = max(MIN_SAMPLE, n_cells), probes or max(
        MIN_PROBES, 2 * n_cells.bit_length()
    )
    # Downsample first; otherwise every task would send a full-size sample to the driver.
    sampled_df = vectors_df.sample(min(1.0, 4 * n_sampled / max(1, n_vectors)), seed=0)
    broadcast_sample = vectors_df.sparkSession.sparkContext.broadcast(
        sampled_df.orderBy(F.xxhash64("id")).limit(n_sampled).toArrow()
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = _remove_common_direction(
                _to_matrix(broadcast_sample.value[:n_cells]),
                _to_matrix(broadcast_sample.value),
            )
            for start in range(0, len(batch), block_size):
                block = batch.slice(start, block_size)
                candidates = pa.concat_batches(
                    [block, *broadcast_sample.value[:2].cast(block.schema).to_batches()]
                )
                result_columns = [
                    _find_nearest_pivots(_to_matrix(block), pivots, probes),
                    *_find_best_peers(candidates, block),
                ]
                yield pa.record_batch(
                    [*block.columns, *result_columns],
                    ["id", "vector", "cells", "peer", "similarity"],
                )

    return vectors_df.mapInArrow(
        assign_batches,
        f"id string, vector array<double>, cells array<bigint>, {_MATCH_SCHEMA}",
    )


def _find_best_peers(
    candidates: pa.RecordBatch, queries: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    similarity = _to_matrix(queries) @ _to_matrix(candidates).T
    id_codes = (
        pa.concat_arrays([queries["id"], candidates["id"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    similarity[id_codes[: len(queries), None] == id_codes[len(queries) :]] = -np.inf
    return candidates["id"].take(similarity.argmax(axis=1)), similarity.max(axis=1)


def _compare_in_tiles(
    candidates_df: DataFrame,
    queries_df: DataFrame,
    block_size: int,
    compare: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to all candidates and queries in the same ``cell``, in tiles of about `block_size` per side."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(tile: pa.Table) -> pa.Table:
        batch = tile.combine_chunks().to_batches()[0]
        sides = batch.filter(batch["is_host"]), batch.filter(
            pc.invert(batch["is_host"])
        )
        return compare(*sides) if all(sides) else arrow_schema.empty_table()

    def explode_block_ids(is_own_side: Column, block_count_column: str) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("id"), block_count_column))
        return F.explode(
            F.when(is_own_side, own_block).otherwise(
                F.sequence(F.lit(0), F.col(block_count_column) - 1)
            )
        )

    is_candidate = F.col("is_host")
    combined_df = candidates_df.withColumn("is_host", F.lit(True)).unionByName(
        queries_df.withColumn("is_host", F.lit(False))
    )
    block_counts_df = combined_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_candidate) / block_size).alias("host_blocks"),
        F.ceil(F.count_if(~is_candidate) / block_size).alias("guest_blocks"),
    )
    tiled_df = (
        join_lookup(
            combined_df,
            block_counts_df.where("host_blocks > 0 AND guest_blocks > 0"),
            ["cell"],
        )
        .withColumn("host_block", explode_block_ids(is_candidate, "host_blocks"))
        .withColumn("guest_block", explode_block_ids(~is_candidate, "guest_blocks"))
    )
    tile_keys = ("cell", "host_block", "guest_block")
    return (
        spread(tiled_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, schema)
    )


def split_oversized_cells(
    assignments_df: DataFrame,
    block_size: int = BLOCK_SIZE,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Reassign the members and queries (rows where ``seeks`` is true) of each oversized ``cell`` to its subcells.

    Repeats until every cell's ``size`` is small enough, or barely shrinks because its members are duplicates.
    """

    def assign_subcells(pivots: pa.RecordBatch, batch: pa.RecordBatch) -> pa.Table:
        pivot_matrix = _to_matrix(pivots.sort_by("id"))
        subcells = _find_nearest_pivots(
            _to_matrix(batch),
            _remove_common_direction(pivot_matrix, pivot_matrix),
            PROBES_PER_SPLIT,
        )
        return pa.table(
            batch.select(["id", "vector", "seeks", "cell", "size"]).append_column(
                "parts", subcells
            )
        )

    is_query = F.col("seeks")
    size = F.col("size")
    finished_dfs = []
    needs_split = (size > BLOCKS_PER_CELL * block_size) & (
        size < 0.95 * F.col("size_before")
    )
    assignments_df = assignments_df.withColumn("size_before", F.lit(math.inf))
    while True:
        cell_sizes_df = (
            assignments_df.where(~is_query)
            .groupBy("cell")
            .agg(F.count("*").alias("size"))
        )
        assignments_df = join_lookup(
            assignments_df, materialize(cell_sizes_df, "cell-sizes"), ["cell"]
        )
        finished_dfs.append(assignments_df.where(~needs_split).drop("size_before"))
        oversized_df = assignments_df.where(needs_split)
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        sampled_df = top_n_per_group(
            oversized_df.where(~is_query),
            ["cell"],
            [F.xxhash64("cell", "id")],
            min(max_pivots, block_size),
        )
        pivots_df = sampled_df.where(F.col("place") <= 2 * size / block_size).drop(
            "place"
        )
        reassigned_df = materialize(
            _compare_in_tiles(
                pivots_df,
                oversized_df,
                block_size,
                assign_subcells,
                f"{_CELL_ASSIGNMENT_SCHEMA}, parts array<long>",
            ),
            "parts",
        )
        subcells = F.slice("parts", 1, F.when(is_query, PROBES_PER_SPLIT).otherwise(1))
        assignments_df = reassigned_df.withColumn("part", F.explode(subcells)).select(
            "id",
            "vector",
            is_query,
            F.xxhash64("cell", "part").alias("cell"),
            size.alias("size_before"),
        )


def nearest_neighbours(
    vectors_df: DataFrame,
    tolerance: float = 0.02,
    probes: int | None = None,
    block_size: int = BLOCK_SIZE,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Find an approximate nearest ``peer`` and its dot-product ``similarity`` for each string ``id`` and unit ``vector``.

    A vector whose initial peer is within `tolerance` of a perfect match cannot improve by more than that, so
    it skips the search. This avoids an all-pairs comparison within large groups of near-duplicates.
    All other vectors search `probes` cells each; the default grows logarithmically with the number of cells.
    """

    def search_tile(candidates: pa.RecordBatch, queries: pa.RecordBatch) -> pa.Table:
        return pa.table(
            [queries["id"], *_find_best_peers(candidates, queries)],
            ["id", "peer", "similarity"],
        )

    add_library_to_worker_path(vectors_df.sparkSession)
    vectors_df = materialize(vectors_df.select("id", "vector"), "vectors")
    indexed_df = materialize(
        _assign_cells(vectors_df, probes, block_size, max_pivots), "cells"
    )
    candidates_df = indexed_df.select(
        "id", "vector", F.lit(False).alias("seeks"), F.col("cells")[0].alias("cell")
    )
    queries_df = indexed_df.where(F.col("similarity") < 1 - tolerance).select(
        "id", "vector", F.lit(True), F.explode("cells")
    )
    assignments_df = split_oversized_cells(
        candidates_df.union(queries_df), block_size, max_pivots
    )
    return (
        indexed_df.select("id", "peer", "similarity")
        .union(
            _compare_in_tiles(
                assignments_df.where("NOT seeks"),
                assignments_df.where("seeks"),
                block_size,
                search_tile,
                f"id string, {_MATCH_SCHEMA}",
            )
        )
        .where(F.col("similarity") > -math.inf)
        .groupBy("id")
        .agg(F.max(F.struct("similarity", "peer")).alias("best"))
        .select("id", "best.peer", "best.similarity")
    )
