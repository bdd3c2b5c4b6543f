"""A vector-approximation file (Weber, Schek and Blott 1998) for exact nearest-centroid search.

Each dimension is quantised into a few cells, and a vector is approximated by its cell indices and squared norm.
For a given set of centroids, a lookup table holds each cell's minimum and maximum contribution to the distance from
each centroid. Summing these gives distance bounds, and a centroid is pruned if its lower bound exceeds another's upper
bound. Exact distances are computed only when several candidates remain, and only for those candidates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.llm.arrays import from_bytes, build_list_array, to_bytes
from realyield.llm.batches import Columns, by_name, map_batches
from realyield.session import materialize

_QUANTIZED_SCHEMA = "vec_id long, vector array<int>, cells binary, norm long"
_INTERVALS_PER_STEP = 1 << 16
# Sentinel `norm` for a vector outside the grid, whose cell indices give no distance bounds.
_OFF_GRID = -1


def _compute_cell_boundaries(values: np.ndarray, n_cells: int) -> np.ndarray:
    """Return one dimension's cell boundaries, repeatedly bisecting the cell with the largest count-weighted width."""
    sorted_values = np.sort(values)
    boundaries = np.array([sorted_values[0], sorted_values[-1] + 1])
    while len(boundaries) <= n_cells:
        split_idx = np.argmax(
            np.diff(np.searchsorted(sorted_values, boundaries))
            * (np.diff(boundaries) - 1)
        )
        boundaries = np.insert(
            boundaries,
            split_idx + 1,
            (boundaries[split_idx] + boundaries[split_idx + 1]) // 2,
        )
    return boundaries


@dataclass(frozen=True)
class Grid:
    """A quantisation grid. Cell ``c`` of dimension ``d`` covers the integers in ``[marks[d, c], marks[d, c + 1])``."""

    marks: np.ndarray
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> Grid:
        return cls(
            np.stack(
                [_compute_cell_boundaries(values, 1 << bits) for values in sample.T]
            ),
            bits,
        )

    def approximate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell indices, packed into ``bits`` bits each, and its squared norm."""
        cells = np.column_stack(
            [np.searchsorted(*axis, "right") - 1 for axis in zip(self.marks, vectors.T)]
        )
        bit_planes = [np.packbits(cells >> bit & 1, axis=1) for bit in range(self.bits)]
        in_grid = ((cells >= 0) & (cells < 1 << self.bits)).all(axis=1)
        return np.hstack(bit_planes), np.where(
            in_grid, (vectors * vectors).sum(axis=1), _OFF_GRID
        )

    def intervals(
        self, packed: np.ndarray, norms: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from each quantised vector to each centroid."""
        bit_planes = (
            np.unpackbits(plane, axis=1, count=len(self.marks))
            for plane in np.hsplit(packed, self.bits)
        )
        cells = sum(plane << bit for bit, plane in enumerate(bit_planes))
        lower = norms[:, None] + (centroids * centroids).sum(axis=1)
        upper = lower.copy()
        for boundaries, components, cell in zip(self.marks, centroids.T, cells.T):
            cross_terms = (
                -2
                * np.stack([boundaries[:-1], boundaries[1:] - 1])[:, :, None]
                * components
            )
            lower += cross_terms.min(axis=0)[cell]
            upper += cross_terms.max(axis=0)[cell]
        lower[norms == _OFF_GRID], upper[norms == _OFF_GRID] = 0, np.iinfo(np.int64).max
        return lower, upper


def constant(matrix: np.ndarray) -> Column:
    """Return an integer matrix as a single literal. ``lit`` would make a JVM call for every element."""
    return F.from_json(F.lit(json.dumps(matrix.tolist())), "array<array<long>>")


def squared_distance(left: Column, right: Column) -> Column:
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.aggregate(
        diffs, F.lit(0).cast("long"), lambda acc, diff: acc + diff * diff
    )


@dataclass(frozen=True)
class VaFile:
    """Materialised `rows` of ``vec_id``, an integer ``vector``, and its ``cells`` and ``norm`` quantised on `grid`."""

    rows: DataFrame
    grid: Grid

    @classmethod
    def build(cls, vectors: DataFrame, grid: Grid) -> VaFile:
        """Quantise every row of `vectors` and write the result to shared storage, so it survives executor loss."""

        def quantize_batch(batch: pa.RecordBatch) -> Columns:
            matrix = (
                batch["vector"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .astype(np.int64)
            )
            packed, norms = grid.approximate(matrix)
            cells = from_bytes(
                packed.ravel(), np.arange(len(batch) + 1) * packed.shape[1]
            )
            return {**by_name(batch), "cells": cells, "norm": norms}

        quantized_df = map_batches(
            vectors, lambda batches: map(quantize_batch, batches), _QUANTIZED_SCHEMA
        )
        return cls(materialize(quantized_df, "va-file"), grid)

    def candidates(self, centroids: np.ndarray) -> Column:
        """Return the indices of the centroids left after pruning. Only the quantised columns are sent to Python."""
        grid = self.grid
        chunk_size = max(1, _INTERVALS_PER_STEP // len(centroids))

        def prune_chunk(cells: pa.Array, norms: pa.Array) -> pa.Array:
            lower, upper = grid.intervals(
                to_bytes(cells)[0].reshape(len(cells), -1), norms.to_numpy(), centroids
            )
            is_candidate = lower <= upper.min(axis=1, keepdims=True)
            return build_list_array(
                np.nonzero(is_candidate)[1].astype(np.int32), is_candidate.sum(axis=1)
            )

        def prune_batch(cells: pa.Array, norms: pa.Array) -> pa.Array:
            starts = range(0, len(cells), chunk_size)
            return pa.concat_arrays(
                [
                    prune_chunk(cells.slice(i, chunk_size), norms.slice(i, chunk_size))
                    for i in starts
                ]
            )

        return F.arrow_udf(prune_batch, "array<int>")("cells", "norm")

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Return ``vec_id``, ``vector``, the nearest ``cluster`` (lowest index on ties) and the ``fetched`` flag.

        ``fetched`` is true if the full vector was needed to compute exact distances.
        """
        centroids_lit = constant(centroids)
        candidates = F.col("candidates")
        needs_exact = F.size("candidates") > 1

        def exact_distance(index: Column) -> Column:
            return F.struct(
                squared_distance(F.col("vector"), centroids_lit[index]).alias(
                    "distance"
                ),
                index.alias("number"),
            )

        nearest = F.when(
            needs_exact, F.array_min(F.transform(candidates, exact_distance))["number"]
        ).otherwise(candidates[0])
        candidates_df = self.rows.select(
            "vec_id", "vector", self.candidates(centroids).alias("candidates")
        )
        return candidates_df.select(
            "vec_id", "vector", nearest.alias("cluster"), needs_exact.alias("fetched")
        )
