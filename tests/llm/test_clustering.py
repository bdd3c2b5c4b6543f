import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from realyield.llm.clustering import KMeansConfig, cluster_embeddings
from realyield.llm.va_file import Grid
from tests.llm.support import documents
from tests.support import assert_same_rows, rows


def embeddings(spark, data):
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("vector", "cluster", "cells", "norm", "distance", "candidates")
    }
    return documents(spark, data, "vec_id long, embedding array<double>").withColumns(
        conflicting_columns
    )


def reference_clusters(data, config=KMeansConfig()):
    """Run brute-force k-means and return each valid row's ID, cluster and squared distance, plus the centroids."""
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in embedding])
        for vec_id, embedding in data
        if len(embedding or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    shuffled_rows = sorted(
        (n is None, sha256(f"{config.seed}:{n}".encode()).hexdigest(), vector)
        for n, vector in valid_rows
    )
    vectors = np.array([row[1] for row in valid_rows])
    centroids = np.array([row[2] for row in shuffled_rows[: config.n_clusters]])

    def compute_distances():
        return ((vectors[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(config.n_rounds):
        assignments = compute_distances().argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = (
                vectors[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return [
        (row[0], int(dists.argmin()), int(dists.min()))
        for row, dists in zip(valid_rows, compute_distances())
    ], centroids.tolist()


def make_blobs(n_samples, dimensions):
    rng = np.random.default_rng(0)
    centers = rng.normal(0, 0.15, (16, dimensions))[rng.integers(0, 16, n_samples)]
    return list(enumerate((centers + rng.normal(0, 0.08, centers.shape)).tolist()))


@settings(max_examples=200, deadline=None)
@given(
    arrays(
        np.int64, (24, 3), elements=st.integers(-9, 9) | st.integers(-(10**8), 10**8)
    ),
    st.integers(1, 8),
)
def test_distance_bounds_hold_even_for_points_outside_grid(points, bits):
    grid = Grid.fit(points[:16], bits)
    centroids = points[::5] - 1
    packed, norms = grid.approximate(points)
    lower, upper = grid.intervals(packed, norms, centroids)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        packed.shape == (24, bits) and (lower <= exact).all() and (exact <= upper).all()
    )


@pytest.mark.parametrize(
    "options",
    [
        KMeansConfig(),
        KMeansConfig(
            dimensions=3,
            n_clusters=40,
            n_rounds=2,
            scale=8,
            seed=7,
            bits=1,
            sample_size=30,
        ),
    ],
    ids=["default", "coarse with many ties"],
)
def test_clusters_match_brute_force_kmeans(spark, options):
    data = make_blobs(900, options.dimensions)
    vector = data[0][1]
    data += [(vec_id, vector) for vec_id in range(1000, 1500)] + [
        data[1],
        (2, vector),
        (None, vector),
        (None, data[3][1]),
    ]
    data += [(-1, None), (-2, []), (-3, vector + [0.0]), (-4, [1000.0] * len(vector))]
    data += [
        (-5, [invalid_value, *vector[1:]])
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    result, (members, centroids) = cluster_embeddings(
        embeddings(spark, data), options
    ), reference_clusters(data, options)
    assert_same_rows(rows(result.members.drop("fetched")), members)
    cluster_distances = [
        [distance for _, cluster, distance in members if cluster == n]
        for n in range(len(centroids))
    ]
    assert rows(result.centroids) == [
        (n, centroid, len(cluster_distances[n]), sum(cluster_distances[n]))
        for n, centroid in enumerate(centroids)
    ]


def test_most_vectors_are_assigned_without_fetching_full_vector(spark):
    members = cluster_embeddings(embeddings(spark, make_blobs(2000, 64))).members
    assert 0 < members.where("fetched").count() < 500


def test_handles_fewer_vectors_than_clusters_and_clamps_overflowing_components(spark):
    config = KMeansConfig(dimensions=2)
    data = [(1, [3e38, 0.0]), (2, [-1e308, -0.001])]
    result = cluster_embeddings(embeddings(spark, data), config)
    limit = config.largest_component
    assert rows(result.centroids, "centroid", "size", "inertia") == [
        ([-limit, -1], 1, 0),
        ([limit, 0], 1, 0),
    ]


@pytest.mark.parametrize("data", [[], [(1, None), (2, [0.5])]])
def test_input_without_valid_vectors_returns_no_clusters(spark, data):
    result = cluster_embeddings(embeddings(spark, data))
    assert rows(result.members) == rows(result.centroids) == []
