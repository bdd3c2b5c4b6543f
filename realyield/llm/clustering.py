"""K-means clustering of embeddings (Lloyd's algorithm), using a `va_file` index for nearest-centroid assignment.

Integer arithmetic and hash-based centroid initialisation make the result independent of row order, partitioning
and task retries. Each iteration is a single scan that shuffles only per-task partial sums for each cluster, so
skewed cluster sizes are not a problem. The driver holds only the centroids and one bounded sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.functions.numbers import clamp
from realyield.llm.va_file import Grid, VaFile, constant, squared_distance
from realyield.session import materialize

# Centroids are embedded in every task's plan, so their total number of components is capped.
MAX_CENTROID_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for fitting `n_clusters` centroids in up to `n_rounds` iterations.

    Vectors have `dimensions` components, quantised to a step of 1 / `scale`. The VA-file grid uses `bits` bits per
    dimension and is fitted to at most `sample_size` vectors. Those two settings only affect how many full vectors
    are compared, never the result.
    """

    dimensions: int = 64
    n_clusters: int = 16
    n_rounds: int = 3
    scale: int = 64
    seed: int = 1
    bits: int = 5
    sample_size: int = 20_000

    def __post_init__(self):
        if not 1 <= self.bits <= 8:
            raise ValueError("A cell number has 1 to 8 bits.")
        if not 0 < self.n_clusters * self.dimensions <= MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"The centroids must have 1 to {MAX_CENTROID_COMPONENTS} components in all."
            )

    @property
    def largest_component(self) -> int:
        """The maximum component magnitude for which squared distances cannot overflow a long."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 2


@dataclass(frozen=True)
class ClusteringResult:
    """The output of `cluster_embeddings`.

    `members` has one row per vector: ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, and
    ``fetched``, whether the full vector was needed to find the nearest centroid. `centroids` has one row per
    cluster: ``cluster``, ``centroid``, ``size`` and ``inertia``, the sum of squared distances (null on long overflow).
    """

    members: DataFrame
    centroids: DataFrame


def _quantize_embeddings(embeddings: DataFrame, settings: KMeansConfig) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    limit = settings.largest_component
    is_valid = (F.size(embedding) == settings.dimensions) & F.forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(
        embedding,
        lambda x: F.floor(clamp(x * settings.scale, -limit, limit)).cast("int"),
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _collect_matrix(df: DataFrame, settings: KMeansConfig) -> np.ndarray:
    return np.array(
        [vector for (vector,) in df.select("vector").collect()], np.int64
    ).reshape(-1, settings.dimensions)


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    sums = F.array(*(F.sum(F.col("vector")[dim]) for dim in range(centroids.shape[1])))
    updated = centroids.copy()
    for cluster, size, total in (
        assignments.groupBy("cluster").agg(F.count("*"), sums).collect()
    ):
        updated[cluster] = np.array(total) // size
    return updated


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_df = members.sparkSession.range(1).select(
        F.posexplode(constant(centroids)).alias("cluster", "centroid")
    )
    stats_df = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.try_sum("distance").alias("inertia")
    )
    filled_stats = {
        name: F.when(F.isnull("size"), 0).otherwise(F.col(name))
        for name in ("size", "inertia")
    }
    return centroids_df.join(stats_df, "cluster", "left").withColumns(filled_stats)


def cluster_embeddings(
    embeddings: DataFrame, settings: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Cluster `embeddings` (``vec_id``, ``embedding``) with k-means.

    Each component ``x`` is quantised to ``floor(scale * x)`` and clamped to +/- `KMeansConfig.largest_component`.
    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to its nearest centroid, breaking ties by lowest index, and updates the centroid of each non-empty
    cluster to the mean of its vectors, rounded down.

    Embeddings that are null, have the wrong length or contain a null or non-finite component are dropped. All other
    rows are assigned, including duplicates. During initialisation, null ids sort last and duplicate ids are ordered
    by vector. The number of clusters is capped at the number of vectors, so empty input produces no clusters.
    """
    vectors = _quantize_embeddings(embeddings, settings)
    id_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = _collect_matrix(
        vectors.orderBy(id_hash.asc_nulls_last(), "vector").limit(settings.n_clusters),
        settings,
    )
    if len(centroids) == 0:
        empty_df = vectors.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "false AS fetched"
        )
        return ClusteringResult(empty_df, _summarize_clusters(empty_df, centroids))

    sample_df = embeddings.sample(
        min(1.0, settings.sample_size / embeddings.count()), seed=settings.seed
    )
    sample = _collect_matrix(
        _quantize_embeddings(sample_df, settings).limit(settings.sample_size), settings
    )
    index = VaFile.build(
        vectors, Grid.fit(np.vstack([centroids, sample]), settings.bits)
    )
    for _ in range(settings.n_rounds):
        centroids, prev_centroids = (
            _update_centroids(index.assign(centroids), centroids),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break

    distance = squared_distance(
        F.col("vector"), constant(centroids)[F.col("cluster")]
    ).alias("distance")
    members = materialize(
        index.assign(centroids).select("vec_id", "cluster", distance, "fetched"),
        "members",
    )
    return ClusteringResult(members, _summarize_clusters(members, centroids))
