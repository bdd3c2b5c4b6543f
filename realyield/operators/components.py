"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.operators.joins import join_lookup
from realyield.session import materialize

EDGES_PER_TASK = 200_000


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    neighbours = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
    )
    return neighbours.groupBy("node").agg(
        F.min(min_endpoint)["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined_df = join_lookup(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_edges.where(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        codes, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
        a = codes[0::2]
        b = codes[1::2]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        union_find, f"node {node_type}, component {node_type}"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another node in `edges` (columns ``a`` and ``b``).

    A component's id is one of its nodes. Uses randomised contraction (Bögeholz, Brand and Todor 2020): each
    iteration merges every node into a random neighbour, which removes a constant fraction of nodes regardless of
    topology, so even a long chain converges quickly. Each iteration is written to shared storage to truncate
    lineage. Once at most `edges_per_task` edges remain, they are labelled in a single task.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(
            materialize(
                _choose_representatives(edges, len(contractions)), "representatives"
            )
        )
        edges = _normalize_edges(_contract_edges(edges, contractions[-1]))

    labels = _label_in_one_task(edges)
    for representatives in reversed(contractions):
        final_labels = labels.toDF("component", "final")
        resolved_df = join_lookup(representatives, final_labels, ["component"], "left")
        labels = materialize(
            resolved_df.select(
                "node", F.coalesce("final", "component").alias("component")
            ),
            "labels",
        )
    return labels
