"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and BK-tree search.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. The distinct fingerprints
are then sharded by the pigeonhole principle: two fingerprints within the Hamming radius agree on at least one of
``radius + 1`` blocks of bits. Oversized shards are split recursively on their remaining bits, which bounds the shard
size without missing any pair. Each shard is indexed as a BK-tree, which its members probe in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from realyield.llm import bk_tree
from realyield.llm.arrays import (
    chunk_slices,
    build_list_array,
    segment_ids,
    flatten_list_array,
)
from realyield.llm.batches import Columns, by_name, map_batches, map_text_column
from realyield.llm.columns import text_or_empty
from realyield.operators.components import connected_components
from realyield.operators.joins import join_lookup
from realyield.operators.ranking import top_n_per_group
from realyield.session import materialize

SEED = 42
_SHARD_KEYS = ["level", "table", "bits"]
_PROBES_PER_BLOCK = 256
_VISITS_PER_STEP = 1 << 20
_SHINGLES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints use shingles of `shingle_words` words and match within Hamming distance `radius`.

    A tree holds at most `tree_size` fingerprints. The trees are broadcast if they have at most `broadcast_nodes`
    nodes in total, and are otherwise joined to their probes with a shuffle. Neither limit affects the result.
    """

    shingle_words: int = 3
    radius: int = 2
    tree_size: int = 1024
    broadcast_nodes: int = 250_000

    def __post_init__(self):
        if self.tree_size < 2**self.radius:
            raise ValueError(
                "Fingerprints that differ only in `radius` given bits must fit into one tree."
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a long.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is 1 if it is set in the XXH64 of more
    than half the shingles, counting duplicates. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words hashes to 0.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value, shingle_words)
                for value in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_text_column(text, compute_batch, "long")


def _refine_masks(mask: int, radius: int) -> list[int]:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _assign_shards(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Assign fingerprints to shards of 2 to ``tree_size`` members. Each row includes its shard's ``size``."""
    oversized, masks, levels = (
        fingerprints.select("fingerprint", F.lit(0).alias("table")),
        [0],
        [],
    )
    while not levels or not oversized.isEmpty():
        masks = [
            refined
            for mask in masks
            for refined in _refine_masks(mask, settings.radius)
        ]
        first_table = F.col("table") * (settings.radius + 1)
        members = oversized.select(
            "fingerprint",
            F.explode(F.sequence(first_table, first_table + settings.radius)).alias(
                "table"
            ),
        )
        mask = F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("table")]
        members = members.withColumn("bits", F.col("fingerprint").bitwiseAND(mask))
        sizes = (
            members.groupBy("table", "bits")
            .agg(F.count("*").alias("size"))
            .where(F.col("size") > 1)
        )
        members_with_size = materialize(
            join_lookup(members, sizes, ["table", "bits"]), "shards"
        )
        levels.append(
            members_with_size.where(F.col("size") <= settings.tree_size).withColumn(
                "level", F.lit(len(levels))
            )
        )
        oversized = members_with_size.where(F.col("size") > settings.tree_size)
    return reduce(DataFrame.unionByName, levels)


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        nodes, sizes = flatten_list_array(batch["nodes"])
        yield {
            **by_name(batch),
            "parents": build_list_array(bk_tree.build(nodes, sizes), sizes),
        }


def find_similar_pairs(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return all pairs ``a < b`` of the distinct ``fingerprint`` values within the Hamming radius. Pairs may repeat."""
    members = _assign_shards(fingerprints, settings)
    shards = members.groupBy(*_SHARD_KEYS).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("nodes")
    )
    trees = map_batches(
        shards,
        _build_bk_trees,
        "level int, table int, bits long, nodes array<long>, parents array<int>",
    )
    if members.count() <= settings.broadcast_nodes:
        trees = F.broadcast(trees)
    block_id = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("size") / _PROBES_PER_BLOCK)
    )
    probe_blocks = members.groupBy(*_SHARD_KEYS, block_id).agg(
        F.collect_list("fingerprint").alias("probes")
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            (nodes, sizes), (probes, counts) = flatten_list_array(
                batch["nodes"]
            ), flatten_list_array(batch["probes"])
            forest = bk_tree.BKForest(
                nodes, flatten_list_array(batch["parents"])[0], sizes
            )
            tree_ids = segment_ids(counts)
            for chunk in chunk_slices(sizes[tree_ids], _VISITS_PER_STEP):
                a, b = forest.search(probes[chunk], tree_ids[chunk], settings.radius)
                yield {"a": a[a < b], "b": b[a < b]}

    return map_batches(
        probe_blocks.join(trees, _SHARD_KEYS).select("nodes", "parents", "probes"),
        search_trees,
        "a long, b long",
    )


def _with_group_representatives(
    df: DataFrame, rank: Column, settings: SimHash
) -> DataFrame:
    """Add a ``leader`` column with the minimum `rank` in the connected component of each row's ``fingerprint``."""
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min(rank).alias("first")), "classes"
    )
    labels = connected_components(find_similar_pairs(fingerprints, settings)).toDF(
        "fingerprint", "component"
    )
    labelled = fingerprints.join(labels, "fingerprint", "left")
    fingerprints = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        "groups",
    )
    representatives = fingerprints.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return df.join(
        join_lookup(fingerprints, representatives, ["component"]).select(
            "fingerprint", "leader"
        ),
        "fingerprint",
    )


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for each row.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Rows with the same id are separate
    documents. Rows with a null id are matched too; a group containing only such rows has a null ``component_id``.
    """
    fingerprints = docs.select(
        "doc_id",
        fingerprint(text_or_empty(), settings.shingle_words).alias("fingerprint"),
    )
    grouped = _with_group_representatives(
        materialize(fingerprints, "fingerprints"), F.col("doc_id"), settings
    )
    return grouped.select(*fingerprints.columns, F.col("leader").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row from each group of `near_duplicate_groups`, with all its columns unchanged.

    The row with the smallest id is kept, with null ids last. Ties are broken by a hash of the text, and then by a
    hash of the whole row.

    The texts are joined only with the keys of dropped or tied rows. They are not shuffled if Spark can broadcast
    those keys, and are shuffled once otherwise. Ties, if any, require an extra pass.
    """
    rank = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    fingerprints = docs.select(
        rank.alias("rank"),
        fingerprint(text_or_empty(), settings.shingle_words).alias("fingerprint"),
    )
    rank_counts = materialize(
        fingerprints.groupBy("fingerprint", "rank").count(), "fingerprints"
    )
    grouped = _with_group_representatives(
        rank_counts, F.col("rank"), settings
    ).withColumn("leads", F.col("rank") == F.col("leader"))
    dropped_or_tied = materialize(
        grouped.where(~F.col("leads") | (F.col("count") > 1)).select("rank", "leads"),
        "contested",
    )

    ranked = docs.select(rank.alias("rank"), F.struct("*").alias("doc"))
    tied = dropped_or_tied.where("leads")
    deduplicated = ranked.join(dropped_or_tied, "rank", "left_anti").select("doc.*")
    if tied.isEmpty():
        return deduplicated
    resolved_ties = top_n_per_group(
        ranked.join(tied, "rank", "left_semi"),
        ["rank"],
        [F.xxhash64(F.col("doc").cast("string"))],
        1,
    )
    return deduplicated.union(resolved_ties.select("doc.*"))
