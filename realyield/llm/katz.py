"""Train a Katz back-off language model (Katz 1987) on a corpus of any size and score texts with it.

An n-gram seen ``r`` times after a context seen ``c`` times has the probability ``d(r) * r / c``, where ``d`` is a
Good-Turing discount. Any other word gets its probability under the next shorter context times the context's
back-off weight, which is chosen so that all probabilities sum to exactly 1. The leftover unigram probability mass
goes to the unknown word. No word or n-gram is pruned.

The model is a directory of Parquet tables, one per order, partitioned by context (see `ngrams`). A token is looked
up in the highest-order table first and backs off to the next lower order only on a miss.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield.llm import ngrams
from realyield.llm.arrays import (
    build_list_array,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    runs,
    stable_argsort,
)
from realyield.llm.batches import Columns, map_batches, map_blocks
from realyield.llm.columns import select_id_and_text
from realyield.llm.ngrams import (
    Lexicon,
    to_single_row_array,
    to_sorted_series,
    follower_keys,
    keys,
    lookup_or_default,
)
from realyield.llm.parcels import (
    FAN_OUT,
    PARCEL_SCHEMA,
    UNCOMPRESSED_WRITE_OPTIONS,
    ShardRouter,
    group_by_shard,
    serialize_records,
    iter_record_batches,
    deserialize_records,
)
from realyield.session import materialize, scratch_scope, eager_shuffle_cleanup

# Counts up to this value are discounted; larger counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Added to every context count, so a context with only undiscounted n-grams still leaves mass for unseen words.
RESERVED_MASS = 0.01

_PARTIAL_SCORES_PER_STEP = 1 << 20
_NULL_ID_SENTINEL = -(2**63)
_VOCABULARY_SCHEMA = f"{ngrams.COUNTS_SCHEMA}, code long"
_PAYLOAD_COLUMNS = ["contexts", "followers", "backoffs"]
_ROW_GROUP_PER_SHARD = {"parquet.block.row.count.limit": "1"}
_TABLE_SCHEMA = """shard int, contexts binary, followers binary, backoffs binary,
    split array<struct<key: long, total: long, kept: double, covered: double>>,
    crowded array<struct<key: long, log_probability: double>>"""


def _smooth_count_of_counts(spectrum: np.ndarray) -> np.ndarray:
    """Smooth the counts of counts by fitting a power law (Gale and Sampson 1995)."""
    observed = np.flatnonzero(spectrum[1 : MAX_DISCOUNTED_COUNT + 2]) + 1
    slope = (
        np.polyfit(
            np.log(observed),
            np.log(spectrum[observed]),
            1,
            w=np.sqrt(spectrum[observed]),
        )[0]
        if len(observed) > 1
        else 0.0
    )
    return np.r_[0, np.arange(1, MAX_DISCOUNTED_COUNT + 2) ** slope]


def good_turing(spectrum: np.ndarray) -> list[float]:
    """Return discounts indexed by count, given the counts of counts. The last one, 1, applies to all larger counts.

    Duplicate texts can make some counts too common for Katz's formula, in which case the counts of counts are
    smoothed. If even those barely decrease, as in a tiny corpus, an absolute discount of 0.5 is used instead.
    """
    count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    for count_of_counts in (spectrum, _smooth_count_of_counts(spectrum)):
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_ratio = (
                (MAX_DISCOUNTED_COUNT + 1)
                * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
                / count_of_counts[1]
            )
            discount = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
        if cutoff_ratio < 1 and ((discount > 0) & (discount < 1)).all():
            return [1.0, *discount.tolist(), 1.0]
    return [1.0, *(1 - 0.5 / count).tolist(), 1.0]


@dataclass(frozen=True)
class ModelSummary:
    """Metadata of a stored model. ``discounts[n - 1]`` holds the discounts for n-grams of order n."""

    n_tokens: int
    n_shards: int
    shards_per_task: int
    discounts: list[list[float]]
    fan_out: int = FAN_OUT

    @property
    def route(self) -> ShardRouter:
        return ShardRouter(self.n_shards, self.fan_out, self.shards_per_task)

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def log_probability(
        self, counts: np.ndarray, context_counts: np.ndarray, order: int
    ) -> np.ndarray:
        return np.log10(
            self.discounted(counts, order) / (context_counts + RESERVED_MASS)
        )


def _log_backoff_weight(
    total: np.ndarray, kept: np.ndarray, covered: np.ndarray
) -> np.ndarray:
    """Return log10 of a context's leftover probability mass divided by the lower-order mass of its unseen words."""
    return np.log10(
        (total - kept + RESERVED_MASS) / (total + RESERVED_MASS) / (1 - covered)
    )


def _code_sort_key(major: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Build a key that sorts by `major`, then by word code with rare words last. Sorted codes compress far better."""
    return major << 21 | np.minimum(words.view(np.uint64), 2**21 - 1).view(np.int64)


def _fill_hot_key_counts(entries: np.ndarray, hot_counts: pd.Series) -> np.ndarray:
    """Fill in the global counts of hot n-grams and deduplicate them, since several shards may have counted each."""
    hot_indices = np.flatnonzero(entries[-2] == ngrams.SUMMED_APART)
    _, key, first_indices = ngrams.group(entries[:-2].take(hot_indices, axis=1))
    entries[-2, hot_indices[first_indices]] = lookup_or_default(hot_counts, key, 0)
    if len(suffixes := entries[1:-2]):
        hot_suffix_indices = np.flatnonzero(entries[-1] == ngrams.SUMMED_APART)
        entries[-1, hot_suffix_indices] = lookup_or_default(
            hot_counts, keys(suffixes.take(hot_suffix_indices, axis=1)), 0
        )
    return np.stack(
        [np.delete(field, np.delete(hot_indices, first_indices)) for field in entries]
    )


def _build_shard(
    entries: np.ndarray, order: int, hot_counts: pd.Series, summary: ModelSummary
) -> Columns:
    """Build one shard's table row: its contexts with their back-off weights, and their next words with counts.

    A context in `hot_counts` is split across shards, so its weight is computed later from the per-shard
    partial sums.
    """
    (word, count, suffix_count), (context, key, first_indices) = entries[
        order - 1 :
    ], ngrams.group(entries[: order - 1])
    contexts = entries[: order - 1].take(first_indices, axis=1)
    local_total = np.bincount(context, count).astype(np.int64)
    backoff_context, backoff_key, _ = ngrams.group(contexts[1:])

    is_split = hot_counts.index.get_indexer(key) >= 0
    total = lookup_or_default(hot_counts, key, local_total)
    discounted_total = np.bincount(context, summary.discounted(count, order))
    lower_order_mass = np.bincount(context, summary.discounted(suffix_count, order - 1))
    lower_order_mass /= (
        lookup_or_default(
            hot_counts, backoff_key, np.bincount(backoff_context, local_total)
        )[backoff_context]
        + RESERVED_MASS
    )
    backoffs = np.where(
        is_split, np.nan, _log_backoff_weight(total, discounted_total, lower_order_mass)
    )

    # Contexts with the same suffix and the same single next word share a weight, so sort them together.
    sort_order = stable_argsort(
        reduce(
            _code_sort_key,
            [*contexts[-1:], word[first_indices]],
            np.zeros_like(local_total),
        )
    )
    rank = np.empty_like(sort_order)
    rank[sort_order] = np.arange(len(sort_order))
    hot_indices = np.flatnonzero(
        count >= ngrams.hot_key_threshold(summary.n_tokens, summary.n_shards)
    )
    return {
        "contexts": [
            serialize_records(
                np.vstack([contexts, np.bincount(context), total - local_total]).take(
                    sort_order, axis=1
                )
            )
        ],
        "followers": [
            serialize_records(
                entries[order - 1 : order + 1].take(
                    stable_argsort(_code_sort_key(rank[context], word)), axis=1
                )
            )
        ],
        "backoffs": [zstandard.compress(backoffs[sort_order].astype("<f8").tobytes())],
        "split": to_single_row_array(
            key=key[is_split],
            total=total[is_split],
            kept=discounted_total[is_split],
            covered=lower_order_mass[is_split],
        ),
        "crowded": to_single_row_array(
            key=follower_keys(key[context[hot_indices]], word[hot_indices]),
            log_probability=summary.log_probability(
                count[hot_indices], total[context[hot_indices]], order
            ),
        ),
    }


def _read_shard(uri: str, shard: int) -> pa.Table:
    file_system, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=file_system) as file:
        row_index = (
            file.read(["shard"], use_threads=False)["shard"].to_pylist().index(shard)
        )
        starts = lengths_to_offsets(
            [
                file.metadata.row_group(group).num_rows
                for group in range(file.num_row_groups)
            ]
        )
        group = int(np.searchsorted(starts, row_index, "right")) - 1
        return file.read_row_group(group, _PAYLOAD_COLUMNS, use_threads=False).slice(
            row_index - starts[group], 1
        )


class _Shard:
    """One shard of an n-gram table. `crowded` holds the hot-key log probabilities and log weights of all shards."""

    def __init__(
        self, row: pa.RecordBatch, order: int, summary: ModelSummary, crowded: pd.Series
    ):
        self.crowded = crowded
        self.probabilities = crowded.iloc[:0]
        self.backoffs = crowded.iloc[:0]
        if row and "file_path" in row.column_names:
            row = _read_shard(row["file_path"][0].as_py(), row["shard"][0].as_py())
        if row:
            contexts, (word, count) = (
                deserialize_records(row[name][0].as_py())
                for name in ("contexts", "followers")
            )
            key, (n_followers, other_shards_total) = keys(contexts[:-2]), contexts[-2:]
            total = np.repeat(
                np.add.reduceat(count, lengths_to_offsets(n_followers)[:-1])
                + other_shards_total,
                n_followers,
            )
            gram_keys = follower_keys(np.repeat(key, n_followers), word)
            self.probabilities = pd.Series(
                summary.log_probability(count, total, order), gram_keys
            )
            self.backoffs = pd.Series(
                np.frombuffer(zstandard.decompress(row["backoffs"][0].as_py()), "<f8"),
                key,
            )

    def evaluate(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's log probability (its context's log back-off weight if unseen) and the unseen indices."""
        context_keys = keys(grams[:-1])
        gram_keys = follower_keys(context_keys, grams[-1])
        log_probs = lookup_or_default(self.probabilities, gram_keys, np.nan)
        local_misses = np.flatnonzero(np.isnan(log_probs))
        log_probs[local_misses] = lookup_or_default(
            self.crowded, gram_keys[local_misses], np.nan
        )
        unseen = local_misses[np.isnan(log_probs[local_misses])]
        log_probs[unseen] = lookup_or_default(
            self.crowded,
            context_keys[unseen],
            lookup_or_default(self.backoffs, context_keys[unseen], 0.0),
        )
        return log_probs, unseen


def _sum_partial_scores(parts: np.ndarray) -> np.ndarray:
    """Sum (document id, score) records by document. Scores are doubles bit-cast to int64 in both input and output."""
    doc_indices, unique_ids = pd.factorize(parts[0], sort=True)
    return np.stack(
        [unique_ids, np.bincount(doc_indices, parts[1].view(np.float64)).view(np.int64)]
    )


def _decode_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for doc_ids, scores in map(
        _sum_partial_scores, iter_record_batches(batches, _PARTIAL_SCORES_PER_STEP)
    ):
        yield {"doc_id": doc_ids, "score": scores.view(np.float64)}


def _score_ngrams(
    batches: Iterator[pa.RecordBatch],
    order: int,
    lexicon: Broadcast,
    summary: ModelSummary,
) -> Iterator[Columns]:
    """Yield serialized partial document scores (flagged ``is_scored``) and lower-order requests for unseen n-grams."""

    def with_scored_flag(columns: Columns, is_scored: bool) -> Columns:
        return {**columns, "is_scored": [is_scored] * len(columns["shard"])}

    def flush_scores() -> Columns:
        sums = _sum_partial_scores(
            np.hstack([np.empty((2, 0), np.int64), *score_buffer])
        )
        score_buffer.clear()
        return with_scored_flag(
            ShardRouter(summary.route.n_tasks).deal(splitmix64(sums[0]), sums), True
        )

    score_buffer = []
    for _, shard_batches in group_by_shard(batches):
        first_batch = next(shard_batches)
        shard = _Shard(
            first_batch[: first_batch["parcel"].null_count],
            order,
            summary,
            lexicon.value.crowded,
        )
        for records in iter_record_batches(
            chain([first_batch[first_batch["parcel"].null_count :]], shard_batches)
        ):
            (log_probs, unseen), starts = (
                shard.evaluate(records[:-1]),
                runs(records[-1])[0],
            )
            score_buffer.append(
                np.stack(
                    [
                        records[-1][starts],
                        np.add.reduceat(log_probs, starts).view(np.int64),
                    ]
                )
            )
            if (
                sum(chunk.shape[1] for chunk in score_buffer)
                >= _PARTIAL_SCORES_PER_STEP
            ):
                yield flush_scores()
            if order > 1:
                backoff_records = records[1:].take(unseen, axis=1)
                yield with_scored_flag(
                    summary.route.deal(
                        lexicon.value.place_by_context(
                            backoff_records[:-1], backoff_records[-1]
                        ),
                        backoff_records,
                    ),
                    False,
                )
        del shard
    yield flush_scores()


def _arrow_can_open(path: str) -> bool:
    try:
        FileSystem.from_uri(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _texts_with_non_null_ids(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
    )


def _sum_by_document(parts: DataFrame, *names: str) -> DataFrame:
    totals = parts.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in names))
    return totals.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)))


class KatzModel:
    """A Katz back-off model loaded from the directory `path`, as written by `fit`.

    Scores have one row per ``doc_id``: rows that share an id, or whose id is null, are treated as one document and
    summed. A null or empty text consists of just the end token.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.summary = ModelSummary(
            **json.loads(spark.read.text(f"{path}/summary").first()[0])
        )
        self.order = len(self.summary.discounts)
        self.words = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/words")
        self._tables = spark.read.schema(f"{_TABLE_SCHEMA}, order int").parquet(
            f"{path}/ngrams"
        )

        agg_exprs = (
            F.max("total").alias("total"),
            F.sum("kept").alias("kept"),
            F.sum("covered").alias("covered"),
        )
        split_contexts = (
            self._tables.select(F.inline("split"))
            .groupBy("key")
            .agg(*agg_exprs)
            .toArrow()
            .to_pandas()
            .set_index("key")
        )
        backoffs = _log_backoff_weight(
            split_contexts["total"], split_contexts["kept"], split_contexts["covered"]
        )
        hot_key_lookup = pd.concat(
            [backoffs, to_sorted_series(self._tables.select(F.inline("crowded")))]
        )
        coded_vocab = (
            self.words.where(F.col("code") > ngrams.START).toArrow().sort_by("code")
        )
        frequent_counts = pd.Series(
            coded_vocab["count"].to_numpy(), coded_vocab["key"].to_numpy()
        )
        self._lexicon = spark.sparkContext.broadcast(
            Lexicon(frequent_counts, hot_key_lookup)
        )

    def _evaluate(self, requests: DataFrame, order: int) -> DataFrame:
        """Resolve serialized (n-gram, document) requests into serialized (document, partial log probability) records."""
        # Tasks read their shards directly. Shard payloads are shuffled only if Arrow cannot open the file system.
        shard_cols = (
            ["_metadata.file_path"]
            if all(map(_arrow_can_open, self.words.inputFiles()[:1]))
            else _PAYLOAD_COLUMNS
        )
        table = self._tables.where(F.col("order") == order).select("shard", *shard_cols)
        score_batches = partial(
            _score_ngrams, order=order, lexicon=self._lexicon, summary=self.summary
        )
        results = map_batches(
            self.summary.route.deliver(requests, table),
            score_batches,
            f"{PARCEL_SCHEMA}, is_scored boolean",
        )
        with eager_shuffle_cleanup(self.spark):
            results = materialize(results, "lookups", **UNCOMPRESSED_WRITE_OPTIONS)
        scored, unseen = (
            results.where(condition).drop("is_scored")
            for condition in ("is_scored", "NOT is_scored")
        )
        return scored.union(self._evaluate(unseen, order - 1)) if order > 1 else scored

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the log10 probability of the text's words and end token."""
        lexicon = self._lexicon
        router = self.summary.route
        order = self.order

        def build_requests(block: pa.RecordBatch) -> Columns:
            grams, sizes = lexicon.value.ngrams(block["text"], order)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), sizes)
            return router.deal(
                lexicon.value.place_by_context(grams, doc_ids),
                np.vstack([grams, doc_ids]),
            )

        partial_scores = ShardRouter(router.n_tasks).deliver(
            self._evaluate(
                map_blocks(
                    _texts_with_non_null_ids(docs), build_requests, PARCEL_SCHEMA
                ),
                order,
            )
        )
        return _sum_by_document(
            map_batches(partial_scores, _decode_scores, "doc_id long, score double"),
            "score",
        )

    def baseline(self, docs: DataFrame, pseudo_count: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the in-vocabulary ``n_known`` and an additively smoothed unigram ``base_score``.

        Comparing it with `score` shows how much word order contributes. Frequent words are looked up in the
        broadcast lexicon, and only the rest are joined with the vocabulary.
        """
        lexicon = self._lexicon

        def score_frequent_words(block: pa.RecordBatch) -> Columns:
            words, sizes = ngrams.tokens(block["text"])
            count = lookup_or_default(lexicon.value.frequent, words, 0)
            n_rare = np.bincount(segment_ids(sizes)[count == 0], minlength=len(sizes))
            return {
                "doc_id": block["doc_id"],
                "n_tokens": sizes,
                "n_known": sizes - n_rare,
                "gain": np.add.reduceat(
                    np.log10(1 + count / pseudo_count), lengths_to_offsets(sizes)[:-1]
                ),
                "rare": build_list_array(words[count == 0], n_rare),
            }

        schema = (
            "doc_id long, n_tokens long, n_known long, gain double, rare array<long>"
        )
        frequent_scores = materialize(
            map_blocks(_texts_with_non_null_ids(docs), score_frequent_words, schema),
            "weighed",
        )
        rare_words = frequent_scores.select(
            "doc_id", F.explode("rare").alias("key")
        ).join(self.words, "key")
        rare_scores = rare_words.select(
            "doc_id", F.lit(0), F.lit(1), F.log10(1 + F.col("count") / pseudo_count)
        )
        totals = _sum_by_document(
            frequent_scores.drop("rare").union(rare_scores),
            "n_tokens",
            "n_known",
            "gain",
        )
        oov_log_prob = np.log10(
            pseudo_count
            / (self.summary.n_tokens + pseudo_count * (self.words.count() + 1))
        ).item()
        return totals.withColumn(
            "base_score", F.col("gain") + F.col("n_tokens") * oov_log_prob
        ).drop("gain")


def _write_tables(
    ngram_counts: DataFrame, path: str, crowded: Broadcast, summary: ModelSummary
) -> None:
    def build_shards(
        batches: Iterator[pa.RecordBatch], order: int
    ) -> Iterator[Columns]:
        for shard, shard_batches in group_by_shard(batches):
            entries = _fill_hot_key_counts(
                next(iter_record_batches(shard_batches, sys.maxsize)), crowded.value
            )
            yield {
                "shard": [shard],
                **_build_shard(entries, order, crowded.value, summary),
            }

    # Longer n-grams take more space, so order n is built in n passes to limit the size of each shuffle.
    for order in range(1, len(summary.discounts) + 1):
        router = ShardRouter(
            summary.n_shards, summary.fan_out, summary.shards_per_task * order
        )
        for pass_index in range(order):
            in_pass = (F.col("order") == order) & (
                F.floor(F.col("shard") * order / summary.n_shards) == pass_index
            )
            shuffled = router.deliver(
                ngram_counts.where(in_pass).select("shard", "parcel")
            )
            writer = map_batches(
                shuffled, partial(build_shards, order=order), _TABLE_SCHEMA
            ).write.mode("append" if pass_index else "error")
            writer.options(
                **UNCOMPRESSED_WRITE_OPTIONS, **_ROW_GROUP_PER_SHARD
            ).parquet(f"{path}/ngrams/order={order}")


def _write_vocabulary(spark: SparkSession, path: str, lexicon: Broadcast) -> None:
    """Write the vocabulary with one row per word: its hash as ``key``, its ``count`` and its ``code``."""

    def decode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"key": lexicon.value.decode(code), "count": count, "code": code}
            for code, count in iter_record_batches(batches)
        )

    unigrams = (
        spark.read.schema(_TABLE_SCHEMA)
        .parquet(f"{path}/ngrams/order=1")
        .select(F.col("followers").alias("parcel"))
    )
    map_batches(unigrams, decode_words, _VOCABULARY_SCHEMA).write.parquet(
        f"{path}/words"
    )


def _totals(
    ngram_counts: DataFrame, order: int, n_texts: int
) -> tuple[pd.Series, list[list[float]]]:
    """Return the hot context counts, starting with the empty context, and the discounts for each order."""
    count_of_counts = np.zeros((order, MAX_DISCOUNTED_COUNT + 3))
    histogram = (
        ngram_counts.select("order", F.posexplode("spectrum"))
        .groupBy("order", "pos")
        .sum("col")
    )
    for length, count, n_grams in histogram.collect():
        count_of_counts[length - 1, count] = n_grams
    hot_key_totals = (
        ngram_counts.select("order", F.inline("crowded"))
        .groupBy("order", "key")
        .sum("count")
    )
    length, key, count = (
        column.to_numpy() for column in hot_key_totals.toArrow().columns
    )
    is_lower_order = length < order
    np.add.at(
        count_of_counts,
        (
            length[is_lower_order] - 1,
            np.minimum(count[is_lower_order], MAX_DISCOUNTED_COUNT + 2),
        ),
        1,
    )
    start_counts = pd.Series(
        [count[~is_lower_order].sum()] + [n_texts] * (order - 1),
        ngrams.start_context_keys(order),
    )
    return pd.concat(
        [start_counts, pd.Series(count[is_lower_order], key[is_lower_order])]
    ), list(map(good_turing, count_of_counts))


def fit(
    docs: DataFrame,
    path: str,
    order: int = 3,
    shard_tokens: int = 750_000,
    coded_words: int = 1 << 20,
) -> KatzModel:
    """Train a model on every row of `docs` and save it to the directory `path`, which must not already contain one.

    Texts are split on ASCII whitespace, A-Z are lowercased, and an end token is appended to each. Duplicate rows are
    all counted. Empty input produces a model that treats every token as the unknown word, with probability 1.
    Each shard covers about `shard_tokens` tokens, and at most `coded_words` words are dictionary-encoded and
    broadcast; neither setting affects scores.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    with eager_shuffle_cleanup(spark), scratch_scope(spark):
        with scratch_scope(spark):
            lexicon, router = ngrams.plan_sharding(
                texts, order, shard_tokens, coded_words
            )
        lexicon = spark.sparkContext.broadcast(lexicon)
        ngram_counts = ngrams.count_ngrams(
            texts, lexicon, router, order, MAX_DISCOUNTED_COUNT + 1
        )
        ngram_counts = materialize(
            ngram_counts, "ngrams", ["order"], **UNCOMPRESSED_WRITE_OPTIONS
        )
        hot_counts, discounts = _totals(ngram_counts, order, texts.count())
        summary = ModelSummary(
            int(hot_counts.iloc[0]),
            router.n_shards,
            router.per_task,
            discounts,
            router.fan_out,
        )
        _write_tables(
            ngram_counts, path, spark.sparkContext.broadcast(hot_counts), summary
        )
        _write_vocabulary(spark, path, lexicon)
        lexicon.destroy()
    spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(summary)))
    ).write.text(f"{path}/summary")
    return KatzModel(spark, path)
