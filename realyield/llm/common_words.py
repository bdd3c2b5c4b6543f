"""Compute the exact top-N words per language without shuffling the full vocabulary.

Most of a vocabulary consists of long, rare words, so the first pass counts short words individually and long words
by hash bucket. The count of the Nth most frequent short word is a lower bound for the top N, so any bucket whose
total falls below it can be pruned. A second pass counts the words in the remaining buckets, if there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.llm.columns import words
from realyield.operators.ranking import top_n_per_group
from realyield.session import materialize


def _lowercase_word_counts(raw_counts: DataFrame) -> DataFrame:
    """Sum the counts of alphabetic words by lowercase form. The input is pre-aggregated, so each is checked once."""
    alpha_count = F.sum(
        F.when(F.col("word").rlike(r"\A\p{L}+\z"), F.col("count"))
    ).alias("count")
    return (
        raw_counts.groupBy("lang", F.lower("word").alias("word"))
        .agg(alpha_count)
        .where(F.isnotnull("count"))
    )


def common_words(
    texts: DataFrame, top_n: int, short_bytes: int = 4, n_buckets: int = 2048
) -> DataFrame:
    """Return the `top_n` most frequent words of any length per non-null ``lang``, as a sorted array ``common``.

    Only alphabetic words are counted, in lowercase, and ties are broken in code-point order.
    `short_bytes` and `n_buckets` affect how much work the second pass does, but never the result.
    """

    def explode_words(df: DataFrame, *extra_cols: str) -> DataFrame:
        words_df = df.select(
            "lang", *extra_cols, F.explode(words(F.col("text"))).alias("word")
        )
        bucket = F.when(
            F.octet_length("lower") > short_bytes, F.pmod(F.hash("lower"), n_buckets)
        )
        return words_df.withColumn("lower", F.lower("word")).select(
            "lang", *extra_cols, "word", bucket.alias("bucket")
        )

    def select_top_words(counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["lang"], [F.desc("count"), "word"], top_n
        ).select(*counts.columns)

    texts = texts.where(F.isnotnull("lang"))
    is_short = F.isnull("bucket")
    counts_df = (
        explode_words(texts)
        .groupBy("lang", "bucket", F.when(is_short, F.col("word")).alias("word"))
        .count()
    )
    counts_df = materialize(counts_df, "word-tallies")
    top_words = materialize(
        select_top_words(_lowercase_word_counts(counts_df.where(is_short))),
        "short-leaders",
    )

    thresholds = top_words.groupBy("lang").agg(
        F.when(F.count("*") == top_n, F.min("count")).alias("bar")
    )
    buckets = (
        counts_df.where(~is_short)
        .join(thresholds, "lang", "left")
        .where(F.col("count") >= F.coalesce("bar", F.lit(0)))
    )
    buckets = materialize(
        buckets.groupBy("lang").agg(F.collect_list("bucket").alias("open")),
        "open-buckets",
    )
    if not buckets.isEmpty():
        # Join the candidate buckets before exploding, so the join runs once per text instead of once per word.
        candidates = explode_words(
            texts.select("lang", "text").join(buckets, "lang"), "open"
        )
        candidates = candidates.where(F.array_contains("open", F.col("bucket")))
        top_words = select_top_words(
            top_words.unionByName(
                _lowercase_word_counts(candidates.groupBy("lang", "word").count())
            )
        )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )
