"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from realyield.llm.prefix_join import prefix_join
from realyield.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    create_rule_table,
)
from tests.llm.support import documents
from tests.support import assert_same_rows, rows, settings

RULES_SCHEMA = "host string, path string, verdict string"
LARGE_SCALE_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pages(spark, data):
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("host", "path", "rule", "verdict", "page", "blocks", "_hash")
    }
    return documents(spark, data, "page_id long, url string").withColumns(
        conflicting_columns
    )


def reference_verdict(url, rules, default=ALLOW):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.split("/")[0].encode().lower().decode()
    path = host_and_path[len(host) :]
    matches = [(0, 0, default, None)]
    for rule_host, rule_path, verdict in rules:
        domain = (rule_host or "").encode().lower().decode()
        path_prefix = rule_path or ""
        if (
            domain
            and verdict
            and f".{host}".endswith(f".{domain}")
            and path.startswith(path_prefix)
        ):
            matches.append(
                (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            )
    return host, path, *max(matches)[:1:-1]


def test_longest_rule_matching_host_or_parent_domain_takes_precedence(spark):
    rules_df = create_rule_table(
        spark,
        {
            "net/": BLOCK,
            "example.net/en/": ALLOW,
            "net/en/private/area": BLOCK,
            "b.org": BLOCK,
        },
    )
    cases = {
        "https://Blog.EXAMPLE.net/en/1?x=/#y": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://example.net/en/private/area/1": (
            "example.net",
            "/en/private/area/1",
            "net/en/private/area",
            BLOCK,
        ),
        "https://example.net?to=http://b.org/": ("example.net", "", None, ALLOW),
        "https://net.example.com/": ("net.example.com", "/", None, ALLOW),
        "ftp://É.b.org#top": ("É.b.org", "", "b.org", BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert [
        row[1:]
        for row in rows(classify_urls(pages(spark, list(enumerate(cases))), rules_df))
    ] == list(cases.values())


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            rng.choices(["a", "A", "ab", "a-b", "", "é", "a:1"], k=rng.randint(1, 4))
        )

    def generate_path():
        return "".join(
            rng.choices(
                ["/", "/a", "/a", "b", ".", "\x00", "\n", "\U0010ffff"],
                k=rng.randint(0, 4),
            )
        )

    rules = [
        (generate_host(), generate_path(), rng.choice([ALLOW, BLOCK]))
        for _ in range(500)
    ]
    rules += [
        (None, "/", BLOCK),
        ("ab.ab", None, BLOCK),
        ("a", "/", None),
        ("a./", "", BLOCK),
    ]
    rules += [("hot.a", "/", ALLOW), ("HOT.a", "/", BLOCK)]
    data = [
        (n, f"http://{generate_host()}{generate_path()}{rng.choice(['', '?/a', '#?'])}")
        for n in range(2000)
    ]
    data += [(n, "http://hot.a/") for n in range(1000)] + [
        data[0],
        (None, data[1][1]),
        (5, None),
        (6, ""),
        (7, "://"),
    ]
    data += [(8, f"http://{'a.' * 50_000}a{'/a' * 200_000}")]
    pages_df = pages(spark, data)
    rules_df = spark.createDataFrame(rules, RULES_SCHEMA)
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            rows(classify_urls(pages_df, rules_df)),
            [(n, *reference_verdict(url, rules)) for n, url in data],
        )

    allowed_df = drop_blocked(pages_df, rules_df, default=BLOCK)
    assert allowed_df.dtypes == pages_df.dtypes
    expected = [
        (n, url) for n, url in data if reference_verdict(url, rules, BLOCK)[3] == ALLOW
    ]
    assert_same_rows(rows(allowed_df, "page_id", "url"), expected)


def test_prefix_join_splits_skewed_key_across_partitions(spark):
    keys_df = spark.range(8000).selectExpr(
        "id", "IF(id % 2 = 0, '1 hot', string(id)) AS key"
    )
    prefixes_df = spark.createDataFrame(zip(["", "1", "1 hot", "77"]), "prefix string")
    joined_df = prefix_join(
        keys_df, F.col("key"), prefixes_df, F.col("prefix"), rows_per_range=400
    )
    partition_counts = rows(
        joined_df.groupBy("prefix.prefix", F.spark_partition_id()).count()
    )
    counts_by_prefix = {
        name: [count for prefix, _, count in partition_counts if prefix == name]
        for name in ("", "1", "1 hot", "77")
    }
    assert {name: sum(counts) for name, counts in counts_by_prefix.items()} == {
        "": 8000,
        "1": 4556,
        "1 hot": 4000,
        "77": 56,
    }
    assert max(counts_by_prefix["1 hot"]) < 1000


def test_empty_tables(spark):
    assert classify_urls(
        pages(spark, []), create_rule_table(spark, {"net/": BLOCK})
    ).isEmpty()
    without_rules_df = classify_urls(
        pages(spark, [(1, "a://b/c")]), create_rule_table(spark, {}), BLOCK
    )
    assert rows(without_rules_df) == [(1, "b", "/c", None, BLOCK)]


def test_rejects_invalid_verdict(spark):
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(pages(spark, []), create_rule_table(spark, {"net/": "blok"}))
