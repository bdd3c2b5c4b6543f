"""URL filtering with host and path allowlists and blocklists, which may be as large as the crawl.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` of ``net.example.blog.``. Rules
therefore become ranges of sorted keys and are applied with two `prefix_join` passes. The first matches each distinct
host to its enclosing domains that have rules. The second finds the longest matching path rule within each domain.
Hosts and URLs are deduplicated first, so a very large host or a frequently repeated URL does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realyield.llm.prefix_join import prefix_join
from realyield.operators.joins import join_lookup
from realyield.session import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_URL_KEYS = ["host", "path"]


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table of rules from a few that are written out, as in ``{"example.net/en/": "allow"}``."""
    rule_parts = ((*rule.partition("/"), verdict) for rule, verdict in verdicts.items())
    rules = [(host, slash + path, verdict) for host, slash, path, verdict in rule_parts]
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _parse_host_and_path() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return [_lowercase_host(host).alias("host"), path.alias("path")]


def _reversed_host() -> Column:
    """Reverse the host's labels and end each with a dot, so that ``example.net`` does not match ``examples.net``."""
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    valid_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error("A rule must allow or block.")
    )
    return (
        rules.where(verdict.isNotNull() & F.col("host").rlike(r"\A[^/?#]+\z"))
        .groupBy(
            _lowercase_host(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(valid_verdict == BLOCK).alias("blocks"))
        .withColumn("domain", _reversed_host())
    )


def _find_winning_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``blocks`` flag for each distinct matched ``host`` and ``path``."""
    urls = pages.select(*_parse_host_and_path())
    rules = materialize(_deduplicate_rules(rules), "url-rules")
    hosts = urls.select("host").distinct()
    domains = rules.select("domain").distinct()
    host_domains = prefix_join(
        hosts, _reversed_host(), domains, F.col("domain")
    ).select("row.host", "prefix.domain")
    candidate_urls = join_lookup(
        urls, materialize(host_domains, "ruled-hosts"), ["host"]
    ).distinct()

    join_key = F.concat("domain", F.lit("/"), "path")
    rule = F.concat("prefix.host", "prefix.path")
    longest_match = F.max(
        F.struct(
            F.length(rule), F.length("prefix.host"), rule.alias("rule"), "prefix.blocks"
        )
    )
    matches_by_url = prefix_join(
        candidate_urls, join_key, rules, join_key, innermost=True
    ).groupBy("row.host", "row.path")
    return matches_by_url.agg(longest_match.alias("longest")).select(
        *_URL_KEYS, "longest.rule", "longest.blocks"
    )


def _apply_url_rules(
    pages: DataFrame, passthrough_col: Column, rules: DataFrame, default: str
) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default must be {ALLOW!r} or {BLOCK!r}, not {default!r}."
        )
    winning_rules = materialize(_find_winning_rules(pages, rules), "deciding-rules")
    verdict = F.when(F.coalesce("blocks", F.lit(default == BLOCK)), BLOCK).otherwise(
        ALLOW
    )
    return join_lookup(
        pages.select(passthrough_col, *_parse_host_and_path()),
        winning_rules,
        _URL_KEYS,
        "left",
    ).withColumn("verdict", verdict)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of `pages` (``page_id``, ``url``).

    The host is everything between the first ``://`` and the path, including the port, with A-Z lowercased. The path
    excludes the query and fragment. Both are empty if the URL is null or has no ``://``. Null and duplicate ids are kept.

    A row of `rules` (``host``, ``path``, ``verdict``) matches pages on its host or any subdomain whose path starts
    with the rule's path. The longest rule wins; ties go to the longer host, then to a blocking rule.
    If no rule matches, ``rule`` is null and the verdict is `default`. A null rule path matches every path, and a rule
    without a host or a verdict is ignored.
    """
    return _apply_url_rules(pages, F.col("page_id"), rules, default).select(
        "page_id", *_URL_KEYS, "rule", "verdict"
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that `classify_urls` allows, with all columns unchanged."""
    return (
        _apply_url_rules(pages, F.struct("*").alias("page"), rules, default)
        .where(F.col("verdict") == ALLOW)
        .select("page.*")
    )
