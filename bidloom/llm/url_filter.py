"""URL allowlist and blocklist matching using hashes of host-suffix and path-prefix expressions.

Subdomain and prefix predicates can't use a hash join, so each URL is expanded into the few lookup
expressions that a matching rule could have. These are equi-joined to the rules on a SHA-256 prefix, and
matches are verified against the full digest. The rule list can be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    map_from_entries,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    try_element_at,
    unhex,
    xxhash64,
)

from bidloom.llm.rows import input_row_struct
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def create_rules_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short, hand-written list."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column | str, path: Column | str) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by host and path. "block" sorts after "allow", so it wins conflicts."""
    return (
        rules.select(
            "verdict",
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .filter(col("verdict").isin(*VERDICTS))
        .filter(
            "host <> '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _lookup_expressions(
    scopes: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return (scope, digest) for each pair of host suffix (``host_depths`` labels) and path prefix (``path_lengths``)."""
    suffixes = array(
        *(substring_index("scope.host", ".", -depth) for depth in host_depths)
    )
    prefixes = array(*(substring("scope.path", 1, length) for length in path_lengths))
    return (
        scopes.select("scope", explode(array_distinct(suffixes)).alias("suffix"))
        .select("*", explode(array_distinct(prefixes)).alias("prefix"))
        .select("scope", _digest("suffix", "prefix").alias("digest"))
    )


def _winning_rules(
    expressions: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return (scope, winner) with the highest-precedence matching rule. Unmatched scopes are omitted."""
    short_hash = substring("digest", 1, prefix_bytes).alias("short_hash")
    rule = concat("host", "path").alias("rule")
    precedence = struct(
        F.length(rule).alias("length"),
        "verdict",
        F.length("host").alias("host_length"),
        rule,
    )
    buckets = (
        rules.select(
            _digest("host", "path").alias("digest"), precedence.alias("precedence")
        )
        .groupBy(short_hash)
        .agg(
            map_from_entries(collect_list(struct("digest", "precedence"))).alias(
                "by_digest"
            )
        )
    )
    return (
        lookup_join(
            expressions.select("*", short_hash),
            buckets,
            ["short_hash"],
            "inner",
            spread_by="scope",
        )
        .groupBy("scope")
        .agg(F.max(try_element_at("by_digest", "digest")).alias("winner"))
        .filter("winner IS NOT NULL")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII lower-cased; the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. A rule (verdict, host, path) matches its host and all subdomains
    when its path is a prefix of the URL's path; a null or empty rule path matches every path. The longest rule
    takes precedence, then "block", then the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. Rules with a missing host, an unknown verdict or a relative path are ignored.
    Each input row produces one output row, including duplicates. ``prefix_bytes`` does not affect the result.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = materialize(_normalize_rules(rules), "url-rules")
    # Expand only the host depths and path lengths that occur in the rules. The longest rule bounds both lists.
    rule_sizes = rules.select(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    host_depths, path_lengths = (sorted(sizes) or [1] for sizes in rule_sizes)

    url = coalesce("url", lit(""))
    # The scope is the part of a URL that rules can match. A site's pages mostly share it, so match each scope once.
    scope = struct(
        substring_index("host", ".", -host_depths[-1]).alias("host"),
        substring("path", 1, path_lengths[-1]).alias("path"),
    )
    parsed = pages.select(
        input_row_struct("host", "path", "rule", "verdict"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("scope", scope)
    expressions = _lookup_expressions(
        parsed.select("scope").distinct(), host_depths, path_lengths
    )
    matched_rules = materialize(
        _winning_rules(expressions, rules, prefix_bytes), "url-winners"
    )
    pages_by_scope = parsed.withColumn("page", xxhash64("host", "path"))
    return lookup_join(
        pages_by_scope, matched_rules, ["scope"], spread_by="page"
    ).select(
        "row.*",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
