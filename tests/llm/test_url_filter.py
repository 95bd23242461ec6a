"""Tests for URL rule matching, checked against a linear scan of the rule list."""

import random
from collections import Counter

import pytest

from bidloom.llm import jobs, sql
from bidloom.llm.url_filter import UrlRule, apply_url_rules, create_rules_table
from tests.comparison import collect_rows
from tests.llm.corpus import assert_matches_sql, assert_native_plan, documents, make_df


def test_url_parsing_and_rule_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/1?x=/y#z",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "://É.example.com/de/x://org/fr/",
            "É.example.com",
            "/de/x://org/fr/",
            "example.com/de/",
            "block",
        ),
        (
            f"a://{'a.' * 50_000}org/fr/{'/' * 50_000}",
            f"{'a.' * 50_000}org",
            f"/fr/{'/' * 50_000}",
            "org/fr/",
            "allow",
        ),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = documents(spark, [(None, url) for url, *_ in cases * 2], "pages")
    verdicts_df = apply_url_rules(pages_df, create_rules_table(spark, jobs.URL_RULES))
    assert Counter(
        collect_rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(cases * 2)
    assert set(pages_df.columns) < set(verdicts_df.columns)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_matches_linear_scan_despite_hash_prefix_collisions(
    spark, as_if_huge, prefix_bytes
):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices("abc", k=rng.randint(min_labels, 5)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path(2))
        for _ in range(700)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(400)] + [
        ("a.a.a", "/x")
    ] * 200

    def get_expected_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict, len(rule.host)),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "block")
        )

    pages_df = documents(
        spark,
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)],
        "pages",
    )
    rules_df = make_df(spark, "verdict string, host string, path string", rules)
    verdicts_df = apply_url_rules(
        pages_df, rules_df, default="block", prefix_bytes=prefix_bytes
    )
    assert collect_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (i, *get_expected_match(*parts)) for i, parts in enumerate(url_parts)
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], (None, "allow")),
        (
            [
                ("block", None, "/"),
                ("block", "ne", "t/"),
                ("block", "net/", ""),
                ("deny", "net", "/"),
            ],
            (None, "allow"),
        ),
        ([("allow", "net", None), ("block", "NET", "")], ("net", "block")),
    ],
)
def test_missing_malformed_and_conflicting_rules(spark, rules, expected):
    verdicts_df = apply_url_rules(
        documents(spark, [(1, "http://a.net/")], "pages"),
        create_rules_table(spark, rules),
    )
    assert collect_rows(verdicts_df, "rule", "verdict") == [expected]


def test_job_matches_reference_sql_without_python_udfs(spark, week_dir, capsys):
    verdicts_df = jobs.url_verdicts(spark, week_dir)
    assert_native_plan(verdicts_df, capsys)
    assert_matches_sql(verdicts_df, sql.URL_VERDICTS, week_dir)
