from __future__ import annotations

from itertools import product

import pytest

from tests.comparison import assert_rows_equal
from tripmill.frames import create_local_df
from tripmill.llm.url_filter import MAX_TRIE_RULES, classify_urls

# Hosts and rules are synthetic test data.
RULES = [
    ("allow", "test", "/"),
    ("block", "site.test", "/en/"),
    ("allow", "site.test", "/en/do"),
    ("block", "site.test", "/en/docs/x/"),
    ("allow", "www.site.test", "/en/"),
    ("block", "ads.test", ""),
]
HOSTS = [
    "test",
    "site.test",
    "www.site.test",
    "a.www.site.test",
    "mysite.test",
    "ads.test",
]
HOSTS += ["site.test.", "test:80", ""]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/d",
    "/en/docs",
    "/en/docs/x/y",
    "//en/",
    "/x/en/",
    "/en/" + "a/" * 9000,
]


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "verdict string, host string, path string")


def compute_expected_verdict(host, path):
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    longest_match = max(
        matching_rules, key=lambda rule: (len(rule[1]), len(rule[2])), default=None
    )
    return (
        (longest_match[1] + longest_match[2], longest_match[0])
        if longest_match
        else (None, "block")
    )


@pytest.mark.parametrize("max_trie_rules", [MAX_TRIE_RULES, 0], ids=["trie", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_trie_rules):
    url_cases = [
        (f"https://{host.upper()}{path}?to=http://x/en/#y", host, path)
        for host, path in product(HOSTS, PATHS)
    ]
    url_cases += [
        (None, "", ""),
        (None, "", ""),
        ("site.test/en/", "", ""),
        ("x://É.test#/", "É.test", ""),
    ]
    pages_df = create_local_df(
        spark, [(url, "old") for url, _, _ in url_cases], "url string, host string"
    )
    edge_case_rules = [
        ("allow", "ADS.test", None),
        ("block", None, "/"),
        ("allow", "", ""),
        RULES[0],
    ]
    classified_df = classify_urls(
        pages_df,
        make_rules_df(spark, RULES + edge_case_rules),
        default="block",
        max_trie_rules=max_trie_rules,
    )
    assert_rows_equal(
        classified_df,
        [
            (url, host, path, *compute_expected_verdict(host, path))
            for url, host, path in url_cases
        ],
    )


def test_empty_tables_and_unknown_verdicts(spark):
    pages_df = create_local_df(spark, [("http://a.test/b",)], "url string")
    assert_rows_equal(
        classify_urls(pages_df, make_rules_df(spark, [])),
        [("http://a.test/b", "a.test", "/b", None, "allow")],
    )
    assert classify_urls(pages_df.limit(0), make_rules_df(spark, RULES)).collect() == []
    with pytest.raises(ValueError):
        classify_urls(pages_df, make_rules_df(spark, [("deny", "test", "/")]))
