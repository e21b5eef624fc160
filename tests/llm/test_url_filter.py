import re
from random import Random

import pytest

from snaptrain.llm.queries import URL_RULES
from snaptrain.llm.url_filter import apply_url_rules
from tests.llm.corpus import collect_sorted, table, with_extra_columns
from tests.rows import values

RULES_SCHEMA = "host string, path string, verdict string"


def _apply_url_rules(spark, urls, rules, *columns, **options):
    pages_df = table(spark, "page_id bigint, url string", list(enumerate(urls)))
    result_df = apply_url_rules(pages_df, table(spark, RULES_SCHEMA, rules), **options)
    return [
        tuple(row[name] for name in columns)
        for row in collect_sorted(result_df, "page_id")
    ]


@pytest.mark.parametrize("trie_bytes", [1 << 20, 100], ids=["one trie", "several"])
def test_longest_matching_rule_agrees_with_brute_force(spark, trie_bytes):
    rng = Random(1)

    def generate_host():
        return ".".join(
            rng.choices(["a", "b", "ab", ""], [4, 4, 2, 1], k=rng.randint(1, 3))
        )

    def generate_path():
        return "".join(
            f"/{rng.choice(['x', 'xy', 'y', ''])}" for _ in range(rng.randint(0, 3))
        )

    rules = [
        (generate_host() or "a", generate_path(), rng.choice(["allow", "block"]))
        for _ in range(50)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(1000)
    ]

    results = _apply_url_rules(
        spark, urls, rules, "host", "path", "rule", "verdict", trie_bytes=trie_bytes
    )
    for url, (host, path, rule, verdict) in zip(urls, results, strict=True):
        assert (host, path) == re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (
            (verdict, rule) == max(matching_rules)[1:]
            if matching_rules
            else rule is None
        )


def test_url_edge_cases(spark):
    long_path = "/en/" + "x/" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/?to=http://org/fr/": (
            "www.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://É.example.net/EN/": ("É.example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/\n": ("myexample.net", "/en/\n", "net/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://planet/#net/": ("planet", "/", None, "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }

    results = _apply_url_rules(
        spark, cases, URL_RULES, "host", "path", "rule", "verdict"
    )
    assert results == list(cases.values())


def test_non_canonical_urls_do_not_bypass_rules(spark):
    cases = {
        "http://a.net": "net/",
        "http://user@a.net.:8080/": "net/",
        "http://example.com/%64e/1": "example.com/de/",
        "http://example.com//en/../de/.": "example.com/de/",
    }

    results = _apply_url_rules(
        spark, cases, URL_RULES, "rule", "canonical_rule", "verdict"
    )
    assert results == [(None, rule, "block") for rule in cases.values()]


def test_rule_and_row_edge_cases(spark):
    rules = [("A.org", None, "allow"), (None, "/", "allow"), ("b.org", "/", None)]
    rules = table(
        spark,
        RULES_SCHEMA,
        rules + [("c.org", "/", "allow"), ("c.org", "/", "block")] * 2,
    )
    rows = [(None, f"http://{name}.org/") for name in "aabc"]
    extra_columns = ["_best", "_exact", "host", "rule", "verdict"]
    pages_df = with_extra_columns(
        table(spark, "page_id bigint, url string", rows), *extra_columns
    )

    result_df = apply_url_rules(pages_df, rules, default="block")
    expected = [
        ("a.org", "allow"),
        ("a.org", "allow"),
        ("c.org/", "block"),
        (None, "block"),
    ]
    assert values(result_df, "rule", "verdict") == expected
    assert set(values(result_df, "_best", "_exact")) == {("_best", "_exact")}
    assert values(apply_url_rules(pages_df, rules.limit(0)), "verdict") == ["allow"] * 4
    assert values(apply_url_rules(pages_df.limit(0), rules)) == []
