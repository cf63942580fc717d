"""All URLs and rules in this file are synthetic test data."""

import random
import re

import pytest

from rowmend.llm import queries, url_filter
from rowmend.llm.url_filter import (
    UNWANTED,
    index_rules,
    classify_urls,
    create_rule_table,
)
from tests.support.compare import assert_rows_equal


def brute_force_verdict(url, rules):
    host, path, query = re.match(
        "([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = []
    for action, scope, rule in rules:
        if scope == "site":
            domain, slash, path_prefix = rule.partition("/")
            is_match = f".{host}".endswith(f".{domain}") and path.startswith(
                slash + path_prefix
            )
        else:
            regex = "".join(
                {"*": ".*", "^": r"([^a-z0-9]|\A|\Z)"}.get(char, re.escape(char))
                for char in rule
            )
            is_match = re.search(
                regex,
                host if scope == "host" else host + path + query,
                re.I | re.A | re.S,
            )
        if is_match:
            matching_rules.append((scope == "site", len(rule), action, rule))
    is_site, _, verdict, rule = max(matching_rules, default=(False, 0, "allow", None))
    return host, path, rule if is_site else None, verdict, None if is_site else rule


def test_classifies_example_urls(spark, table):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
            None,
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
            None,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow", None),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow", None),
        ("http://example.org?/es/", "example.org", "", None, "allow", None),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow", None),
        ("http://É.Casino-1.net/", "É.casino-1.net", "/", None, "block", "^casino^"),
        ("http://roads.net/casino", "roads.net", "/casino", None, "allow", None),
        ("example.org/es/", "", "", None, "allow", None),
        (None, "", "", None, "allow", None),
    ]
    pages_df = table([row[:1] for row in expected], "url string")
    assert_rows_equal(
        classify_urls(
            pages_df, create_rule_table(spark, [*queries.SITE_RULES, *UNWANTED])
        ),
        expected,
    )


def test_indexed_lookup_matches_brute_force(spark, table, either_join, monkeypatch):
    if either_join == "shuffled":
        monkeypatch.setattr(url_filter, "MAX_INLINE_BYTES", -1)
    rng = random.Random(4)
    words = ["ad", "ads", "Ads", "shop", "org", "a1", "é"]

    def generate_fragment(separators, max_words):
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, max_words))
        )

    def generate_rule():
        scope = rng.choice(["site", "host", "url", "url"])
        site = (
            generate_fragment(".", 2)
            + rng.choice(words)
            + rng.choice(["", "/" + generate_fragment(["/", ""], 2)])
        )
        pattern = (
            rng.choice("^*/.a")
            + generate_fragment(["^", "*", "/", ".", "?", "(", ""], 2)
            + rng.choice(words)
            + rng.choice("^/s")
        )
        return (
            rng.choice(["allow", "block"]),
            scope,
            site.lower() if scope == "site" else pattern,
        )

    rules = [generate_rule() for _ in range(60)]
    urls = [
        f"x://{generate_fragment('.-', 2)}{rng.choice(words)}/{generate_fragment('/.?#(_', 4)}"
        for _ in range(1500)
    ] + ["x://ad.org/"] * 700
    expected = [(url, *brute_force_verdict(url, rules)) for url in urls]
    assert (
        len({row[3] for row in expected}) > 3 and len({row[5] for row in expected}) > 10
    )
    assert_rows_equal(
        classify_urls(
            table(zip(urls), "url string"), create_rule_table(spark, rules * 2)
        ),
        expected,
    )


def test_indexes_rules_by_rarest_complete_token(spark, table):
    addresses_df = table(
        zip(["a.example.org/en/1", "b.example.org/en/2", "example.net/es/3"]),
        "address string",
    )
    rules = create_rule_table(
        spark,
        [
            ("block", "site", "example.org/es/9"),
            ("block", "url", "/en/track*"),
            ("block", "url", "*ad*"),
        ],
    )
    expected = [("example.org/es/9", "es"), ("/en/track*", "en"), ("*ad*", "")]
    assert_rows_equal(
        index_rules(rules, addresses_df).select("rule", "token"), expected
    )


def test_handles_edge_case_inputs(spark, table, cluttered, assert_clutter_kept):
    pages_df = cluttered(
        table(
            [("http://a.org/" + "x/" * 100_000, 1, 2)], "url string, Host int, rule int"
        )
    )
    rules = create_rule_table(
        spark, [*queries.SITE_RULES, ("block", "url", None), ("block", "url", "")]
    )
    classified_df = classify_urls(pages_df, rules)
    assert_clutter_kept(classified_df)
    assert_rows_equal(classified_df.select("host", "rule"), [("a.org", "org/")])
    assert classify_urls(pages_df.limit(0), rules).count() == 0
    assert (
        classify_urls(pages_df, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )


def test_raises_on_unknown_action(spark, table):
    with pytest.raises(Exception, match="unknown action or scope"):
        classify_urls(
            table([("http://a.org/",)], "url string"),
            create_rule_table(spark, [("maybe", "site", "org/")]),
        )


def test_report_matches_brute_force(spark, medium):
    pages = spark.read.parquet(str(medium / "pages.parquet")).collect()
    expected = [
        (page.page_id, *brute_force_verdict(page.url, [*queries.SITE_RULES, *UNWANTED]))
        for page in pages
    ]
    assert_rows_equal(queries.url_verdicts(spark, str(medium)), expected)
