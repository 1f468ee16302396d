"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

from pyspark.sql.functions import concat

from matchledger.llm import urls
from matchledger.llm.queries import SITE_RULES
from tests.llm.corpus import assert_extra_columns_unchanged, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows


def make_url_rules(spark, sites=(), patterns=()):
    sites_df = spark.createDataFrame(
        list(sites), "host string, path string, verdict string"
    )
    patterns_df = spark.createDataFrame(
        list(patterns), "pattern string, verdict string"
    )
    return urls.build_site_rules(sites_df).union(urls.build_pattern_rules(patterns_df))


def make_url_df(spark, addresses):
    return spark.createDataFrame([(url,) for url in addresses], "url string")


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/" + "a-" * 100_000
    expected = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.net", "example.net", "", None, "allow"),
        ("https://example.net?to=/en/", "example.net", "", None, "allow"),
        ("https://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
        ("https://planet/x.net/", "planet", "/x.net/", None, "allow"),
        (
            "x://É\n.org/fr/a\nb://c.net/",
            "É\n.org",
            "/fr/a\nb://c.net/",
            "org/fr/",
            "allow",
        ),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
        ("http://a.org/de/CASINO", "a.org", "/de/CASINO", "^casino^", "block"),
        ("http://casinos.org/", "casinos.org", "/", None, "allow"),
        ("http://tie.example/", "tie.example", "/", "tie.example", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    tied_rules = [
        ("Tie.example", None, "allow"),
        ("tie.example", "", "block"),
        (None, "/", "block"),
    ]
    rules = make_url_rules(
        spark, [*SITE_RULES, *tied_rules], [("^casino^", "block"), (None, "block")]
    )
    pages = with_clashing_columns(make_url_df(spark, [row[0] for row in expected]))
    result = urls.classify_urls(pages, rules)
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert_extra_columns_unchanged(result, ["host", "path", "rule", "verdict"])


def fits(pattern, address, pos):
    """Return whether ``pattern`` matches ``address`` at ``pos``, checking each character in turn."""
    if not pattern:
        return True
    if pattern[0] == "*":
        return any(
            fits(pattern[1:], address, next_pos)
            for next_pos in range(pos, len(address) + 1)
        )
    char = address[pos : pos + 1].lower()
    if pattern[0] == "^":
        separator_match = (
            char and not char.isalnum() and fits(pattern[1:], address, pos + 1)
        )
        return separator_match or (
            pos in (0, len(address)) and fits(pattern[1:], address, pos)
        )
    return char == pattern[0].lower() and fits(pattern[1:], address, pos + 1)


def test_indexed_pattern_lookup_matches_brute_force(spark):
    rng = random.Random(4)
    parts = ["ab", "Ab", "c", "d1", ".", "-", "/", "+", "\\", "(", "$"]
    addresses = {
        "h/" + "".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(300)
    }
    patterns = {
        "".join(rng.choices([*parts, "*", "^"], k=rng.randint(2, 5)))
        for _ in range(400)
    }

    def find_longest_matching_pattern(address):
        matching_patterns = (p for p in patterns if fits(f"*{p}", address, 0))
        return max(
            matching_patterns, key=lambda pattern: (len(pattern), pattern), default=None
        )

    rules = make_url_rules(spark, patterns=[(pattern, "block") for pattern in patterns])
    result = urls.classify_urls(
        make_url_df(spark, [f"http://{address}" for address in addresses]), rules
    )
    expected = [
        (address, find_longest_matching_pattern(address)) for address in addresses
    ]
    assert_same_rows(result.select(concat("host", "path"), "rule"), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = make_url_rules(
        spark, [("shop.example", "/en/sa", "block")], [("*sale*", "block")]
    )
    tokens = [""] * 9 + ["example"] * 9 + ["en"] * 5 + ["shop"] * 2
    index = urls.index_rules(
        rules, spark.createDataFrame([(t,) for t in tokens], "token string")
    )
    expected = [("shop.example/en/sa", "shop"), ("*sale*", "")]
    assert_same_rows(index.select("rule", "token"), expected)


def test_handles_empty_rules_and_empty_input(spark):
    unmatched_df = urls.classify_urls(
        make_url_df(spark, ["http://a.net/"]), make_url_rules(spark), urls.BLOCK
    )
    assert collect_rows(unmatched_df.select("rule", "verdict")) == [(None, "block")]
    assert (
        collect_rows(
            urls.classify_urls(
                make_url_df(spark, []), make_url_rules(spark, SITE_RULES)
            )
        )
        == []
    )
