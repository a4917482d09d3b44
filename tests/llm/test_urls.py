"""Tests for URL rules and block propagation through redirects and canonical links. All pages are synthetic."""

import pytest

from tests.llm.support import to_multiset, table, with_extra_columns
from tillstream.llm.urls import RULE_SCHEMA, extract_alias_links, classify_urls

PAGES = "page_id long, url string, html string"
LINKS = "url string, target string"
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("allow", "GOOD.test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", None, "/"),
    (None, "test", "/"),
]


def apply_url_rules(spark, urls, links=()):
    pages_df = with_extra_columns(
        table(spark, zip(urls), "url string"),
        "verdict",
        "host",
        "node",
        "own",
        "blocked",
    )
    return classify_urls(
        pages_df, table(spark, RULES, RULE_SCHEMA), table(spark, links, LINKS)
    )


def test_longest_rule_matching_host_and_path_takes_precedence(spark):
    expected = [
        ("http://WWW.Bad.test/A?x#y", "www.bad.test", "/A", "bad.test/", "block"),
        ("http://bad.test/finest", "bad.test", "/finest", "bad.test/fine", "allow"),
        ("http://bad.test/finest", "bad.test", "/finest", "bad.test/fine", "allow"),
        ("http://bad.test/FINE", "bad.test", "/FINE", "bad.test/", "block"),
        ("http://notbad.test/", "notbad.test", "/", None, "allow"),
        ("http://good.test?to=http://bad.test/", "good.test", "", "good.test", "allow"),
        (
            "ftp://É.test:8/" + "x" * 50_000,
            "É.test:8",
            "/" + "x" * 50_000,
            None,
            "allow",
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("bad.test/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    actual_df = apply_url_rules(spark, [row[0] for row in expected]).select(
        "url", "host", "path", "rule", "verdict", "own"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        (*row, "extra") for row in expected
    )


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_blocks_propagate_to_all_aliases_unless_one_is_allowlisted(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    redirect_chain = [f"http://hop.test/{i}" for i in range(12)]
    fan_in_urls = [f"http://fan.test/{i}" for i in range(40)]
    links = [
        *zip(redirect_chain, [*redirect_chain[1:], "http://bad.test/never-crawled"]),
        *((url, redirect_chain[0]) for url in fan_in_urls * 2),
        ("http://bad.test/old", "http://moved.test/"),
        ("http://both.test/", "http://bad.test/both"),
        ("http://both.test/", "http://good.test/"),
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
        (None, "http://bad.test/"),
    ]
    blocked_urls = [
        *redirect_chain,
        *fan_in_urls,
        "https://MOVED.test:443?utm_source=x#top",
        "http://bad.test/both",
    ]
    allowed_urls = [
        "http://both.test/",
        "http://loop.test/a",
        "http://moved.test/?page=2",
        None,
    ]
    expected = dict.fromkeys(blocked_urls, "block") | dict.fromkeys(
        allowed_urls, "allow"
    )
    assert to_multiset(
        apply_url_rules(spark, expected, links).select("url", "verdict").collect()
    ) == to_multiset(expected.items())


def test_extracts_links_from_canonical_and_meta_refresh_tags(spark):
    targets_by_html = {
        '<link rel="canonical" href="../c?x=1&amp;y=2">': ["http://a.test/c?x=1&y=2"],
        "<LINK HREF='//b.test/' REL=Canonical />": ["http://b.test/"],
        """<meta content="5; URL='/next'" http-equiv=Refresh>""": [
            "http://a.test/next"
        ],
        '<base href="http://b.test/x/"><link rel=canonical href=y>': [
            "http://b.test/x/y"
        ],
        "<p>" * 100_000 + '<link rel=canonical href="/late">': ["http://a.test/late"],
        '<!-- <link rel=canonical href="/no"> --><script>"<link rel=canonical href=/no>"</script>': [],
        '<link rel=stylesheet href="canonical.css"><meta http-equiv=refresh content=30>': [],
        '<link rel=canonical href="http://[broken"><link rel=canonical': [],
        "": [],
        None: [],
    }
    pages = [
        (None, f"http://a.test/b/{i}", html) for i, html in enumerate(targets_by_html)
    ]
    expected = [
        (url, target) for _, url, html in pages for target in targets_by_html[html]
    ]
    assert to_multiset(
        extract_alias_links(
            with_extra_columns(table(spark, pages, PAGES), "target", "markup")
        ).collect()
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    pages_df = table(spark, [], PAGES)
    assert (
        classify_urls(
            pages_df, table(spark, [], RULE_SCHEMA), extract_alias_links(pages_df)
        ).collect()
        == []
    )
