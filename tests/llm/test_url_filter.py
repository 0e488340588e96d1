"""Tests for URL rule matching and propagation to aliases. All URLs and pages are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from claimtally.llm.queries import URL_RULES, url_verdicts
from claimtally.llm.url_filter import evaluate_url_rules, normalize_url
from tests.compare import index_by_key
from tests.llm.corpus import read_table_rows

RULES = [
    ("bad.test", "/", "block"),
    ("bad.test", "/open/", "allow"),
    ("GOOD.test", None, "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    (None, "/", "block"),
    ("plain.test", "/", None),
]


def make_canonical_html(target):
    return f'<head><LINK href="{target}"\nrel=canonical></head>'


PAGES = {
    "blocked": ("HTTP://Sub.BAD.test/Page?x#y", None),
    "longer rule": ("http://bad.test/open/1", None),
    "tie": ("http://tie.test/", None),
    "no subdomain": ("http://notbad.test/", None),
    "canonical": ("http://plain.test/1", make_canonical_html("https://bad.test/1")),
    "refresh": (
        "http://plain.test/2",
        "<meta content='0; URL=../1' http-equiv='Refresh'>",
    ),
    "named by a blocked page": ("http://plain.test/3?a=1&b=2", None),
    "naming": ("http://bad.test/3", make_canonical_html("//plain.test/3?a=1&amp;b=2")),
    "disguised": ("http://user@www.bad.test.:80/4?utm_source=x", None),
    "quoted tags": (
        "http://plain.test/5",
        "<!--{0}--><script>{0}</script>".format(make_canonical_html("//bad.test/")),
    ),
    "both": (
        "http://plain.test/6",
        make_canonical_html("http://bad.test/6")
        + make_canonical_html("http://good.test/6"),
    ),
    "own rule": ("http://bad.test/6", None),
    "far": ("http://hop.test/0", None),
    "loop": (
        "http://plain.test/7",
        make_canonical_html("/7") + make_canonical_html("http://[broken"),
    ),
    "null": (None, make_canonical_html("http://bad.test/")),
    "no scheme": ("bad.test/page", None),
}

REDIRECTS = [
    *((f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(40)),
    ("http://hop.test/40", "http://bad.test/end"),
    (None, "http://bad.test/"),
]


def run_url_filter(spark, pages, rules=RULES, redirects=()):
    pages = spark.createDataFrame(pages, "page_id string, url string, html string")
    return evaluate_url_rules(
        pages.withColumns(
            dict.fromkeys(["host", "rule", "verdict", "target"], F.lit("mine"))
        ),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame(redirects, "url string, target string"),
    )


def test_applies_rules_and_propagates_verdicts_to_aliases(session):
    pages = [(name, *page) for name, page in PAGES.items()]
    result = index_by_key(
        run_url_filter(session, pages, redirects=REDIRECTS), "page_id"
    )
    assert {name: tuple(row[4:]) for name, row in result.items()} == {
        "blocked": ("bad.test/", "block", None),
        "longer rule": ("bad.test/open/", "allow", None),
        "tie": ("tie.test/", "allow", None),
        "no subdomain": (None, "allow", None),
        "canonical": (None, "block", "bad.test/"),
        "refresh": (None, "block", "bad.test/"),
        "named by a blocked page": (None, "block", "bad.test/"),
        "naming": ("bad.test/", "block", None),
        "disguised": (None, "block", "bad.test/"),
        "quoted tags": (None, "allow", None),
        "both": (None, "allow", "good.test"),
        "own rule": ("bad.test/", "block", None),
        "far": (None, "block", "bad.test/"),
        "loop": (None, "allow", None),
        "null": (None, "allow", None),
        "no scheme": (None, "allow", None),
    }
    assert result["blocked"][2:4] == ("sub.bad.test", "/Page")
    assert result["null"][2:4] == result["no scheme"][2:4] == ("", "")


def test_handles_many_pages_with_same_target_and_duplicate_rows(cramped_spark):
    html = "<p>" + "filler " * 50_000 + make_canonical_html("http://bad.test/")
    pages = [(None, f"http://plain.test/{i % 30}", html) for i in range(60)]
    assert [row.verdict for row in run_url_filter(cramped_spark, pages).collect()] == [
        "block"
    ] * 60


def test_links_are_joined_on_normalized_urls(session):
    url_variants = [f"http://www.plain.test/1?utm_source={i}#top" for i in range(40)]
    pages = [
        (url, url, make_canonical_html("https://plain.test/1")) for url in url_variants
    ]
    redirects = [
        ("https://PLAIN.test:443/1", "http://www.hop.test"),
        ("https://hop.test/?gclid=1", "http://bad.test./"),
    ]
    result = run_url_filter(
        session,
        [*pages, ("other", "http://plain.test/1?page=2", None)],
        redirects=redirects,
    )
    verdicts = {row.page_id: row.verdict for row in result.collect()}
    assert verdicts == dict.fromkeys(url_variants, "block") | {"other": "allow"}


def test_normalize_url_is_idempotent(spark):
    parts = [
        "www.",
        "a",
        ".",
        ":80",
        ":443",
        "@",
        "\n",
        "/",
        "?",
        "&",
        "utm_a",
        "#",
        "://",
    ]
    urls = [
        (f"http://{''.join(combination)}",) for combination in product(parts, repeat=4)
    ]
    urls += [(f"http://{part * 100_000}a",) for part in parts]
    normalized = spark.createDataFrame(urls, "url string").select(
        normalize_url(F.col("url")).alias("url")
    )
    assert normalized.filter(normalize_url(F.col("url")) != F.col("url")).take(3) == []


def test_handles_empty_pages_or_rules_table(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, [("1", "http://bad.test/", "")], rules=[]).first().verdict
        == "allow"
    )


@pytest.mark.parametrize("data", ["sample_dir", "larger_sample_dir"])
def test_query_matches_brute_force_rule_evaluation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for page in read_table_rows(data_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected[page["page_id"]] = (
            page["page_id"],
            host.lower(),
            path,
            *longest_match,
            None,
        )
    assert index_by_key(url_verdicts(spark, data_dir), "page_id") == expected
