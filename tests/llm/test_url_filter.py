"""Tests for URL canonicalization and filtering. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, format_string, lit

from quorumscope.llm.bloom import BlockedBloomFilter
from quorumscope.llm.queries import URL_RULES, read_table
from quorumscope.llm.url_filter import UrlRule, canonical_url, filter_urls
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, collect_rows

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "test", "/a/b"),
    UrlRule("allow", "x.test", "/a"),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_numbered_urls_df(spark, id_range: range):
    url = format_string("https://example.net/%d", "id").alias("url")
    ids_df = spark.range(id_range.start, id_range.stop, id_range.step)
    return ids_df.select(col("id").alias("page_id"), url)


def brute_force_url_filter(rows: list[tuple], blocklist: list[str]) -> list[tuple]:
    def get_canonical_key(url: str) -> tuple:
        parts = urlsplit(url)
        query = [
            part
            for part in parts.query.split("&")
            if not part.startswith(("utm_", "ref="))
        ]
        return (
            parts.hostname.removeprefix("www."),
            parts.path.rstrip("/"),
            *sorted({*query} - {""}),
        )

    blocked_keys = set(map(get_canonical_key, blocklist))
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    expected = []
    for page_id, url in rows:
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        url_suffixes = [
            host.split(".", i)[-1] + path for i in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in verdicts
            for suffix in url_suffixes
            if suffix.startswith(rule)
        ]
        rule = max(matching_rules, key=len, default=None)
        blocklist_verdict = (
            "block" if get_canonical_key(url) in blocked_keys else "allow"
        )
        expected.append(
            (page_id, host, path, rule, verdicts.get(rule, blocklist_verdict))
        )
    return expected


def test_sample_verdicts_match_brute_force_with_url_blocklist(spark, sample_dir):
    rows = [row[:2] for row in read_sample_rows(sample_dir, "pages")]
    sampled_urls = [
        urlsplit(url) for _, url in random.Random(1).sample(rows, len(rows) // 3)
    ]
    blocklist = [
        f"ftp://{url.netloc.upper()}{url.path}/?utm_id=1&{url.query}"
        for url in sampled_urls
    ]
    blocklist += [url.replace("/en/", "/absent/") for _, url in rows if "/en/" in url]
    expected = brute_force_url_filter(rows, blocklist)
    assert {(None, "allow"), (None, "block")} <= {row[3:] for row in expected}
    verdicts_df = filter_urls(
        read_table(spark, sample_dir, "pages"),
        make_pages_df(spark, blocklist),
        URL_RULES,
    )
    assert_rows(verdicts_df.drop("canonical_url", "listed"), expected)


def test_url_variants_are_canonicalized(spark):
    cases = {
        "HTTP://me:pw@WWW.Shop.test.:80/a//B/?utm_source=x&z=1&&a=2#top": "shop.test/a/B?a=2&z=1",
        "https://example.net:8443?ref=feed": "example.net:8443",
        "https://example.net/#a?b=1": "example.net",
        "https://m.example.net/?to=http://other.test/": "m.example.net?to=http://other.test/",
        "example.net/a": None,
        "file:///etc": None,
        None: None,
    }
    assert_rows(
        make_pages_df(spark, cases).select("url", canonical_url(col("url"))),
        cases.items(),
    )


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    long_path = "/" + "a/" * 200_000
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://listed.org/", "listed.org", "/", "org/", "allow"),
        ("https://listed.org", "listed.org", "", None, "block"),
        ("https://x.test/a/b", "x.test", "/a/b", "x.test/a", "allow"),
        ("http://www.É.net/1/#top", "www.É.net", "/1/", None, "block"),
        ("http://é.net/1", "é.net", "/1", None, "allow"),
        (f"http://long.net{long_path}", "long.net", long_path, None, "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://listed.org",
        "https://É.net/1",
        f"https://long.net{long_path}",
        "",
        None,
    ] * 2
    pages_df = make_pages_df(spark, [url for url, *_ in cases])
    duplicated_df = with_conflicting_columns(pages_df.union(pages_df))
    verdicts_df = filter_urls(
        duplicated_df, with_conflicting_columns(make_pages_df(spark, blocklist)), RULES
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert_rows(verdicts_df.drop("canonical_url", "listed"), expected * 2)


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_exact_join_removes_false_positives_and_handles_hot_url(spark, max_blocks):
    hot_url_df = spark.range(15_000).select(lit(3), lit("http://example.net/3/"))
    pages_df = make_numbered_urls_df(spark, range(6_000)).union(hot_url_df)
    verdicts_df = filter_urls(
        pages_df,
        make_numbered_urls_df(spark, range(0, 6_000, 3)),
        max_blocks=max_blocks,
    )
    counts_df = verdicts_df.groupBy(col("page_id") % 3 == 0, "verdict").count()
    assert_rows(counts_df, [(True, "block", 17_000), (False, "allow", 4_000)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = make_numbered_urls_df(spark, range(50_000)).toDF(
        "page_id", "canonical_url"
    )
    bloom = BlockedBloomFilter.of(
        urls_df.filter("page_id < 5000"), "canonical_url", 5_000 * 12 // 512
    )
    hit_counts = (
        bloom.probe(urls_df)
        .filter("possibly_listed")
        .groupBy(col("page_id") < 5_000)
        .count()
    )
    hit_counts = dict(collect_rows(hit_counts))
    assert hit_counts[True] == 5_000
    assert 0 < hit_counts[False] < 450


def test_empty_input_or_blocklist_blocks_nothing(spark):
    pages_df = make_pages_df(spark, ["https://example.net/"])
    empty_df = make_pages_df(spark, [])
    assert collect_rows(filter_urls(empty_df, pages_df, RULES)) == []
    assert_rows(
        filter_urls(pages_df, empty_df).select("rule", "verdict"), [(None, "allow")]
    )
