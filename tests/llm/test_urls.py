"""Tests for URL rule matching, canonicalization and blocklist lookup."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, sort_rows, collect_sorted_tuples
from tonelake.llm.urls import ALLOW, BLOCK, Rule, canonical_url, classify_urls

RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(ALLOW, "a.org", "/x"),
    Rule(BLOCK, "org", "/xyz"),
]


def make_pages_df(spark, rows):
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://WWW.Example.NET/en/A?x=/#/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://a.net?to=b://c/": ("a.net", "", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://É.net:80/a\nb": ("É.net:80", "/a\nb", None, ALLOW),
        "http://a.org/xyz": ("a.org", "/xyz", "org/xyz", BLOCK),
        "http://a.com/" + "a/%" * 9_000: ("a.com", "/" + "a/%" * 9_000, None, ALLOW),
        "http://listed.com/": ("listed.com", "/", None, BLOCK),
        "http://example.net/en/listed": (
            "example.net",
            "/en/listed",
            "example.net/en/",
            ALLOW,
        ),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (None, "x://net/"), (None, "x://net/")]
    blocklist = [
        "https://www.listed.com",
        "http://listed.com/#a",
        "http://example.net/en/listed",
        "",
        None,
    ]
    classified_df = classify_urls(
        make_pages_df(spark, rows),
        make_pages_df(spark, list(enumerate(blocklist))),
        RULES,
    )
    assert collect_sorted_tuples(classified_df.drop("is_listed")) == sort_rows(
        (n, *cases[url]) for n, url in rows
    )


def test_canonicalizes_urls(spark):
    cases = {
        " HTTPS://user@WWW.Site.com.:443//a/./b/../%7euser%2f/?utm_source=x&b=2&a=1#top ": (
            "site.com/a/~user%2F?a=1&b=2"
        ),
        "http://site.com": "site.com/",
        "http://site.com:8080/../Case?gclid=1": "site.com:8080/Case",
        "http://site.com/100%": "site.com/100%",
        "http:///path": None,
    }
    actual_df = make_pages_df(spark, list(enumerate(cases))).select(
        "url", canonical_url(F.col("url"))
    )
    assert dict(actual_df.collect()) == cases


@pytest.mark.parametrize("max_blocks", [1, 10_000])
def test_exact_join_removes_false_positives(spark, max_blocks):
    urls_df = spark.range(6_000).select(
        F.col("id").alias("page_id"),
        F.format_string("http://a.com/%d", "id").alias("url"),
    )
    classified_df = classify_urls(
        urls_df, urls_df.filter("page_id % 3 = 0"), max_blocks=max_blocks
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == sort_rows(
        (n, ALLOW if n % 3 else BLOCK) for n in range(6_000)
    )


def test_plan_uses_broadcast_and_shuffled_hash_joins_without_python_udfs(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.com/")])
    plan = (
        classify_urls(pages_df, pages_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" in plan
    assert "Python" not in plan and "InArrow" not in plan


def test_empty_input_and_empty_blocklist(spark):
    empty_df = make_pages_df(spark, [])
    pages_df = make_pages_df(spark, [(1, "http://a.com/")])
    assert classify_urls(empty_df, pages_df, RULES).isEmpty()
    assert collect_sorted_tuples(classify_urls(pages_df, empty_df), "verdict") == [
        (ALLOW,)
    ]
